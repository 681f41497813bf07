"""Dropping lines that most pages of a site repeat: menus, banners, footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# A site's list of repeated lines is copied so many times, to spread the pages of a large site over tasks.
COPIES = 64
UNSEEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
BREAKS = r"(?i)<(?:/?(?:p|div|li|ul|ol|h[1-6]|tr|table|nav|article|section|header|footer|title|body|head|html)\b[^>]*|br\s*/?)>"


def host(url: Column) -> Column:
    """The host of a URL, lower-cased; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def html_lines(html: Column) -> Column:
    """The visible text of a page, one block element a line."""
    seen = F.regexp_replace(F.coalesce(html, F.lit("")), UNSEEN, " ")
    return F.regexp_replace(F.regexp_replace(seen, BREAKS, "\n"), "<[^>]*>", " ")


def drop_site_lines(pages: DataFrame, ratio: float = 0.3, least: int = 2) -> DataFrame:
    """``page_id, host, text, lines, dropped_lines`` of ``pages`` (``page_id, host, text``).

    A line goes when it stands on more than ``ratio`` of its host's pages and on
    at least ``least`` of them, so a site's only page keeps its text.  Lines are
    compared trimmed; blank lines go as well and are not counted.  Null texts
    are empty, and pages without a host form one site.  At most the mean
    number of lines on a page, divided by ``ratio``, can exceed the ratio, which
    bounds each site's list.
    """
    trimmed = F.filter(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.trim(line)), lambda line: line != "")
    rows = pages.select("page_id", F.coalesce("host", F.lit("")).alias("host"), trimmed.alias("all"))
    hashes = F.transform("all", lambda line: F.xxhash64(line))
    on_pages = (rows.select("host", F.explode(F.array_distinct(hashes)).alias("line"))
                .groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages")).filter(F.col("pages") >= least))
    sizes = rows.groupBy("host").agg(F.count(F.lit(1)).alias("size"))
    repeated = (on_pages.join(sizes, "host").filter(F.col("pages") > ratio * F.col("size"))
                .groupBy("host").agg(F.collect_set("line").alias("repeated"))
                .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1)))))
    spread = rows.withColumn("copy", F.pmod(F.xxhash64("page_id", F.size("all")), F.lit(COPIES)).cast("int"))
    kept = F.when(F.col("repeated").isNull(), F.col("all")).otherwise(
        F.filter("all", lambda line: ~F.array_contains("repeated", F.xxhash64(line))))
    return (spread.join(repeated, ["host", "copy"], "left").withColumn("kept", kept)
            .select("page_id", "host", F.array_join("kept", "\n").alias("text"), F.size("all").alias("lines"),
                    (F.size("all") - F.size("kept")).alias("dropped_lines")))
