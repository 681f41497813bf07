"""Exact duplicates by merging sorted runs of text digests in a tree.

Every input partition is one run of (digest, smallest row).  Each round merges
``fan_in`` neighbouring runs into one and keeps the smallest row of equal
digests, until one run, spread over many tasks, is left.  A text that fills a
third of the corpus therefore sends at most one row for each run and round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from feedlane.llm.rows import keep_rows, text_key
from feedlane.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalized(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


def digests(docs: DataFrame) -> DataFrame:
    """One narrow row per document: run, digest, byte length and what identifies the row."""
    text = docs.select("doc_id", text_key().alias("text_key"), normalized().alias("t"))
    return materialize(text.select(
        "doc_id", "text_key", F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("run"),
        F.unhex(F.sha2("t", 256)).alias("digest"), F.octet_length("t").alias("bytes")))


def merge_runs(rows: DataFrame, fan_in: int = 16) -> DataFrame:
    """Merge the runs of ``digests`` into ``(digest, bytes, keep, group_size)``.

    Rows are merged only where the SHA-256 and the byte length both agree.
    ``keep`` is the smallest row: by doc_id (null last), then by place.
    """
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    merged = rows.select("run", "digest", "bytes", F.lit(1).cast("long").alias("group_size"),
                         F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row", "text_key").alias("keep"))
    while True:
        runs = -(-runs // fan_in)
        merged = (merged.withColumn("run", F.expr(f"run div {int(fan_in)}"))
                  .groupBy("run", "digest", "bytes")
                  .agg(F.min("keep").alias("keep"), F.sum("group_size").alias("group_size")))
        if runs == 1:
            return merged.drop("run")


def exact_groups(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """Every document with the document that stays for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Texts are equal
    when identical after white-space runs become one space; null counts as
    empty.  The row with the smallest doc_id stays; of rows that repeat that id,
    one stays.  Rows without an id stay only if no equal text has one.  An
    empty table gives an empty result; other columns are ignored.
    """
    rows = digests(docs)
    return rows.join(merge_runs(rows, fan_in), ["digest", "bytes"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """``docs`` with one row for each distinct text, columns unchanged."""
    kept = merge_runs(digests(docs), fan_in)
    return keep_rows(docs, kept.select("keep.doc_id", "keep.text_key"))
