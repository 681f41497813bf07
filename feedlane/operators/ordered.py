"""Per-key ordered operations that stay parallel when one key is huge.

A window partitioned by a single key puts all of that key's rows in one task;
a page or editor can hold a large share of the feed.  These helpers split each
key's rows into buckets of the ordering column, work inside each bucket in
parallel, and carry the needed value across bucket borders through a small
per-bucket summary table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def previous_row(df: DataFrame, key: list[str], order: list[str], bucket: Column,
                 carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row within ``key``.

    Rows are ordered by ``order``; ``bucket`` must be non-decreasing in that
    order (for example the hour of the first order column).
    """
    b = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(*key, "_bkt").orderBy(*order)
    b = b.withColumn("_rn", F.row_number().over(w))
    for c in carry:
        b = b.withColumn(prefix + c, F.lag(c).over(w))
    last = (
        b.groupBy(*key, "_bkt")
        .agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    )
    wb = Window.partitionBy(*key).orderBy("_bkt")
    entry = last.select(*key, "_bkt", F.lag("_last").over(wb).alias("_before"))
    joined = b.join(entry, on=[*key, "_bkt"], how="left")
    for c in carry:
        joined = joined.withColumn(
            prefix + c,
            F.when(F.col("_rn") == 1, F.col(f"_before.{c}")).otherwise(F.col(prefix + c)),
        )
    return joined.drop("_bkt", "_rn", "_before")


def running_max_before(df: DataFrame, key: list[str], order: list[str], bucket: Column,
                       value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` of all earlier rows within ``key`` (NULL if none)."""
    b = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(*key, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_local", F.max(value).over(w))
    summary = b.groupBy(*key, "_bkt").agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*key, "_bkt", F.max("_bmax").over(wb).alias("_carry"))
    joined = b.join(carried, on=[*key, "_bkt"], how="left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_bkt", "_local", "_carry")


def quantile_disc(df: DataFrame, group: list[str], value: str, q_percent: int, out: str,
                  bucket_width: int = 1_000_000) -> DataFrame:
    """Exact discrete quantile per group: the smallest v with at least q% of values <= v.

    Two passes keep every task small however large a group is.  First the
    values are counted per bucket of ``bucket_width`` and the bucket holding
    the wanted rank is found from the running bucket counts; then only the
    values inside that one bucket are counted exactly.  Each group's work
    grows with its number of buckets and the distinct values of one bucket,
    never with its rows.
    """
    vals = df.filter(F.col(value).isNotNull()).select(*group, value,
                                                      F.floor(F.col(value) / F.lit(bucket_width)).alias("_b"))
    per_bucket = vals.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_bucket.select(*group, "_b", "_n", F.sum("_n").over(w).alias("_cum"),
                               F.sum("_n").over(Window.partitionBy(*group)).alias("_tot"))
    # ceil(total * q / 100) in integer arithmetic, free of rounding error.
    need = F.expr(f"(_tot * {int(q_percent)} + 99) div 100")
    target = (ranked.filter(F.col("_cum") >= need)
              .groupBy(*group).agg(F.min(F.struct("_b", (need - F.col("_cum") + F.col("_n")).alias("_r"))).alias("t"))
              .select(*group, F.col("t._b").alias("_b"), F.col("t._r").alias("_r")))
    inside = vals.join(target, [*group, "_b"]).groupBy(*group, value, "_r").agg(F.count(F.lit(1)).alias("_n"))
    wi = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (inside.withColumn("_cum", F.sum("_n").over(wi))
            .filter(F.col("_cum") >= F.col("_r"))
            .groupBy(*group).agg(F.min(value).alias(out)))


def session_starts(instants: DataFrame, key: list[str], ts: str, bucket: Column, idle: Column) -> DataFrame:
    """Add ``session_start`` to distinct (key, ts) rows: sessions break after an ``idle`` gap.

    One window pass per bucket finds the breaks whose previous instant lies
    in the same bucket.  A small per-bucket summary (first and last instant,
    last break) decides, across bucket borders, whether a bucket's first
    instant starts a session and which start is in effect when a bucket
    begins.
    """
    b = instants.withColumn("_bkt", bucket)
    w = Window.partitionBy(*key, "_bkt").orderBy(ts)
    b = b.withColumn("_prev", F.lag(ts).over(w))
    b = b.withColumn("_brk", F.when(F.col(ts) >= F.col("_prev") + idle, F.col(ts)))
    b = b.withColumn("_local", F.last("_brk", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = b.groupBy(*key, "_bkt").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max("_brk").alias("_last_brk"))
    wb = Window.partitionBy(*key).orderBy("_bkt")
    prev_last = F.lag("_last").over(wb)
    summary = summary.withColumn("_first_starts", prev_last.isNull() | (F.col("_first") >= prev_last + idle))
    summary = summary.withColumn(
        "_end", F.coalesce("_last_brk", F.when(F.col("_first_starts"), F.col("_first"))))
    summary = summary.withColumn(
        "_carry", F.last("_end", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1)))
    entry = summary.select(*key, "_bkt", "_first", "_first_starts", "_carry")
    joined = b.join(entry, [*key, "_bkt"])
    start = F.coalesce("_local", F.when(F.col("_first_starts"), F.col("_first")), F.col("_carry"))
    return joined.withColumn("session_start", start).drop(
        "_bkt", "_prev", "_brk", "_local", "_first", "_first_starts", "_carry")
