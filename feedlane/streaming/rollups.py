"""Streaming summaries kept up to date batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from feedlane import schema as S
from feedlane.functions.timeparse import floor_ntz, instant_to_utc_wall, ntz_micros
from feedlane.operators.activity import net_bytes, sum_or_zero
from feedlane.operators.decode import decode_with_envelope
from feedlane.operators.dedupe import distinct_changes
from feedlane.session import ensure_reliable_checkpoints, materialize
from feedlane.streaming.ingest import start


def event_instant(col: str = "timestamp"):
    """UTC wall clock (TIMESTAMP_NTZ) as an instant, which watermarks need."""
    return F.timestamp_micros(ntz_micros(F.col(col)))


def _days_touched(df: DataFrame, day_col: str) -> list:
    """Distinct days of a micro-batch: a handful of values, collected to prune partitions."""
    return [r[0] for r in df.select(day_col).distinct().collect()]


def _upsert_days(spark: SparkSession, path: str, schema: T.StructType, updates: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``keys`` in the day partitions that ``updates`` touches.

    Only the touched day partitions are read and rewritten (dynamic
    partition overwrite); the merged rows are checkpointed first so the
    write does not read the files it replaces.
    """
    updates = materialize(updates)  # used three times below
    days = _days_touched(updates, "day")
    if not days:
        return
    current = spark.read.schema(schema).parquet(path).filter(F.col("day").isin(days))
    merged = current.join(updates.select(*keys), keys, "left_anti").unionByName(updates.select(*schema.fieldNames()))
    (materialize(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


MINUTE_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("changes", T.LongType()),
    T.StructField("net_bytes", T.LongType()),
    T.StructField("day", T.DateType()),
])


def live_minute_counts(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = "10 seconds",
                       available_now: bool = False) -> StreamingQuery:
    """Per-minute counts and net bytes per change type, updated as rows arrive.

    The running totals live in the stream's state store (no watermark, so a
    late row still updates its minute).  Each micro-batch emits the windows it
    changed with their full totals, which replace those rows in the result
    table; a replayed batch writes the same totals again.
    """
    spark = messages.sparkSession
    spark.createDataFrame([], MINUTE_COUNTS).write.mode("append").partitionBy("day").parquet(path)
    decoded = decode_with_envelope(messages).filter(F.col("timestamp").isNotNull() & F.col("change_type").isNotNull())
    counts = decoded.groupBy(floor_ntz(F.col("timestamp"), 60).alias("window_start"), "change_type").agg(
        F.count(F.lit(1)).alias("changes"), sum_or_zero(net_bytes()).alias("net_bytes"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _upsert_days(batch.sparkSession, path, MINUTE_COUNTS,
                     batch.withColumn("day", F.to_date("window_start")), ["window_start", "change_type"])

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(writer, trigger, available_now)


DAILY_ROLLUP = T.StructType([
    T.StructField("change_type", T.StringType()),
    T.StructField("changes", T.LongType()),
    T.StructField("net_bytes", T.LongType()),
    T.StructField("pages", T.LongType()),
    T.StructField("day", T.DateType()),
])

_SEEN = T.StructType(
    [T.StructField(c, S.FIELD_BY_WIRE[c].decoded) for c in S.VALUE_COLUMNS]
    + [T.StructField("timestamp", T.TimestampNTZType()), T.StructField("day", T.DateType())]
)


def daily_rollup_upsert(messages: DataFrame, path: str, seen_path: str, checkpoint: str,
                        trigger: str | None = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Daily changes, net bytes and pages per change type, merged batch by batch.

    Distinct changes already counted are kept in a table partitioned by day.
    Each batch adds only changes that table lacks, then recomputes the days it
    touched from it and replaces those days in the summary.  The result never
    depends on batch boundaries, and a replayed batch adds nothing.
    """
    spark = messages.sparkSession
    spark.createDataFrame([], DAILY_ROLLUP).write.mode("append").partitionBy("day").parquet(path)
    spark.createDataFrame([], _SEEN).write.mode("append").partitionBy("day").parquet(seen_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        changes = (distinct_changes(decode_with_envelope(batch))
                   .filter(F.col("timestamp").isNotNull() & F.col("change_type").isNotNull())
                   .select(*S.CHANGE_COLUMNS).withColumn("day", F.to_date("timestamp")))
        changes = materialize(changes)
        days = _days_touched(changes, "day")
        if not days:
            return
        seen = sp.read.schema(_SEEN).parquet(seen_path).filter(F.col("day").isin(days))
        cond = [changes[c].eqNullSafe(seen[c]) for c in S.CHANGE_COLUMNS]
        new = changes.join(seen, cond, "left_anti")
        # Gathers each day's rows first, so that a batch adds few files to a day.
        new.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(seen_path)
        all_seen = sp.read.schema(_SEEN).parquet(seen_path).filter(F.col("day").isin(days))
        summary = all_seen.groupBy("day", "change_type").agg(
            F.count(F.lit(1)).alias("changes"), sum_or_zero(net_bytes()).alias("net_bytes"),
            F.countDistinct("pageId").alias("pages"))
        (summary.select(*DAILY_ROLLUP.fieldNames()).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))

    ensure_reliable_checkpoints(spark)
    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(writer, trigger, available_now)


def windowed_counts(messages: DataFrame, folder: str, checkpoint: str, delay: str = "10 minutes",
                    trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Per-minute change counts per type, each window written once the watermark closes it."""
    decoded = decode_with_envelope(messages).filter(F.col("timestamp").isNotNull() & F.col("change_type").isNotNull())
    counts = (
        decoded.withColumn("event_time", event_instant())
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 minute").alias("w"), "change_type")
        .agg(F.count(F.lit(1)).alias("changes"), sum_or_zero(net_bytes()).alias("net_bytes"))
        .select(instant_to_utc_wall(F.col("w.start")).alias("window_start"), "change_type", "changes", "net_bytes")
    )
    writer = (counts.writeStream.format("parquet").option("path", folder)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return start(writer, trigger, available_now)


def dedupe_within_watermark(messages: DataFrame, folder: str, checkpoint: str, delay: str = "10 minutes",
                            trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Drop repeated changes on the live stream, remembering each one for ``delay`` of event time.

    A repeat that arrives later than the watermark allows is treated as new,
    and rows behind the watermark are dropped by Spark; the batch job
    ``dedupe_changes`` gives the exact answer over the whole topic.
    """
    decoded = decode_with_envelope(messages).withColumn("event_time", event_instant())
    deduped = decoded.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(S.CHANGE_COLUMNS)
    writer = (deduped.drop("event_time").writeStream.format("parquet").option("path", folder)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return start(writer, trigger, available_now)
