"""Topic health: offsets, partitions, delivery lag and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from feedlane.functions.timeparse import instant_to_utc_wall, floor_ntz, ntz_micros
from feedlane.operators.ordered import previous_row, quantile_disc
from feedlane.session import materialize

# Offsets are grouped into ranges of this size when looking for neighbours.
OFFSET_BUCKET = 1 << 20


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Maximal runs of absent offsets between the smallest and largest present offset.

    Neighbouring offsets are found inside offset ranges and carried across
    range borders, so a huge partition is still split over many tasks.
    """
    present = materialize(messages.select("topic", "partition", "offset").distinct())
    bucket = F.floor(F.col("offset") / F.lit(OFFSET_BUCKET))
    prev = previous_row(present, ["topic", "partition"], ["offset"], bucket, ["offset"])
    return (
        prev.filter(F.col("offset") - F.col("prev_offset") > 1)
        .select(
            "topic", "partition",
            (F.col("prev_offset") + 1).alias("first_missing"),
            (F.col("offset") - 1).alias("last_missing"),
            (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
        )
    )


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset and send-time ranges, empty values."""
    empty = F.col("value").isNull() | (F.length("value") == 0)
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_sent"),
        F.max("timestamp").alias("last_sent"),
        F.count(F.when(empty, 1)).alias("empty_values"),
    )


def late_arrivals(decoded: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """Messages sent more than ``delay_minutes`` after their event time."""
    sent_at = instant_to_utc_wall(F.col("sent"))
    lag_us = ntz_micros(sent_at) - ntz_micros(F.col("timestamp"))
    return (
        decoded.filter(F.col("timestamp").isNotNull())
        .select("partition", "offset", "pageId", "revisionId", F.col("timestamp").alias("event_time"),
                sent_at.alias("sent_at"), lag_us.alias("_lag_us"))
        .filter(F.col("_lag_us") > delay_minutes * 60 * 1_000_000)
        .withColumn("lag_seconds", F.floor(F.col("_lag_us") / 1_000_000).cast("bigint"))
        .drop("_lag_us")
    )


def repeated_deliveries(messages: DataFrame) -> DataFrame:
    """Byte-identical message values delivered at least twice."""
    return (
        messages.filter(F.col("value").isNotNull() & (F.length("value") > 0))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("timestamp").alias("first_sent"),
             F.max("timestamp").alias("last_sent"))
        .filter(F.col("deliveries") >= 2)
        .select(F.col("value").cast("string").alias("value"), "deliveries", "first_sent", "last_sent")
    )


def send_lag_per_hour(decoded: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Lag from event to topic per event hour, with an exact 99th percentile."""
    lag_us = ntz_micros(instant_to_utc_wall(F.col("sent"))) - ntz_micros(F.col("timestamp"))
    rows = materialize(decoded.filter(F.col("timestamp").isNotNull()).select(
        floor_ntz(F.col("timestamp"), 3600).alias("hour_start"), lag_us.alias("lag_us")))
    stats = rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.avg("lag_us") / 1e6).alias("mean_lag_s"),
        (F.max("lag_us") / 1e6).alias("max_lag_s"),
        F.count(F.when(F.col("lag_us") > late_seconds * 1_000_000, 1)).alias("late"),
    )
    p99 = quantile_disc(rows, ["hour_start"], "lag_us", 99, "p99_us")
    return stats.join(p99, "hour_start", "left").select(
        "hour_start", "messages", "mean_lag_s", "max_lag_s", "late",
        (F.col("p99_us") / 1e6).alias("p99_lag_s"))
