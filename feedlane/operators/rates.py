"""Change-rate monitoring: anomalies against a trailing baseline, and a next-day forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from feedlane.functions.timeparse import floor_ntz, ntz_micros
from feedlane.session import materialize

_MIN_US = 60 * 1_000_000


def per_minute_counts(changes: DataFrame) -> DataFrame:
    """Changes per UTC minute."""
    return (
        changes.filter(F.col("timestamp").isNotNull())
        .groupBy(floor_ntz(F.col("timestamp"), 60).alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def change_rate_anomalies(changes: DataFrame, baseline_minutes: int = 60, sigmas: float = 3.0) -> DataFrame:
    """Minutes whose count exceeds the trailing mean by ``sigmas`` standard deviations.

    Each minute's count is sent to the ``baseline_minutes`` minutes after it
    and summed there, so the trailing statistics are plain aggregates with no
    single-partition window over the whole series.  Minutes without changes
    count as zero and need no rows.
    """
    counts = materialize(
        per_minute_counts(changes).withColumn("m", (ntz_micros(F.col("minute_start")) / _MIN_US).cast("bigint")))
    first_minute = counts.agg(F.min("m")).scalar()
    spread = counts.select(
        "m", F.explode(F.sequence(F.lit(1), F.lit(baseline_minutes))).alias("k"), "changes",
    ).select((F.col("m") + F.col("k")).alias("m"), "changes")
    base = spread.groupBy("m").agg(F.sum("changes").alias("s"), F.sum(F.col("changes") * F.col("changes")).alias("q"))
    n = baseline_minutes
    s = F.coalesce(F.col("s"), F.lit(0)).cast("bigint")
    q = F.coalesce(F.col("q"), F.lit(0)).cast("bigint")
    c = F.col("changes").cast("bigint")
    # n^2 times the variance, an exact integer.
    var_n2 = q * n - s * s
    # changes > mean + k*std, decided in integers: n*c - s > 0 and (n*c - s)^2 > k^2 * n^2 * var.
    k2 = sigmas * sigmas
    k2_lit = F.lit(int(k2)) if float(k2).is_integer() else F.lit(k2)
    excess = c * n - s
    exceed = (excess > 0) & (excess * excess > k2_lit * var_n2)
    return (
        counts.join(base, "m", "left")
        .filter(F.col("m") - baseline_minutes >= first_minute)
        .filter(exceed & (c > 0))
        .select("minute_start", "changes", (s / F.lit(float(n))).alias("baseline_mean"),
                (F.sqrt(var_n2.cast("double")) / F.lit(float(n))).alias("baseline_std"))
    )


def forecast_change_rate(changes: DataFrame, history_days: int = 14, half_life_days: float = 3.5,
                         until=None) -> DataFrame:
    """Forecast each hour of the day after the history, per change type.

    The forecast for hour h is an exponentially weighted mean of the counts
    at hour h on the previous ``history_days`` days (missing hours count as
    zero), with a band of two weighted standard deviations.  ``until`` (a
    date) ends the history early, for backtests.
    """
    rows = changes.filter(F.col("timestamp").isNotNull() & F.col("change_type").isNotNull())
    if until is not None:
        rows = rows.filter(F.to_date("timestamp") <= F.lit(until))
    hourly = materialize(rows.groupBy(
        "change_type", F.to_date("timestamp").alias("day"), F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")))
    last_day = hourly.agg(F.max("day")).scalar()
    # Every type, day of the history and hour, so hours without changes count as zero.
    grid = (
        hourly.select("change_type").distinct()
        .withColumn("last_day", last_day)
        .withColumn("day", F.explode(F.sequence(F.date_sub("last_day", history_days - 1), F.col("last_day"))))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    filled = grid.join(hourly, ["change_type", "day", "hour"], "left").select(
        "change_type", "day", "hour", "last_day", F.coalesce("n", F.lit(0)).cast("double").alias("n"))
    age = F.datediff("last_day", "day")
    weighted = filled.withColumn("w", F.pow(F.lit(0.5), age / F.lit(half_life_days)))
    agg = weighted.groupBy("change_type", "hour", "last_day").agg(
        (F.sum(F.col("w") * F.col("n")) / F.sum("w")).alias("mean"),
        (F.sum(F.col("w") * F.col("n") * F.col("n")) / F.sum("w")).alias("sq"),
    )
    std = F.sqrt(F.greatest(F.col("sq") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    hour_start = F.timestamp_add("HOUR", F.col("hour"), F.to_timestamp_ntz(F.date_add("last_day", 1)))
    return agg.select(
        hour_start.alias("hour_start"), "change_type", F.col("mean").alias("forecast"),
        F.greatest(F.col("mean") - 2 * std, F.lit(0.0)).alias("low"), (F.col("mean") + 2 * std).alias("high"),
    )
