"""Message validation: one reason per failing message, and data-quality reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from feedlane import schema as S
from feedlane.functions import messages as M
from feedlane.functions.text import code_points
from feedlane.functions.timeparse import parse_event_time, utc_date

REASONS = ("empty", "not_json", "missing_field", "bad_field", "bad_time")


def with_reason(messages: DataFrame) -> DataFrame:
    """Add the validation outcome of each message as ``reason``; 'ok' when it passes.

    First match wins: empty, not_json, missing_field, bad_field, bad_time.
    Each message is checked once; the generator keeps later filters from copying the work.
    """
    text = M.value_text(F.col("value"))
    rows = messages.select(*messages.columns, text.alias("_text"), M.wire_struct(text).alias("_wire"))
    text, wire = F.col("_text"), F.col("_wire")
    rows = rows.withColumn("_keys", F.when(wire.isNotNull(), F.json_object_keys(text)))
    keys = F.col("_keys")
    needed = F.array(*[F.lit(k) for k in S.WIRE_KEYS if k != S.TIME_KEY])
    timed = F.array(F.lit(S.TIME_KEY), F.lit(S.ALT_TIME_KEY))
    missing = (F.size(F.array_except(needed, keys)) > 0) | ~F.arrays_overlap(timed, keys)
    bad_field = F.lit(False)
    for k in S.INT_FIELDS:
        given = F.coalesce(F.schema_of_variant(wire[k]) != "VOID", F.lit(False))
        bad_field = bad_field | (given & M.wire_value(wire, k).isNull())
    time = M.time_text(wire)
    reason = (
        F.when(text.isNull() | text.rlike(r"^[ \t\r\n]*$"), F.lit("empty"))
        .when(keys.isNull(), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(bad_field, F.lit("bad_field"))
        .when(time.isNotNull() & parse_event_time(time).isNull(), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )
    return rows.select(*messages.columns, F.inline(F.array(F.struct(reason.alias("reason")))))


def quarantine(messages: DataFrame) -> DataFrame:
    """Failing messages with their reason and the value as text."""
    return (
        with_reason(messages)
        .filter(F.col("reason") != "ok")
        .select("partition", "offset", "reason", M.value_text(F.col("value")).alias("value"))
    )


def validation_report(messages: DataFrame) -> DataFrame:
    """Messages per UTC send day and validation outcome."""
    return (
        with_reason(messages)
        .groupBy(utc_date(F.col("timestamp")).alias("day"), "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def wire_version_mix(messages: DataFrame) -> DataFrame:
    """Messages per UTC send day by event-time key, and those that are not objects."""
    messages = messages.select("timestamp", M.object_keys(M.value_text(F.col("value"))).alias("keys"))
    keys = F.col("keys")
    has_t = F.array_contains(keys, S.TIME_KEY)
    has_a = F.array_contains(keys, S.ALT_TIME_KEY)
    obj = keys.isNotNull()

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    return messages.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        n(obj & has_t & ~has_a).alias("time_key"),
        n(obj & has_a & ~has_t).alias("time_stamp_key"),
        n(obj & has_t & has_a).alias("both_keys"),
        n(obj & ~has_t & ~has_a).alias("neither"),
        n(~obj).alias("not_object"),
    )


def message_key_profile(messages: DataFrame) -> DataFrame:
    """Messages per distinct sorted set of top-level keys."""
    keys = M.object_keys(M.value_text(F.col("value")))
    return (
        messages.select(F.array_sort(F.array_distinct(keys)).alias("keys"), "timestamp")
        .filter(F.col("keys").isNotNull())
        .groupBy("keys")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_sent"),
             F.max("timestamp").alias("last_sent"))
    )


def username_limit_violations(decoded: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Decoded rows whose username or change type exceeds its limit."""
    limits = limits or S.TEXT_LIMITS
    u = code_points(F.col("username"))
    c = code_points(F.col("change_type"))
    over = F.coalesce(u > limits["username"], F.lit(False)) | F.coalesce(c > limits["change_type"], F.lit(False))
    return decoded.filter(over).select(
        "partition", "offset", "username", "change_type",
        u.cast("int").alias("username_chars"), c.cast("int").alias("change_type_chars"))
