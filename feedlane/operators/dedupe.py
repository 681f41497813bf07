"""Distinct changes: one row per change however often it was delivered."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from feedlane import schema as S
from feedlane.operators.decode import decode_with_envelope


def not_all_null(cols: list[str]):
    """True where at least one of ``cols`` is not NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNotNull()
    return cond


# Topic position (partition, offset) packed into one exact DECIMAL(38,0) that
# sorts like the pair: (partition + 2^31) * 2^64 + (offset + 2^63) < 2^96.
_PART_SHIFT = 2 ** 31
_OFFSET_SHIFT = 2 ** 63
_SPAN = 2 ** 64


def _dec(v: int) -> Column:
    return F.lit(Decimal(v)).cast("decimal(38,0)")


def position_key(partition: Column, offset: Column) -> Column:
    """Pack (partition, offset) into one DECIMAL(38,0) that orders like the pair."""
    return ((partition.cast("decimal(38,0)") + _dec(_PART_SHIFT)) * _dec(_SPAN)
            + (offset.cast("decimal(38,0)") + _dec(_OFFSET_SHIFT))).cast("decimal(38,0)")


def position_of(key: Column) -> tuple[Column, Column]:
    """(partition, offset) of a packed position, by exact integer arithmetic."""
    low = (key % _dec(_SPAN)).cast("decimal(38,0)")
    partition = ((key - low) / _dec(_SPAN)).cast("decimal(38,0)") - _dec(_PART_SHIFT)
    offset = low - _dec(_OFFSET_SHIFT)
    return partition.cast("int"), offset.cast("bigint")


def distinct_changes(decoded: DataFrame) -> DataFrame:
    """Group deliveries by the nine change fields (NULLs equal, text exact).

    Input needs the nine fields plus ``sent``, ``partition`` and ``offset``.
    Keeps the earliest delivery (send time, then partition, then offset) and
    counts the copies.  Rows with all nine fields NULL are not changes.

    Two hash aggregations with fixed-width buffers do it: per change and send
    time the smallest packed position, then per change the position of the
    earliest send time.  Both combine map-side, so repeated deliveries
    collapse before each shuffle.
    """
    per_sent = (
        decoded.filter(not_all_null(S.CHANGE_COLUMNS))
        .groupBy(*S.CHANGE_COLUMNS, "sent")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(position_key(F.col("partition"), F.col("offset"))).alias("_pos"))
    )
    per_change = per_sent.groupBy(*S.CHANGE_COLUMNS).agg(
        F.sum("_n").alias("copies"), F.min_by("_pos", "sent").alias("_pos"), F.min("sent").alias("sent"))
    partition, offset = position_of(F.col("_pos"))
    return per_change.select(*S.CHANGE_COLUMNS, "copies", partition.alias("partition"), offset.alias("offset"), "sent")


def changes_from_topic(messages: DataFrame) -> DataFrame:
    """Distinct changes of the topic messages (already restricted to one topic)."""
    return distinct_changes(decode_with_envelope(messages))


def keep_one_per_change(table: DataFrame, order_col: str = "uid") -> DataFrame:
    """One row per nine-field change, keeping the smallest ``order_col``.

    Rows NULL in all nine fields form one group as well.
    """
    best = F.min(F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in table.columns if c not in S.CHANGE_COLUMNS]))
    keep = [c for c in table.columns if c not in S.CHANGE_COLUMNS]
    return (
        table.groupBy(*S.CHANGE_COLUMNS)
        .agg(best.alias("_best"))
        .select(*S.CHANGE_COLUMNS, *[F.col(f"_best.{c}").alias(c) for c in keep])
        .select(*table.columns)
    )
