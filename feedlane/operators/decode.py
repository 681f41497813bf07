"""Topic messages to typed change rows.

Decoding keeps one row per message: bad messages become rows of NULLs rather
than being dropped, so counts always reconcile with the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from feedlane import schema as S
from feedlane.functions import messages as M
from feedlane.functions.ids import stable_uid
from feedlane.functions.timeparse import parse_event_time
from feedlane.functions.text import code_points


def decode(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Envelope rows to ``keep`` columns plus the nine decoded change fields.

    The JSON is parsed once per row: the typed struct is expanded through a
    generator, which stops the optimizer from copying the parse into every
    later filter on a decoded field.
    """
    parsed = messages.select(*keep, M.wire_struct(M.value_text(F.col("value"))).alias("_wire"))
    fields = F.struct(*M.decoded_fields(F.col("_wire")))
    return parsed.select(*keep, F.inline(F.array(fields)))


def decode_with_envelope(messages: DataFrame) -> DataFrame:
    """Decoded fields with topic, partition, offset and the send time (``sent``)."""
    return decode(
        messages.withColumnRenamed("timestamp", "sent"),
        keep=("topic", "partition", "offset", "sent"),
    )


def time_texts(messages: DataFrame) -> DataFrame:
    """Event-time text and its parse, for messages whose value is a JSON object."""
    text = M.value_text(F.col("value"))
    parsed = M.parse_object(text, f"`{S.TIME_KEY}`: string, `{S.ALT_TIME_KEY}`: string")
    found = messages.select("partition", "offset", F.explode(F.array(parsed)).alias("_wire")).filter("_wire IS NOT NULL")
    return found.select("partition", "offset", M.time_text(F.col("_wire")).alias("time_text")).withColumn(
        "timestamp", parse_event_time(F.col("time_text")))


def with_stable_uid(messages: DataFrame, name: str = "uid") -> DataFrame:
    """Add the replay-stable id of each envelope row."""
    return messages.withColumn(name, stable_uid(F.col("topic"), F.col("partition"), F.col("offset")))


def to_target_types(decoded: DataFrame) -> DataFrame:
    """Widen sizes to 64 bits; timestamps already hold UTC wall clock."""
    out = decoded
    for c in ("oldsize", "newsize"):
        out = out.withColumn(c, F.col(c).cast("bigint"))
    return out


def length_violation(limits: dict[str, int]) -> Column:
    """True where any limited text column is longer than its limit (NULL passes)."""
    cond = F.lit(False)
    for name, limit in limits.items():
        cond = cond | F.coalesce(code_points(F.col(name)) > limit, F.lit(False))
    return cond


def conform(decoded: DataFrame, limits: dict[str, int] | None = None, policy: str = "reject") -> DataFrame:
    """Fit decoded rows to the target table's types and text limits.

    ``reject`` drops rows whose limited text is too long, ``truncate`` cuts it
    to the limit in code points, ``error`` fails the job on the first such row.
    NULL text always passes.
    """
    limits = S.TEXT_LIMITS if limits is None else limits
    out = to_target_types(decoded)
    if policy == "reject":
        return out.filter(~length_violation(limits))
    if policy == "truncate":
        for name, limit in limits.items():
            out = out.withColumn(name, F.substring(F.col(name), 1, limit))
        return out
    if policy == "error":
        bad = length_violation(limits)
        check = F.when(bad, F.raise_error(F.lit("text longer than the target column allows")))
        # The predicate is NULL (keep) for good rows and raises on a bad one.
        return out.filter(F.coalesce(check.cast("boolean"), F.lit(True)))
    raise ValueError(f"unknown length policy {policy!r}")

