"""Rewrite topic messages into one canonical wire form."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from feedlane import schema as S
from feedlane.functions import messages as M


def reencode(messages: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object, as compact nine-key wire JSON.

    Every key holds the decoded value, except ``time``, which keeps the
    original event-time text from either key.  The alternative time key and
    any extra keys are dropped; NULLs are written; text is raw UTF-8.
    """
    rows = messages.select("key", "topic", "partition", "offset", "timestamp", "timestampType",
                           M.wire_struct(M.value_text(F.col("value"))).alias("_wire"))
    parsed = F.col("_wire")
    fields = {k: M.wire_value(parsed, k) for k in S.WIRE_KEYS}
    fields[S.TIME_KEY] = M.time_text(parsed)
    value = F.array(F.struct(M.encode_wire(fields).alias("value")))
    return rows.select(*rows.columns[:-1], F.inline(F.when(parsed.isNotNull(), value)))
