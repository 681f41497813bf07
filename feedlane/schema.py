"""One field list for the change event, and every schema derived from it.

A change event passes through several shapes: the record inside an API
response, the JSON wire message on the topic, the decoded row and the row of
the target table.  Each shape is derived here from ``FIELDS`` so the copies
can never disagree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    """One change field under its API and wire names, with decoded and target types."""
    api: str          # key in the API record
    wire: str         # key in the JSON wire message and decoded column name
    decoded: T.DataType
    target: T.DataType


# The nine fields of a change, in wire order, with API key, wire key,
# decoded type and target-table type.
FIELDS: tuple[Field, ...] = (
    Field("title", "title", T.StringType(), T.StringType()),
    Field("timestamp", "time", T.StringType(), T.TimestampNTZType()),
    Field("user", "username", T.StringType(), T.StringType()),
    Field("type", "change_type", T.StringType(), T.StringType()),
    Field("pageid", "pageId", T.LongType(), T.LongType()),
    Field("oldlen", "oldsize", T.IntegerType(), T.LongType()),
    Field("newlen", "newsize", T.IntegerType(), T.LongType()),
    Field("revid", "revisionId", T.LongType(), T.LongType()),
    Field("old_revid", "old_revisionId", T.LongType(), T.LongType()),
)

# Wire key for the event time, and the alternative key some producers write.
TIME_KEY = "time"
ALT_TIME_KEY = "time_stamp"

API_KEYS = [f.api for f in FIELDS]
WIRE_KEYS = [f.wire for f in FIELDS]

# Decoded/target column order: the eight non-time fields, then timestamp.
VALUE_COLUMNS = [f.wire for f in FIELDS if f.wire != TIME_KEY]
CHANGE_COLUMNS = VALUE_COLUMNS + ["timestamp"]
TARGET_COLUMNS = CHANGE_COLUMNS + ["uid"]

# Integer fields and their decoded types.
INT_FIELDS = {f.wire: f.decoded for f in FIELDS if not isinstance(f.decoded, T.StringType)}
TEXT_FIELDS = [f.wire for f in FIELDS if isinstance(f.decoded, T.StringType) and f.wire != TIME_KEY]

# Default length limits of the target table's bounded text columns.
TEXT_LIMITS = {"username": 25, "change_type": 10}

TOPIC = "recent_changes"

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Message headers, which name the record that a message was made from.
HEADERS = T.StructField("headers", T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])))

RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("query_string", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def wire_schema(with_alt_time: bool = True) -> T.StructType:
    """Schema used to decode a wire message; both event-time keys are read."""
    fields = [T.StructField(f.wire, f.decoded) for f in FIELDS]
    if with_alt_time:
        fields.append(T.StructField(ALT_TIME_KEY, T.StringType()))
    return T.StructType(fields)


def api_record_schema() -> T.StructType:
    """An API record with the nine needed keys; integers read as 64-bit."""
    out = []
    for f in FIELDS:
        dtype = T.StringType() if isinstance(f.decoded, T.StringType) else T.LongType()
        out.append(T.StructField(f.api, dtype))
    return T.StructType(out)


def target_schema() -> T.StructType:
    """The ten-column target table."""
    out = [T.StructField(c, FIELD_BY_WIRE[c].target) for c in VALUE_COLUMNS]
    out.append(T.StructField("timestamp", T.TimestampNTZType()))
    out.append(T.StructField("uid", T.StringType()))
    return T.StructType(out)


def target_ddl(limits: dict[str, int] | None = None) -> str:
    """Column types that differ from Spark's JDBC defaults: bounded text columns."""
    return ", ".join(f"{name} VARCHAR({n})" for name, n in (limits or {}).items())


FIELD_BY_WIRE = {f.wire: f for f in FIELDS}
