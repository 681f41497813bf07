"""Column expressions for topic messages: bytes to text, JSON decode and encode."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from feedlane import schema as S
from feedlane.functions.timeparse import parse_event_time


def value_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of the text"


def parse_object(text: Column, fields: str) -> Column:
    """The named fields of a text that is exactly one JSON object; NULL for any other text.

    ``fields`` lists columns with their types, as in a table's definition.  One
    parse settles everything: the text is read as the first of two array
    elements, and the second holds the text's own hash, so the text can neither
    end early nor close the array itself.
    """
    end = F.xxhash64(text)
    pair = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), end.cast("string"), F.lit("}]"))
    parsed = F.from_json(pair, f"array<struct<{fields}, `{_END}`: bigint>>", STRICT)
    starts = text.rlike(r"^\s*\{")
    # The function keeps the parse from being repeated for each use of its result.
    whole = F.transform(F.array(parsed), lambda p: F.when(
        starts & (F.size(p) == 2) & (F.get(p, F.lit(1))[_END] == end), F.get(p, F.lit(0))))
    return F.get(whole, F.lit(0))


def is_object(text: Column) -> Column:
    """True when the text is exactly one JSON object, with nothing after it."""
    return parse_object(text, "`_`: string").isNotNull()


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object (repeats kept), NULL when text is not one object."""
    return F.when(is_object(text), F.json_object_keys(text))


def wire_struct(text: Column) -> Column:
    """The wire fields of a message, NULL when it is not one JSON object.

    Numbers stay variants, which take any JSON value: the last value of a
    repeated key is there even if it has the wrong type.  ``whole_number`` reads them.
    """
    kinds = [f"`{f.name}`: {'variant' if f.name in S.INT_FIELDS else 'string'}" for f in S.wire_schema()]
    return parse_object(text, ", ".join(kinds))


def whole_number(value: Column, kind: str) -> Column:
    """A variant as a number of the given type; NULL for text, fractions and numbers out of range."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", kind))


def wire_value(parsed: Column, key: str) -> Column:
    """One typed value of a parsed wire struct."""
    return whole_number(parsed[key], S.INT_FIELDS[key].simpleString()) if key in S.INT_FIELDS else parsed[key]


def time_text(parsed: Column) -> Column:
    """Event-time text: key 'time', else the alternative key."""
    return F.coalesce(parsed[S.TIME_KEY], parsed[S.ALT_TIME_KEY])


def decoded_fields(parsed: Column) -> list[Column]:
    """The nine decoded change columns from a parsed wire struct, in decoded order."""
    cols = [wire_value(parsed, c).alias(c) for c in S.VALUE_COLUMNS]
    cols.append(parse_event_time(time_text(parsed)).alias("timestamp"))
    return cols


def encode_wire(fields: dict[str, Column]) -> Column:
    """JSON text of one wire message with exactly the nine keys; nulls written as null."""
    ordered = [fields[k].alias(k) for k in S.WIRE_KEYS]
    return F.to_json(F.struct(*ordered), {"ignoreNullFields": "false"})
