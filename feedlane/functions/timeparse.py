"""Event-time text to a UTC wall-clock timestamp, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ISO 8601 forms accepted: date alone; date and time joined by 'T' or one
# space, optional seconds with an optional fraction; optional 'Z' or numeric offset.
ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)
# Parse formats for the three offset spellings: +HH:MM (or Z), +HHMM, +HH.
_PARSE_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XX",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X",
)
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def instant_to_utc_wall(ts: Column) -> Column:
    """Instant (TIMESTAMP) to its UTC wall clock (TIMESTAMP_NTZ), whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def parse_event_time(text: Column) -> Column:
    """Parse ISO 8601 text to UTC wall clock; anything else gives NULL.

    A value with 'Z' or an offset is moved to UTC; a value without zone is
    read as UTC; a date alone is midnight; seconds may be left out, and their
    fractions are kept.
    Impossible dates, surrounding white space and other text give NULL.
    One regular expression validates the form; the rest is plain string work
    and a formatted parse, which keeps the per-row cost small.
    """
    ok = text.rlike(ISO_PATTERN)
    # 'yyyy-MM-ddTHH:mm:ss...' with the separator normalised; a date alone gets midnight.
    stamp = F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00"))).otherwise(
        F.overlay(text, F.lit("T"), 11, 1))
    stamp = F.when(F.substring(stamp, 17, 1) == ":", stamp).otherwise(F.overlay(stamp, F.lit(":00"), 17, 0))
    tail = F.substring(stamp, 20, 1 << 16)
    zoned = tail.endswith(F.lit("Z")) | (F.locate("+", tail) > 0) | (F.locate("-", tail) > 0)
    full = F.when(zoned, stamp).otherwise(F.concat(stamp, F.lit("Z")))
    instant = F.coalesce(*[F.try_to_timestamp(full, F.lit(fmt)) for fmt in _PARSE_FORMATS])
    return F.when(ok, instant_to_utc_wall(instant))


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, session zone ignored.

    Built from the date and clock fields, which never involve a zone;
    ``timestampdiff`` on TIMESTAMP_NTZ goes through the session zone and is
    off by an hour inside a daylight-saving gap.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return days * 86_400_000_000 + clock * 1_000_000 + (seconds * 1_000_000).cast("bigint")


def floor_ntz(ts: Column, seconds: int) -> Column:
    """Wall-clock timestamp floored to a whole number of ``seconds`` (minute, hour...).

    ``date_trunc`` is avoided: it converts through the session zone.
    """
    step = seconds * 1_000_000
    micros = ntz_micros(ts)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(step)), F.expr(_EPOCH_NTZ))


def utc_date(instant: Column) -> Column:
    """UTC calendar date of an instant (TIMESTAMP)."""
    return F.to_date(instant_to_utc_wall(instant))
