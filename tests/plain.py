"""Plain-Python statements of what the jobs compute, used as brute-force checks."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

WIRE_INT = {"pageId": 64, "oldsize": 32, "newsize": 32, "revisionId": 64, "old_revisionId": 64}
WIRE_TEXT = ["title", "username", "change_type"]
ISO = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?=[.Z+-]|$))?)(\.\d{1,9})?(Z|[+-]\d{2}(?::?\d{2})?)?)?")


def parse_time(text):
    if text is None:
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    date, clock, frac, zone = m.groups()
    if clock and len(clock) == 5:
        if frac:
            return None
        clock += ":00"
    try:
        base = datetime.strptime(date + " " + (clock or "00:00:00"), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if frac:
        base += timedelta(microseconds=int((frac[1:] + "000000")[:6]))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        base -= sign * timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
    return base


def load_object(value: bytes | None):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def int_field(obj, key, bits):
    v = obj.get(key)
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    lim = 1 << (bits - 1)
    return v if -lim <= v < lim else None


def text_field(obj, key):
    v = obj.get(key)
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def decode(value: bytes | None) -> dict:
    obj = load_object(value)
    out = {k: None for k in WIRE_TEXT + list(WIRE_INT) + ["timestamp"]}
    if obj is None:
        return out
    for k in WIRE_TEXT:
        out[k] = text_field(obj, k)
    for k, bits in WIRE_INT.items():
        out[k] = int_field(obj, k, bits)
    t = text_field(obj, "time")
    if t is None:
        t = text_field(obj, "time_stamp")
    out["timestamp"] = parse_time(t)
    return out


def reason(value: bytes | None) -> str:
    if value is None:
        return "empty"
    text = value.decode("utf-8", errors="replace")
    if re.fullmatch(r"[ \t\r\n]*", text):
        return "empty"
    obj = load_object(value)
    if obj is None:
        return "not_json"
    need = WIRE_TEXT + list(WIRE_INT)
    if any(k not in obj for k in need) or ("time" not in obj and "time_stamp" not in obj):
        return "missing_field"
    for k, bits in WIRE_INT.items():
        if obj.get(k) is not None and int_field(obj, k, bits) is None:
            return "bad_field"
    t = text_field(obj, "time")
    if t is None:
        t = text_field(obj, "time_stamp")
    if t is not None and parse_time(t) is None:
        return "bad_time"
    return "ok"


def utc_wall(instant: datetime) -> datetime:
    return instant.astimezone(timezone.utc).replace(tzinfo=None)
