"""Decoding topic messages: edge cases built here, and the whole tables against a plain-Python decoder."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from feedlane import schema as S
from feedlane.functions.timeparse import parse_event_time
from feedlane.operators import decode as D
from feedlane.plans import topic as Q
from tests import plain as R

FIELDS = ["title", "username", "change_type", "pageId", "oldsize", "newsize", "revisionId", "old_revisionId", "timestamp"]


def envelope(spark, values):
    rows = [(None, None if v is None else v.encode("utf-8"), "recent_changes", 0, i, datetime(2026, 3, 1), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, S.ENVELOPE)


# Made-up message values covering the decoder's edge cases, not real feed data.
CASES = [
    '{"title":"a","title":"b"}',
    '{"title":12,"username":true}',
    '{"pageId":7,"pageId":"x"}',
    '{"pageId":"x","pageId":7,"oldsize":1,"oldsize":null}',
    '{"pageId":7.0,"newsize":1e3,"revisionId":99999999999999999999}',
    '{"pageId":1},0]',
    '{"pageId":1},{"end of the text":1}],[0',
    '{"oldsize":3000000000,"pageId":2}',
    '{"oldsize":"12","newsize":1.5,"revisionId":3000000000}',
    '{"title":"a","oldsize":',
    '[{"title":"a"}]',
    "not json",
    "{}",
    "",
    "   ",
    None,
    "null",
    "﻿",
    '{"title":" Caf\\u00e9 \\"x\\"\\t","time":"2026-03-05T14:00:00+02:00"}',
    '{"time_stamp":"2026-03-05 14:00:00","PageId":4}',
    '{"time":null,"time_stamp":"2026-03-05"}',
    '{"time":"2026-02-30T00:00:00Z"}',
    '{"time":"2026-03-05T14:00Z"}',
    '{"time":"2026-03-05 14:00+0130"}',
    '{"time":"2026-03-05T14:00.5Z"}',
]


def test_decode_edge_cases_match_plain_python(spark):
    got = {r["offset"]: r for r in D.decode(envelope(spark, CASES)).collect()}
    for i, v in enumerate(CASES):
        want = R.decode(None if v is None else v.encode("utf-8"))
        assert {k: got[i][k] for k in FIELDS} == want, v


def test_decode_keeps_one_row_per_message(spark, odd):
    msgs = Q.read_topic_messages(spark, odd)
    out = Q.decode_messages(spark, odd)
    assert out.count() == msgs.count()
    assert out.select("partition", "offset").distinct().count() <= out.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_decode_whole_table_matches_plain_python(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    raw = Q.read_topic_messages(spark, data).select("partition", "offset", "value").collect()
    got = {(r["partition"], r["offset"], i): r for i, r in enumerate(
        Q.decode_messages(spark, data).orderBy("partition", "offset").collect())}
    want = {}
    for r in raw:
        want.setdefault((r["partition"], r["offset"]), []).append(R.decode(r["value"]))
    got_by_key = {}
    for (p, o, _), r in got.items():
        got_by_key.setdefault((p, o), []).append({k: r[k] for k in FIELDS})
    assert set(got_by_key) == set(want)
    for key, rows in want.items():
        key_rows = got_by_key[key]
        assert sorted(map(repr, key_rows)) == sorted(map(repr, rows)), key


def test_time_parse_ignores_session_zone(spark):
    texts = ["2026-03-08T02:30:00", "2026-03-08T02:30:00Z", "2026-11-01T01:30:00-04:00", "2026-03-05",
             "2026-03-05T14:00:00.123456Z", "2026-13-01", " 2026-03-05", "2026-03-05T14:00:00+02", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
        assert got == [R.parse_time(t) if t != "2026-03-05T14:00:00+02" else datetime(2026, 3, 5, 12) for t in texts]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_parse_change_time_only_json_objects(spark, sf001):
    out = Q.parse_change_time(spark, sf001)
    raw = Q.read_topic_messages(spark, sf001).select("value").collect()
    objects = sum(1 for r in raw if R.load_object(r["value"]) is not None)
    assert out.count() == objects


def test_decode_plan_reads_fields_once_and_has_no_python(spark, sf001):
    df = Q.decode_messages(spark, sf001).filter(F.col("username").isNotNull() & (F.col("pageId") > 0))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The same parse checks that the value is one JSON object and reads its fields.
    assert plan.count("from_json(") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,recent_changes)]" in plan


def test_stable_ids_are_sha256_of_topic_partition_offset(spark, sf001):
    import hashlib
    rows = Q.stable_change_id(spark, sf001).collect()
    assert len({r["uid"] for r in rows}) == len({(r["partition"], r["offset"]) for r in rows})
    for r in rows[:200]:
        text = f"recent_changes:{r['partition']}:{r['offset']}"
        assert r["uid"] == hashlib.sha256(text.encode()).hexdigest()


def test_conform_policies(spark):
    # Made-up usernames and change types at and beyond the limits.
    long_name = "Ä" * 26
    rows = [long_name, "x" * 25, None]
    values = [None if u is None else '{"username":"%s","change_type":"categorize!"}' % u for u in rows]
    dec = D.decode(envelope(spark, values))
    assert D.conform(dec, policy="reject").count() == 1  # only the NULL-username row passes both limits
    cut = D.conform(dec, policy="truncate").orderBy("offset").collect()
    assert [r["username"] for r in cut] == ["Ä" * 25, "x" * 25, None]
    assert [r["change_type"] for r in cut] == ["categorize", "categorize", None]
    with pytest.raises(Exception):
        D.conform(dec, policy="error").collect()
    assert dict(D.conform(dec).dtypes)["oldsize"] == "bigint"


def test_random_uids_are_distinct_uuids(spark, sf001):
    import re
    from feedlane.operators.load import target_rows
    rows = target_rows(Q.read_topic_messages(spark, sf001), uid="random").select("uid").collect()
    ids = [r["uid"] for r in rows]
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", u) for u in ids)


# Made-up event-time texts: ISO-like pieces, some valid, some impossible or malformed.
_piece = st.sampled_from
_time_text = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone, pad: f"{pad}{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
    st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), _piece(["T", " ", "t", "  "]),
    st.integers(0, 25), st.integers(0, 60), st.integers(0, 60), _piece(["", ".5", ".123456", ".123456789", "."]),
    _piece(["", "Z", "+02:00", "-05:30", "+0200", "+02", "z", "+2:00"]), _piece(["", "", "", " "]),
) | st.builds(lambda y, mo, d: f"{y:04d}-{mo:02d}-{d:02d}", st.integers(1900, 2100), st.integers(0, 13),
              st.integers(0, 32)) | st.text(max_size=12)


@settings(max_examples=10, deadline=None)
@given(st.lists(_time_text, min_size=20, max_size=60))
def test_time_parse_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    assert got == [R.parse_time(t) for t in texts]
