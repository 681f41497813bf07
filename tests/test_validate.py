"""Validation reasons and data-quality reports against plain-Python statements of them."""

from __future__ import annotations

from collections import Counter
from datetime import timezone

import pytest

from feedlane.plans import topic as Q
from tests import plain as R
from tests.test_decode import envelope

# Made-up message values, one per validation outcome, not real feed data.
REASON_CASES = {
    None: "empty",
    "": "empty",
    " \t\r\n": "empty",
    "not json": "not_json",
    "[1]": "not_json",
    "null": "not_json",
    '{"title":"a"}': "missing_field",
    '{"title":"a","username":null,"change_type":"edit","pageId":1,"oldsize":1,"newsize":2,'
    '"revisionId":3,"old_revisionId":4,"time":"2026-03-01T00:00:00Z"}': "ok",
    '{"title":"a","username":"u","change_type":"edit","PageId":1,"oldsize":1,"newsize":2,'
    '"revisionId":3,"old_revisionId":4,"time":"2026-03-01T00:00:00Z"}': "missing_field",
    '{"title":"a","username":"u","change_type":"edit","pageId":1,"oldsize":"1","newsize":2,'
    '"revisionId":3,"old_revisionId":4,"time":"2026-03-01T00:00:00Z"}': "bad_field",
    '{"title":"a","username":"u","change_type":"edit","pageId":1,"oldsize":1,"newsize":3000000000,'
    '"revisionId":3,"old_revisionId":4,"time_stamp":"2026-03-01T00:00:00Z"}': "bad_field",
    '{"title":5,"username":"u","change_type":"edit","pageId":1,"oldsize":1,"newsize":2,'
    '"revisionId":3,"old_revisionId":4,"time_stamp":"2026-02-30"}': "bad_time",
    '{"title":"a","username":"u","change_type":"edit","pageId":1,"oldsize":1,"newsize":2,'
    '"revisionId":3,"old_revisionId":4,"time":null}': "ok",
}


def test_reason_cases(spark):
    from feedlane.operators.validate import with_reason
    values = list(REASON_CASES)
    got = {r["offset"]: r["reason"] for r in with_reason(envelope(spark, values)).collect()}
    for i, v in enumerate(values):
        assert got[i] == REASON_CASES[v], v
        assert R.reason(None if v is None else v.encode()) == REASON_CASES[v], v


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_quarantine_and_report_match_plain_python(spark, data_root, folder):
    from feedlane.operators.validate import quarantine
    data = f"{data_root}/{folder}"
    msgs = Q.read_topic_messages(spark, data).collect()
    want = Counter()
    bad = Counter()
    for m in msgs:
        reason = R.reason(m["value"])
        day = m["timestamp"].astimezone(timezone.utc).date()
        want[(day, reason)] += 1
        if reason != "ok":
            bad[(m["partition"], m["offset"], reason)] += 1
    got = Counter({(r["day"], r["reason"]): r["messages"] for r in Q.validation_report(spark, data).collect()})
    assert got == want
    got_bad = Counter((r["partition"], r["offset"], r["reason"])
                      for r in quarantine(Q.read_topic_messages(spark, data)).collect())
    assert got_bad == bad


def test_wire_version_mix_adds_up(spark, sf001):
    rows = Q.wire_version_mix(spark, sf001).collect()
    total = sum(r["time_key"] + r["time_stamp_key"] + r["both_keys"] + r["neither"] + r["not_object"] for r in rows)
    assert total == Q.read_topic_messages(spark, sf001).count()


def test_message_key_profile_sorted_distinct(spark):
    from feedlane.operators.validate import message_key_profile
    vals = ['{"b":1,"a":2,"b":3}', '{"a":1,"b":2}', '{"É":1,"Z":2}', "junk"]
    rows = {tuple(r["keys"]): r["messages"] for r in message_key_profile(envelope(spark, vals)).collect()}
    assert rows == {("a", "b"): 2, ("Z", "É"): 1}


def test_username_limits_count_code_points(spark):
    from feedlane.operators.decode import decode
    from feedlane.operators.validate import username_limit_violations
    # decomposed accent: 'e' + combining acute counts as two code points
    name = "é" * 13
    vals = ['{"username":"%s","change_type":"edit"}' % name, '{"username":"%s"}' % ("😀" * 25),
            '{"change_type":"categorize1"}']
    rows = {r["offset"]: r for r in username_limit_violations(decode(envelope(spark, vals))).collect()}
    assert set(rows) == {0, 2}
    assert rows[0]["username_chars"] == 26 and rows[2]["change_type_chars"] == 11
    assert rows[2]["username_chars"] is None
