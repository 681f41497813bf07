"""Topic-health and feed jobs against DuckDB SQL or plain-Python statements."""

from __future__ import annotations

import json
import math
from datetime import datetime
from collections import Counter, defaultdict
from datetime import timedelta

import duckdb
import pytest
from hypothesis import  strategies as st

from feedlane.plans import reports, topic
from tests import plain as R
from tests.test_reports import floor_to, python_changes

SQL_CHECKS = {
    "stable_change_id": (topic.stable_change_id, topic.STABLE_CHANGE_ID_SQL),
    "partition_summary": (topic.partition_summary, topic.PARTITION_SUMMARY_SQL),
    "offset_gaps": (topic.offset_gaps, topic.OFFSET_GAPS_SQL),
    "repeated_deliveries": (topic.repeated_deliveries, topic.REPEATED_DELIVERIES_SQL),
    "wire_version_mix": (topic.wire_version_mix, topic.WIRE_VERSION_MIX_SQL),
    "message_key_profile": (topic.message_key_profile, topic.MESSAGE_KEY_PROFILE_SQL),
}


def normal(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return R.utc_wall(v)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("name", sorted(SQL_CHECKS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, folder):
    data = f"{data_root}/{folder}"
    con = duckdb.connect()
    for table in ("change_messages", "feed_responses"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data}/{table}.parquet')")
    job, sql = SQL_CHECKS[name]
    want = Counter(tuple(normal(v) for v in row) for row in con.execute(sql).fetchall())
    df = job(spark, data)
    # Spark hands instants to Python as naive local times of this process.
    got = Counter(tuple(R.utc_wall(v) if isinstance(v, datetime) else normal(v) for v in row) for row in df.collect())
    assert got == want


# Made-up change records for the round-trip property, not real feed data.
record = st.fixed_dictionaries({
    "title": st.one_of(st.none(), st.text()),
    "timestamp": st.one_of(st.none(), st.datetimes(min_value=__import__("datetime").datetime(1971, 1, 1)).map(
        lambda d: d.replace(microsecond=0).isoformat() + "Z")),
    "user": st.one_of(st.none(), st.text()),
    "type": st.one_of(st.none(), st.sampled_from(["edit", "new", "log", "categorize"])),
    "pageid": st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)),
    "oldlen": st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    "newlen": st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    "revid": st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)),
    "old_revid": st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)),
})


@pytest.fixture(scope="module")
def odd_changes(spark, data_root):
    data = f"{data_root}/odd"
    return data, python_changes(spark, data)


def test_sliding_windows(spark, odd_changes):
    data, changes = odd_changes
    want = defaultdict(lambda: [0, set()])
    for c in changes:
        if c["timestamp"] is None or c["change_type"] is None:
            continue
        start = floor_to(c["timestamp"], 60)
        for k in range(10):
            w = want[(start - timedelta(minutes=k), c["change_type"])]
            w[0] += 1
            if c["username"] is not None:
                w[1].add(c["username"])
    got = {(r["window_start"], r["change_type"]): (r["changes"], r["editors"], r["window_end"] - r["window_start"])
           for r in reports.sliding_window_activity(spark, data).collect()}
    assert got == {k: (v[0], len(v[1]), timedelta(minutes=10)) for k, v in want.items()}


def test_out_of_order_and_late(spark, data_root):
    data = f"{data_root}/odd"
    msgs = topic.read_topic_messages(spark, data).collect()
    rows = []
    for m in msgs:
        d = R.decode(m["value"])
        rows.append((m["timestamp"], m["partition"], m["offset"], d))
    rows.sort(key=lambda r: (r[0], r[1], r[2]))
    newest = {}
    want = set()
    for ts, p, o, d in rows:
        if d["pageId"] is None or d["pageId"] <= 0 or d["revisionId"] is None or d["revisionId"] <= 0:
            continue
        best = newest.get(d["pageId"])
        if best is not None and d["revisionId"] < best:
            want.add((p, o, d["pageId"], d["revisionId"], best))
        newest[d["pageId"]] = max(best or d["revisionId"], d["revisionId"])
    got = {tuple(r) for r in topic.out_of_order_revisions(spark, data).collect()}
    assert got == want
    late = set()
    for ts, p, o, d in rows:
        if d["timestamp"] is None:
            continue
        lag = R.utc_wall(ts) - d["timestamp"]
        if lag > timedelta(minutes=10):
            late.add((p, o, math.floor(lag.total_seconds())))
    got_late = {(r["partition"], r["offset"], r["lag_seconds"]) for r in topic.late_arrivals(spark, data).collect()}
    assert got_late == late


def test_send_lag_p99(spark, data_root):
    data = f"{data_root}/odd"
    lags = defaultdict(list)
    for m in topic.read_topic_messages(spark, data).collect():
        d = R.decode(m["value"])
        if d["timestamp"] is not None:
            lags[floor_to(d["timestamp"], 3600)].append((R.utc_wall(m["timestamp"]) - d["timestamp"]).total_seconds())
    got = {r["hour_start"]: r for r in topic.send_lag_per_hour(spark, data).collect()}
    assert set(got) == set(lags)
    for h, vals in lags.items():
        vals.sort()
        k = math.ceil(0.99 * len(vals) - 1e-9)
        assert got[h]["p99_lag_s"] == pytest.approx(vals[k - 1])
        assert got[h]["messages"] == len(vals)
        assert got[h]["late"] == sum(1 for v in vals if v > 600)


@pytest.mark.parametrize("q,width", [(99, 1_000_000), (50, 7), (1, 1), (100, 10**9)])
def test_quantile_disc_two_phase(spark, q, width):
    import random
    from feedlane.operators.ordered import quantile_disc
    rnd = random.Random(q)
    rows = []
    for g in range(5):
        for _ in range(rnd.randint(1, 2000)):
            rows.append((g, rnd.choice([rnd.randint(-5_000_000, 50_000_000), rnd.randint(0, 10)])))
    rows.append((9, None))
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r["g"]: r["p"] for r in quantile_disc(df, ["g"], "v", q, "p", width).collect()}
    want = {}
    for g in range(5):
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        want[g] = vals[(len(vals) * q + 99) // 100 - 1]
    assert got == want
