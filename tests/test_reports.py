"""Reports over distinct changes, each checked against a plain-Python computation."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from feedlane.plans import reports as RP
from feedlane.plans import topic as Q
from tests import plain as R

KEY = ["title", "username", "change_type", "pageId", "oldsize", "newsize", "revisionId", "old_revisionId", "timestamp"]


def python_changes(spark, data):
    """Distinct changes with copies and the earliest delivery, computed in plain Python."""
    groups = {}
    for m in Q.read_topic_messages(spark, data).collect():
        d = R.decode(m["value"])
        k = tuple(d[c] for c in KEY)
        if all(v is None for v in k):
            continue
        first = (m["timestamp"], m["partition"], m["offset"])
        if k in groups:
            n, f = groups[k]
            groups[k] = (n + 1, min(f, first))
        else:
            groups[k] = (1, first)
    return [dict(zip(KEY, k), copies=n, partition=f[1], offset=f[2]) for k, (n, f) in groups.items()]


# FEEDLANE_BIG_TESTS=1 adds the sf0.1 tables to the whole-table comparisons.
FOLDERS = ["sf0.01", "odd"] + (["sf0.1"] if os.environ.get("FEEDLANE_BIG_TESTS") else [])


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    data = f"{data_root}/{request.param}"
    return data, python_changes(spark, data)


def floor_to(ts: datetime, seconds: int) -> datetime:
    epoch = datetime(1970, 1, 1)
    return epoch + timedelta(seconds=(int((ts - epoch).total_seconds()) // seconds) * seconds)


def delta(c):
    if c["newsize"] is None or c["oldsize"] is None:
        return None
    return c["newsize"] - c["oldsize"]


def test_dedupe_changes(spark, case):
    data, want = case
    got = Q.dedupe_changes(spark, data).collect()
    assert Counter(repr(sorted(r.asDict().items())) for r in got) == Counter(repr(sorted(w.items())) for w in want)


def test_changes_per_minute(spark, case):
    data, changes = case
    want = defaultdict(lambda: [0, 0])
    for c in changes:
        if c["timestamp"] is None or c["change_type"] is None:
            continue
        k = (floor_to(c["timestamp"], 60), c["change_type"])
        want[k][0] += 1
        want[k][1] += delta(c) or 0
    got = {(r["window_start"], r["change_type"]): [r["changes"], r["net_bytes"]]
           for r in RP.changes_per_minute(spark, data).collect()}
    assert got == dict(want)


def test_top_pages_per_hour(spark, case):
    data, changes = case
    counts = defaultdict(Counter)
    for c in changes:
        if c["timestamp"] is not None and c["pageId"] is not None and c["pageId"] > 0:
            counts[floor_to(c["timestamp"], 3600)][c["pageId"]] += 1
    want = {}
    for hour, cnt in counts.items():
        ranked = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for i, (page, n) in enumerate(ranked, 1):
            want[(hour, i)] = (page, n)
    got = {(r["hour_start"], r["rank"]): (r["pageId"], r["changes"]) for r in RP.top_pages_per_hour(spark, data).collect()}
    assert got == want


def test_editing_sessions(spark, case):
    data, changes = case
    by_user = defaultdict(list)
    for c in changes:
        if c["username"] is not None and c["timestamp"] is not None:
            by_user[c["username"]].append(c)
    want = {}
    for user, rows in by_user.items():
        rows.sort(key=lambda c: c["timestamp"])
        start, prev, cur = None, None, []
        sessions = []
        for c in rows:
            if prev is None or c["timestamp"] - prev >= timedelta(minutes=30):
                if cur:
                    sessions.append(cur)
                cur = []
            cur.append(c)
            prev = c["timestamp"]
        sessions.append(cur)
        for s in sessions:
            want[(user, s[0]["timestamp"])] = (
                s[-1]["timestamp"], len(s), len({c["pageId"] for c in s if c["pageId"] is not None}),
                sum(delta(c) or 0 for c in s))
    got = {(r["username"], r["session_start"]): (r["session_end"], r["changes"], r["pages"], r["net_bytes"])
           for r in RP.editing_sessions(spark, data).collect()}
    assert got == want


def test_revert_candidates(spark, case):
    data, changes = case
    pages = defaultdict(list)
    for c in changes:
        if c["change_type"] == "edit" and all(c[k] is not None for k in
                                              ["pageId", "timestamp", "revisionId", "oldsize", "newsize", "username"]):
            pages[c["pageId"]].append(c)
    want = set()
    for page, rows in pages.items():
        rows.sort(key=lambda c: (c["timestamp"], c["revisionId"]))
        for p, e in zip(rows, rows[1:]):
            if p["newsize"] != p["oldsize"] and e["newsize"] == p["oldsize"] and e["username"] != p["username"]:
                want.add((page, e["revisionId"], e["username"], e["timestamp"], p["revisionId"], p["username"]))
    got = {tuple(r) for r in RP.revert_candidates(spark, data).collect()}
    assert got == want


def test_page_latest_state_and_timeline(spark, case):
    data, changes = case
    rows = [c for c in changes if c["pageId"] is not None and c["pageId"] > 0 and c["timestamp"] is not None
            and c["change_type"] != "log"]
    latest = {}
    for c in rows:
        k = (c["timestamp"], c["revisionId"] if c["revisionId"] is not None else -math.inf, -c["partition"], -c["offset"])
        if c["pageId"] not in latest or k > latest[c["pageId"]][0]:
            latest[c["pageId"]] = (k, c)
    counts = Counter(c["pageId"] for c in rows)
    want = {p: (c["revisionId"], c["newsize"], c["title"], c["username"], c["timestamp"], counts[p])
            for p, (_, c) in latest.items()}
    got = {r["pageId"]: tuple(r)[1:] for r in RP.page_latest_state(spark, data).collect()}
    assert got == want


def test_revision_chains_against_walk(spark, case):
    data, changes = case
    revs = [c for c in changes if c["revisionId"] is not None and c["revisionId"] > 0]
    known = {c["revisionId"] for c in revs}
    parent = {}
    page = {}
    for c in revs:
        r = c["revisionId"]
        if c["pageId"] is not None:
            page[r] = min(page.get(r, c["pageId"]), c["pageId"])
        o = c["old_revisionId"]
        if o is not None and o > 0 and o in known:
            parent[r] = min(parent.get(r, o), o)
    want = {}
    for r in known:
        seen, cur, depth = set(), r, 0
        while cur in parent and cur not in seen:
            seen.add(cur)
            cur = parent[cur]
            depth += 1
        want[r] = (page.get(r), None, None) if cur in parent else (page.get(r), cur, depth)
    got = {r["revisionId"]: (r["pageId"], r["root_revisionId"], r["depth"]) for r in RP.revision_chains(spark, data).collect()}
    assert got == want


def test_revision_chains_cycle(spark):
    from feedlane.operators.revisions import revision_chains
    rows = [(1, 10, 0), (1, 11, 10), (1, 12, 11), (1, 13, 12), (2, 20, 21), (2, 21, 20), (2, 22, 21), (3, 30, 99),
            (3, 31, 30), (3, 31, 29)]
    df = spark.createDataFrame(rows, "pageId bigint, revisionId bigint, old_revisionId bigint")
    got = {r["revisionId"]: (r["root_revisionId"], r["depth"]) for r in revision_chains(df).collect()}
    assert got == {10: (10, 0), 11: (10, 1), 12: (10, 2), 13: (10, 3), 20: (None, None), 21: (None, None),
                   22: (None, None), 30: (30, 0), 31: (30, 1)}


def test_change_rate_anomalies(spark, case):
    data, changes = case
    counts = Counter(floor_to(c["timestamp"], 60) for c in changes if c["timestamp"] is not None)
    first, last = min(counts), max(counts)
    want = {}
    m = first + timedelta(minutes=60)
    while m <= last:
        base = [counts.get(m - timedelta(minutes=k), 0) for k in range(1, 61)]
        mean = sum(base) / 60
        std = math.sqrt(sum((b - mean) ** 2 for b in base) / 60)
        if counts.get(m, 0) > mean + 3 * std and counts.get(m, 0) > 0:
            want[m] = (counts[m], mean, std)
        m += timedelta(minutes=1)
    got = {r["minute_start"]: (r["changes"], r["baseline_mean"], r["baseline_std"])
           for r in RP.change_rate_anomalies(spark, data).collect()}
    assert set(got) == set(want)
    for k, (n, mean, std) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(mean) and got[k][2] == pytest.approx(std, abs=1e-9)


def test_approximations_within_bounds(spark, case):
    data, changes = case
    editors = defaultdict(set)
    for c in changes:
        if c["timestamp"] is not None and c["username"] is not None:
            editors[floor_to(c["timestamp"], 3600)].add(c["username"])
    for r in RP.approx_distinct_editors_per_hour(spark, data).collect():
        exact = len(editors[r["hour_start"]])
        assert abs(r["editors"] - exact) <= 0.05 * exact
    sizes = defaultdict(list)
    for c in changes:
        if c["change_type"] is not None and delta(c) is not None:
            sizes[c["change_type"]].append(abs(delta(c)))
    for r in RP.approx_edit_size_quantiles(spark, data).collect():
        vals = sorted(sizes[r["change_type"]])
        n = len(vals)
        assert r["changes"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert r[col] in vals
            lo = sum(1 for v in vals if v < r[col])
            hi = sum(1 for v in vals if v <= r[col])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_user_and_page_summaries(spark, case):
    data, changes = case
    users = defaultdict(list)
    for c in changes:
        if c["username"] is not None:
            users[c["username"]].append(c)
    got = {r["username"]: tuple(r)[1:] for r in RP.user_activity_summary(spark, data).collect()}
    for u, rows in users.items():
        ts = [c["timestamp"] for c in rows if c["timestamp"] is not None]
        ds = [delta(c) for c in rows if delta(c) is not None]
        assert got[u] == (len(rows), len({c["pageId"] for c in rows if c["pageId"] is not None and c["pageId"] > 0}),
                          min(ts, default=None), max(ts, default=None), sum(d for d in ds if d > 0),
                          sum(-d for d in ds if d < 0))
    assert len(got) == len(users)


def test_position_key_round_trip_and_order(spark):
    from pyspark.sql import functions as F
    from feedlane.operators.dedupe import position_key, position_of
    vals = [(p, o) for p in (-2**31, -1, 0, 5, 2**31 - 1) for o in (-2**63, -1, 0, 7, 2**63 - 1)]
    df = spark.createDataFrame(vals, "p int, o long").withColumn("k", position_key(F.col("p"), F.col("o")))
    p, o = position_of(F.col("k"))
    rows = df.select("p", "o", "k", p.alias("p2"), o.alias("o2")).collect()
    assert all(r["p"] == r["p2"] and r["o"] == r["o2"] for r in rows)
    assert [(r["p"], r["o"]) for r in sorted(rows, key=lambda r: r["k"])] == sorted(vals)
