"""More reports against plain-Python computations over the odd tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from feedlane.plans import loads, reports as RP
from tests.test_reports import delta, python_changes


@pytest.fixture(scope="module")
def case(spark, data_root):
    data = f"{data_root}/odd"
    return data, python_changes(spark, data)


def utf8_key(s):
    return s.encode("utf-8")


def test_top_editors_per_day(spark, case):
    data, changes = case
    per_day = defaultdict(lambda: defaultdict(list))
    for c in changes:
        if c["timestamp"] is not None and c["username"] is not None:
            per_day[c["timestamp"].date()][c["username"]].append(c)
    want = {}
    for day, users in per_day.items():
        ranked = sorted(users.items(), key=lambda kv: (-len(kv[1]), utf8_key(kv[0])))[:10]
        for i, (u, rows) in enumerate(ranked, 1):
            want[(day, i)] = (u, len(rows), len({c["pageId"] for c in rows if c["pageId"] is not None}))
    got = {(r["day"], r["rank"]): (r["username"], r["changes"], r["pages"]) for r in RP.top_editors_per_day(spark, data).collect()}
    assert got == want


def test_page_activity_summary(spark, case):
    data, changes = case
    pages = defaultdict(list)
    for c in changes:
        if c["pageId"] is not None and c["pageId"] > 0:
            pages[c["pageId"]].append(c)
    want = {}
    for p, rows in pages.items():
        ts = [c["timestamp"] for c in rows if c["timestamp"] is not None]
        want[p] = (len(rows), len({c["username"] for c in rows if c["username"] is not None}), min(ts, default=None),
                   max(ts, default=None), sum(delta(c) or 0 for c in rows),
                   sum(1 for c in rows if c["change_type"] == "new"))
    got = {r["pageId"]: tuple(r)[1:] for r in RP.page_activity_summary(spark, data).collect()}
    assert got == want


def test_new_pages_and_editors_per_day(spark, case):
    data, changes = case
    new = defaultdict(list)
    for c in changes:
        if c["change_type"] == "new" and c["timestamp"] is not None:
            new[c["timestamp"].date()].append(c)
    want = {d: (len(r), len({c["pageId"] for c in r if c["pageId"] is not None}),
                len({c["username"] for c in r if c["username"] is not None}),
                sum(c["newsize"] for c in r if c["newsize"] is not None)) for d, r in new.items()}
    assert {r["day"]: tuple(r)[1:] for r in RP.new_pages_per_day(spark, data).collect()} == want
    first = {}
    active = defaultdict(set)
    for c in changes:
        if c["username"] is not None and c["timestamp"] is not None:
            d = c["timestamp"].date()
            active[d].add(c["username"])
            first[c["username"]] = min(first.get(c["username"], d), d)
    newc = Counter(first.values())
    want2 = {d: (len(u), newc.get(d, 0)) for d, u in active.items()}
    assert {r["day"]: (r["active_editors"], r["new_editors"]) for r in RP.new_editors_per_day(spark, data).collect()} == want2


def test_largest_edits(spark, case):
    data, changes = case
    edits = [c for c in changes if c["change_type"] == "edit" and delta(c) is not None]

    def nl(v, f=lambda x: x):
        return (1, 0) if v is None else (0, f(v))

    edits.sort(key=lambda c: (-abs(delta(c)), nl(c["revisionId"]), nl(c["pageId"]), nl(c["timestamp"]),
                              nl(c["title"], utf8_key), nl(c["username"], utf8_key)))
    want = [(i, c["pageId"], c["title"], c["username"], c["revisionId"], c["timestamp"], delta(c))
            for i, c in enumerate(edits[:100], 1)]
    got = sorted(tuple(r) for r in RP.largest_edits(spark, data).collect())
    assert got == want


def test_hourly_profile_and_kinds(spark, case):
    data, changes = case
    prof = defaultdict(lambda: [0, set()])
    for c in changes:
        if c["timestamp"] is not None:
            t = c["timestamp"]
            p = prof[(t.isoweekday(), t.hour)]
            p[0] += 1
            p[1].add(t.date())
    want = {k: (v[0], len(v[1]), v[0] / len(v[1])) for k, v in prof.items()}
    assert {(r["weekday"], r["hour"]): (r["changes"], r["days"], r["mean_per_day"])
            for r in RP.hourly_activity_profile(spark, data).collect()} == want
    rows = RP.editor_kind_share(spark, data).collect()
    assert sum(r["changes"] for r in rows) == sum(1 for c in changes if c["timestamp"] is not None)
    assert all(r["editors"] == 0 for r in rows if r["kind"] == "unknown")


def test_chain_gaps_and_size_timeline(spark, case):
    data, changes = case
    known = {c["revisionId"] for c in changes if c["revisionId"] is not None and c["revisionId"] > 0}
    want = {(c["pageId"], c["revisionId"], c["old_revisionId"]) for c in changes
            if c["revisionId"] is not None and c["revisionId"] > 0 and c["old_revisionId"] is not None
            and c["old_revisionId"] > 0 and c["old_revisionId"] not in known}
    assert {tuple(r) for r in RP.revision_chain_gaps(spark, data).collect()} == want
    days = defaultdict(list)
    for c in changes:
        if (c["pageId"] is not None and c["pageId"] > 0 and c["timestamp"] is not None and c["newsize"] is not None
                and c["change_type"] != "log"):
            days[(c["pageId"], c["timestamp"].date())].append(c)
    want2 = {}
    for k, rows in days.items():
        last = max(rows, key=lambda c: (c["timestamp"], -1 if c["revisionId"] is None else c["revisionId"], c["newsize"]))
        want2[k] = (last["newsize"], len(rows))
    assert {(r["pageId"], r["day"]): (r["end_size"], r["changes"]) for r in RP.page_size_timeline(spark, data).collect()} == want2


def test_approx_top_pages_bounds(spark, case):
    data, changes = case
    per_day = defaultdict(Counter)
    for c in changes:
        if c["timestamp"] is not None and c["pageId"] is not None and c["pageId"] > 0:
            per_day[c["timestamp"].date()][c["pageId"]] += 1
    got = {(r["day"], r["pageId"]): r["changes"] for r in RP.approx_top_pages(spark, data).collect()}
    for day, cnt in per_day.items():
        n = sum(cnt.values())
        for page, k in cnt.items():
            if k >= 0.01 * n:
                assert (day, page) in got and abs(got[(day, page)] - k) <= 0.001 * n
            if k < 0.009 * n:
                assert (day, page) not in got


def test_export_rewrites_only_touched_days(spark, data_root, scratch):
    from feedlane import schema as S
    data = f"{data_root}/odd"
    first = loads.export_changes_by_day(spark, data)
    before = Counter(tuple(r) for r in first.collect())
    day = first.filter(F.col("day").isNotNull()).select("day").first()["day"]
    path = first.inputFiles()[0].split("/day=")[0]
    again = spark.createDataFrame(first.filter(F.col("day") == day).collect(), first.schema)
    again.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    after = spark.read.parquet(path).select(*S.CHANGE_COLUMNS, "day")
    assert Counter(tuple(r) for r in after.collect()) == before


def test_reverts_and_edit_wars_on_built_rows(spark):
    from datetime import datetime, timedelta
    from feedlane.operators.revisions import edit_war_pages, revert_candidates
    t0 = datetime(2026, 3, 5, 10, 0)
    # Made-up page histories: page 7 is a tug of war between two editors, page 8 has one slow revert.
    rows = []
    sizes = [(100, 120, "A"), (120, 100, "B"), (100, 120, "A"), (120, 100, "B"), (100, 120, "A"), (120, 100, "B")]
    for i, (old, new, user) in enumerate(sizes):
        rows.append(("edit", 7, t0 + timedelta(minutes=5 * i), 700 + i, old, new, user))
    rows += [("edit", 8, t0, 800, 50, 60, "C"), ("edit", 8, t0 + timedelta(hours=3), 801, 60, 50, "D"),
             ("edit", 8, t0 + timedelta(hours=4), 802, 50, 50, "D"), ("log", 8, t0, 803, 50, 60, "E"),
             ("edit", 9, t0, 900, 10, 20, "F"), ("edit", 9, t0 + timedelta(minutes=1), 901, 20, 10, "F")]
    df = spark.createDataFrame(rows, "change_type string, pageId bigint, timestamp timestamp_ntz, revisionId bigint, "
                                     "oldsize int, newsize int, username string")
    got = {(r["pageId"], r["revisionId"], r["reverted_revisionId"]) for r in revert_candidates(df).collect()}
    assert got == {(7, 701, 700), (7, 702, 701), (7, 703, 702), (7, 704, 703), (7, 705, 704), (8, 801, 800)}
    wars = {(r["pageId"], r["reverts"], r["editors"]) for r in edit_war_pages(df).collect()}
    assert wars == {(7, 5, 2)}


KEY9 = ["title", "username", "change_type", "pageId", "oldsize", "newsize", "revisionId", "old_revisionId", "timestamp"]


def test_repair_null_timestamps_exact(spark, data_root):
    from tests import plain as R
    data = f"{data_root}/odd"
    stamps = defaultdict(set)
    for m in spark.read.parquet(f"{data}/change_messages.parquet").filter("topic = 'recent_changes'").collect():
        d = R.decode(m["value"])
        if d["timestamp"] is not None:
            stamps[tuple(d[k] for k in KEY9[:8])].add(d["timestamp"])
    want = Counter()
    for r in spark.read.parquet(f"{data}/change_log.parquet").collect():
        row = r.asDict()
        key = tuple(row[k] for k in KEY9[:8])
        if row["timestamp"] is None and all(v is not None for v in key) and len(stamps.get(key, ())) == 1:
            row["timestamp"] = next(iter(stamps[key]))
        want[tuple(row[k] for k in KEY9 + ["uid"])] += 1
    got = Counter(tuple(r[k] for k in KEY9 + ["uid"]) for r in loads.repair_null_timestamps(spark, data).collect())
    assert got == want


def test_merge_inserts_each_missing_change_once(spark, case, data_root):
    data, changes = case
    log = spark.read.parquet(f"{data}/change_log.parquet").collect()
    have = {tuple(r[k] for k in KEY9) for r in log}
    missing = {tuple(c[k] for k in KEY9) for c in changes} - have
    got = loads.merge_into_change_log(spark, data).collect()
    assert len(got) == len(log) + len(missing)
    new_rows = Counter(tuple(r[k] for k in KEY9) for r in got) - Counter(tuple(r[k] for k in KEY9) for r in log)
    assert set(new_rows) == missing and all(v == 1 for v in new_rows.values())
    assert len({r["uid"] for r in got}) == len({r["uid"] for r in log}) + len(missing)


def test_bot_classifier_held_out(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from feedlane.operators import classify as C
    from feedlane.operators.dedupe import changes_from_topic
    from feedlane.sources.tables import read_responses, read_topic_messages
    feats = C.editor_features(changes_from_topic(read_topic_messages(spark, sf001))).cache()
    labels = C.editor_labels(read_responses(spark, sf001)).cache()
    held_out = F.pmod(F.xxhash64("username"), F.lit(3)) == 0
    model = C.train(feats, labels.filter(~held_out))
    scored = C.score(model, feats).join(labels.filter(held_out), "username")
    assert scored.filter(F.col("label") == 1.0).count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="bot_score", labelCol="label").evaluate(scored)
    assert auc >= 0.9


def test_forecast_beats_previous_day_on_backtest(spark, sf001):
    import datetime as dtm
    from feedlane.operators.dedupe import changes_from_topic
    from feedlane.operators.rates import forecast_change_rate
    from feedlane.sources.tables import read_topic_messages
    ch = changes_from_topic(read_topic_messages(spark, sf001)).filter(
        "timestamp IS NOT NULL AND change_type IS NOT NULL").cache()
    actual = {tuple(r[:3]): r[3] for r in ch.groupBy(F.to_date("timestamp"), F.hour("timestamp"), "change_type")
              .count().collect()}
    err = naive = 0.0
    for day in [dtm.date(2026, 3, d) for d in (20, 24, 27)]:
        rows = forecast_change_rate(ch, until=day - dtm.timedelta(days=1)).collect()
        assert {r["hour_start"].date() for r in rows} == {day} and len(rows) % 24 == 0
        for r in rows:
            a = actual.get((day, r["hour_start"].hour, r["change_type"]), 0)
            prev = actual.get((day - dtm.timedelta(days=1), r["hour_start"].hour, r["change_type"]), 0)
            err += abs(r["forecast"] - a)
            naive += abs(prev - a)
            assert r["low"] <= r["forecast"] <= r["high"]
    assert err < naive


def test_bucket_width_does_not_change_results(spark, data_root):
    from feedlane.operators import activity as A
    from feedlane.operators import revisions as RV
    from feedlane.operators.decode import decode_with_envelope
    from feedlane.operators.dedupe import changes_from_topic
    from feedlane.sources.tables import read_topic_messages
    msgs = read_topic_messages(spark, f"{data_root}/odd")
    ch = changes_from_topic(msgs).cache()
    for fn in (A.editing_sessions, RV.revert_candidates):
        a, b = fn(ch), fn(ch, bucket_seconds=60)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    dec = decode_with_envelope(msgs)
    a, b = RV.out_of_order_revisions(dec), RV.out_of_order_revisions(dec, bucket_seconds=1)
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_page_edit_velocity(spark, case):
    data, changes = case
    hours = defaultdict(list)
    for c in changes:
        if c["timestamp"] is not None and (c["pageId"] or 0) > 0:
            hours[c["pageId"], c["timestamp"].replace(minute=0, second=0, microsecond=0)].append(c["username"])
    want = {}
    for (page, hour), names in hours.items():
        before = [hours.get((page, hour - timedelta(hours=k)), []) for k in range(1, 25)]
        mean = sum(map(len, before)) / 24
        want[page, hour] = (len(names), len(set(names) - {None}), mean,
                            sum(len(set(b) - {None}) for b in before) / 24, len(names) / mean if mean else None)
    got = {(r[0], r[1]): tuple(r)[2:] for r in RP.page_edit_velocity(spark, data).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
