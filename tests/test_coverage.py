"""Gaps, flags, page-by-page ranges, hidden editors, retention and the named table, against plain Python."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedlane import schema as S
from feedlane.operators.activity import editor_retention
from feedlane.operators.dedupe import changes_from_topic
from feedlane.operators.load import hide_editors
from feedlane.plans import loads
from feedlane.sources.tables import read_change_log, read_responses, read_topic_messages
from tests.plain import load_object, parse_time


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def changes(spark, data):
    return [tuple(r) for r in changes_from_topic(read_topic_messages(spark, data)).select(*S.CHANGE_COLUMNS).collect()]


@pytest.fixture(scope="module")
def bodies(spark, data):
    """``(request_id, fetched_at, body object)`` of the distinct saved responses that hold an object."""
    rows = read_responses(spark, data).dropDuplicates(["request_id"]).withColumn("at", F.unix_micros("fetched_at")).collect()
    found = [(r.request_id, datetime(1970, 1, 1) + timedelta(microseconds=r.at), load_object((r.body or "").encode())) for r in rows]
    return [x for x in found if x[2] is not None]


def record_list(body):
    found = (body.get("query") or {}).get("recentchanges") if isinstance(body.get("query"), dict) else None
    return [r for r in found if isinstance(r, dict)] if isinstance(found, list) else []


def test_hidden_editors(spark, data, bodies):
    revisions, others = set(), set()
    for _, _, body in bodies:
        for r in record_list(body):
            if "userhidden" in r:
                if (r.get("revid") or 0) > 0:
                    revisions.add(r["revid"])
                else:
                    others.add((r.get("title"), r.get("type"), r.get("pageid"), parse_time(r.get("timestamp"))))
    table = read_change_log(spark, data)
    want = []
    for r in table.collect():
        change = (r.title, r.change_type, r.pageId, r.timestamp)
        hidden = r.revisionId in revisions or None not in change and change in others
        want.append((r.uid, None if hidden else r.username))
    got = loads.redact_hidden_editors(spark, data)
    assert sorted(((r.uid, r.username) for r in got.collect()), key=str) == sorted(want, key=str)
    again = hide_editors(got, read_responses(spark, data))
    assert again.exceptAll(got).count() == got.exceptAll(again).count() == 0


def test_retention(spark):
    day = datetime(2026, 3, 2)  # a Monday
    rows = [("ann", day), ("ann", day + timedelta(days=14)), ("bo", day + timedelta(days=6, hours=23)), ("cy", day + timedelta(7)),
            ("helperbot", day), ("10.0.0.1", day), (None, day), ("dee", None)]
    got = editor_retention(spark.createDataFrame(rows, "username string, timestamp timestamp_ntz"))
    first, second = date(2026, 3, 2), date(2026, 3, 9)
    assert sorted(map(tuple, got.collect())) == [
        (first, 0, 2, 2, 1.0), (first, 1, 2, 0, 0.0), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0), (second, 1, 1, 0, 0.0)]
    assert editor_retention(spark.createDataFrame([], "username string, timestamp timestamp_ntz")).count() == 0


def test_named_database(spark, data):
    want = sorted(map(str, read_change_log(spark, data).distinct().select(*S.TARGET_COLUMNS).collect()))
    name = f"made_for_test_{os.getpid()}_{os.path.basename(data).replace('.', '_')}"
    for _ in range(2):
        got = loads.create_change_database(spark, data, name, "changes")
        assert sorted(map(str, got.collect())) == want
    assert spark.catalog.tableExists(f"{name}.changes")


def test_large_request_ids_publish(spark, scratch):
    from feedlane.sinks.topic import Topic, read_back
    from feedlane.streaming.publish import publish, published
    record = dict.fromkeys(S.API_KEYS)
    body = json.dumps({"query": {"recentchanges": [record, record]}})
    topic = Topic(folder=scratch + "/topic")
    publish(spark.createDataFrame([(2**63 - 1, body), (0, body)], "request_id long, body string"), topic)
    sent = read_back(spark, topic)
    assert sent.select("partition", "offset").distinct().count() == 4
    assert sorted((r.request_id, r.position) for r in published(sent).collect()) == [(0, 0), (0, 1), (2**63 - 1, 0), (2**63 - 1, 1)]
