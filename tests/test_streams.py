"""Streaming and loading jobs: several micro-batches, stops and restarts, replays."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import Window, functions as F

from feedlane import schema as S
from feedlane.operators import activity as A
from feedlane.operators.dedupe import changes_from_topic
from feedlane.operators.decode import decode_with_envelope
from feedlane.operators.load import target_rows
from feedlane.plans import loads
from feedlane.sinks.table import FileTable, JdbcTable
from feedlane.sinks.topic import Topic, read_back
from feedlane.sources.tables import read_topic_messages
from feedlane.sources.topic import topic_stream


def split_into_files(df, folder, pieces, order):
    """Write ``df`` as ``pieces`` files, each a later slice in ``order``, so a stream sees several batches."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(*order)))
    for i in range(1, pieces + 1):
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def topic_folder(spark, data_root):
    import tempfile
    folder = tempfile.mkdtemp(prefix="topic-") + "/t"
    messages = spark.read.parquet(f"{data_root}/sf0.01/change_messages.parquet")
    return split_into_files(messages, folder, 4, ["timestamp", "partition", "offset"])


def stream_of(spark, folder):
    return topic_stream(spark, folder=folder, max_files_per_trigger=1)


def test_backfill_and_merge_are_rerun_safe(spark, data_root):
    data = f"{data_root}/odd"
    once = loads.backfill_change_table(spark, data)
    assert once.count() == read_topic_messages(spark, data).count()
    merged = loads.merge_into_change_log(spark, data)
    log = spark.read.parquet(f"{data}/change_log.parquet")
    distinct = changes_from_topic(read_topic_messages(spark, data))
    assert merged.count() >= log.count()
    assert merged.select("uid").distinct().count() == merged.count() or log.select("uid").distinct().count() < log.count()
    keys = S.CHANGE_COLUMNS
    have = merged.select(*keys).distinct()
    missing = distinct.select(*keys).join(have, [distinct[c].eqNullSafe(have[c]) for c in keys], "left_anti")
    assert missing.count() == 0


def test_dedupe_change_log_keeps_smallest_uid(spark, data_root):
    data = f"{data_root}/odd"
    got = loads.dedupe_change_log(spark, data).collect()
    log = spark.read.parquet(f"{data}/change_log.parquet").collect()
    best = {}
    for r in log:
        k = tuple(r[c] for c in S.CHANGE_COLUMNS)
        if k not in best or r["uid"].encode() < best[k]["uid"].encode():
            best[k] = r
    assert Counter(tuple(r) for r in got) == Counter(tuple(r) for r in best.values())


def test_repair_null_timestamps_keeps_rows(spark, data_root):
    data = f"{data_root}/odd"
    got = loads.repair_null_timestamps(spark, data)
    log = spark.read.parquet(f"{data}/change_log.parquet")
    assert got.count() == log.count()
    assert got.select("uid").exceptAll(log.select("uid")).count() == 0
    assert got.filter(F.col("timestamp").isNull()).count() <= log.filter(F.col("timestamp").isNull()).count()
    same = got.join(log.filter(F.col("timestamp").isNotNull()), "uid").filter(got["timestamp"] != log["timestamp"])
    assert same.count() == 0


def test_jdbc_target_on_embedded_derby(spark, sf001):
    table = JdbcTable(url="jdbc:derby:memory:feedlane;create=true", table="CHANGES",
                      options={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    table.create_if_missing(spark)
    rows = target_rows(read_topic_messages(spark, sf001).limit(50))
    table.append_new(rows)
    table.append_new(rows)
    assert table.read(spark).count() == 50
    uids = table.read_uids(spark)
    assert uids.rdd.getNumPartitions() > 10
    assert sorted(r.uid for r in uids.collect()) == sorted(r.uid for r in table.read(spark).collect())
    more = rows.withColumn("uid", F.concat(F.lit("record-"), F.substring("uid", 1, 9)))
    for _ in range(2):
        table.append_new(more)
    assert table.read(spark).count() == 100


def test_kafka_options():
    from feedlane.sources.topic import kafka_source_options
    opts = kafka_source_options("broker:29092", maxOffsetsPerTrigger="10000")
    assert opts == {"kafka.bootstrap.servers": "broker:29092", "subscribe": "recent_changes",
                    "startingOffsets": "earliest", "maxOffsetsPerTrigger": "10000"}
    with pytest.raises(ValueError):
        Topic()


class FailingOnce(FileTable):
    """A target table whose second load write fails once, as a lost executor or full disk would."""

    failed = False

    def write_load(self, rows, load):
        if load.endswith("000000000001") and not FailingOnce.failed:
            FailingOnce.failed = True
            self._store(rows.limit(3).withColumn("load", F.lit(load)))
            raise RuntimeError("made-up failure after a partial write")
        super().write_load(rows, load)


def test_catalog_table(spark, scratch, data_root):
    from feedlane.sinks.table import CatalogTable
    table = CatalogTable(scratch + "/catalog", name="feedlane_test_changes")
    table.create_if_missing(spark)
    log = spark.read.parquet(f"{data_root}/odd/change_log.parquet")
    table.write_load(log, "initial")
    table.write_load(log, "initial")
    assert spark.sql("SELECT count(*) FROM feedlane_test_changes").first()[0] == log.count()
    table.create_if_missing(spark)
    assert table.read(spark).count() == log.count()


def test_searches_for_the_newest_version_do_not_disturb_each_other(spark, scratch, monkeypatch):
    """Another thread finds the newest version while this one is still looking."""
    FileTable(scratch + "/target").create_if_missing(spark)
    table, look, inside = FileTable(scratch + "/target"), FileTable._list, []

    def interrupted(self, *args):
        found = look(self, *args)
        if not inside:
            inside.append(True)
            self.version(spark)
        return found

    monkeypatch.setattr(FileTable, "_list", interrupted)
    assert table.loads(spark) == {} and table.version(spark) == 0


def test_a_merge_gives_way_to_a_replaced_load(spark, scratch):
    table = FileTable(scratch + "/target")
    table.create_if_missing(spark)
    rows = spark.createDataFrame([("a",), ("b",)], "title string")
    rows = rows.select(*[F.col("title") if f.name == "title" else F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema])
    table.write_load(rows, "one")
    seen = table.loads(spark)
    table.write_load(rows.limit(1), "one")
    assert not table.replace_loads(rows.withColumn("load", F.lit("two")), ["one"], seen)
    assert [(r.load, r.title) for r in table.read_all(spark).collect()] == [("one", "a")]


def test_a_repair_writes_only_the_loads_it_changes(spark, scratch):
    table = FileTable(scratch + "/target")
    table.create_if_missing(spark)
    for load, names in {"first": ["Ann", "Ben"], "second": ["Cid"], "third": ["Ben"]}.items():
        rows = spark.createDataFrame([(n,) for n in names], "username string")
        table.write_load(rows.select(*[F.col(f.name) if f.name == "username" else F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in table.schema]), load)
    before = table.loads(spark)
    hide = F.when(F.col("username") != "Cid", F.col("username"))
    assert table.repair(spark, lambda rows: rows.withColumn("username", hide)) == ["second"]
    after = table.loads(spark)
    assert {load for load in before if before[load] != after[load]} == {"second"}
    assert Counter(r.username for r in table.read(spark).collect()) == {"Ann": 1, "Ben": 2, None: 1}
    assert table.repair(spark, lambda rows: rows.filter("username = 'Ben'")) and set(table.loads(spark)) == {"first", "third"}
