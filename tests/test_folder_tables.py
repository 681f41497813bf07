"""Streaming jobs read a table stored as a folder of part files like one stored as a single file."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlane.functions.messages import is_object
from feedlane.plans import loads
from feedlane.sources.tables import read_topic_messages

JOBS = [loads.read_topic, loads.land_raw_messages, loads.ingest_changes, loads.quarantine_bad_messages,
        loads.live_minute_counts, loads.daily_rollup_upsert, loads.console_preview, loads.publish_first_record,
        loads.publish_changes_stream, loads.windowed_counts_stream, loads.dedupe_stream_watermark]


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    single, parts = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("parts"))
    for name in ("change_messages", "feed_responses"):
        spark.read.parquet(f"{single}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    return single, parts


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_from_folder(spark, folders, job):
    one, many = (job(spark, folder) for folder in folders)
    if job is loads.console_preview:  # the batches may differ, the printed rows not
        one, many = (df.agg(F.sum("input_rows")) for df in (one, many))
        assert one.first() == many.first() and one.first()[0] > 0
    else:
        assert one.count() == many.count() > 0


def test_every_row_is_printed(spark, folders, capsys):
    counted = loads.console_preview(spark, folders[1]).agg(F.sum("input_rows")).first()[0]
    assert len([x for x in capsys.readouterr().out.splitlines() if " | " in x and not x.startswith("Batch")]) == counted


def test_only_one_whole_object_counts(spark):
    # Deliberately broken texts, made up for the test.
    good = ['{"a":1}', ' {"a":{"b":[1,2]}} ', "{}"]
    bad = ['{"a":1} trailing', '{"a":1}{"b":2}', "{'a':1}", '{"a":NaN}', '{"a":1}]', '{"a":1}] {"b":2}', '{"a":1},{"b":2}', '{"a":1},0]',
           "[1]", "1", "", '{"a":', None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_object(F.col("t")).alias("ok"))
    assert [r.t for r in rows.collect() if r.ok] == good
