"""Jobs that write: publishing, ingest, table maintenance and streaming summaries.

Each job writes under a fresh folder of the session's shared checkpoint
folder and returns what it wrote, read back as a batch DataFrame.  Streams
run in available-now mode here, so they drain their input and stop; in
production the same functions run on a processing-time trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlane import schema as S
from feedlane.functions.timeparse import instant_to_utc_wall
from feedlane.operators import decode as D
from feedlane.operators import load as L
from feedlane.operators.dedupe import changes_from_topic
from feedlane.operators.reencode import reencode
from feedlane.session import ensure_reliable_checkpoints, materialize, run_folder
from feedlane.sinks.table import FileTable, load_named_table, new_load
from feedlane.sinks.topic import Topic, read_back
from feedlane.sources.tables import read_change_log, read_paged_responses, read_responses, read_topic_messages, stream_path, table_path
from feedlane.sources.topic import responses_stream, topic_stream
from feedlane.streaming import ingest as I
from feedlane.streaming import mirror as MI
from feedlane.streaming import publish as P
from feedlane.streaming import rollups as RU


#: Topic files read in one micro-batch, so that a long backlog is loaded in steps.
BATCH_BYTES = 16 * 2**30


def _messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_stream(spark, folder=stream_path(data_dir, "change_messages"), max_bytes_per_trigger=BATCH_BYTES)


def _seeded_table(spark: SparkSession, data_dir: str, name: str) -> FileTable:
    """A target table holding change_log, as earlier loads left it."""
    table = FileTable(run_folder(spark, name) + "/target")
    table.create_if_missing(spark)
    table.write_load(read_change_log(spark, data_dir), "initial")
    return table


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topic from the earliest offset and land its envelope rows, checkpointed."""
    run = run_folder(spark, "read_topic")
    I.run_to_end(I.land_raw(_messages_stream(spark, data_dir), run + "/rows", run + "/checkpoint", available_now=True))
    return spark.read.schema(S.ENVELOPE).parquet(run + "/rows")


def land_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive undecoded topic records in a landing folder; stopped and resumed once."""
    run = run_folder(spark, "land_raw")
    for _ in range(2):
        I.run_to_end(I.land_raw(_messages_stream(spark, data_dir), run + "/landing", run + "/checkpoint",
                                available_now=True))
    return spark.read.schema(S.ENVELOPE).parquet(run + "/landing")


def console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print every decoded row of each micro-batch; returns each batch's row count."""
    run = run_folder(spark, "console")
    decoded = D.decode(_messages_stream(spark, data_dir))
    printed: dict[int, int] = {}
    I.run_to_end(I.console_preview(decoded, run + "/checkpoint", available_now=True, printed=printed))
    return spark.createDataFrame(list(printed.items()), "batch_id long, input_rows long")


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic: failing messages with one reason to a quarantine table, the rest to the target table."""
    run = run_folder(spark, "quarantine")
    quarantine = FileTable(run + "/quarantine", I.QUARANTINE)
    I.run_to_end(I.ingest(_messages_stream(spark, data_dir), FileTable(run + "/target"), run + "/checkpoint",
                          available_now=True, quarantine=quarantine))
    return quarantine.read(spark)


def ingest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new target table, with a restart in between."""
    run = run_folder(spark, "ingest")
    table = FileTable(run + "/target")
    for _ in range(2):
        I.run_to_end(I.ingest(_messages_stream(spark, data_dir), table, run + "/checkpoint", available_now=True))
    return table.read(spark)


def merge_small_loads(spark: SparkSession, data_dir: str, files: int = 8) -> DataFrame:
    """Load the topic into the existing table batch by batch, merging small loads while the stream runs.

    The topic is first laid out in several files, which arrive one after another.
    """
    run = run_folder(spark, "merge_loads")
    messages = read_topic_messages(spark, data_dir).select(*S.ENVELOPE.fieldNames())
    messages.repartition(files, "partition", "offset").write.parquet(run + "/topic")
    table = _seeded_table(spark, data_dir, "merge_loads")
    stream = topic_stream(spark, folder=run + "/topic", max_files_per_trigger=1)
    I.run_to_end(I.ingest(stream, table, run + "/checkpoint", available_now=True, merge_every=3))
    return table.read(spark)


def backfill(spark: SparkSession, messages: DataFrame, table: FileTable, load: str) -> None:
    """Batch load of the whole topic as a new load; rows whose stable uid is present are skipped."""
    table.create_if_missing(spark)
    rows = L.not_in_table(L.target_rows(messages), table.read(spark))
    table.write_load(materialize(rows), new_load(load))


def backfill_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed topic into the target table in one batch."""
    ensure_reliable_checkpoints(spark)
    table = FileTable(run_folder(spark, "backfill") + "/target")
    backfill(spark, read_topic_messages(spark, data_dir), table, "backfill")
    return table.read(spark)


def replay_safe_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append topic messages to the existing table, skipping uids it holds."""
    ensure_reliable_checkpoints(spark)
    table = _seeded_table(spark, data_dir, "replay_safe")
    backfill(spark, read_topic_messages(spark, data_dir), table, "append")
    return table.read(spark)


def merge_into_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the topic's distinct changes that the table lacks."""
    ensure_reliable_checkpoints(spark)
    table = _seeded_table(spark, data_dir, "merge")
    new = L.changes_not_in_table(changes_from_topic(read_topic_messages(spark, data_dir)), table.read(spark))
    table.write_load(materialize(new), new_load("merge"))
    return table.read(spark)


def dedupe_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave one row per change in the table (smallest uid kept); only loads with repeats are rewritten."""
    table = _seeded_table(spark, data_dir, "dedupe_log")
    table.repair(spark, L.one_row_per_change)
    return table.read(spark)


def repair_null_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing event times from the topic where unambiguous; only loads that lack some are rewritten."""
    table = _seeded_table(spark, data_dir, "repair_ts")
    decoded = D.decode(read_topic_messages(spark, data_dir), keep=())
    table.repair(spark, lambda rows: L.fill_null_timestamps(rows, decoded))
    return table.read(spark)


def redact_hidden_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take out the editor names that the wiki has since hidden; only loads that hold them are rewritten."""
    table = _seeded_table(spark, data_dir, "redact_editors")
    table.repair(spark, lambda rows: L.hide_editors(rows, read_responses(spark, data_dir)))
    return table.read(spark)


def create_change_database(spark: SparkSession, data_dir: str, database: str | None = None,
                           table: str = "changes") -> DataFrame:
    """Create a database with the typed change table, load the existing rows, and read it back by name.

    Without a name the database gets a new one, so that each run starts afresh.
    """
    database = database or f"feedlane_{uuid.uuid4().hex[:12]}"
    return load_named_table(read_change_log(spark, data_dir), f"{database}.{table}")


def export_changes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write truncated target rows partitioned by event day, replacing only the days written."""
    out = run_folder(spark, "export") + "/changes"
    rows = D.conform(D.decode(read_topic_messages(spark, data_dir)), policy="truncate")
    rows = rows.select(*S.CHANGE_COLUMNS).withColumn("day", F.to_date("timestamp"))
    # Even parts by day: few files for each day, and a busy day spread over several tasks.
    rows.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "day").parquet(out)
    return spark.read.parquet(out).select(*S.CHANGE_COLUMNS, "day")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved responses read with their declared schema."""
    return spark.read.schema(S.RESPONSES).parquet(table_path(data_dir, "feed_responses"))


def _topic(spark: SparkSession, name: str) -> Topic:
    return Topic(folder=run_folder(spark, name) + "/topic")


def publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish complete records of the saved responses as keyless JSON messages; read them back."""
    topic = _topic(spark, "publish")
    P.publish(_responses(spark, data_dir), topic)
    return P.published(read_back(spark, topic))


def publish_first_record(spark: SparkSession, data_dir: str, time_limit_s: float | None = None) -> DataFrame:
    """Publish record 0 of each response, as a bounded streaming run; read the messages back."""
    run = run_folder(spark, "publish_first")
    topic = Topic(folder=run + "/topic")
    stream = responses_stream(spark, stream_path(data_dir, "feed_responses"))
    I.run_to_end(P.publish_stream(stream, topic, run + "/checkpoint", first_only=True, available_now=True),
                 time_limit_s)
    return P.published(read_back(spark, topic))


def publish_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish continuously from the responses stream, stopped and restarted once."""
    run = run_folder(spark, "publish_stream")
    topic = Topic(folder=run + "/topic")
    for _ in range(2):
        stream = responses_stream(spark, stream_path(data_dir, "feed_responses"))
        I.run_to_end(P.publish_stream(stream, topic, run + "/checkpoint", available_now=True))
    return P.published(read_back(spark, topic))


def publish_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses to a fresh topic, then the topic streamed into a fresh target table.

    The messages are sent twice, as after a failed attempt; each record gives one row.
    """
    run = run_folder(spark, "publish_ingest")
    topic = Topic(folder=run + "/topic")
    for _ in range(2):
        P.publish(_responses(spark, data_dir), topic)
    table = FileTable(run + "/target")
    messages = topic_stream(spark, folder=topic.folder, headers=True)
    I.run_to_end(I.ingest(messages, table, run + "/checkpoint", available_now=True, uid="record"))
    return table.read(spark)


def reencode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite both producer versions into one compact wire form on a clean topic folder."""
    out = run_folder(spark, "reencode") + "/topic"
    rows = reencode(read_topic_messages(spark, data_dir))
    rows.select("key", F.col("value").cast("binary").alias("value"), "topic", "partition", "offset",
                "timestamp", "timestampType").write.parquet(out)
    return spark.read.parquet(out).select("partition", "offset", F.col("value").cast("string").alias("value"))


def live_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute counts kept live from the topic stream, upserted each batch; stopped and resumed once."""
    run = run_folder(spark, "live_minutes")
    for _ in range(2):
        I.run_to_end(RU.live_minute_counts(_messages_stream(spark, data_dir), run + "/counts", run + "/checkpoint",
                                           available_now=True))
    return spark.read.schema(RU.MINUTE_COUNTS).parquet(run + "/counts").drop("day")


def daily_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary per change type over distinct changes, merged batch by batch from the topic stream."""
    run = run_folder(spark, "daily_rollup")
    I.run_to_end(RU.daily_rollup_upsert(_messages_stream(spark, data_dir), run + "/summary", run + "/seen",
                                        run + "/checkpoint", available_now=True))
    return spark.read.schema(RU.DAILY_ROLLUP).parquet(run + "/summary").select(
        "day", "change_type", "changes", "net_bytes", "pages")


def windowed_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute counts with a ten-minute watermark; each closed window written once."""
    run = run_folder(spark, "windowed")
    I.run_to_end(RU.windowed_counts(_messages_stream(spark, data_dir), run + "/counts", run + "/checkpoint",
                                    available_now=True))
    return spark.read.parquet(run + "/counts")


def dedupe_stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded changes of the stream without repeats inside a ten-minute event-time watermark."""
    run = run_folder(spark, "dedupe_stream")
    I.run_to_end(RU.dedupe_within_watermark(_messages_stream(spark, data_dir), run + "/changes",
                                            run + "/checkpoint", available_now=True))
    return spark.read.parquet(run + "/changes").withColumn("sent_at", instant_to_utc_wall(F.col("sent"))).drop("sent")


def mirror_feed(spark: SparkSession, data_dir: str, files: int = 2) -> DataFrame:
    """A change table kept complete from range requests: failed ones are asked for again, changes stand once.

    The saved answers arrive in order of their time and also stand in for the
    API when an unfinished range is asked for again; the stream stops and restarts once.
    """
    run = run_folder(spark, "mirror")
    saved = read_paged_responses(spark, data_dir).select(*MI.ANSWERS.fieldNames(), "fetched_at")
    saved.repartitionByRange(files, "fetched_at").write.parquet(run + "/arriving")

    def ask(waiting: DataFrame) -> DataFrame:
        return saved.join(waiting.select("range_id", "continue_from"), ["range_id", "continue_from"], "left_semi")

    for _ in range(2):
        answers = spark.readStream.schema(MI.ANSWERS).option("maxFilesPerTrigger", "1").parquet(run + "/arriving")
        I.run_to_end(MI.mirror_feed(answers, run, run + "/checkpoint", ask, available_now=True))
    return MI.mirrored(spark, run)
