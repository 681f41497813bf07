"""Keeping a change table complete from time ranges of the feed, also when requests fail.

Every answer is stored before it is used.  Ranges whose last page was never
reached stand in a table of their own and are asked for again with each later
batch, until they are complete.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from feedlane import schema as S
from feedlane.functions.timeparse import parse_event_time
from feedlane.operators import coverage as C
from feedlane.session import materialize, spread
from feedlane.sinks.table import FileTable
from feedlane.sources.api import RecentChangesSource
from feedlane.streaming.ingest import load_prefix, start

#: Answers to requests for time ranges, as far as they are followed and stored.
ANSWERS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("range_id", T.LongType()),
    T.StructField("range_start", T.TimestampType()), T.StructField("range_end", T.TimestampType()),
    T.StructField("continue_from", T.StringType()), T.StructField("body", T.StringType())])
#: Ranges to ask for again: from the token where reading stopped.
UNFINISHED = T.StructType([*ANSWERS.fields[1:5]])
#: The target columns, and which record each row shows.
MIRRORED = T.StructType([*S.target_schema().fields, T.StructField("request_id", T.LongType())])

Ask = Callable[[DataFrame], DataFrame]


def newest_rows(pages: DataFrame, followed: DataFrame) -> DataFrame:
    """The changes of followed pages as rows of the target table, each with a uid of its own for good."""
    found = C.changes_of_ranges(pages, followed, with_request=True)
    kinds = {f.wire: f.target for f in S.FIELDS}
    values = [F.col(f.api).cast(kinds[f.wire]).alias(f.wire) for f in S.FIELDS if f.wire != S.TIME_KEY]
    # Ids of neighbouring changes lie close together, so that reads can skip the files of others.
    uid = F.concat(F.lit("change-"), F.lpad(F.col("rcid").cast("string"), 20, "0")).alias("uid")
    return found.select(*values, parse_event_time(F.col("timestamp")).alias("timestamp"), uid, "request_id").select(
        *MIRRORED.fieldNames())


def mirror_feed(answers: DataFrame, folder: str, checkpoint: str, ask: Ask | None = None,
                trigger: str | None = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Stream answers to range requests into the change table ``folder/changes``.

    ``answers`` has the columns of ``ANSWERS``.  A change stands once, as the newest
    request shows it; when a later answer differs, its row is replaced and keeps its
    uid.  ``folder/unfinished`` holds the ranges that are not complete, and ``ask``
    gets them with every batch and returns further answers.  Batches may repeat
    answers or be replayed: the result is the same.

    Each batch reads the stored answers of its own ranges only and rewrites the
    loads that hold rows it changes.
    """
    spark = answers.sparkSession
    stored, open_ranges, table = (FileTable(f"{folder}/{name}", schema) for name, schema in (
        ("answers", ANSWERS), ("unfinished", UNFINISHED), ("changes", MIRRORED)))
    for each in (stored, open_ranges, table):
        each.create_if_missing(spark)
    prefix = load_prefix(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session, load = batch.sparkSession, f"{prefix}-{batch_id:012d}"
        new = batch.select(*ANSWERS.fieldNames())
        waiting = open_ranges.read(session)
        if ask is not None and not waiting.isEmpty():
            new = new.unionByName(ask(waiting).select(*ANSWERS.fieldNames()))
        if load in stored.loads(session):  # a replayed batch keeps what asking again gave it before
            new = materialize(new.unionByName(stored.read_all(session).filter(F.col("load") == load).drop("load")).distinct())
        stored.write_load(new, load)
        touched = stored.read_all(session).filter(F.col("load") == load).select("range_id").distinct()
        first, last = touched.agg(F.min("range_id"), F.max("range_id")).first()
        if first is None:
            return
        near = stored.read(session).filter(F.col("range_id").between(first, last))  # skips the files of other ranges
        pages = materialize(spread(materialize(near.join(touched, "range_id", "left_semi")), "request_id"))
        followed = C.followed_pages(pages)

        table.upsert(newest_rows(pages, followed), load, "uid", "request_id")
        still_open = waiting.join(touched, "range_id", "left_anti").unionByName(C.open_requests(pages, followed))
        open_ranges.write_load(materialize(still_open), "open")

    writer = answers.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(writer, trigger, available_now)


def mirrored(spark: SparkSession, folder: str) -> DataFrame:
    """The mirrored changes, target columns only."""
    return FileTable(f"{folder}/changes", MIRRORED).read(spark).select(*S.TARGET_COLUMNS)


def range_answers(responses: DataFrame) -> DataFrame:
    """Responses of the ``recentchanges`` source to requests for time ranges, as ``mirror_feed`` takes them."""
    def asked(name: str):
        return F.try_url_decode(F.regexp_extract("query_string", rf"(?:^|&){name}=([^&]*)", 1))

    start_, end = F.try_to_timestamp(asked("rcend")), F.try_to_timestamp(asked("rcstart"))
    return responses.select(
        F.unix_micros("fetched_at").alias("request_id"), F.unix_seconds(start_).alias("range_id"), start_.alias("range_start"),
        end.alias("range_end"), asked("rccontinue").alias("continue_from"), "body")


def ask_api(options: dict[str, str], most: int = 1000) -> Ask:
    """Asks the API again for unfinished ranges, at most so many with a batch, the oldest first; the others wait."""
    def ask(waiting: DataFrame) -> DataFrame:
        spark = waiting.sparkSession
        spark.dataSource.register(RecentChangesSource)
        times = [F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'") for c in ("range_end", "range_start")]
        rows = waiting.orderBy("range_start").limit(most).select(*times, "continue_from").collect()
        pages = [{"rcstart": end, "rcend": begin} | ({"rccontinue": token, "continue": "-||"} if token else {})
                 for end, begin, token in rows]
        return range_answers(spark.read.format("recentchanges").options(**options).option("pages", json.dumps(pages)).load())

    return ask
