"""What the saved API responses cover: flags for the topic's changes, gaps, and time ranges read page by page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from feedlane import schema as S
from feedlane.functions import messages as M
from feedlane.functions.timeparse import floor_ntz, instant_to_utc_wall, parse_event_time
from feedlane.operators.ordered import running_max_before
from feedlane.operators.reconcile import change_fields
from feedlane.operators.responses import records, records_array
from feedlane.session import materialize

HOUR = 3600


def continuation(body: Column) -> Column:
    """The token for the next older page of a response; NULL where there is none."""
    return M.parse_object(body, "continue: struct<rccontinue: string>")["continue"]["rccontinue"]


def flag_changes(changes: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct changes with the bot and minor flags and log details of their newest API record.

    Both sides are grouped by the nine fields (NULLs equal), one shuffle
    instead of a null-safe outer join.  A change without a record has NULLs.
    """
    found = records(responses, keep=("request_id", "fetched_at"), flags=("bot", "minor"),
                    more={"logtype": "string", "logaction": "string"}).filter("complete")
    detail = F.struct("fetched_at", "request_id", (-F.col("position")).alias("before"), "bot", "minor", "logtype",
                      "logaction").alias("detail")
    found = change_fields(found.withColumn("detail", detail), "detail").withColumn("sent", F.lit(False))
    sent = changes.select(*[F.col(c).cast("long") if c in S.INT_FIELDS else F.col(c) for c in S.CHANGE_COLUMNS],
                          F.lit(True).alias("sent"))
    both = sent.unionByName(found, allowMissingColumns=True).groupBy(*S.CHANGE_COLUMNS).agg(
        F.max("sent").alias("sent"), F.max("detail").alias("detail"))
    return both.filter("sent").select(
        *[F.col(c).cast(S.FIELD_BY_WIRE[c].decoded).alias(c) for c in S.VALUE_COLUMNS], "timestamp",
        F.col("detail.bot").alias("bot"), F.col("detail.minor").alias("minor"),
        F.col("detail.logtype").alias("log_type"), F.col("detail.logaction").alias("log_action"))


def coverage_gaps(changes: DataFrame, responses: DataFrame) -> DataFrame:
    """The time ranges in which changes lie that no response covers.

    A response covers the time from its continuation token to when it was
    fetched.  The latest covered instant before a change tells whether the
    change is missed, and all missed changes of one gap share that instant; so
    does the first response after the gap, which ends it.
    """
    start = F.regexp_replace(continuation(F.col("body")), r"(?s)^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6")
    # Generators keep the optimizer from copying the parse of the body into every use of the time.
    covered = responses.select("fetched_at", F.explode(F.array(start)).alias("start")).select(
        F.explode(F.array(parse_event_time(F.col("start")))).alias("at"), F.lit(0).alias("kind"),
        instant_to_utc_wall(F.col("fetched_at")).alias("until"), F.lit(0).alias("n"))
    sent = changes.filter("timestamp IS NOT NULL").groupBy(F.col("timestamp").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    events = materialize(covered.filter("at <= until").unionByName(
        sent.withColumn("kind", F.lit(1)).withColumn("until", F.lit(None).cast("timestamp_ntz"))))
    seen = running_max_before(events, [], ["at", "kind"], floor_ntz(F.col("at"), HOUR), "until", "gap_start")
    after = F.col("gap_start").isNull() | (F.col("at") > F.col("gap_start"))
    missed = after & (F.col("kind") == 1)
    return seen.groupBy("gap_start").agg(
        F.min(F.when(after & (F.col("kind") == 0), F.col("at"))).alias("gap_end"),
        F.min(F.when(missed, F.col("at"))).alias("first_missed"), F.max(F.when(missed, F.col("at"))).alias("last_missed"),
        F.sum(F.when(missed, F.col("n"))).alias("changes")).filter("changes IS NOT NULL")


def followed_pages(pages: DataFrame) -> DataFrame:
    """The good answers that following each range's tokens from its first page reaches.

    Returns ``request_id, range_id, continue_from, token``.  Paths double in
    length each round, so a range of n pages takes about log2(n) joins.
    """
    body = F.col("body")
    good = materialize(pages.select("request_id", "range_id", "continue_from", continuation(body).alias("token"),
                                    records_array(body).isNotNull().alias("good"))
                       .filter("good").drop("good").distinct())
    step = good.filter("token IS NOT NULL").select("range_id", F.col("continue_from").alias("here"),
                                                   F.col("token").alias("there")).distinct()
    reached = materialize(good.select("range_id", F.lit("").alias("here")).distinct())
    count = 0
    while (now := reached.count()) > count:
        count = now
        onward = reached.join(step, ["range_id", "here"]).select("range_id", F.col("there").alias("here"))
        reached = materialize(reached.union(onward).distinct())
        longer = step.select("range_id", F.col("here").alias("first"), F.col("there").alias("here"))
        step = materialize(longer.join(step, ["range_id", "here"]).select(
            "range_id", F.col("first").alias("here"), "there").distinct())
    return good.join(reached.withColumnRenamed("here", "continue_from"), ["range_id", "continue_from"], "left_semi")


def changes_of_ranges(pages: DataFrame, followed: DataFrame, with_request: bool = False) -> DataFrame:
    """Each record of the followed pages once by its ``rcid``, as the newest request (``request_id``) shows it."""
    fields = [F.col(k) for k in S.API_KEYS]
    found = records(pages.join(followed.select("request_id"), "request_id", "left_semi"), more={"rcid": "long"})
    newest = F.max_by(F.struct(*fields), F.struct("request_id", -F.col("position")))
    kept = found.filter("rcid IS NOT NULL").groupBy("rcid").agg(newest.alias("r"), F.max("request_id").alias("request_id"))
    return kept.select("rcid", "r.*", *(["request_id"] if with_request else []))


def unfinished_ranges(pages: DataFrame, followed: DataFrame) -> DataFrame:
    """``range_id, range_start, range_end`` of the ranges whose last page was never reached."""
    ended = followed.filter("token IS NULL").select("range_id")
    return pages.select("range_id", "range_start", "range_end").distinct().join(ended, "range_id", "left_anti")


def open_requests(pages: DataFrame, followed: DataFrame) -> DataFrame:
    """Where reading stopped: ``range_id, range_start, range_end, continue_from`` of unfinished ranges."""
    ranges = unfinished_ranges(pages, followed)
    tokens = followed.filter("token IS NOT NULL").select("range_id", F.col("token").alias("continue_from"))
    due = ranges.select("range_id", F.lit("").alias("continue_from")).union(tokens).distinct()
    return ranges.join(due.join(followed, ["range_id", "continue_from"], "left_anti"), "range_id")
