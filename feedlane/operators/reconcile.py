"""Compare what the feed source saw with what reached the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from feedlane import schema as S
from feedlane.functions.timeparse import parse_event_time, utc_date
from feedlane.operators.dedupe import not_all_null
from feedlane.operators.decode import decode
from feedlane.operators.responses import complete_records, once_per_request, response_outcome


def feed_changes(responses: DataFrame) -> DataFrame:
    """Complete records of distinct responses as change tuples (time parsed)."""
    return change_fields(complete_records(once_per_request(responses)))


def change_fields(recs: DataFrame, *more: str) -> DataFrame:
    """API records under the names of the decoded changes, sizes as 64-bit, with the columns ``more``."""
    cols = [F.col(c) for c in more]
    for f in S.FIELDS:
        if f.wire == S.TIME_KEY:
            continue
        c = F.col(f.api)
        cols.append((c.cast("bigint") if f.wire in S.INT_FIELDS else c).alias(f.wire))
    cols.append(parse_event_time(F.col("timestamp")).alias("timestamp"))
    return recs.select(*cols)


def topic_changes(messages: DataFrame) -> DataFrame:
    """Decoded topic rows that are not wholly NULL, as change tuples."""
    rows = decode(messages, keep=()).filter(not_all_null(S.CHANGE_COLUMNS))
    return rows.select(*[(F.col(c).cast("bigint") if c in S.INT_FIELDS else F.col(c)).alias(c) for c in S.CHANGE_COLUMNS])


def reconcile(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct change tuples per event day: only in the feed, only on the topic, or both.

    Both sides are unioned and grouped by the nine fields (NULLs equal), one
    shuffle instead of a null-safe outer join.
    """
    both_sides = (
        feed_changes(responses).withColumn("_f", F.lit(True)).withColumn("_t", F.lit(False))
        .unionByName(topic_changes(messages).withColumn("_f", F.lit(False)).withColumn("_t", F.lit(True)))
    )
    tuples = both_sides.groupBy(*S.CHANGE_COLUMNS).agg(F.max("_f").alias("f"), F.max("_t").alias("t"))
    return tuples.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.when(F.col("f") & ~F.col("t"), 1)).alias("feed_only"),
        F.count(F.when(F.col("t") & ~F.col("f"), 1)).alias("topic_only"),
        F.count(F.when(F.col("f") & F.col("t"), 1)).alias("both"),
    )


def response_errors_report(responses: DataFrame) -> DataFrame:
    """Distinct responses per UTC fetch day and outcome, with record totals.

    Copies are dropped after the outcome is known, so no response body is shuffled.
    """
    return (
        once_per_request(response_outcome(responses))
        .groupBy(utc_date(F.col("fetched_at")).alias("day"), "outcome")
        .agg(F.count(F.lit(1)).alias("responses"), F.sum("records").alias("records"),
             F.sum("incomplete").alias("incomplete"))
    )
