"""Jobs over the change topic: decoding, validation and topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlane.operators import decode as D
from feedlane.operators import revisions as RV
from feedlane.operators.dedupe import changes_from_topic
from feedlane.operators import topic_health as H
from feedlane.operators import validate as V
from feedlane.sources.tables import read_messages, read_topic_messages


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message as one typed change row; bad messages give NULL fields."""
    return D.decode(read_topic_messages(spark, data_dir))


def parse_change_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time text of each JSON-object message and its UTC wall-clock parse."""
    return D.time_texts(read_topic_messages(spark, data_dir))


def stable_change_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay-stable id of each topic message (SHA-256 of topic:partition:offset)."""
    return D.with_stable_uid(read_topic_messages(spark, data_dir)).select("partition", "offset", "uid")


def conform_change_rows(spark: SparkSession, data_dir: str, policy: str = "reject") -> DataFrame:
    """Decoded rows fitted to the target types; over-long username or change type rejected."""
    rows = D.conform(D.decode(read_topic_messages(spark, data_dir)), policy=policy)
    return rows.select("partition", "offset", "title", "username", "change_type", "pageId", "oldsize",
                       "newsize", "revisionId", "old_revisionId", "timestamp")


def username_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded changes whose username or change type is longer than the target columns allow."""
    return V.username_limit_violations(D.decode(read_topic_messages(spark, data_dir)))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages per UTC send day and validation outcome."""
    return V.validation_report(read_topic_messages(spark, data_dir))


def wire_version_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per UTC send day by which event-time key they carry."""
    return V.wire_version_mix(read_topic_messages(spark, data_dir))


def message_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per distinct set of top-level JSON keys, to catch producer schema drift."""
    return V.message_key_profile(read_topic_messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    return H.offset_gaps(read_messages(spark, data_dir))


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, offset range, send-time range and empty values."""
    return H.partition_summary(read_messages(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent more than ten minutes after their event time."""
    return H.late_arrivals(D.decode_with_envelope(read_topic_messages(spark, data_dir)))


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values delivered more than once, with how often and over what span."""
    return H.repeated_deliveries(read_topic_messages(spark, data_dir))


def send_lag_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-to-topic lag per event hour: mean, max, late count and exact 99th percentile."""
    return H.send_lag_per_hour(D.decode_with_envelope(read_topic_messages(spark, data_dir)))


def out_of_order_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered after a newer revision of the same page."""
    return RV.out_of_order_revisions(D.decode_with_envelope(read_topic_messages(spark, data_dir)))


def distinct_topic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes of the topic with copies and the kept delivery."""
    return changes_from_topic(read_topic_messages(spark, data_dir))


def dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct change, keeping the earliest delivery."""
    return distinct_topic_changes(spark, data_dir).drop("sent")




# DuckDB SQL stating the same results over the table registered as
# ``change_messages``; the tests compare the jobs above with it.
STABLE_CHANGE_ID_SQL = """
SELECT "partition", "offset",
       sha256(topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR)) AS uid
FROM change_messages
WHERE topic = 'recent_changes'
"""

PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS messages,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_sent, max("timestamp") AS last_sent,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS empty_values
FROM change_messages
GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH present AS (SELECT DISTINCT topic, "partition", "offset" FROM change_messages),
neighbours AS (
  SELECT topic, "partition", "offset",
         lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
  FROM present
)
SELECT topic, "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - prev - 1 AS missing
FROM neighbours
WHERE "offset" - prev > 1
"""

REPEATED_DELIVERIES_SQL = """
SELECT decode(value) AS value, count(*) AS deliveries,
       min("timestamp") AS first_sent, max("timestamp") AS last_sent
FROM change_messages
WHERE topic = 'recent_changes' AND value IS NOT NULL AND octet_length(value) > 0
GROUP BY value
HAVING count(*) >= 2
"""

WIRE_VERSION_MIX_SQL = """
WITH m AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         coalesce(json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) = 'OBJECT', false) AS obj,
         decode(value) AS v
  FROM change_messages
  WHERE topic = 'recent_changes'
),
k AS (SELECT day, obj, json_keys(CASE WHEN obj THEN v ELSE '{}' END) AS keys FROM m)
SELECT day,
  count(*) FILTER (WHERE obj AND list_contains(keys, 'time') AND NOT list_contains(keys, 'time_stamp')) AS time_key,
  count(*) FILTER (WHERE obj AND list_contains(keys, 'time_stamp') AND NOT list_contains(keys, 'time')) AS time_stamp_key,
  count(*) FILTER (WHERE obj AND list_contains(keys, 'time') AND list_contains(keys, 'time_stamp')) AS both_keys,
  count(*) FILTER (WHERE obj AND NOT list_contains(keys, 'time') AND NOT list_contains(keys, 'time_stamp')) AS neither,
  count(*) FILTER (WHERE NOT obj) AS not_object
FROM k
GROUP BY day
"""

MESSAGE_KEY_PROFILE_SQL = """
WITH m AS (
  SELECT decode(value) AS v, "timestamp",
         coalesce(json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) = 'OBJECT', false) AS obj
  FROM change_messages
  WHERE topic = 'recent_changes'
)
SELECT list_sort(list_distinct(json_keys(CASE WHEN obj THEN v ELSE '{}' END))) AS keys, count(*) AS messages,
       min("timestamp") AS first_sent, max("timestamp") AS last_sent
FROM m
WHERE obj
GROUP BY 1
"""
