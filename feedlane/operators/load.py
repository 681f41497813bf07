"""Rows for the target table, and the table repairs done with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from feedlane import schema as S
from feedlane.functions.ids import random_uid, record_uid, stable_uid
from feedlane.functions.timeparse import parse_event_time
from feedlane.operators.decode import decode, to_target_types
from feedlane.operators.dedupe import keep_one_per_change
from feedlane.operators.responses import records
from feedlane.sinks.topic import header_value


def target_rows(messages: DataFrame, uid: str = "stable") -> DataFrame:
    """Envelope rows to the ten target columns, one per message.

    With ``uid="stable"`` the id is computed from the envelope before it is
    dropped, so a replayed message always maps to the same row.
    ``uid="record"`` names the record that the message was made from, as its
    headers tell (else as before), so a message sent twice gets one id.
    ``uid="random"`` gives a fresh UUID per row instead, which a replay
    cannot recognise.
    """
    if uid in ("stable", "record"):
        ids = stable_uid(F.col("topic"), F.col("partition"), F.col("offset"))
        if uid == "record":
            ids = F.coalesce(record_uid(header_value("request_id"), header_value("position")), ids)
    elif uid == "random":
        ids = random_uid()
    else:
        raise ValueError(f"unknown uid mode {uid!r}")
    rows = decode(messages.withColumn("uid", ids), keep=("uid",))
    return to_target_types(rows).select(*S.TARGET_COLUMNS)


def not_in_table(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Rows whose uid the table does not hold (only the table's uid column is read)."""
    return rows.join(table.select("uid"), "uid", "left_anti")


def _null_safe_keys(left: DataFrame, right: DataFrame, cols: list[str]):
    return [left[c].eqNullSafe(right[c]) for c in cols]


def changes_not_in_table(changes: DataFrame, table: DataFrame) -> DataFrame:
    """Distinct changes whose nine fields (NULLs equal) match no table row.

    New rows get a stable uid of the change's kept delivery, which differs from
    the uid that loading the message itself gives.
    """
    have = table.select(*S.CHANGE_COLUMNS).distinct()
    new = changes.join(have, _null_safe_keys(changes, have, S.CHANGE_COLUMNS), "left_anti")
    rows = new.withColumn("uid", stable_uid(F.lit(f"merged:{S.TOPIC}"), F.col("partition"), F.col("offset")))
    return to_target_types(rows).select(*S.TARGET_COLUMNS)


def one_row_per_change(table: DataFrame) -> DataFrame:
    """Keep the row with the smallest uid of each nine-field change."""
    return keep_one_per_change(table, "uid")


def fill_null_timestamps(table: DataFrame, decoded: DataFrame) -> DataFrame:
    """Fill NULL event times from decoded topic rows that identify them without doubt.

    A row with NULL timestamp and all eight other fields set takes the single
    distinct non-NULL timestamp of the topic rows equal in those fields; with
    none or several it stays NULL.  Other rows are unchanged.
    """
    keys = S.VALUE_COLUMNS
    cands = (
        to_target_types(decoded).filter(F.col("timestamp").isNotNull())
        .groupBy(*keys)
        .agg(F.countDistinct("timestamp").alias("_n"), F.min("timestamp").alias("_ts"))
        .filter(F.col("_n") == 1)
        .drop("_n")
    )
    need = F.col("timestamp").isNull()
    for c in keys:
        need = need & F.col(c).isNotNull()
    todo = table.filter(need)
    rest = table.filter(~need)
    fixed = todo.join(cands, keys, "left").withColumn("timestamp", F.coalesce("timestamp", "_ts")).drop("_ts")
    return rest.unionByName(fixed.select(*table.columns))


def hide_editors(table: DataFrame, responses: DataFrame) -> DataFrame:
    """``table`` without the editor names that the wiki hides in any saved response.

    A record with a revision hides the name in that revision's rows; one
    without, such as a log entry, in the rows of the same page, title, type and time.
    """
    hidden = records(responses, flags=("userhidden",)).filter("userhidden")
    by_revision = hidden.filter("revid > 0").select(F.col("revid").alias("revisionId"), F.lit(True).alias("_a")).distinct()
    change = ["title", "change_type", "pageId", "timestamp"]
    others = hidden.filter("revid IS NULL OR revid <= 0").select(
        "title", F.col("type").alias("change_type"), F.col("pageid").alias("pageId"),
        parse_event_time(F.col("timestamp")).alias("timestamp"), F.lit(True).alias("_b")).distinct()
    marked = table.join(by_revision, "revisionId", "left").join(others, change, "left")
    name = F.when(F.col("_a").isNull() & F.col("_b").isNull(), F.col("username"))
    return marked.withColumn("username", name).select(*table.columns)
