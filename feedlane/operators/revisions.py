"""Page and revision history: reverts, chains, gaps, ordering and page state."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from feedlane.functions.text import normal_title
from feedlane.functions.timeparse import floor_ntz
from feedlane.operators.ordered import previous_row, running_max_before
from feedlane.session import ensure_reliable_checkpoints, materialize

HOUR = 3600


def _edits(changes: DataFrame) -> DataFrame:
    need = ["pageId", "timestamp", "revisionId", "oldsize", "newsize", "username"]
    cond = F.col("change_type") == "edit"
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return changes.filter(cond).select(*need)


def revert_candidates(changes: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """Edits that bring a page back to its size before the previous edit by someone else.

    The previous edit of the same page is found per time bucket of
    ``bucket_seconds``, so a page edited very often is still handled by many
    tasks.
    """
    edits = materialize(_edits(changes))
    bucket = floor_ntz(F.col("timestamp"), bucket_seconds)
    prev = previous_row(edits, ["pageId"], ["timestamp", "revisionId"], bucket,
                        ["oldsize", "newsize", "username", "revisionId", "timestamp"], prefix="p_")
    hit = (
        F.col("p_revisionId").isNotNull()
        & (F.col("p_newsize") != F.col("p_oldsize"))
        & (F.col("newsize") == F.col("p_oldsize"))
        & (F.col("username") != F.col("p_username"))
    )
    return prev.filter(hit).select(
        "pageId", "revisionId", "username", "timestamp",
        F.col("p_revisionId").alias("reverted_revisionId"),
        F.col("p_username").alias("reverted_username"),
        F.col("p_timestamp").alias("reverted_timestamp"),
    )


def edit_war_pages(changes: DataFrame, within_minutes: int = 60, min_reverts: int = 3,
                   min_editors: int = 2) -> DataFrame:
    """Pages and days where editors repeatedly revert each other quickly.

    A quick revert restores the size before another editor's edit within
    ``within_minutes`` of it.  A page-day is reported when it has at least
    ``min_reverts`` quick reverts made by at least ``min_editors`` editors.
    """
    reverts = revert_candidates(changes).filter(
        F.col("timestamp") <= F.col("reverted_timestamp") + F.expr(f"INTERVAL {within_minutes} MINUTES")
    )
    return (
        reverts.groupBy("pageId", F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("reverts"),
            F.countDistinct("username").alias("editors"),
            F.min("timestamp").alias("first_revert"),
            F.max("timestamp").alias("last_revert"),
        )
        .filter((F.col("reverts") >= min_reverts) & (F.col("editors") >= min_editors))
    )


def revision_chain_gaps(changes: DataFrame) -> DataFrame:
    """Links whose parent revision is not among the known revisions."""
    changes = materialize(changes.select("pageId", "revisionId", "old_revisionId"))
    known = changes.filter(F.col("revisionId") > 0).select(F.col("revisionId").alias("old_revisionId")).distinct()
    links = (
        changes.filter((F.col("revisionId") > 0) & (F.col("old_revisionId") > 0))
        .select("pageId", "revisionId", "old_revisionId")
        .distinct()
    )
    return links.join(known, "old_revisionId", "left_anti").select("pageId", "revisionId", "old_revisionId")


def revision_chains(changes: DataFrame) -> DataFrame:
    """Root and depth of every revision by following parent links (pointer jumping).

    Every revision keeps a pointer to an ancestor and the number of links to
    it.  Each round replaces the pointer by the pointer's pointer, so a chain
    of length L is resolved in about log2(L) rounds of one join each.  Rows
    that reached a root stop joining.  When a round resolves nothing new, the
    rest lie on or lead into a cycle and get NULL root and depth.
    """
    ensure_reliable_checkpoints(changes.sparkSession)
    revs = materialize(changes.filter(F.col("revisionId") > 0).select("pageId", "revisionId", "old_revisionId"))
    nodes = revs.groupBy("revisionId").agg(F.min("pageId").alias("pageId"))
    # A parent must itself be a known revision; with several, the smallest wins.
    cands = revs.filter(F.col("old_revisionId") > 0).select("revisionId", "old_revisionId").distinct()
    known = nodes.select(F.col("revisionId").alias("old_revisionId"))
    parents = cands.join(known, "old_revisionId", "left_semi").groupBy("revisionId").agg(
        F.min("old_revisionId").alias("parent"))
    graph = nodes.join(parents, "revisionId", "left").checkpoint()

    state = graph.select(
        "revisionId",
        F.coalesce("parent", "revisionId").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.col("parent").isNull().alias("done"),
    ).checkpoint()
    remaining = state.filter(~F.col("done")).count()
    while remaining > 0:
        target = state.select(F.col("revisionId").alias("ptr"), F.col("ptr").alias("ptr2"),
                              F.col("dist").alias("dist2"), F.col("done").alias("done2"))
        moved = state.filter(~F.col("done")).join(target, "ptr").select(
            "revisionId", F.col("ptr2").alias("ptr"), (F.col("dist") + F.col("dist2")).alias("dist"),
            F.col("done2").alias("done"))
        state = state.filter(F.col("done")).unionByName(moved).checkpoint()
        now = state.filter(~F.col("done")).count()
        if now == remaining:
            break
        remaining = now
    return graph.join(state, "revisionId").select(
        "revisionId", "pageId",
        F.when(F.col("done"), F.col("ptr")).cast("bigint").alias("root_revisionId"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )


def out_of_order_revisions(decoded: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """Deliveries of a revision older than one already delivered for the same page.

    ``decoded`` holds every delivery with ``sent``, ``partition`` and ``offset``.
    The running maximum is computed per bucket of send time
    (``bucket_seconds``) and carried across buckets, so one busy page does
    not serialise the job.
    """
    rows = materialize(decoded.filter((F.col("pageId") > 0) & (F.col("revisionId") > 0)).select(
        "partition", "offset", "pageId", "revisionId", "sent"))
    bucket = F.floor(F.unix_micros(F.col("sent")) / F.lit(bucket_seconds * 1_000_000))
    marked = running_max_before(rows, ["pageId"], ["sent", "partition", "offset"], bucket,
                                "revisionId", "newest_before")
    return marked.filter(F.col("revisionId") < F.col("newest_before")).select(
        "partition", "offset", "pageId", "revisionId", "newest_before")


def title_variants(changes: DataFrame) -> DataFrame:
    """Raw titles that share a normal form with another raw title."""
    titles = materialize(
        changes.filter(F.col("title").isNotNull())
        .groupBy("title").agg(F.count(F.lit(1)).alias("changes"))
        .withColumn("normal_title", normal_title(F.col("title")))
    )
    shared = titles.groupBy("normal_title").agg(F.count(F.lit(1)).alias("_variants")).filter(F.col("_variants") >= 2)
    return titles.join(shared.select("normal_title"), "normal_title", "left_semi").select("title", "normal_title", "changes")


def _page_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(
        (F.col("pageId") > 0) & F.col("timestamp").isNotNull() & F.coalesce(F.col("change_type") != "log", F.lit(True))
    )


def page_size_timeline(changes: DataFrame) -> DataFrame:
    """Each page's size after the last change of every UTC day it changed."""
    rows = _page_changes(changes).filter(F.col("newsize").isNotNull())
    return rows.groupBy("pageId", F.to_date("timestamp").alias("day")).agg(
        F.max_by("newsize", F.struct("timestamp", "revisionId", "newsize")).alias("end_size"),
        F.count(F.lit(1)).alias("changes"),
    )


def page_latest_state(changes: DataFrame) -> DataFrame:
    """Latest revision, size, title and editor per page, like a compacted topic."""
    order = F.struct("timestamp", "revisionId", (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"))
    latest = F.max_by(F.struct("revisionId", "newsize", "title", "username", "timestamp"), order)
    return (
        _page_changes(changes)
        .groupBy("pageId")
        .agg(latest.alias("s"), F.count(F.lit(1)).alias("changes"))
        .select("pageId", F.col("s.revisionId").alias("revisionId"), F.col("s.newsize").alias("size"),
                F.col("s.title").alias("title"), F.col("s.username").alias("editor"),
                F.col("s.timestamp").alias("last_change"), "changes")
    )
