"""Activity reports over distinct changes: time series, rankings and summaries.

Every function takes the distinct changes (see ``dedupe.distinct_changes``)
and returns a report DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from feedlane.functions.text import editor_kind
from feedlane.functions.timeparse import floor_ntz, ntz_micros
from feedlane.operators.ordered import session_starts
from feedlane.session import materialize

MINUTE = 60
HOUR = 3600


def net_bytes(new: str = "newsize", old: str = "oldsize") -> Column:
    """Size change where both sizes are known, else NULL (so sums skip it)."""
    return F.col(new).cast("bigint") - F.col(old).cast("bigint")


def sum_or_zero(c: Column) -> Column:
    """Sum that gives 0, not NULL, when no row contributes."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def changes_per_minute(changes: DataFrame) -> DataFrame:
    """Changes and net bytes per UTC minute and change type."""
    return (
        changes.filter(F.col("timestamp").isNotNull() & F.col("change_type").isNotNull())
        .groupBy(floor_ntz(F.col("timestamp"), MINUTE).alias("window_start"), "change_type")
        .agg(F.count(F.lit(1)).alias("changes"), sum_or_zero(net_bytes()).alias("net_bytes"))
    )


def sliding_window_activity(changes: DataFrame, minutes: int = 10) -> DataFrame:
    """Counts over windows of ``minutes`` starting every minute; each change lies in several.

    Changes are counted by minute and editor first, so a busy minute is copied
    into its windows as a few narrow rows.
    """
    by_minute = (
        changes.filter(F.col("timestamp").isNotNull() & F.col("change_type").isNotNull())
        .groupBy(floor_ntz(F.col("timestamp"), MINUTE).alias("minute"), "change_type", "username")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    starts = F.transform(F.sequence(F.lit(0), F.lit(minutes - 1)),
                         lambda k: F.timestamp_add("MINUTE", -k, F.col("minute")))
    return (
        by_minute.withColumn("window_start", F.explode(starts)).groupBy("window_start", "change_type", "username")
        .agg(F.sum("n").alias("n"))
        .groupBy("window_start", "change_type")
        .agg(F.sum("n").alias("changes"), F.count("username").alias("editors"))
        .select("window_start", F.timestamp_add("MINUTE", F.lit(minutes), F.col("window_start")).alias("window_end"),
                "change_type", "changes", "editors")
    )


def top_n(counts: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows per group in ``order``, ranked 1..n without shared ranks.

    Spark plans the rank filter as a per-partition group limit before the
    shuffle, so only n rows per group and partition move.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def top_pages_per_hour(changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most changed pages per UTC hour (changes descending, pageId ascending)."""
    counts = (
        changes.filter(F.col("timestamp").isNotNull() & (F.col("pageId") > 0))
        .groupBy(floor_ntz(F.col("timestamp"), HOUR).alias("hour_start"), "pageId")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    ranked = top_n(counts, ["hour_start"], [F.col("changes").desc(), F.col("pageId").asc()], n)
    return ranked.select("hour_start", F.col("rank").cast("int"), "pageId", "changes")


def top_editors_per_day(changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most active editors per UTC day, with the pages each touched."""
    counts = (
        changes.filter(F.col("timestamp").isNotNull() & F.col("username").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"), "username")
        .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("pageId").alias("pages"))
    )
    ranked = top_n(counts, ["day"], [F.col("changes").desc(), F.col("username").asc()], n)
    return ranked.select("day", F.col("rank").cast("int"), "username", "changes", "pages")


def editing_sessions(changes: DataFrame, idle_minutes: int = 30, bucket_seconds: int = HOUR) -> DataFrame:
    """Sessions per editor: a change 30 idle minutes or more after the previous one starts a new session.

    Session starts are found on each editor's distinct change instants (so
    changes at the same instant share a session), per time bucket with the
    state at bucket borders carried through a small summary; one very active
    editor therefore does not serialise the job.  ``bucket_seconds`` sets
    the bucket width (smaller splits a hot editor further).
    """
    rows = materialize(changes.filter(F.col("username").isNotNull() & F.col("timestamp").isNotNull()).select(
        "username", "timestamp", "pageId", net_bytes().alias("delta")))
    instants = rows.select("username", "timestamp").distinct()
    sessions = session_starts(instants, ["username"], "timestamp", floor_ntz(F.col("timestamp"), bucket_seconds),
                              F.expr(f"INTERVAL {idle_minutes} MINUTES"))
    return (
        rows.join(sessions, ["username", "timestamp"])
        .groupBy("username", "session_start")
        .agg(
            F.max("timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("changes"),
            F.countDistinct("pageId").alias("pages"),
            sum_or_zero(F.col("delta")).alias("net_bytes"),
        )
        .select("username", "session_start", "session_end", "changes", "pages", "net_bytes")
    )


def page_activity_summary(changes: DataFrame) -> DataFrame:
    """Per page: changes, editors, first and last change, net bytes and creations."""
    return (
        changes.filter(F.col("pageId") > 0)
        .groupBy("pageId")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.countDistinct("username").alias("editors"),
            F.min("timestamp").alias("first_change"),
            F.max("timestamp").alias("last_change"),
            sum_or_zero(net_bytes()).alias("net_bytes"),
            F.count(F.when(F.col("change_type") == "new", 1)).alias("new_changes"),
        )
    )


def user_activity_summary(changes: DataFrame) -> DataFrame:
    """Per editor: changes, pages, first and last change, bytes added and removed."""
    delta = net_bytes()
    return (
        changes.filter(F.col("username").isNotNull())
        .groupBy("username")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.countDistinct(F.when(F.col("pageId") > 0, F.col("pageId"))).alias("pages"),
            F.min("timestamp").alias("first_change"),
            F.max("timestamp").alias("last_change"),
            sum_or_zero(F.when(delta > 0, delta)).alias("bytes_added"),
            sum_or_zero(F.when(delta < 0, -delta)).alias("bytes_removed"),
        )
    )


def new_pages_per_day(changes: DataFrame) -> DataFrame:
    """Page creations per UTC day with distinct pages, creators and initial bytes."""
    return (
        changes.filter((F.col("change_type") == "new") & F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("creations"),
            F.countDistinct("pageId").alias("pages"),
            F.countDistinct("username").alias("creators"),
            sum_or_zero(F.col("newsize")).alias("bytes"),
        )
    )


def largest_edits(changes: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` edits with the largest absolute size change (a top-k, not a full sort)."""
    delta = net_bytes()
    order = [
        F.abs(F.col("delta")).desc(), F.col("revisionId").asc_nulls_last(), F.col("pageId").asc_nulls_last(),
        F.col("timestamp").asc_nulls_last(), F.col("title").asc_nulls_last(), F.col("username").asc_nulls_last(),
    ]
    top = (
        changes.filter((F.col("change_type") == "edit") & F.col("oldsize").isNotNull() & F.col("newsize").isNotNull())
        .select("pageId", "title", "username", "revisionId", "timestamp", delta.alias("delta"))
        .orderBy(*order)
        .limit(n)
    )
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "pageId", "title", "username",
                      "revisionId", "timestamp", "delta")


def editor_kind_share(changes: DataFrame) -> DataFrame:
    """Changes and distinct editors per UTC hour and kind of editor."""
    return (
        changes.filter(F.col("timestamp").isNotNull())
        .groupBy(floor_ntz(F.col("timestamp"), HOUR).alias("hour_start"), editor_kind(F.col("username")).alias("kind"))
        .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("username").alias("editors"))
    )


def hourly_activity_profile(changes: DataFrame) -> DataFrame:
    """Changes per weekday (1 Monday) and hour, with contributing days and their mean."""
    return (
        changes.filter(F.col("timestamp").isNotNull())
        .groupBy((F.weekday("timestamp") + 1).alias("weekday"), F.hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct(F.to_date("timestamp")).alias("days"))
        .withColumn("mean_per_day", F.col("changes") / F.col("days"))
        .select(F.col("weekday").cast("int"), F.col("hour").cast("int"), "changes", "days", "mean_per_day")
    )


def new_editors_per_day(changes: DataFrame) -> DataFrame:
    """Active editors per UTC day and those whose first change falls on it."""
    days = materialize(
        changes.filter(F.col("username").isNotNull() & F.col("timestamp").isNotNull())
        .select("username", F.to_date("timestamp").alias("day"))
        .distinct()
    )
    first = days.groupBy("username").agg(F.min("day").alias("day"))
    new = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_editors"))
    active = days.groupBy("day").agg(F.count(F.lit(1)).alias("active_editors"))
    return (
        active.join(new, "day", "left")
        .select("day", "active_editors", F.coalesce("new_editors", F.lit(0)).cast("bigint").alias("new_editors"))
    )


def page_edit_velocity(changes: DataFrame, hours: int = 24) -> DataFrame:
    """Changes and editors per page and hour against the page's mean of the ``hours`` before.

    Hours without changes count as zero, also before the feed's first change.
    The window runs over one row for each page and hour, however busy the page.
    """
    hourly = (
        changes.filter(F.col("timestamp").isNotNull() & (F.col("pageId") > 0))
        .groupBy("pageId", floor_ntz(F.col("timestamp"), HOUR).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("username").alias("editors"))
        .withColumn("hour", F.floor(ntz_micros(F.col("hour_start")) / (HOUR * 1_000_000)))
    )
    before = Window.partitionBy("pageId").orderBy("hour").rangeBetween(-hours, -1)
    means = [(F.coalesce(F.sum(c).over(before), F.lit(0)) / hours).alias(f"mean_{c}") for c in ("changes", "editors")]
    return hourly.select("pageId", "hour_start", "changes", "editors", *means).withColumn(
        "velocity", F.when(F.col("mean_changes") > 0, F.col("changes") / F.col("mean_changes")))


def editor_retention(changes: DataFrame) -> DataFrame:
    """For each week's new registered editors, how many edit in every later week.

    Weeks start on Monday, UTC.  An editor's weeks are gathered in one set,
    which holds one date for each week at most.
    """
    day = F.to_date("timestamp")
    editors = (
        changes.filter(F.col("timestamp").isNotNull() & (editor_kind(F.col("username")) == "registered"))
        .groupBy("username").agg(F.collect_set(F.date_sub(day, F.weekday(day))).alias("weeks"))
    )
    active = materialize(editors.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
                         .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active")))
    last = active.agg(F.max("week")).first()[0]
    since = F.sequence(F.lit(0), F.expr("datediff(last, cohort_week) div 7").cast("int"))
    sizes = (active.filter("week = cohort_week").select("cohort_week", F.col("active").alias("editors"))
             .withColumn("last", F.lit(last).cast("date")).withColumn("weeks_since", F.explode(since)))
    weeks = sizes.withColumn("week", F.expr("date_add(cohort_week, 7 * weeks_since)"))
    count = F.coalesce("active", F.lit(0))
    return weeks.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", "weeks_since", "editors", count.cast("long").alias("active"),
        (count / F.col("editors")).alias("share"))
