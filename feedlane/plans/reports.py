"""Activity, page-history and monitoring reports over the topic's distinct changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlane.operators import activity as A
from feedlane.operators import approx as X
from feedlane.operators import rates as R
from feedlane.operators import revisions as RV
from feedlane.operators.classify import bot_edit_classifier as _bot_classifier
from feedlane.operators.dedupe import changes_from_topic
from feedlane.sources.tables import read_responses, read_topic_messages


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes_from_topic(read_topic_messages(spark, data_dir))


def changes_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes and net bytes per UTC minute and change type, over distinct changes."""
    return A.changes_per_minute(_changes(spark, data_dir))


def sliding_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes and distinct editors per change type in ten-minute windows sliding every minute."""
    return A.sliding_window_activity(_changes(spark, data_dir))


def top_pages_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most changed pages of every UTC hour, ranked without shared ranks."""
    return A.top_pages_per_hour(_changes(spark, data_dir))


def page_edit_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's hourly changes and editors against its mean over the day before."""
    return A.page_edit_velocity(_changes(spark, data_dir))


def top_editors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active editors of every UTC day, with the pages they touched."""
    return A.top_editors_per_day(_changes(spark, data_dir))


def editing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each editor's sessions, split by 30 idle minutes, with changes, pages and net bytes."""
    return A.editing_sessions(_changes(spark, data_dir))


def page_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: changes, editors, first and last change, net growth and creations."""
    return A.page_activity_summary(_changes(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per editor: changes, pages, first and last change, bytes added and removed."""
    return A.user_activity_summary(_changes(spark, data_dir))


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each week's new registered editors, how many still edit in every later week."""
    return A.editor_retention(_changes(spark, data_dir))


def new_pages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page creations per UTC day with pages, creators and initial bytes."""
    return A.new_pages_per_day(_changes(spark, data_dir))


def largest_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred edits with the largest size change in either direction."""
    return A.largest_edits(_changes(spark, data_dir))


def editor_kind_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly changes and editors split into IPv4, IPv6, bot-named, registered and unknown editors."""
    return A.editor_kind_share(_changes(spark, data_dir))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per weekday and hour of day, with the mean per contributing day."""
    return A.hourly_activity_profile(_changes(spark, data_dir))


def new_editors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active editors per UTC day and how many of them appear for the first time."""
    return A.new_editors_per_day(_changes(spark, data_dir))


def revert_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits that restore a page's size from before another editor's previous edit."""
    return RV.revert_candidates(_changes(spark, data_dir)).drop("reverted_timestamp")


def edit_war_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-days with repeated quick reverts between at least two editors."""
    return RV.edit_war_pages(_changes(spark, data_dir))


def revision_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions whose parent revision never appears in the feed."""
    return RV.revision_chain_gaps(_changes(spark, data_dir))


def revision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root and depth of every revision along its parent links; cycles get NULL."""
    return RV.revision_chains(_changes(spark, data_dir))


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw titles that collapse to the same normalised title as another raw title."""
    return RV.title_variants(_changes(spark, data_dir))


def page_size_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's size at the end of every UTC day it changed."""
    return RV.page_size_timeline(_changes(spark, data_dir))


def page_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest revision, size, title and editor of every page, like a compacted topic."""
    return RV.page_latest_state(_changes(spark, data_dir))


def approx_distinct_editors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct editors per UTC hour (HyperLogLog, 1% standard error)."""
    return X.approx_distinct_editors_per_hour(_changes(spark, data_dir))


def approx_edit_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile edit size per change type, rank error below 0.01%."""
    return X.approx_edit_size_quantiles(_changes(spark, data_dir))


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with at least 1% of a day's changes, with their counts."""
    return X.approx_top_pages(_changes(spark, data_dir))


def change_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes whose change count exceeds the previous hour's mean by three standard deviations."""
    return R.change_rate_anomalies(_changes(spark, data_dir))


def forecast_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next day's hourly change counts per change type, from the last two weeks."""
    return R.forecast_change_rate(_changes(spark, data_dir))


def bot_edit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A bot score for every editor, learned from the bot flag in saved API records."""
    return _bot_classifier(_changes(spark, data_dir), read_responses(spark, data_dir))
