"""Batch readers of the landed tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlane import schema as S


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path of a landed table for a file stream, which only takes folders or patterns.

    The pattern matches exactly this table, stored as one file or as a folder of part files.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic: envelope rows of every topic in the folder."""
    return spark.read.parquet(table_path(data_dir, "change_messages"))


def read_topic_messages(spark: SparkSession, data_dir: str, topic: str = S.TOPIC) -> DataFrame:
    """Envelope rows of one topic; the topic filter reaches the parquet scan."""
    return read_messages(spark, data_dir).filter(F.col("topic") == topic)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved API responses."""
    return spark.read.parquet(table_path(data_dir, "feed_responses"))


def read_paged_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved API responses to requests for a time range, page by page."""
    return spark.read.parquet(table_path(data_dir, "paged_responses"))


def read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows earlier loads put into the target table."""
    return spark.read.parquet(table_path(data_dir, "change_log"))
