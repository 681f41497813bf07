"""Reading the corpus tables and keeping chosen rows of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table (documents, labels, pages, conversations) of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def text_key(text: str = "text") -> Column:
    """64-bit hash that tells rows of one doc_id with different texts apart; null text is empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keep_rows(docs: DataFrame, winners: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``winners`` (doc_id, text_key), all columns kept.

    A row that is stored several times comes out once.  Null ids match null
    ids.  The text is shuffled once; its join key holds id and text hash, so
    neither a repeated id nor a repeated text gathers in one task.
    """
    none, num, key = (fresh_name(docs, c) for c in ("id_is_null", "id_or_zero", "text_key"))
    keys = [none, num, key]
    named = winners.select(F.col("doc_id").isNull().alias(none), F.coalesce("doc_id", F.lit(0)).alias(num),
                           F.col("text_key").alias(key))
    rows = (docs.withColumn(none, F.col("doc_id").isNull()).withColumn(num, F.coalesce("doc_id", F.lit(0)))
            .withColumn(key, text_key()))
    return rows.join(named, keys, "left_semi").dropDuplicates(keys).drop(*keys)
