"""Labelled examples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from feedlane.llm.rows import text_key
from feedlane.session import materialize


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, limit: int) -> DataFrame:
    """``example, label, text`` of at most ``limit`` labelled documents.

    ``learn`` says which rows of ``labels`` may be used.  The documents with the
    smallest id hashes are taken; contradicting labels count by majority, and
    of documents with the same text one is used.
    """
    known = (labels.filter(learn & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = text.join(F.broadcast(known), "doc_id")  # at most ``limit`` narrow rows
    return materialize(found.withColumn("key", text_key()).orderBy("doc_id").dropDuplicates(["key"])
                       .select(F.col("doc_id").alias("example"), "label", "text"))
