"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir), works on all that the one before it
kept, and returns a DataFrame that ``run`` writes as Parquet and reads again,
so that a lost executor or a failed run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlane.llm import exact_dedup, packing, pii, simhash, toxicity
from feedlane.llm.queries import tokenizer_file
from feedlane.llm.rows import read_table
from feedlane.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the documents that resemble examples labelled as toxic."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"), learn=F.lit(True))
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document for each distinct text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document for each group of near copies."""
    return simhash.drop_near_copies(docs, words=4, max_bits=4)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact(docs, pii.learn_contexts(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the texts into sequences of 4096 tokens with the corpus's mixture of sources."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
