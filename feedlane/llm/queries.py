"""Corpus jobs over a data folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedlane.llm import (exact_dedup, inner_products, line_dedup, packing, pieces, pii, quality, simhash, source_audit,
                          toxicity)
from feedlane.llm.labels import fold
from feedlane.llm.rows import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id among its near copies."""
    return simhash.near_groups(read_table(spark, data_dir, "documents"), words=4, max_bits=4).drop("text_key", "root")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stays for its text, and whether it is the one."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    packed = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit(docs, read_table(spark, data_dir, "labels"), learn=fold(3) != 1)
    return quality.score(docs, model).select("doc_id", held_out(3, 1), F.col("quality").alias("score"),
                                             (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def pages_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page without the lines that its site repeats."""
    pages = read_table(spark, data_dir, "pages")
    return line_dedup.drop_site_lines(pages.select(
        "page_id", line_dedup.host(F.col("url")).alias("host"), line_dedup.html_lines(F.col("html")).alias("text")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    return pieces.decode(pieces.encode(read_table(spark, data_dir, "documents"), model), model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with its nearest examples; a fifth of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"), learn=fold(5) != 0)
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(5, 0), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "evidence")


def held_out(folds: int, fold_number: int) -> Column:
    """Whether a document's labels are kept from training; false without an id."""
    return F.coalesce(fold(folds) == fold_number, F.lit(False)).alias("held_out")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, by fixed patterns and by learned contexts."""
    docs = read_table(spark, data_dir, "documents")
    found, spans = pii.with_spans(docs.select("doc_id", "text"), pii.learn_contexts(docs))
    fixed = F.filter(spans, lambda s: s["fixed"])
    counts = [_number(fixed, kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(fixed), 256).alias("base_sha256"),
                        _listed(F.col(spans)).alias("spans"))


def _number(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def closest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth embedding, in steps of 1/1024."""
    rows = read_table(spark, data_dir, "embeddings").filter(
        F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return inner_products.top_products(rows.select("vec_id", steps.alias("vector")), F.col("vec_id") % 100 == 0)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words each uses most beyond its language."""
    return source_audit.audit(read_table(spark, data_dir, "documents"))
