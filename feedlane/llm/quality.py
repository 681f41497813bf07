"""Text quality by logistic regression on hashed word n-grams.

An n-gram is written with the words themselves and with their shapes (runs of
capitals, small letters, digits and signs), so that layouts count as well as
vocabulary; a word that repeats the one before it is written as a repeat.  The
weights are learned by follow-the-regularised-leader updates, which leave most
of them at zero, and a score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from feedlane.llm.labels import labelled_sample

BITS = 18
SHARDS, EPOCHS = 4, 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
# A text's n-grams have this weight together.
MASS = 8.0

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Byte classes: capitals 1, small letters and all beyond ASCII 2, digits 3, signs themselves.
SHAPE = np.arange(256, dtype=np.uint64)
SHAPE[ord("A"):ord("Z") + 1], SHAPE[ord("a"):ord("z") + 1], SHAPE[128:], SHAPE[ord("0"):ord("9") + 1] = 1, 2, 2, 3
ODD = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
SALT = [np.uint64(2 * k + 0x5851F42D4C957F2D) for k in range(6)]


def mixed(h: np.ndarray) -> np.ndarray:
    """The hashes with their high bits depending on all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def hashed_runs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each run of codes; ``starts`` are the runs' first indexes."""
    within = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
    return mixed(np.add.reduceat((codes + np.uint64(1)) * ODD[within % 64], starts))


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, bucket)`` of every n-gram of a batch of UTF-8 texts, a text's own together."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]] if len(texts) else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    space = SPACE[data]
    first = np.ones(len(data) + 1, bool)
    first[1:-1] = space[:-1]
    first[ends] = True
    at = np.flatnonzero(first[:-1] & ~space)
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    doc = np.searchsorted(ends, at, side="right") - 1
    letters = np.flatnonzero(~space)
    starts = np.searchsorted(letters, at)
    codes = data[letters]
    word = hashed_runs(codes.astype(np.uint64), starts)
    kinds = SHAPE[codes]
    turn = np.append(True, kinds[1:] != kinds[:-1])
    turn[starts] = True
    turns = np.flatnonzero(turn)
    shape = hashed_runs(kinds[turns], np.searchsorted(turns, starts))
    after = doc[1:] == doc[:-1]
    repeat = after & (word[1:] == word[:-1])
    second = np.where(repeat, np.uint64(0), word[1:])
    pair = np.where(repeat, np.uint64(0), word[:-1]) * SALT[1] + second
    triple = after[1:] & after[:-1]
    grams = [(doc, word * SALT[0]), (doc, shape * SALT[2]), (doc[1:][after], pair[after]),
             (doc[1:][after], (shape[:-1] * SALT[3] + shape[1:])[after]),
             (doc[2:][triple], ((shape[:-2] * SALT[4] + shape[1:-1]) * SALT[5] + shape[2:])[triple])]
    docs, hashes = (np.concatenate(x) for x in zip(*grams))
    return docs, (mixed(hashes) >> np.uint64(64 - BITS)).astype(np.int64)


def logistic(z: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights after ``EPOCHS`` passes over ``(buckets, values, label)``; the last weight is the bias."""
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        return np.where(abs(z[i]) <= L1, 0, -(z[i] - np.sign(z[i]) * L1) / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for i, x, y in rows:
            w = weights(i)
            g = (logistic(w @ x) - y) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    return weights(slice(None))


@dataclass
class Model:
    """Hashed n-gram weights."""

    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Quality of each text, 0 to 1; a text without words has the bias alone."""
        doc, bucket = ngrams(texts)
        size = np.bincount(doc, minlength=len(texts))
        held = np.bincount(doc, self.weights[bucket], minlength=len(texts))
        return logistic(self.weights[-1] + MASS * held / np.maximum(size, 1))


def fit(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality", examples: int = 12_000) -> Model:
    """Learn from at most ``examples`` labelled documents of ``docs``; ``learn`` selects rows of ``labels``.

    The examples are dealt to ``SHARDS`` learners whose weights are averaged.
    Without examples every score is 0.5.
    """
    sample = labelled_sample(docs, labels, label, learn, examples)

    def learn_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("order").combine_chunks()
        doc, bucket = ngrams(rows.column("text").combine_chunks())
        cut = np.split(bucket[np.argsort(doc, kind="stable")], np.cumsum(np.bincount(doc, minlength=len(rows)))[:-1])
        ready = []
        for own, y in zip(cut, rows.column("label").to_pylist()):
            i, count = np.unique(own, return_counts=True)
            ready.append((np.append(i, 2**BITS), np.append(MASS * count / max(1, len(own)), 1.0), y))
        w = follow_leader(ready)
        used = np.flatnonzero(w)
        return pa.table({"bucket": used, "weight": w[used]})

    order = F.xxhash64("example", F.lit(7))
    trained = (sample.select("label", F.col("text").cast("binary").alias("text"), order.alias("order"),
                             F.pmod(order, F.lit(SHARDS)).alias("shard"))
               .groupBy("shard").applyInArrow(learn_shard, "bucket long, weight double"))
    weights = np.zeros(2**BITS + 1)
    for bucket, weight in trained.groupBy("bucket").agg(F.sum("weight")).collect():  # at most 2**BITS + 1 rows
        weights[bucket] = weight / SHARDS
    return Model(weights)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, quality`` for every row of ``docs``; texts are read whole and null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):  # bounds the arrays that hold every n-gram
                some = batch.slice(at, 512)
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(model.scores(some.column(1)))],
                                                 ["doc_id", "quality"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
                       ).mapInArrow(run, "doc_id long, quality double")
