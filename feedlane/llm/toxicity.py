"""Toxicity by the nearest labelled examples, with the examples as evidence.

Documents are TF-IDF vectors over every word of the labelled examples, so that
an example with the same words is always found.  Terms that tell toxic examples
from the rest weigh more, or a few insults in a long text would count for
nothing.  Such terms are whole words, and word beginnings, which catch inflected
and compound insults; their frequency counts in steps: a term that occurs twice
or four times adds further terms, so that a lone chance hit and a rant stay apart
although cosine ignores a vector's length.  Every text is compared with all
examples: the commonest words by a dense product, the others through an inverted
index.  The best are then computed again in full precision.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from feedlane.llm.labels import labelled_sample
from feedlane.llm.rows import fresh_name

WORD = re.compile(r"[^\W_]+")
# Latin-1 with a space for all that is not of a word.
LATIN_WORDS = bytes(n if chr(n).isalnum() else 32 for n in range(256))
BETWEEN_WORDS = re.compile(r"[\W_]")
# A word's hash is the sum of its characters times powers of this odd number, modulo 2 to the 64th.
FACTOR = 0x9E3779B97F4A7C15
BEGINNINGS = (4, 6)
STEPS = (1, 2, 4)
# How much more a term weighs that tells toxic examples from the rest.
TELLING = 20.0
# Terms with the most examples, which are compared by a dense product.
DENSE = 704
BLOCK = 32
# Examples of the dense table that are compared at a time.
ROWS = 2048
# Texts handled at a time, and their characters together, beyond which no further text is added.
BATCH = 256
CHARACTERS = 1_000_000
# Characters hashed at a time.
STRETCH = 1 << 16
# Terms that a task counts before it passes the counts on.
HELD_TERMS = 50_000
# More than single precision can be off by.
MARGIN = 1e-5


def split(text: str) -> list[str]:
    """The words of a text in lower case; Latin-1 takes a faster way to the same words."""
    text = text.lower()
    try:
        return text.encode("latin-1").translate(LATIN_WORDS).decode("latin-1").split()
    except UnicodeEncodeError:
        return WORD.findall(text)


def terms(words: Iterable[str]) -> set[str]:
    """The terms of a text: each word, marked as whole, and its beginnings, in frequency steps."""
    return steps(Counter(t for w in words for t in (w + "$", *(w[:n] for n in BEGINNINGS if len(w) >= n))))


def steps(found: Counter) -> set[str]:
    """Terms by how often they occur: once, and again for each further step."""
    return {t if step == 1 else f"{t}*{step}" for t, n in found.items() for step in STEPS if n >= step}


def batches_of(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, a few at a time, so that neither many nor long ones take much memory."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if len(held) == BATCH or size >= CHARACTERS:
            yield held
            held, size = [], 0
    if held:
        yield held


@cache
def word_characters() -> np.ndarray:
    """For each code point whether it is of a word."""
    return np.fromiter((chr(n).isalnum() for n in range(0x110000)), bool, 0x110000)


def hashed_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of a lower-case text starts and ends, and its 64-bit hash; the words are those of ``split``."""
    parts, at = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
    while at < len(text):
        gap = BETWEEN_WORDS.search(text, at + STRETCH)
        end = gap.start() if gap else len(text)
        points = np.frombuffer(text[at:end].encode("utf-32-le", "surrogatepass"), np.uint32)
        edges = np.flatnonzero(np.diff(word_characters()[points], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(points * np.cumprod(np.full(len(points), FACTOR, np.uint64)), out=sums[1:])
        back = np.cumprod(np.full(len(points), pow(FACTOR, -1, 1 << 64), np.uint64))
        parts.append((starts + at, ends + at, (sums[ends] - sums[starts]) * back[starts]))
        at = end
    starts, ends, hashes = map(np.concatenate, zip(*parts))
    return starts, ends, hashes


class Numbers:
    """Numbers of words from ``first`` on; kept as sorted 64-bit hashes, which take far less memory than a dictionary."""

    def __init__(self, words: Iterable[str] = (), first: int = 0):
        hashes = self.hashed([*words])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.numbers = hashes[order], (order + first).astype(np.int32)

    @staticmethod
    def hashed(words: list[str]) -> np.ndarray:
        return hashed_words(" ".join(words))[2]

    def of(self, words: list[str]) -> np.ndarray:
        """The number of each word, -1 for others."""
        return self.of_hashes(self.hashed(words))

    def of_hashes(self, wanted: np.ndarray) -> np.ndarray:
        """``of`` for words given by their hashes."""
        numbers = np.full(len(wanted), -1, np.int32)
        if len(self.hashes):
            order = np.argsort(wanted)  # neighbours are found much faster one after the other
            wanted = wanted[order]
            at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            numbers[order] = np.where(self.hashes[at] == wanted, self.numbers[at], -1)
        return numbers


@dataclass
class Index:
    """The examples by term: those that hold term t lie in ``postings`` between ``cuts[t]`` and ``cuts[t + 1]``.

    A term's weight in an example's unit vector is ``idf`` of the term times ``scale`` of the example.
    """

    labels: np.ndarray
    ids: np.ndarray
    cuts: np.ndarray
    postings: np.ndarray
    idf: np.ndarray
    scale: np.ndarray

    @cached_property
    def dense(self) -> tuple[np.ndarray, np.ndarray]:
        """Column of each term in the dense table or -1, and that table: which example, by row, holds the term."""
        common = np.argsort(-np.diff(self.cuts), kind="stable")[:DENSE]
        column = np.full(len(self.cuts) - 1, -1, np.int32)
        column[common] = np.arange(len(common))
        table = np.zeros((len(self.scale), len(common)), np.uint8)
        for n, t in enumerate(common):
            table[self.postings[self.cuts[t]:self.cuts[t + 1]], n] = 1
        return column, table

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "dense"}

    def nearest(self, vector: dict[int, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``(examples, cosines)`` of the k nearest; ties go to the smaller example number."""
        return next(self.search([(np.array([*vector], np.int64), np.array([*vector.values()], float))], k))

    def search(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for many vectors, each given as its terms and weights."""
        if not len(self.ids):
            yield from ((np.zeros(0, np.int64), np.zeros(0)) for _ in vectors)
            return
        column, table = self.dense
        common = np.zeros((len(vectors), table.shape[1]))
        for own, (t, w) in zip(common, vectors):
            at = column[t]
            own[at[at >= 0]] = (w * self.idf[t])[at >= 0]
        single, scale = common.astype(np.float32), self.scale.astype(np.float32)
        products = np.empty((len(vectors), len(table)), np.float32)
        for at in range(0, len(table), ROWS):
            products[:, at:at + ROWS] = single @ table[at:at + ROWS].astype(np.float32).T
        for (t, w), own, near in zip(vectors, common, products):
            other = column[t] < 0
            t, w = t[other], w[other]
            starts, size = self.cuts[t], self.cuts[t + 1] - self.cuts[t]
            place = np.repeat(starts - np.cumsum(size) + size, size)
            place += np.arange(len(place))
            rest = np.bincount(self.postings[place], np.repeat(w * self.idf[t], size), len(near))
            near += rest
            near *= scale
            tops = near.reshape(BLOCK, -1).max(0)  # k blocks reach the k-th best of these, so the k nearest do too
            least = np.partition(tops, -k)[-k] if len(tops) >= k else 0.0
            best = np.flatnonzero(near > max(least - MARGIN, 0.0))
            if len(best) > k:
                best = best[near[best] >= np.partition(near[best], -k)[-k] - MARGIN]
            cosine = (rest[best] + table[best] @ own) * self.scale[best]
            keep = np.lexsort((best, -np.round(cosine, 9)))[:k]
            yield best[keep], cosine[keep]


@dataclass
class Model:
    """What scoring needs: the terms with their weights, the examples, and two rates.

    ``number`` holds the telling terms; ``words`` the examples' other words, numbered after them,
    those without a telling term from ``plain`` on.
    """

    number: dict[str, int]
    idf: np.ndarray
    index: Index
    plain_rate: float  # toxic part of the examples
    k: int
    words: Numbers = field(default_factory=Numbers)
    plain: int = 0

    def __post_init__(self):
        self.single = {t.split("*")[0] for t in self.number}
        self.heads = {t.rstrip("$")[:BEGINNINGS[0]] for t in self.single}

    def telling(self, word: str) -> set[str]:
        """The telling terms that a word holds."""
        short, long = BEGINNINGS
        return {word + "$", word[:short], word[:long]} & self.single if word[:short] in self.heads else set()

    def found(self, text: str) -> tuple[int, ...]:
        """The model's terms in the text, by number."""
        return (*next(self.found_each([text])).tolist(),)

    def found_each(self, texts: list[str]) -> Iterator[np.ndarray]:
        """``found`` for each text; the words of all are looked up together."""
        texts = [t.lower() for t in texts]
        joined = " ".join(texts)
        starts, ends, hashes = hashed_words(joined)
        numbers = self.words.of_hashes(hashes)
        cuts = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)])).tolist()
        for first, last in zip(cuts, cuts[1:]):
            own = numbers[first:last]
            at = np.flatnonzero(own < self.plain) + first
            telling: Counter = Counter()
            for word, times in Counter(map(joined.__getitem__, map(slice, starts[at].tolist(), ends[at].tolist()))).items():
                telling.update({t: times for t in self.telling(word)})
            own = np.sort(own)
            yield np.concatenate([np.array(sorted(self.number[t] for t in steps(telling) if t in self.number), np.int64),
                                  own[np.diff(own, prepend=-1) > 0]])

    def vector(self, found: Iterable[int]) -> dict[int, float]:
        """The unit TF-IDF vector."""
        found = np.fromiter(found, np.int64)
        return dict(zip(found.tolist(), self.unit(found).tolist()))

    def unit(self, found: np.ndarray) -> np.ndarray:
        """The weights of the unit TF-IDF vector with these terms."""
        raw = self.idf[found]
        return raw / math.sqrt((raw * raw).sum()) if len(raw) else raw

    def scores(self, texts: list[str]) -> Iterator[tuple[float, list[int]]]:
        """For each text the toxicity, 0 to 1, and the ids of the nearest examples, nearest first.

        Neighbours vote with their squared cosine against one vote for the plain
        rate, so that far neighbours alone decide nothing.
        """
        for near, cosine in self.index.search([(t, self.unit(t)) for t in self.found_each(texts)], self.k):
            vote = cosine**2
            yield (float((self.plain_rate + (vote * self.index.labels[near]).sum()) / (1 + vote.sum())),
                   self.index.ids[near].tolist())


def fit(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic", examples: int = 20_000,
        vocabulary: int = 4096, k: int = 15) -> Model:
    """Learn from at most ``examples`` labelled documents of ``docs``.

    All words of the examples count.  Terms are telling when most examples that hold them are toxic, at most
    ``vocabulary`` of them, by chi-square, and from 20 on.  Document frequencies are counted over all of ``docs``.
    Without labels, every score is 0.
    """
    sample = labelled_sample(docs, labels, label, learn, examples)

    def by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            arrays = [pa.array([t for _, t in seen], pa.string()),
                      *(pa.array([n if y == label else 0 for (y, _), n in seen.items()], pa.int64()) for label in (0, 1))]
            seen.clear()
            return pa.RecordBatch.from_arrays(arrays, ["term", "clean", "toxic"])

        for batch in batches:
            for y, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen.update((y, t) for t in terms(split(text.as_py())))
                if len(seen) > HELD_TERMS:
                    yield flush()
        yield flush()

    size = dict(sample.groupBy("label").count().collect())
    pos, neg = size.get(1, 0), size.get(0, 0)
    both = F.col("toxic") + F.col("clean")
    gap = F.col("toxic") * neg - F.col("clean") * pos
    chi = gap * gap / (both * (pos + neg - both) + 1e-9) * ((pos + neg) / max(1, pos * neg))
    chosen = (sample.select("label", "text").mapInArrow(by_label, "term string, clean long, toxic long")
              .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .filter(F.col("toxic") * 2 > both).select("term", chi.alias("chi")).filter("chi >= 20")
              .orderBy(F.desc("chi"), "term").limit(vocabulary).collect())
    number = {r.term: n for n, r in enumerate(chosen)}

    def whole_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            arrays = [pa.array([*seen], pa.string()), pa.array([*seen.values()], pa.int64())]
            seen.clear()
            return pa.RecordBatch.from_arrays(arrays, ["word", "examples"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(set(split(text.as_py())))
                if len(seen) > HELD_TERMS:
                    yield flush()
        yield flush()

    every = (sample.select("text").mapInArrow(whole_words, "word string, examples long").groupBy("word")
             .agg(F.sum("examples").alias("examples")).toArrow()
             .sort_by([("examples", "descending"), ("word", "ascending")])["word"].to_pylist())
    bare = Model(number, np.ones(0), None, 0.0, k)
    mixed, plain = [], []
    for w in every:
        if w + "$" not in number:
            (mixed if bare.telling(w) else plain).append(w)
    size = len(number) + len(mixed) + len(plain)
    bare = replace(bare, words=Numbers(mixed + plain, len(number)), plain=len(number) + len(mixed))
    shared = docs.sparkSession.sparkContext.broadcast(bare)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, seen = 0, np.zeros(size, np.int64)
        for batch in batches:
            for texts in batches_of(batch.column(0)):
                rows += len(texts)
                for found in shared.value.found_each(texts):
                    seen[found] += 1
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(seen[held], rows))],
                                         ["term", "docs"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(frequencies, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    spread = np.zeros(size + 1)  # the last is the number of documents
    spread[counted["term"].to_numpy()] = counted["docs"].to_numpy()
    idf = np.log((1 + spread[-1]) / (1 + spread[:-1])) + 1
    idf[:len(number)] *= TELLING

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f for texts in batches_of(batch.column(2)) for f in shared.value.found_each(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))],
                                             ["example", "label", "found"])

    rows = sample.mapInArrow(vectors, "example long, label int, found array<int>").toArrow().sort_by("example")
    found = (np.asarray(f.values) for f in rows["found"])
    return index(replace(bare, idf=idf), zip(rows["example"].to_pylist(), rows["label"].to_pylist(), found))


def index(model: Model, examples: Iterable[tuple[int, int, Iterable[int]]]) -> Model:
    """The model with its examples: ``(id, label, terms)``."""
    ids, labels, found = [], [], []
    for i, y, t in examples:
        ids.append(i)
        labels.append(y)
        found.append(np.asarray(t, np.int32))
    by_example = np.concatenate([np.zeros(0, np.int32), *found])
    number = np.arange(len(ids), dtype=np.min_scalar_type(len(ids)))  # two bytes each for up to 65,535 examples
    postings = np.repeat(number, np.fromiter(map(len, found), np.int64))[np.argsort(by_example, kind="stable")]
    cuts = np.append(0, np.cumsum(np.bincount(by_example, minlength=len(model.idf))))
    scale = np.zeros(-(-len(ids) // BLOCK) * BLOCK)  # whole blocks; an example without terms is near to nothing
    for n, t in enumerate(found):
        scale[n] = 1 / math.sqrt((model.idf[t]**2).sum()) if len(t) else 0.0
    return replace(model, index=Index(np.array(labels, float), np.array(ids, np.int64), cuts, postings, model.idf, scale),
                   plain_rate=sum(labels) / len(labels) if labels else 0.0)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity`` (double, 0 to 1) and ``evidence`` (ids of the nearest examples).

    Every text is read whole; null text is empty and scores the plain rate.
    Columns of ``docs`` with those names are kept, and the new ones get
    underscores in front.
    """
    value, evidence = fresh_name(docs, "toxicity"), fresh_name(docs, "evidence")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # read once in each process, not in each task

    @F.arrow_udf("toxicity double, evidence array<long>")
    def rate(texts: pa.Array) -> pa.Array:
        rated = [s for some in batches_of(texts) for s in shared.value.scores(some)]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in rated], pa.float64()),
                                           pa.array([e for _, e in rated], pa.list_(pa.int64()))], ["toxicity", "evidence"])

    held = fresh_name(docs, "scored")
    return docs.withColumn(held, rate(F.coalesce("text", F.lit("")))).select(
        *docs.columns, F.col(held)["toxicity"].alias(value), F.col(held)["evidence"].alias(evidence))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, columns unchanged."""
    scored = score(docs, model)
    return scored.filter(F.col(scored.columns[-2]) < threshold).select(*docs.columns)
