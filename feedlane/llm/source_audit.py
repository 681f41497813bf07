"""How the sources of each language differ in their words.

Terms are counted where their documents lie and travel as 64-bit digests of
fixed width.  Texts are read back only for the digests that are kept.  Where the
smallest and the largest text of one digest differ, it stands for several terms,
and those are counted again by their texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from feedlane.session import materialize

#: Shares are whole numbers of this part of one.
UNIT = 1_000_000_000
#: Added to every count, so that a term that a source lacks has a share too.
PRIOR = 5
#: Terms that a task holds before it writes its counts.
HELD_TERMS = 4_000_000
#: Parts of a language's terms whose shares are compared together.
PARTS = 4096
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def digests(terms: list[bytes], bits: int) -> np.ndarray:
    """What stands for each term in a shuffle."""
    return (np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms)) >> np.uint64(64 - bits)).view(np.int64)


def words(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    """The terms of each document, A-Z in lower case."""
    for text in batch.column("text").cast(pa.binary()):
        yield text.as_py().translate(LETTERS).split()


class Vocabulary(dict):
    """Numbers terms in the order in which they are first looked up."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def count_terms(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """For each language and source: the digest of every term, how often it occurs, and in how many documents."""
    numbers, known = Vocabulary(), np.zeros(0, np.int64)
    groups: dict[tuple[str, str], int] = {}
    group_of, held, size = [], [], 0

    def counted() -> pa.RecordBatch:
        nonlocal known
        known = np.concatenate([known, digests(list(islice(numbers, len(known), None)), bits)])
        key, count = np.unique(np.concatenate(held), return_counts=True)  # document and term
        key = (np.array(group_of)[key >> 32] << 32) | (key & 0xFFFFFFFF)
        order = np.argsort(key, kind="stable")
        key, first, docs = np.unique(key[order], return_index=True, return_counts=True)
        names = [pa.array(c).take(pa.array(key >> 32)) for c in zip(*groups)]
        count = np.add.reduceat(count[order], first) if len(first) else count
        return pa.RecordBatch.from_arrays([*names, pa.array(known[key & 0xFFFFFFFF]), pa.array(count), pa.array(docs)],
                                          ["lang", "source", "digest", "count", "docs"])

    for batch in batches:
        for group, terms in zip(zip(*(batch.column(c).to_pylist() for c in ("lang", "source"))), words(batch)):
            held.append(np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms)) | (len(group_of) << 32))
            group_of.append(groups.setdefault(group, len(groups)))
            size += len(terms)
            if size > HELD_TERMS:
                yield counted()
                group_of, held, size = [], [], 0
                if len(numbers) > HELD_TERMS:
                    numbers, known = Vocabulary(), np.zeros(0, np.int64)
    if held:
        yield counted()


def distinct_terms(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The digests and texts of the terms of a partition."""
    held: set[bytes] = set()

    def listed() -> pa.RecordBatch:
        terms = list(held)
        return pa.RecordBatch.from_arrays([pa.array(digests(terms, bits)), pa.array(terms, pa.binary()).cast(pa.string())],
                                          ["digest", "term"])

    for batch in batches:
        for terms in words(batch):
            held.update(terms)
            if len(held) > HELD_TERMS // 8:
                yield listed()
                held.clear()
    yield listed()


def recounted(docs: DataFrame, several: list[int], bits: int) -> DataFrame:
    """Counts by text of the terms that share a digest: ``lang, source, digest, twin, count, docs``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, source, terms in zip(*(batch.column(c).to_pylist() for c in ("lang", "source")), words(batch)):
                count = Counter(terms)
                own = digests(list(count), bits)
                at = np.flatnonzero(np.isin(own, several))
                every = list(count.items())
                rows += [(lang, source, int(own[k]), every[k][0].decode(), every[k][1], 1) for k in at]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    names = ["lang", "source", "digest", "twin", "count", "docs"]
    schema = pa.schema(list(zip(names, (pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))))
    found = docs.mapInArrow(find, "lang string, source string, digest long, twin string, count long, docs long")
    return found.groupBy("lang", "source", "digest", "twin").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def shared_terms(docs: DataFrame, least_docs: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """The terms that each language keeps with their counts by source, and the texts of their digests.

    Terms are ``lang, source, digest, twin, count, everywhere``; ``twin`` is the
    term's text where its digest stands for several terms, else empty.
    """
    def enough(rows: DataFrame) -> DataFrame:
        rows = materialize(rows)
        terms = rows.groupBy("lang", "digest", "twin").agg(F.sum("count").alias("everywhere"), F.sum("docs").alias("n"))
        terms = terms.filter(F.col("n") >= least_docs).select(*(F.col(c).alias("_" + c) for c in terms.columns))
        same = (F.col("lang") == F.col("_lang")) & (F.col("digest") == F.col("_digest")) & (F.col("twin") == F.col("_twin"))
        return materialize(rows.join(terms, same).select("lang", "source", "digest", "twin", "count", F.col("_everywhere").alias("everywhere")))

    counted = docs.mapInArrow(partial(count_terms, bits=bits), "lang string, source string, digest long, count long, docs long")
    counted = counted.groupBy("lang", "source", "digest").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    terms = enough(counted.withColumn("twin", F.lit("")))
    texts = docs.select("text").mapInArrow(partial(distinct_terms, bits=bits), "digest long, term string").join(
        terms.select("digest").distinct(), "digest", "left_semi")
    texts = materialize(texts.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("other")))
    # About n * n / 2**65 of n digests stand for two terms: none or a few at any size.
    several = [r.digest for r in texts.filter("term != other").select("digest").toLocalIterator()]
    if several:
        terms = terms.filter(~F.col("digest").isin(several)).unionByName(enough(recounted(docs, several, bits)))
    return terms, texts.select("digest", "term")


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + the smoothed share of ``count`` in ``total``, in units of 1 / UNIT, rounded down in exact arithmetic."""
    part, whole = ((count + PRIOR).cast("decimal(20,0)") * UNIT), (total + PRIOR * terms).cast("decimal(20,0)")
    return F.call_function("div", part, whole) + 1


def sum_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences of the shares of every two sources, over the terms of a partition."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():  # a language and some of its terms
            absent = np.array(row["absent"], np.int64)
            total = sums.setdefault(row["lang"], np.zeros((len(absent),) * 2, np.int64))
            sizes = [len(t) for t in row["terms"]]
            shares = np.tile(absent, (len(sizes), 1))
            at = np.array([s["number"] for t in row["terms"] for s in t])
            shares[np.repeat(np.arange(len(sizes)), sizes), at] = [s["share"] for t in row["terms"] for s in t]
            for number in range(len(absent)):
                total[number] += np.abs(shares - shares[:, number:number + 1]).sum(axis=0)
    for lang, total in sums.items():
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(total[a, b])],
                                         ["lang", "a", "b", "value"])


def audit(docs: DataFrame, least_docs: int = 30, top: int = 50, digest_bits: int = 64) -> DataFrame:
    """How far the sources of each language lie apart, and the terms each uses more than its language does.

    ``docs`` has ``text, lang, source``; null counts as empty.  Terms are runs of
    ASCII letters and of characters beyond ASCII, with A-Z in lower case.  A language keeps the terms
    that stand in at least ``least_docs`` of its documents.  A term's share is
    ``1 + floor(UNIT * (count + 5) / (N + 5 * V))`` with N all occurrences of the V
    kept terms there.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has every other
    source of the language with the summed differences of all shares; part
    ``term`` has the ``top`` terms of the source whose share exceeds that of the
    language most.  Ranks go by falling value, then by item in UTF-8 order.
    Sources without any term take part; repeated rows count as documents of
    their own; an empty table gives no rows.  Other columns are ignored.

    Fewer ``digest_bits`` give the same result with more terms counted twice.
    The first part grows with the square of the number of sources in a language.
    """
    rows = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found, texts = shared_terms(rows, least_docs, digest_bits)

    one = found.groupBy("lang", "digest", "twin").agg(F.first("everywhere").alias("everywhere"))  # the same in all rows of a term
    langs = one.groupBy("lang").agg(F.count("*").alias("V"), F.sum("everywhere").alias("all"))
    totals = found.groupBy("lang", "source").agg(F.sum("count").alias("N"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = materialize(
        rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", number.alias("number"), F.coalesce("N", F.lit(0)).alias("N"), "V", "all"))
    shares = found.join(groups, ["lang", "source"]).select(
        "lang", "source", "digest", "twin", "number", share(F.col("count"), F.col("N"), F.col("V")).alias("share"),
        share(F.col("everywhere"), F.col("all"), F.col("V")).alias("usual"))
    shares = materialize(shares)

    over = shares.filter("share > usual").select("lang", "source", "digest", "twin", (F.col("share") - F.col("usual")).alias("value"))
    by_source = Window.partitionBy("lang", "source")
    # Equal values stay together until the texts that order them are there.
    first = over.withColumn("rank", F.rank().over(by_source.orderBy(F.desc("value")))).filter(F.col("rank") <= top)
    named = first.join(texts, "digest").select("lang", "source", F.lit("term").alias("part"),
                                               F.when(F.col("twin") != "", F.col("twin")).otherwise(F.col("term")).alias("item"), "value")
    best_terms = named.withColumn("rank", F.row_number().over(by_source.orderBy(F.desc("value"), "item"))).filter(F.col("rank") <= top)

    absent = groups.filter("V > 0").groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct(
        "number", share(F.lit(0), F.col("N"), F.col("V")).alias("share")))), lambda s: s["share"]).alias("absent"))
    vectors = shares.groupBy("lang", "digest", "twin").agg(F.collect_list(F.struct("number", "share")).alias("term"))
    some = F.pmod(F.col("digest"), F.lit(PARTS)).alias("some")
    packed = vectors.groupBy("lang", some).agg(F.collect_list("term").alias("terms")).join(absent, "lang")
    sums = packed.mapInArrow(sum_differences, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))
    here, there = (groups.select("lang", F.col("source").alias(s), F.col("number").alias(n)) for s, n in (("source", "a"), ("item", "b")))
    pairs = (here.join(there, "lang").filter("a != b").join(sums, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    pairs = pairs.withColumn("rank", F.row_number().over(by_source.orderBy(F.desc("value"), "item")))
    return pairs.union(best_terms)
