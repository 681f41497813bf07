"""Near-duplicates by SimHash fingerprints, linked through vantage-point trees.

Random 64-bit fingerprints are all about 32 bits apart, which leaves a tree
over whole fingerprints little to prune.  The bits are therefore cut into more
parts than two linked fingerprints differ in bits, so that they agree in some
part.  Each part has a tree of its own, in which both go the same way: every
fingerprint is sent once for each part, however many shards there are.  Within
a shard the tree goes on, over whole fingerprints where the part is used up,
and there a search also enters the branches that lie within ``max_bits`` bits.
Every pair found is checked on all 64 bits, so the links are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from feedlane.llm.components import connected_components
from feedlane.llm.rows import keep_rows, text_key
from feedlane.session import materialize

SEED = 42
ALL_BITS = np.uint64(2**64 - 1)
# Most fingerprints that place the shard boundaries; every fingerprint is routed by them.
BOUNDARY_SAMPLE = 8192
# Fingerprints that one shard should hold, and up to which a branch is compared directly.
SHARD_ROWS, LEAF_ROWS = 30_000, 512
# Most times that a fingerprint is sent to a shard.
COPIES = 64
# Most comparisons held in memory at once.
BLOCK = 1 << 21


def simhash(text: bytes, words: int) -> int:
    """The unsigned fingerprint of a UTF-8 text: majority bits of its word-shingle hashes."""
    tokens = text.lower().split()  # bytes: only A-Z and ASCII white space count
    if not tokens:
        return 0
    ends = list(accumulate(len(t) + 1 for t in tokens))
    joined, size = b" ".join(tokens), min(words, len(tokens))
    spans = zip([0, *ends], ends[size - 1:])
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in spans), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id, text_key, fp`` for every row; ``fp`` is the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([simhash(t, words) for t in batch.column(2).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(fps)],
                                             ["doc_id", "text_key", "fp"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), text.alias("text")).mapInArrow(
        run, "doc_id long, text_key long, fp long")


def split_tree(sample: np.ndarray, part: np.uint64, depth: int) -> tuple | None:
    """A vantage-point tree ``(pivot, radius, inside, outside)``; None is a shard."""
    if depth == 0 or len(sample) < 2:
        return None
    pivot = sample[len(sample) // 2]
    far = np.bitwise_count((sample ^ pivot) & part)
    radius = int(np.median(far))
    if radius == far.max():
        radius -= 1
    if radius < 0:
        return None
    return pivot, radius, split_tree(sample[far <= radius], part, depth - 1), split_tree(
        sample[far > radius], part, depth - 1)


def bit_parts(rows: int, max_bits: int) -> list[np.uint64]:
    """Masks of which two fingerprints within ``max_bits`` bits agree in at least one.

    For more fingerprints than one part can tell apart, a mask joins two or more
    parts: of ``max_bits + n`` parts, n agree.
    """
    masks = [2**64 - 1]
    for joined in count(1):
        total = max_bits + joined
        if joined > 1 and math.comb(total, joined) > COPIES:
            break
        cuts = [64 * i // total for i in range(total + 1)]
        masks = [sum(some) for some in combinations([(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])], joined)]
        if rows >> min(m.bit_count() for m in masks) <= SHARD_ROWS:
            break
    return [np.uint64(m) for m in masks]


def route(tree: tuple | None, part: np.uint64, fps: np.ndarray, rows: np.ndarray,
          shard: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """``(shard, rows)``: where the tree of a part sends each row."""
    if not len(rows):
        return
    if tree is None:
        yield shard, rows
        return
    pivot, radius, inside, outside = tree
    near = np.bitwise_count((fps[rows] ^ pivot) & part) <= radius
    yield from route(inside, part, fps, rows[near], 2 * shard)
    yield from route(outside, part, fps, rows[~near], 2 * shard + 1)


def forest(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest linked index of each of ``size`` points; the links come in blocks."""
    root = np.arange(size)
    for a, b in pairs:
        while len(a):
            ra, rb = root[a], root[b]
            open_ = ra != rb
            a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root[root] != root).any():
                root = root[root]
    return root


def near_pairs(fps: np.ndarray, mine: np.ndarray, guests: np.ndarray, part: np.uint64, slack: int,
               max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between ``mine`` and ``guests`` (indexes), found by splitting around vantage points."""
    if not len(mine) or not len(guests):
        return
    if len(mine) > LEAF_ROWS:
        tree = split_tree(fps[mine], part, 1)
        if tree is not None:
            pivot, radius, _, _ = tree
            m, g = (np.bitwise_count((fps[x] ^ pivot) & part).astype(np.int64) for x in (mine, guests))
            yield from near_pairs(fps, mine[m <= radius], guests[g <= radius + slack], part, slack, max_bits)
            yield from near_pairs(fps, mine[m > radius], guests[g > radius - slack], part, slack, max_bits)
            return
        if part != ALL_BITS:  # alike in this part: go on with whole fingerprints
            yield from near_pairs(fps, mine, guests, ALL_BITS, max_bits, max_bits)
            return
    step = max(1, BLOCK // len(mine))
    for at in range(0, len(guests), step):
        some = guests[at:at + step]
        g, m = np.nonzero(np.bitwise_count(fps[some][:, None] ^ fps[mine][None, :]) <= max_bits)
        links = some[g] != mine[m]
        if links.any():
            yield some[g[links]], mine[m[links]]


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct ``fp`` within ``max_bits`` bits of each other.

    Each shard returns a spanning forest of its links, not all pairs, so a
    crowd of near copies costs one edge for each of its fingerprints.
    """
    rows = prints.count()
    sample = prints.orderBy(F.xxhash64("fp"), "fp").limit(BOUNDARY_SAMPLE).collect()
    sample = np.array([r.fp for r in sample], np.int64).view(np.uint64)
    parts = bit_parts(rows, max_bits)
    depth = math.ceil(math.log2(max(rows / SHARD_ROWS, 1)))
    # Trees from the sample end at about one row a shard; the part's own bits split the shards further.
    deepest = BOUNDARY_SAMPLE.bit_length() - 1
    trees, splits = [split_tree(sample, part, min(depth, deepest)) for part in parts], 1 << max(0, depth - deepest)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for k, part in enumerate(parts):
                shard = np.zeros(len(fps), np.int64)
                for number, idx in route(trees[k], part, fps, np.arange(len(fps))):
                    shard[idx] = number
                split = ((fps & part) % np.uint64(1_000_003) % np.uint64(splits)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(fps), k)), pa.array(shard), pa.array(split),
                                                  pa.array(fps.view(np.int64))], ["part", "shard", "split", "fp"])

    def match(key: tuple, shard: pa.Table) -> pa.Table:
        fps = shard.column("fp").to_numpy().view(np.uint64)
        every = np.arange(len(fps))
        root = forest(len(fps), near_pairs(fps, every, every, parts[key[0].as_py()], 0, max_bits))
        hung = np.flatnonzero(root != every)
        return pa.table({"a": fps[hung].view(np.int64), "b": fps[root[hung]].view(np.int64)})

    return (prints.select("fp").mapInArrow(deal, "part long, shard long, split long, fp long")
            .groupBy("part", "shard", "split").applyInArrow(match, "a long, b long"))


def near_groups(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id it is linked to.

    Returns ``doc_id, fingerprint, component_id, text_key, root``; ``root`` tells groups apart
    even where a doc_id is repeated.  Fingerprints link
    when at most ``max_bits`` bits differ, directly or through others.  A text
    without words, or null, has fingerprint zero and links like any other.
    Rows without a doc_id take part, but give no component its id.  An empty
    table gives an empty result; other columns are ignored.
    """
    prints = materialize(fingerprints(docs, words))
    nodes = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("least")))
    linked = connected_components(links(nodes, max_bits))
    named = nodes.join(linked, nodes.fp == linked.node, "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("root"))
    named = named.join(named.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return prints.join(named.select("fp", "component_id", "root"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_key", "root")


def drop_near_copies(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row, the smallest doc_id, for each group of near copies.

    Of a group in which no row has an id, the row with the smallest text hash stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first")
    winners = near_groups(docs, words, max_bits).groupBy("root").agg(first)
    return keep_rows(docs, winners.select("first.doc_id", "first.text_key"))
