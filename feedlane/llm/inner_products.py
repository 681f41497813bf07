"""The largest inner products of query vectors, found exactly without multiplying every pair in full.

Vectors lie in order of descending length.  A block of queries is turned by its
own singular vectors, so that most of a product lies in the first coordinates.
Products are summed over a few coordinates at a time; what the rest can still
add is bounded by the lengths of both rests (Cauchy-Schwarz), and queries and
vectors that cannot reach a query's k-th best are left out of the next sum.
What remains is multiplied once more in whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from feedlane.session import materialize

#: Numbers in one block of queries, which every task holds: 32 MB.
BLOCK_NUMBERS = 2**22
#: The longest vectors, which give every query its first k-th best.
FIRST = 4096
#: Queries and vectors multiplied at a time.
TILE = 1024
FOUND = "query long, query_id long, vec_id long, score long"


def matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Integer vectors as rows of one matrix, short ones filled with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


class Queries:
    """A block of queries: their numbers, their turned form and the best found so far."""

    def __init__(self, table: pa.Table, width: int):
        rows = table.combine_chunks()
        self.row, self.vec_id = (rows[c].to_numpy() for c in ("row", "vec_id"))
        lists = rows["vector"]
        self.exact = matrix(lists.chunk(0) if lists.num_chunks else pa.array([], lists.type), width)
        wide = self.exact.astype(float)
        self.turn = np.linalg.eigh(wide.T @ wide)[1][:, ::-1]  # strongest directions first
        self.steps = sorted({-(-width // part) for part in (8, 4, 2, 1)})
        self.turned, self.rests = self.split(wide)
        self.floor = np.full(len(self.row), -np.inf)

    def split(self, wide: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Turned vectors, and the length of what is left of each after every step."""
        turned = wide @ self.turn
        squares = np.cumsum((turned**2)[:, ::-1], axis=1)[:, ::-1]
        rests = [squares[:, s] if s < turned.shape[1] else np.zeros(len(turned)) for s in (0, *self.steps)]
        return turned, np.sqrt(rests).T

    def reach(self, mine: np.ndarray, turned: np.ndarray, rests: np.ndarray, floor: np.ndarray):
        """Queries of ``mine`` and vectors that may still have a product of at least ``floor``."""
        theirs = np.flatnonzero(mine.size and self.rests[mine, 0].max() * rests[:, 0] * (1 + 1e-9) >= floor.min())
        total, begin = np.zeros((len(mine), len(theirs))), 0
        for level, end in enumerate(self.steps, 1):
            total += self.turned[mine, begin:end] @ turned[theirs, begin:end].T
            slack = 1e-9 * np.outer(self.rests[mine, 0], rests[theirs, 0])  # rounding
            alive = total + np.outer(self.rests[mine, level], rests[theirs, level]) + slack >= floor[:, None]
            some, any_of = alive.any(axis=1), alive.any(axis=0)
            mine, floor, theirs, total, begin = mine[some], floor[some], theirs[any_of], total[some][:, any_of], end
        return mine, theirs

    def products(self, mine: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Exact products; doubles hold every partial sum exactly while the lengths allow it."""
        a, b = self.exact[mine], vectors
        if a.size and b.size and np.linalg.norm(a.astype(float), axis=1).max() * np.linalg.norm(b.astype(float), axis=1).max() < 2**53:
            return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
        return a @ b.T


def best(found: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """The k first (query, score, vec_id) of each query: highest score, then smallest id."""
    query, score, vec_id = found
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    order = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
    return tuple(x[order] for x in found)


def search(queries: Queries, k: int):
    """A function for mapInArrow: the k best of each query among the vectors of a partition, longest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor, none = queries.floor.copy(), np.zeros(0, np.int64)
        tiles = [np.arange(a, min(a + TILE, len(floor))) for a in range(0, len(floor), TILE)]
        found = [(none, none, none) for _ in tiles]
        for batch in batches:
            for at in range(0, len(batch), TILE):
                part = batch.slice(at, TILE)
                row, vec_id = (part.column(c).to_numpy() for c in ("row", "vec_id"))
                vectors = matrix(part.column("vector"), queries.exact.shape[1])
                turned, rests = queries.split(vectors.astype(float))
                for t, tile in enumerate(tiles):
                    mine, theirs = queries.reach(tile, turned, rests, floor[tile])
                    if not mine.size or not theirs.size:
                        continue
                    score = queries.products(mine, vectors[theirs])
                    counts = queries.row[mine][:, None] != row[theirs]
                    least = floor[mine]
                    if len(theirs) > k:  # one of k + 1 may be the query itself
                        least = np.maximum(least, np.partition(score, -k - 1, axis=1)[:, -k - 1])
                    q, v = np.nonzero(counts & (score >= least[:, None]))
                    new = (mine[q], score[q, v], vec_id[theirs[v]])
                    found[t] = best(tuple(map(np.concatenate, zip(found[t], new))), k)
                    full, last = np.unique(found[t][0][::-1], return_index=True)
                    enough = np.bincount(found[t][0], minlength=len(floor))[full] == k
                    floor[full[enough]] = np.maximum(floor[full[enough]], found[t][1][::-1][last[enough]])
        for query, score, vec_id in found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (queries.row[query], queries.vec_id[query], vec_id, score)],
                ["query", "query_id", "vec_id", "score"])
    return run


def top_products(vectors: DataFrame, asks: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row that ``asks`` selects.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers.  Returns
    ``query_id, rank, vec_id, score``, ranks from 1; equal scores rank by the
    smaller ``vec_id``.  A row is never its own neighbour; other rows with its id
    are.  Each of several query rows with one id gets its own ranks.  With fewer
    than ``k`` other rows, all are returned.  Rows without an id, null vectors
    and vectors with a null take no part; a shorter vector counts as filled with zeros.  Scores must fit
    into 64 bits.  Other columns are ignored; an empty table gives no rows.

    Queries are searched in blocks of bounded size, one pass over the vectors
    for each block.
    """
    spark = vectors.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())).select(
        "vec_id", F.col("vector").cast("array<long>").alias("vector"),
        F.coalesce(asks, F.lit(False)).alias("asks"), squares.alias("squares"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(usable.repartitionByRange(parts, F.desc("squares"), F.xxhash64("vec_id"))
                       .sortWithinPartitions(F.desc("squares"))
                       .withColumn("row", F.monotonically_increasing_id()))
    count, width = rows.agg(F.count_if("asks"), F.max(F.size("vector"))).first()
    width = max(1, width or 0)
    blocks = -(-count * width // BLOCK_NUMBERS)
    found = [spark.createDataFrame([], FOUND)]
    for block in range(blocks):
        chosen = rows.filter(F.col("asks") & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == block))
        queries = Queries(chosen.select("row", "vec_id", "vector").toArrow(), width)
        plain = rows.select("row", "vec_id", "vector")
        first = plain.orderBy("row").limit(FIRST).mapInArrow(search(queries, k), FOUND).toArrow()
        at = np.searchsorted(np.sort(queries.row), first["query"].to_numpy())
        at, score = np.argsort(queries.row)[at], first["score"].to_numpy()
        full = np.bincount(at, minlength=len(queries.row)) == k
        np.minimum.at(lowest := np.full(len(full), np.inf), at, score)
        queries.floor[full] = lowest[full]
        found.append(materialize(plain.mapInArrow(search(queries, k), FOUND)))
    every = found[0]
    for part in found[1:]:
        every = every.union(part)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (every.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
