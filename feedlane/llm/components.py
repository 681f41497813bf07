"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from feedlane.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (two bigint columns ``a``, ``b``).

    The component is its smallest node.  Each round hangs every node's larger
    neighbours, then its smaller ones, onto the smallest node next to it, until
    every component is one star.  Hubs are safe: the smallest neighbour is a
    partial aggregate, and the joins may be split by skew.  Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    stars = materialize(_downward(edges, "a", "b"))
    state = _digest(stars)
    while True:
        both = stars.select("hi", "lo").union(stars.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("root"))
        hung = _downward(both.join(least, "hi").filter("lo > hi"), "lo", "root")
        least = hung.groupBy("hi").agg(F.min("lo").alias("root"))
        stars = materialize(_downward(hung.join(least, "hi").select("lo", "root").union(least.select("hi", "root")),
                                      "lo", "root"))
        before, state = state, _digest(stars)
        if state == before:
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                stars.select("lo", "lo").distinct())


def _downward(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).filter("hi > lo").distinct()


def _digest(edges: DataFrame) -> tuple:
    """Count and order-free hash of an edge set."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")),
                           F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))).first())
