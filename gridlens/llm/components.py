"""Connected components of a graph held as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.common import cut


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction: link each node's larger (or smaller) neighbours to the least node around it."""
    around = edges if larger else edges.where(F.col("b") < F.col("a"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = around.join(least, "a")
    if larger:
        return linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return linked.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(own)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node reachable) for every node of the edges ``a``-``b`` (long).

    Direction, repeats and self-edges don't matter.  Each round is checkpointed; the number of rounds
    grows with the logarithm of the longest chain, and no group is gathered in one place.
    """
    current = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, larger=True).distinct()
        current = cut(_star(large, larger=False).distinct())
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
