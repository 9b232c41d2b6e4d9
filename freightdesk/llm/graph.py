"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdesk.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges(a, b)``; the root is the smallest node reachable.

    Each turn points every node's larger neighbours at its smallest one, then
    does the same for its smaller neighbours, until each component is a star
    around its root. The number of turns grows with the logarithm of the
    longest chain, and every turn is written, so lost executors cost one turn
    at most. Nodes without a link to another node are left out.
    """
    pairs = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _digest(pairs)) != before:
        pairs, before = materialize(_small_star(_large_star(pairs))), now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select("b", "b").distinct())


def _digest(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    others = pairs.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return lowest.select("a", F.col("low").alias("b")).union(others).distinct()
