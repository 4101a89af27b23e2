"""Connected components of an undirected graph given as an edge DataFrame.

Implements the alternating large-star / small-star algorithm of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each
round is a few grouped minimums and joins; the number of rounds grows
logarithmically with the graph size. Edges are written every round to
cut the lineage, so a lost executor only recomputes one round.

Between rounds every edge leads from a larger node ``a`` to a smaller one ``b``,
once, so that a round needs few shuffles and the driver keeps little about each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.joins import by_shuffle
from repolens.sinks.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node, attached to the smallest of the node and its neighbours."""
    ends = edges.select(F.col("b").alias("b"), F.col("b").alias("m")).union(edges.select(F.col("a").alias("b"), F.col("b").alias("m")))
    low = ends.groupBy("b").agg(F.min("m").alias("m"))
    return edges.join(by_shuffle(low), "b").select("a", F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node's smaller neighbours and the node itself, attached to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(by_shuffle(low), "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(low.toDF("a", "b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges, whatever their order."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Map every node that has an edge to the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` (same type, comparable). Returns
    ``node, root``; a root maps to itself.
    """
    current = stored(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = _digest(current)
    for _ in range(max_rounds):
        if not before[0]:
            break
        current = stored(_small_star(_large_star(current)), "edges")
        after = _digest(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root"))
    return nodes.union(roots).groupBy("node").agg(F.min("root").alias("root"))
