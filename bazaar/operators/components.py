"""Connected components of an edge table of any size.

Large-star and small-star steps alternate: each node first points its larger
neighbours at the smallest node it knows, then its smaller ones. Every step is
a grouped minimum and a join with its stored result, so a node with very many
neighbours is combined map-side and its join partition can be split. Long chains shorten by about
half each round, and the loop ends when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.sources.workspace import broadcast_if_small, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; component is its smallest node.

    Edges are undirected; loops, repeats and edges with a null end are ignored,
    and a node that has only such edges is not returned.
    """
    current = stage(
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "edges",
    )
    mark = _fingerprint(current)
    while mark[0]:
        following = stage(_small_star(_large_star(current)), "edges")
        seen, mark = mark, _fingerprint(following)
        current = following
        if seen == mark:
            break
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(_stored(least), "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = _stored(edges.groupBy("a").agg(F.min("b").alias("m")))
    moved = edges.join(least, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _stored(least: DataFrame) -> DataFrame:
    """The smallest neighbours, written first: the join then has a shuffle of its own that can split a hub, or needs none."""
    return broadcast_if_small(stage(least, "least"), 16)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
