"""Connected components of an edge table, by alternating large-star and small-star steps.

A large-star step links every neighbour above a node to the smallest node of
its neighbourhood; a small-star step does so for the neighbours below it.
The edges become one star per component in a number of rounds that grows with
the logarithm of the longest path. Each step is one aggregate with map-side
combining and one equi-join, so a node with very many neighbours is combined
before the shuffle and split by the skew join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfscope.session import Workspace


def _large_star(edges: DataFrame) -> DataFrame:
    turned = F.struct(F.col("peer").alias("node"), F.col("node").alias("peer"))
    both = edges.select(F.inline(F.array(F.struct("node", "peer"), turned)))
    least = both.groupBy("node").agg(F.min("peer").alias("low"))
    least = least.select("node", F.least("node", "low").alias("low"))
    up = both.filter(F.col("peer") > F.col("node")).join(least, "node")
    return up.select(F.col("peer").alias("node"), F.col("low").alias("peer")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("peer").alias("low"))
    moved = edges.join(least, "node").filter(F.col("peer") > F.col("low"))
    moved = moved.select(F.col("peer").alias("node"), F.col("low").alias("peer"))
    return moved.unionByName(least.select("node", F.col("low").alias("peer"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "peer"))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the two-column ``edges``; component is the smallest node reachable.

    Edges have no direction; loops and repeated edges change nothing, and an
    edge with a null end is ignored. Every round is written to shared storage
    and the round before it removed.
    """
    a, b = edges.columns
    work = Workspace(edges.sparkSession, "components")
    whole = edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    first = work.store(whole.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("peer")).distinct())
    stars, mark = work.store(first.filter("node > peer")), None
    while mark != (now := _fingerprint(stars)):
        mark = now
        after = work.store(_small_star(_large_star(stars)))
        work.drop(stars)
        stars = after
    roots = first.select(F.explode(F.array("node", "peer")).alias("node")).distinct()
    return roots.join(stars, "node", "left").select("node", F.coalesce("peer", "node").alias("component"))
