"""Connected components of a large graph, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.plans.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (u, v: long) with the smallest node they reach.

    Returns (node, component) for every node with an edge to another node.  Each round hangs the
    larger neighbours of every node, then the smaller ones, below its smallest neighbour, until
    all edges point at the smallest node of their component; the number of rounds grows with the
    logarithm of the graph's size.  A node with very many neighbours is one row per task in the
    grouped minima and a splittable key in the joins.
    """
    edges = materialize(_down(edges), "component-edges")
    while True:
        ways = edges.union(edges.select("v", "u"))
        least = ways.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        large = _down(ways.where("v > u").join(least, "u").select("v", "least"))
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = _down(large.join(least, "u").select("v", "least").union(least))
        after = materialize(small, "component-edges")
        if _sum(after) == _sum(edges):
            return after.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                after.select("v", "v").distinct())
        edges = after


def _down(pairs: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``u`` to the smaller node ``v``."""
    a, b = (F.col(pairs.columns[k]) for k in (0, 1))
    return pairs.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()


def _sum(edges: DataFrame) -> tuple:
    return tuple(edges.select(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
