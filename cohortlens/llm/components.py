"""Connected components of an edge table, by alternating star contractions.

Each step replaces a node's edges by edges to the smallest node around it, so the number of
edges never grows and a component becomes a star within a few steps, however many members
it has. The smallest neighbour is a pre-aggregated minimum, and the edges join it from a
written table, so Spark can split a node with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``, longs), where
    component is the smallest node of its component. Direction, repeated edges, loops and
    edges with a null end don't matter; a node whose only edge is a loop is left out."""
    edges = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                     (F.col("a").isNotNull() & F.col("b").isNotNull()).alias("whole"))
        .where("whole and a > b").select("a", "b").distinct(), "edges")
    before = None
    while True:
        edges = _point_neighbours_at_smallest(edges)
        edges = _point_down_at_smallest(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now


def _point_neighbours_at_smallest(edges: DataFrame) -> DataFrame:
    """Each larger neighbour of a node gets an edge to the smallest node around that node."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = materialize(both.groupBy("a").agg(F.min("b").alias("least"))
                           .select("a", F.least("a", "least").alias("least")), "smallest")
    return materialize(both.where("b > a").join(smallest, "a")
                       .select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .distinct(), "edges")


def _point_down_at_smallest(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours get edges to the smallest of them."""
    smallest = materialize(edges.groupBy("a").agg(F.min("b").alias("least")), "smallest")
    moved = edges.join(smallest, "a").where("b > least").select(F.col("b").alias("a"),
                                                                F.col("least").alias("b"))
    return materialize(moved.unionByName(smallest.select("a", F.col("least").alias("b")))
                       .distinct(), "edges")
