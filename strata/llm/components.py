"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.store import materialize


def _are_stars(edges: DataFrame) -> bool:
    """Whether each component is a star around its smallest node: nodes with a smaller neighbour have no other."""
    neighbours = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    return neighbours.filter("m < a AND n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns a and b): node, component.

    Alternates two star operations that hang every node's neighbours on the
    smallest of them, until each component is a star around its smallest node.
    Only minima and joins are used, so a node with many edges needs no list of
    its neighbours. Nodes without an edge to another node do not appear.
    """
    edges = materialize(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(edges.distinct(), "edges")  # a > b in every row
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").union(least)
        edges = materialize(edges.distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
