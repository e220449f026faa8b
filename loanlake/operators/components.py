"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.lake import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    lowest = edges.select(F.explode(F.array("a", "b")).alias("node"), "b").groupBy("node").agg(F.min("b").alias("low"))
    return edges.join(lowest, F.col("b") == F.col("node")).select("a", F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b")


def _only_stars(edges: DataFrame) -> bool:
    """Whether no node with a smaller neighbour has another edge."""
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node"), "a").groupBy("node").agg(
        F.count_if(F.col("node") == F.col("a")).alias("up"), F.count("*").alias("all"))
    return nodes.where("up > 0 and all > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of edges (a, b) of longs with the smallest node of their component.

    Alternates large-star and small-star steps, which turn every component into
    a star around its smallest node in a few rounds whatever its diameter.
    Each step is stored, so that the next one's plan stays small.
    Returns (node, component) for every node that has an edge to another node.
    """
    a, b = edges.columns
    # The larger node comes first in every edge.
    edges = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), "edges")
    while not _only_stars(edges):
        edges = stored(_small_star(stored(_large_star(edges), "edges")).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
