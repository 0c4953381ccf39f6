"""Connected components of an undirected graph given as pairs of node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bistro.session import cut_lineage


def _to_smallest(links: DataFrame) -> DataFrame:
    """For links (node, other): each node's smallest neighbour, itself included, beside every link."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least.select("node", F.least("node", "least").alias("least")), "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has bigint columns (a, b); the result has one row (node, component) for every node
    of an edge to another node, the component being its smallest node.

    Large-star and small-star steps alternate: each hangs neighbours on the smallest node around, so
    the number of rounds grows with the logarithm of the largest component. A node's neighbours are
    never gathered: the minimum is an aggregate, joined back. Every round is checkpointed.
    Null ends and loops link nothing.
    """
    edges = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _to_smallest(large)
        stars = small.select(F.col("other").alias("a"), F.col("least").alias("b")).union(small.select("node", "least"))
        edges = cut_lineage(stars.where("a != b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
