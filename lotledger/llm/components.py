"""Connected components of an edge table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.session import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours on one side (larger or smaller) to its smallest neighbour."""
    both = edges.union(edges.select("b", "a")) if large else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if large:
        return moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; a component is named by its smallest node.

    ``edges`` has two id columns, in either order; edges with a null end and
    loops count as none. Large-star and small-star steps alternate until no
    edge moves. Each step first aggregates by node, so a node with very many
    edges never gathers them in one task. Steps are written to the shared
    work folder, which cuts the lineage.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges, before = materialize(spark, edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        moved = _star(edges, large=True).distinct()
        moved = _star(moved, large=False).where("a != b").distinct()
        edges = materialize(spark, moved, "edges")
