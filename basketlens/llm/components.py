"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import materialize


def _towards_least(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or its smaller) neighbours to the least node next to it."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        both = both.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    # Sums up within each task first, so a node with very many neighbours is no burden.
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    near = both.join(least, "u")
    moved = near.where("v > u") if large else near.select(F.explode(F.array("u", "v")).alias("v"), "m")
    return moved.where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of ``edges`` (columns a, b; loops and repeats allowed) with the least node of their component.

    Columns ``node`` and ``component``; the least node itself has no row. Each
    round ends in the shared checkpoint folder; rounds grow with the logarithm
    of the longest path.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = materialize(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        edges = materialize(_towards_least(_towards_least(edges, large=True), large=False))
