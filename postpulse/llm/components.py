"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the least node in its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
    linked = both.where("low > high").join(least, "high")
    return linked.select(F.col("low").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its neighbours below it to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least")
    return moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
        least.select("high", F.col("least").alias("low"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node of ``edges`` (columns ``a`` and ``b``), as ``node``, ``component``.

    Only minima are gathered at a node, so one with very many links is no
    burden. Each round is stored in the checkpoint folder. Nodes that are their own
    component's least are left out.
    """
    current = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        current = _small_star(_large_star(current).distinct()).distinct().checkpoint()
