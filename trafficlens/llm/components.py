"""Connected components of a graph that no single machine has to hold.

Alternating star contractions: every node hands its larger neighbours to its smallest neighbour, then
its smaller ones. The edges end as stars around the smallest node of each component. Hubs are no
special case, as a node's neighbours are only ever reduced to their minimum, never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored


def _centres(edges: DataFrame, least: Column) -> DataFrame:
    """One row for each node; stored, so that Spark can split a hub's edges when they are joined with it."""
    return stored(edges.groupBy("high").agg(least.alias("centre")), "centres")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    centre = _centres(both, F.least("high", F.min("low")))
    return both.join(centre, "high").where("low > high").select(F.col("low").alias("high"), F.col("centre").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    centre = _centres(edges, F.min("low"))
    moved = edges.join(centre, "high").where("low <> centre").select(F.col("low").alias("high"), F.col("centre").alias("low"))
    return moved.union(centre.select("high", F.col("centre").alias("low")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and component (its smallest node) for every node of an edge list.

    The first two columns of `edges` are the ends, of one orderable type. Self-loops, repeated edges
    and nulls have no effect; a node with no other edges is absent from the result, and no edges give
    an empty table.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    held = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    held, before = stored(held, "edges"), None
    while True:
        held = stored(_small_star(_large_star(held).distinct()).distinct(), "edges")
        now = held.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20)"))).first()
        if now == before:
            return held.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                held.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = now
