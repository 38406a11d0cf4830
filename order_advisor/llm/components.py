"""Connected components of a graph of links, by star operations on its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_advisor.sources.writers import stage_new


def _star(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link nodes to the least node around them instead of to each other.

    Upwards, each node passes its greater neighbours on to its least one; otherwise it
    passes itself and its lesser neighbours on. Both keep the components as they are.
    """
    links = edges.union(edges.select(F.col("low"), F.col("high")).toDF("high", "low")) if upwards else edges
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select("high", F.least("high", "least").alias("least"))
    moved = links.join(least, "high").select(F.col("low").alias("node"), "high", "least")
    if upwards:
        moved = moved.where(F.col("node") > F.col("high")).select("node", "least")
    else:
        moved = moved.select("node", "least").union(least.select("high", "least"))
    return moved.where(F.col("node") != F.col("least")).select(
        F.col("node").alias("high"), F.col("least").alias("low")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of
    ``edges`` (two columns) that is not a root itself. Links to itself are ignored."""
    a, b = edges.columns
    edges = stage_new(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        "links",
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.toDF("node", "root")
        state = now
        edges = stage_new(_star(_star(edges, upwards=True), upwards=False), "links")
