"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stage


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at each node's smallest neighbour (or itself).

    ``larger`` moves a node's larger neighbours, otherwise its smaller ones;
    either keeps every component connected.
    """
    if larger:
        sides = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = sides.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = sides.join(least.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
    return moved.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; component is its smallest reachable node.

    Alternates large-star and small-star steps until every node points at its
    root. Each step is a join and two aggregations, all by shuffle; nothing is
    gathered on the driver but one checksum a step. Edges with a null end and self-loops are
    ignored. An empty table gives an empty one.
    """
    pairs = edges.where("a is not null and b is not null and a <> b")
    now = stage(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    checksum = (F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    seen = now.agg(*checksum).first()
    while seen[0]:
        now = stage(_stars(_stars(now, True), False), "stars")
        sums = now.agg(*checksum).first()
        if sums == seen:
            break
        seen = sums
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
