"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.scratch import Scratch


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the smallest of its neighbourhood."""
    ways = _both_ways(edges)
    least = ways.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return ways.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component) for every node of `edges` (columns u and v); a component is named by its smallest id.

    Edges may repeat, run either way or join a node to itself. Every step
    leaves at most as many edges as before and is written to the shared
    folder. It ends when both steps leave the edges unchanged: each node is
    then linked to the smallest id it can reach and to nothing else.
    """
    def mark(df: DataFrame) -> tuple:
        hashed = F.xxhash64("u", "v").cast("decimal(38,0)")
        return tuple(df.agg(F.count("*"), F.sum(hashed)).first())

    now = scratch.save(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                       .distinct())
    before, seen = None, mark(now)
    while seen != before:
        stepped = scratch.save(_small_star(_large_star(now)))
        scratch.discard(now)
        now, before, seen = stepped, seen, mark(stepped)
    roots = now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
