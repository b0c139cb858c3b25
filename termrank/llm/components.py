"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termrank.llm.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node is tied to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are tied to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()


def components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, any orientation) but the smallest of each component.

    The component is its smallest node. The number of rounds grows with the
    logarithm of the graph; each round's edges are stored, and only a count and
    a checksum reach Spark's driver.
    """
    pairs = edges.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    current, at, before = scratch.store(pairs, f"{name}-0"), 0, None
    while True:
        mark = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if tuple(mark) == before or mark[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = tuple(mark)
        current = scratch.store(_small_star(_large_star(current)), f"{name}-{at + 1}")
        scratch.drop(f"{name}-{at}")
        at += 1
