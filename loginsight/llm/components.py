"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginsight.llm.storage import settle


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _stars(neighbours: DataFrame) -> DataFrame:
    """Each node's least neighbour, itself included."""
    return neighbours.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``: long) to the smallest node that it reaches.

    Each pass hangs a node's larger neighbours, then its smaller ones, below
    its least neighbour. A component becomes one star after a number of passes
    that grows with the logarithm of its size. No node's neighbours are ever
    gathered in one row. Nulls and self-links are ignored; a node without a
    link to another is absent. Returns ``node`` and ``component``.
    """
    edges = settle(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        around = _both_ways(edges)
        large = around.join(_stars(around), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = large.where("a > b")
        least = _stars(down)
        small = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        edges = settle(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
