"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``: long).

    Alternates two steps until nothing changes: every node first hangs its
    larger neighbours, then itself and its smaller ones, on the smallest node it
    knows. Paths shrink by half or better each time.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        edges = _hang(both, both.where("v > u"))
        edges = cut_lineage(_hang(edges, edges.unionByName(edges.select(F.col("u"), F.col("u").alias("v")))).select(
            F.col("u").alias("a"), F.col("v").alias("b")))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now


def _hang(known: DataFrame, moved: DataFrame) -> DataFrame:
    """Link each ``v`` of ``moved`` to the smallest of its ``u`` and all that ``known`` links to ``u``."""
    least = known.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("root"))
    return (
        moved.join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v")).where("u <> v").distinct()
    )
