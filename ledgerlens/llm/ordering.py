"""Gapless positions of rows in sorted order, without sorting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage


def number_in_order(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place`` (0, 1, ... within each ``group``, by ``order``, nulls first) and ``width`` (the group's rows).

    Rows are range-partitioned and sorted, so a group that holds most rows
    spreads over many tasks. Each task numbers its own rows; a table with one
    row per task and group says where each task's share of a group begins.
    Rows that are equal in every given column are interchangeable. ``group``
    must not be null.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # These ids rise with the partition and, inside it, with the row.
    numbered = cut_lineage(ordered.withColumn("row_id", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("part", F.shiftright("row_id", 33))
    shares = numbered.groupBy(group, "part").agg(F.min("row_id").alias("first_id"), F.count("*").alias("held"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shares.select(
        group, "part", (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first_id")).alias("shift"),
        F.sum("held").over(whole).alias("width"))
    return numbered.join(starts, [group, "part"]).withColumn("place", F.col("row_id") + F.col("shift")).drop("part", "row_id", "shift")
