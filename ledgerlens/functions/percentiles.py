"""The bank's rank-based percentile, computed from a value histogram.

For a group of n values, value v's rank share is (number of values below v)
/ (n - 1). The p-th percentile is the smallest value whose rank share, rounded
half up to two decimals, is at least p / 100; it is NULL when n < 2 or no
value qualifies. This equals the smallest v with ``percent_rank`` rounded to
two places reaching p / 100.

For whole-number p the rounding test is exact in integers:
round(b / (n - 1), 2) >= p / 100  <=>  200 * b >= (2p - 1) * (n - 1).

Scale: values are first counted per (group, value). Windows then run over the
histogram, whose size is bounded by the number of distinct values, so a
group that owns most rows costs no more than a small one.
"""

from __future__ import annotations

from typing import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_share_percentiles(df: DataFrame, keys: list[str], value: str,
                           percents: Iterable[int] = (50, 80, 95),
                           extra_aggs: Callable[[], list] | None = None) -> DataFrame:
    """Per group: ``perc_{p}th`` for each p, plus any ``extra_aggs`` over the
    histogram (columns ``value`` and ``cnt``)."""
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*keys, F.col(value).alias("value")).agg(F.count("*").alias("cnt")))
    group = Window.partitionBy(*keys)
    ordered = group.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (hist.withColumn("below", F.coalesce(F.sum("cnt").over(ordered), F.lit(0)))
              .withColumn("n", F.sum("cnt").over(group)))
    aggs = []
    for p in percents:
        qualifies = (F.col("n") >= 2) & (
            F.col("below").cast("decimal(38,0)") * 200
            >= (F.col("n") - 1).cast("decimal(38,0)") * (2 * int(p) - 1))
        aggs.append(F.min(F.when(qualifies, F.col("value"))).alias(f"perc_{p}th"))
    if extra_aggs is not None:
        aggs.extend(extra_aggs())
    return ranked.groupBy(*keys).agg(*aggs)


def count_percentiles(df: DataFrame, keys: list[str], value: str, percents: Iterable[int], band: float = 0.01) -> DataFrame:
    """Per group: ``perc_{p}th``, a value whose count of values at or below it lies within ``band`` of
    the wanted share of n, the nearest such value; where ties leave none, the smallest value beyond.

    Works on counts per distinct value, like :func:`rank_share_percentiles`.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count("*").alias("cnt"))
    group = Window.partitionBy(*keys)
    ranked = hist.withColumn("upto", F.sum("cnt").over(
        group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn("n", F.sum("cnt").over(group))
    aggs = []
    for p in percents:
        target = F.ceil(F.col("n") * int(p) / 100)
        distance = F.abs(F.col("upto") - target)
        near = F.min(F.when(distance <= band * F.col("n"), F.struct(distance.alias("distance"), "value")))["value"]
        beyond = F.min(F.when(F.col("upto") >= target, F.col("value")))
        aggs.append(F.coalesce(near, beyond).alias(f"perc_{p}th"))
    return ranked.groupBy(*keys).agg(*aggs)
