"""Approximate counts and quantiles for dashboards over very large histories.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna sketches (``percentile_approx``); both merge
partial sketches across partitions, so memory per group is fixed however
many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_start
from ledgerlens.functions.percentiles import count_percentiles
from ledgerlens.operators.balances import month_end_balances_dense
from ledgerlens.operators.nodes import node_tenure, with_region_names

# Relative standard deviation of the distinct-count sketch: 1%, so an error of
# 5% is five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10000


def approx_customers_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Estimated distinct customers per region name (HyperLogLog++, 1% standard error)."""
    labelled = with_region_names(nodes.select("region_id", "customer_id"), regions)
    return (labelled.groupBy("region_name")
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long").alias("number_of_customers")))


def approx_monthly_active_customers(txns: DataFrame) -> DataFrame:
    """Estimated distinct customers with any ledger row, per month."""
    return (txns.groupBy(month_start("txn_date").alias("txn_month"))
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long").alias("number_of_customers")))


def approx_tenure_percentiles_by_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """50th, 80th and 95th percentile of node tenure per known region, each within 1 % of the wanted rank.

    Tenures are whole days, so counts per distinct tenure stay small however long the history is.
    """
    stats = count_percentiles(node_tenure(nodes), ["region_id"], "number_of_days", (50, 80, 95))
    return regions.select("region_id").join(stats, "region_id", "left")


def approx_balance_quantiles(txns: DataFrame, horizon=None) -> DataFrame:
    """Per month end: exact customer count and approximate 50th, 90th and 99th percentile balance."""
    dense = month_end_balances_dense(txns, horizon)
    return (dense.groupBy("end_of_month")
            .agg(F.count("*").alias("number_of_customers"),
                 F.percentile_approx("closing_balance", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
            .select("end_of_month", "number_of_customers",
                    *[F.col("q").getItem(i).cast("long").alias(n) for i, n in enumerate(["q50", "q90", "q99"])]))
