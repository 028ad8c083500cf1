"""How the customer base develops: cohorts of new customers, and distinct customers over any span of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import floor_zero, month_start
from ledgerlens.operators.balances import dense_months

#: Log of the registers in a stored sketch: 16,384 give a standard error under 1 %.
SKETCH_SIZE = 14


def customer_retention_by_cohort(txns: DataFrame) -> DataFrame:
    """For each month's new customers, and every month since: how many are active, and the storage they need.

    Month-end balances are carried through idle months, so each customer has a row in
    every month since its first, and the table of cohorts and months needs no filling.
    """
    months = dense_months(txns).withColumn("txn_month", month_start("end_of_month"))
    months = months.withColumn("cohort_month", F.min("txn_month").over(Window.partitionBy("customer_id")))
    return (months.groupBy("cohort_month", "txn_month")
            .agg(F.count("*").alias("cohort_customers"), F.count_if("active").alias("active_customers"),
                 F.sum(floor_zero("closing_balance")).alias("data_allocated"))
            .select("cohort_month", "txn_month", "cohort_customers", "active_customers",
                    (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "data_allocated"))


def monthly_customer_sketches(txns: DataFrame) -> DataFrame:
    """One sketch per month of the customers with a ledger row in it. Repeated rows leave it as it is."""
    return txns.groupBy(month_start("txn_date").alias("txn_month")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers"))


def merged_sketches(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Stored monthly sketches brought up to date with those of rows added later."""
    return stored.unionByName(added).groupBy("txn_month").agg(F.hll_union_agg("customers").alias("customers"))


def customers_over_spans(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers for every pair of a first and a last month, from monthly sketches alone.

    The tables joined here have one row per month. Every sketch goes in twice, as an
    estimate depends on the stored registers alone only once sketches were merged;
    otherwise rows added later could shift it.
    """
    spans = sketches.select(F.col("txn_month").alias("from_month")).join(
        sketches.select(F.col("txn_month").alias("to_month")), F.col("from_month") <= F.col("to_month"))
    return (spans.join(sketches, F.col("txn_month").between(F.col("from_month"), F.col("to_month")))
            .select("from_month", "to_month", F.explode(F.array("customers", "customers")).alias("customers"))
            .groupBy("from_month", "to_month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("number_of_customers")))
