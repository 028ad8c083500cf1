"""The storage-allocation experiment: what each customer gets under its option, and whether the options differ.

Option 1 allocates the balance at the end of the previous month, option 2 the
mean balance of the last 30 days, any other option the current balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import floor_zero, month_start, signed_amount, trunc_div
from ledgerlens.operators.balances import current_balances
from ledgerlens.operators.nodes import current_node_assignment

AVERAGE_DAYS = 30
#: Standard errors on either side of a difference that a 95 % interval spans.
INTERVAL_ERRORS = 1.96


def customer_allocation_plan(ledger: DataFrame, groups: DataFrame, nodes: DataFrame, plan_month: DataFrame) -> DataFrame:
    """Storage of every customer of ``ledger`` in the month of ``plan_month`` (one row), and the node that holds it.

    ``ledger`` holds each transaction once. A row counts in the mean balance on
    every averaged day from its own date on, so one sum per customer gives the mean
    without a table of days.
    """
    amount, day, start = signed_amount(), F.col("txn_date"), F.col("plan_month")
    days_held = F.greatest(F.lit(0), F.least(F.lit(AVERAGE_DAYS), F.datediff(start, day)))
    sums = ledger.crossJoin(F.broadcast(plan_month)).groupBy("customer_id").agg(
        F.sum(amount).alias("now"),
        F.sum(F.when(day < start, amount).otherwise(0)).alias("month_end"),
        F.sum(amount * days_held).alias("day_sum"))
    option = F.col("option_id")
    allocated = (F.when(option == 1, F.col("month_end"))
                 .when(option == 2, trunc_div("day_sum", F.lit(AVERAGE_DAYS))).otherwise(F.col("now")))
    return (sums.join(groups.select("customer_id", "option_id"), "customer_id", "left")
            .join(current_node_assignment(nodes).select("customer_id", "region_id", "node_id"), "customer_id", "left")
            .select("customer_id", "option_id", "region_id", "node_id", floor_zero(allocated).alias("data_allocated")))


def next_plan_month(txns: DataFrame) -> DataFrame:
    """One row: the first day of the month after the latest transaction."""
    return txns.agg(F.add_months(month_start(F.max("txn_date")), 1).alias("plan_month"))


def experiment_option_effect(txns: DataFrame, groups: DataFrame) -> DataFrame:
    """Difference in mean balance between each pair of options, with a 95 % confidence interval.

    Customers without ledger rows count with balance 0. Means and variances are
    merged from partial ones, which stays exact enough for large balances.
    """
    value = F.coalesce(F.col("balance"), F.lit(0)).cast("double")
    stats = (groups.select("customer_id", "option_id").join(current_balances(txns).select("customer_id", "balance"), "customer_id", "left")
             .groupBy("option_id").agg(F.count("*").alias("customers"), F.avg(value).alias("mean"), F.var_samp(value).alias("variance")))
    # One row per option.
    a, b = (stats.select(*[F.col(c).alias(f"{c}_{side}") for c in stats.columns]) for side in "ab")
    error = F.sqrt(F.col("variance_a") / F.col("customers_a") + F.col("variance_b") / F.col("customers_b"))
    both = (F.col("customers_a") > 1) & (F.col("customers_b") > 1)
    pairs = a.join(b, F.col("option_id_a") < F.col("option_id_b")).withColumns({
        "difference": F.col("mean_b") - F.col("mean_a"), "standard_error": F.when(both, error)})
    return pairs.select(
        F.col("option_id_a").alias("option_a"), F.col("option_id_b").alias("option_b"), "customers_a", "customers_b", "mean_a", "mean_b",
        "difference", "standard_error", (F.col("difference") - INTERVAL_ERRORS * F.col("standard_error")).alias("low"),
        (F.col("difference") + INTERVAL_ERRORS * F.col("standard_error")).alias("high"))
