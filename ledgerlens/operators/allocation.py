"""Storage allocation: how much storage the bank must provision per month
under each allocation option.

Two families:

* as the bank computes them today (``allocation_month_end``,
  ``allocation_average``, ``allocation_running``): only customers active in a
  month contribute to it;
* as the allocation brief states them (``allocation_previous_month``,
  ``allocation_trailing_average``, ``allocation_peak``): every customer with
  history contributes, balances carried through idle months.

Money units are storage units: there is no exchange rate between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import floor_zero, is_open_end, month_start, trunc_div
from ledgerlens.operators import balances as B


def _two_totals(df: DataFrame, month_col: str, value_col: str) -> DataFrame:
    return (df.groupBy(F.col(month_col).alias("txn_month"))
            .agg(F.sum(value_col).alias("total_data_allocated_per_month"),
                 F.sum(floor_zero(value_col)).alias("total_positive_data_allocated_per_month")))


def allocation_month_end(txns: DataFrame) -> DataFrame:
    """Option 1 as computed: per month, the closing balances of that month's active customers."""
    mb = B.monthly_balances(txns)
    return _two_totals(mb, "txn_month", "closing_balance").orderBy("txn_month")


def allocation_average(txns: DataFrame) -> DataFrame:
    """Option 2 as computed: per month, the sum of active customers' truncated mean balance."""
    avg = B.monthly_average_balance(txns)
    return (avg.groupBy("txn_month")
            .agg(F.sum("avg_balance").alias("total_avg_data_allocated_per_month"))
            .orderBy("txn_month"))


def allocation_running(txns: DataFrame) -> DataFrame:
    """Option 3 as computed: per month, the sum of every post-transaction balance."""
    rb = B.running_balance(txns).withColumn("txn_month", month_start("txn_date"))
    return _two_totals(rb, "txn_month", "running_balance").orderBy("txn_month")


def allocation_requirement_report(txns: DataFrame) -> DataFrame:
    """The three computed options in one table keyed by (txn_month, option_id)."""
    o1 = allocation_month_end(txns).select(
        "txn_month", F.lit(1).alias("option_id"),
        F.col("total_data_allocated_per_month").alias("total_allocated"),
        F.col("total_positive_data_allocated_per_month").alias("total_positive_allocated"))
    o2 = allocation_average(txns).select(
        "txn_month", F.lit(2).alias("option_id"),
        F.col("total_avg_data_allocated_per_month").alias("total_allocated"),
        F.lit(None).cast("long").alias("total_positive_allocated"))
    o3 = allocation_running(txns).select(
        "txn_month", F.lit(3).alias("option_id"),
        F.col("total_data_allocated_per_month").alias("total_allocated"),
        F.col("total_positive_data_allocated_per_month").alias("total_positive_allocated"))
    return o1.unionByName(o2).unionByName(o3)


def customer_month_values(txns: DataFrame) -> DataFrame:
    """Per customer and active month, the value under each option.

    Columns: customer_id, txn_month, closing_balance (option 1), avg_balance
    (option 2), running_total (option 3). One running-balance pass feeds all
    three: the month's last running balance is its closing balance.
    """
    rb = B.running_balance(txns).withColumn("txn_month", month_start("txn_date"))
    return (rb.groupBy("customer_id", "txn_month")
            .agg(F.max_by("running_balance", F.struct("txn_date", "id_transaction")).alias("closing_balance"),
                 F.sum("running_balance").alias("running_total"),
                 F.count("*").alias("_n"))
            .withColumn("avg_balance", trunc_div("running_total", "_n"))
            .drop("_n"))


def experiment_allocation_by_group(txns: DataFrame, groups: DataFrame) -> DataFrame:
    """Storage per month and experiment group, each customer under its group's option."""
    members = groups.select("customer_id", "option_id").dropDuplicates(["customer_id"])
    values = customer_month_values(txns.join(members.select("customer_id"), "customer_id", "left_semi"))
    chosen = (values.join(members, "customer_id")
              .withColumn("value", F.when(F.col("option_id") == 1, F.col("closing_balance"))
                          .when(F.col("option_id") == 2, F.col("avg_balance"))
                          .when(F.col("option_id") == 3, F.col("running_total"))))
    return (chosen.groupBy("txn_month", "option_id")
            .agg(F.count("*").alias("number_of_customers"),
                 F.sum("value").alias("total_allocated"),
                 F.sum(floor_zero("value")).alias("total_positive_allocated")))


def allocation_previous_month(txns: DataFrame, horizon=None) -> DataFrame:
    """Option 1 as stated: each month gets every customer's previous month-end balance."""
    dense = B.month_end_balances_dense(txns, horizon)
    shifted = dense.withColumn("txn_month", F.add_months(month_start("end_of_month"), 1))
    # The last dense month is the horizon's month, so a shift past it is dropped.
    h = B._horizon_frame(txns, horizon).select(month_start("horizon").alias("last_month"))
    shifted = shifted.crossJoin(F.broadcast(h)).where(F.col("txn_month") <= F.col("last_month"))
    return _two_totals(shifted, "txn_month", "closing_balance")


def allocation_trailing_average(txns: DataFrame, days: int = 30, horizon=None) -> DataFrame:
    """Option 2 as stated: each month gets every customer's mean end-of-day balance
    over the ``days`` days before the month's first day.

    Days before a customer's first transaction count as 0.
    """
    # A customer whose first transaction is before the month's first day is in
    # the month even when its window holds only zero days (all before its first
    # row); such a customer contributes 0 and needs no row here.
    return _two_totals(balances_before_months(B.balance_segments(txns, horizon), days), "txn_month", "mean_balance")


def balances_before_months(segments: DataFrame, days: int = 30) -> DataFrame:
    """Each customer's balance just before every month that follows its first: customer_id, txn_month,
    ``month_end_balance`` of the previous month and ``mean_balance`` of the ``days`` days before the month.

    Computed from ``balance_segments``: each segment contributes balance x
    overlap days to the windows it meets, so no per-day rows are materialised.
    """
    seg = segments.withColumn("first_month", month_start("ledger_first_day"))
    # Month m's window is [m - days, m - 1]; a segment [a, b] meets the windows of
    # months whose first day lies in [a + 1, b + days].
    lo = month_start(F.date_add("from_date", 1))
    lo = F.when(F.date_add("from_date", 1) == lo, lo).otherwise(F.add_months(lo, 1))
    hi = month_start(F.date_add("to_date", days))
    months_hi = F.least(hi, month_start("horizon"))
    months_lo = F.greatest(lo, F.add_months(F.col("first_month"), 1))
    pieces = (seg.where(months_lo <= months_hi)
              .select("customer_id", "from_date", "to_date", "balance",
                      F.explode(F.sequence(months_lo, months_hi,
                                           F.expr("interval 1 month"))).alias("txn_month")))
    win_start = F.date_sub("txn_month", days)
    win_end = F.date_sub("txn_month", 1)
    overlap = F.datediff(F.least("to_date", win_end), F.greatest("from_date", win_start)) + 1
    contrib = pieces.select("customer_id", "txn_month",
                            (F.col("balance") * F.greatest(overlap, F.lit(0))).alias("weighted"),
                            F.when(win_end.between(F.col("from_date"), F.col("to_date")), F.col("balance")).alias("last"))
    return (contrib.groupBy("customer_id", "txn_month")
            .agg(F.sum("weighted").alias("weighted"), F.max("last").alias("month_end_balance"))
            .select("customer_id", "txn_month", "month_end_balance",
                    trunc_div("weighted", F.lit(days)).alias("mean_balance")))


def allocation_peak(txns: DataFrame, horizon=None) -> DataFrame:
    """Option 3 as stated: per month, the peak daily total of floored end-of-day
    balances, and the earliest day it is reached.

    Each customer's floored balance changes only on its active days, so the
    day total is a running sum of per-day changes. The changes are aggregated
    per day (partial aggregation), and the running sum runs over the calendar
    of the ledger, which is bounded by its date span, not by its row count.
    """
    seg = B.balance_segments(txns, horizon)
    prev = F.lag("balance").over(Window.partitionBy("customer_id").orderBy("from_date"))
    deltas = (seg.withColumn("delta", floor_zero("balance") - F.coalesce(floor_zero(prev), F.lit(0)))
              .groupBy("from_date").agg(F.sum("delta").alias("delta"))
              .withColumnRenamed("from_date", "day"))
    # The calendar runs from the first active day to the horizon: one row per day.
    calendar = (B.ledger_span(txns, horizon).where(F.col("first_day") <= F.col("horizon"))
                .select(F.explode(F.sequence("first_day", F.last_day("horizon"))).alias("day"), "horizon"))
    totals = (calendar.join(deltas, "day", "left")
              .withColumn("total", F.sum(F.coalesce("delta", F.lit(0))).over(
                  Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .where(F.col("day") <= F.col("horizon")))
    return (totals.groupBy(month_start("day").alias("txn_month"))
            .agg(F.max(F.struct("total", (-F.unix_date("day")).alias("neg"))).alias("best"))
            .select("txn_month", F.col("best.total").cast("long").alias("peak_data_allocated"),
                    F.date_from_unix_date(-F.col("best.neg")).alias("peak_date")))


def stated_requirements(txns: DataFrame) -> DataFrame:
    """Storage per month that each of the three options needs as stated: txn_month, option_id, data_allocated.

    ``txns`` is a ledger or its ``balances.day_totals``, which the options then share.
    """
    total = F.col("total_positive_data_allocated_per_month")
    options = [(1, allocation_previous_month(txns), total), (2, allocation_trailing_average(txns), total),
               (3, allocation_peak(txns), F.col("peak_data_allocated"))]
    tables = [df.select("txn_month", F.lit(number).alias("option_id"), needed.alias("data_allocated")) for number, df, needed in options]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def node_at_month_end(dense: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach to each (customer_id, end_of_month) row the node covering that day.

    With several covering intervals, the one with the latest start_date, then
    the smallest region_id and node_id, wins; customers on no node get NULLs.
    One left join on the customer with the coverage test in the join
    condition, then one pick per row; a customer's intervals do not overlap in
    clean history, so the per-customer join is bounded by months x intervals.
    """
    iv = (nodes.select("customer_id", "region_id", "node_id", "start_date", "end_date").dropDuplicates()
          .select(F.col("customer_id").alias("iv_customer"), "region_id", "node_id", "start_date",
                  F.when(is_open_end("end_date"), F.lit(None).cast("date"))
                  .otherwise(F.col("end_date")).alias("iv_end")))
    covers = ((dense["customer_id"] == iv["iv_customer"])
              & (iv["start_date"] <= dense["end_of_month"])
              & (iv["iv_end"].isNull() | (dense["end_of_month"] <= iv["iv_end"])))
    keep = [c for c in dense.columns]
    # A miss gives a struct of NULLs; a customer either matches or misses, never both.
    pick = F.min(F.struct((-F.unix_date("start_date")).alias("k"), "region_id", "node_id"))
    return (dense.join(iv, covers, "left")
            .groupBy(*keep).agg(pick.alias("p"))
            .select(*keep, F.col("p.region_id").alias("region_id"), F.col("p.node_id").alias("node_id")))


def allocation_by_region_node(txns: DataFrame, nodes: DataFrame, horizon=None) -> DataFrame:
    """Per month end, region and node: customers on it and their floored balances."""
    placed = node_at_month_end(B.month_end_balances_dense(txns, horizon), nodes)
    return (placed.groupBy("end_of_month", "region_id", "node_id")
            .agg(F.count("*").alias("number_of_customers"),
                 F.sum(floor_zero("closing_balance")).alias("data_allocated")))
