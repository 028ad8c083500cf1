"""Account balances: running, monthly, month-end (sparse and dense), daily
and current.

Rules shared by every function here: repeated ledger rows count once; a
deposit (type trimmed and lower-cased) adds its amount, any other or NULL
type subtracts it; a NULL amount counts as 0; balances start at 0.

Skew. One account can own a large share of the ledger, so no function here
runs a window over a customer's raw rows. Running balances are a three-level
prefix sum: a window inside each bounded block of rows (see
``operators.ledger``), one over the block totals of each customer-day, and one
over each customer's day totals. Monthly
and daily figures are aggregated per (customer, period) first, with map-side
partial aggregation, and only then accumulated per customer; a customer's
period table is bounded by the calendar, not by its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import floor_zero, month_start, signed_amount, trunc_div
from ledgerlens.operators.ledger import BLOCK_KEY, CUSTOMER_KEY, DAY_KEY, distinct_ledger
from ledgerlens.session import dealt_by

_BEFORE = (Window.unboundedPreceding, -1)
_UP_TO = (Window.unboundedPreceding, Window.currentRow)


def _only(txns: DataFrame, customer_ids) -> DataFrame:
    if customer_ids is None:
        return txns
    return txns.where(F.col("customer_id").isin(list(customer_ids)))


def running_balance(txns: DataFrame, customer_ids=None) -> DataFrame:
    """Balance after each distinct ledger row, in (txn_date, id_transaction) order.

    Columns: customer_id, txn_date, id_transaction, running_balance, plus
    ``amount`` (the row's signed amount) for callers that need it.

    Three-level prefix sum, each window bounded: rows within an id block
    (at most 2**16 rows), blocks within a customer-day, and days within a
    customer (bounded by the calendar).
    """
    return running_balance_of_blocks(distinct_ledger(_only(txns, customer_ids)))


def running_balance_of_blocks(rows: DataFrame) -> DataFrame:
    """``running_balance`` of rows that ``distinct_ledger`` has placed in blocks."""
    # Every step keeps the session's number of partitions: most blocks hold one row, so there are
    # nearly as many blocks and days as ledger rows.
    blocks = dealt_by(rows.groupBy(*BLOCK_KEY).agg(F.sum("amount").alias("block_sum")), *DAY_KEY)
    # Blocks and days come from the same window, so the blocks are shuffled once for both. Only
    # a day's first block has no sum before it.
    day = Window.partitionBy(*DAY_KEY)
    in_day = (blocks.withColumn("before", F.sum("block_sum").over(day.orderBy("blk").rowsBetween(*_BEFORE)))
              .withColumn("day_sum", F.sum("block_sum").over(day)))
    days = dealt_by(in_day.where(F.col("before").isNull()).select(*DAY_KEY, "day_sum"), *CUSTOMER_KEY)
    day_offsets = days.select(*DAY_KEY, F.coalesce(F.sum("day_sum").over(
        Window.partitionBy(*CUSTOMER_KEY).orderBy("day").rowsBetween(*_BEFORE)),
        F.lit(0).cast("long")).alias("day_offset"))
    offsets = in_day.join(day_offsets, DAY_KEY).select(
        *BLOCK_KEY, (F.col("day_offset") + F.coalesce("before", F.lit(0))).alias("offset"))
    local = rows.withColumn("local", F.sum("amount").over(
        Window.partitionBy(*BLOCK_KEY).orderBy("id_transaction").rowsBetween(*_UP_TO)))
    return (local.join(offsets, BLOCK_KEY)
            .select("customer_id", "txn_date", "id_transaction",
                    (F.col("offset") + F.col("local")).alias("running_balance"),
                    "amount"))


def monthly_net_flow(txns: DataFrame, customer_ids=None) -> DataFrame:
    """Signed total per customer and active month: customer_id, txn_month, month_balance."""
    rows = distinct_ledger(_only(txns, customer_ids))
    return (rows.groupBy("customer_id", month_start("txn_date").alias("txn_month"))
            .agg(F.sum("amount").alias("month_balance")))


def monthly_balances(txns: DataFrame, customer_ids=None) -> DataFrame:
    """Net flow and closing balance per customer and active month."""
    flows = monthly_net_flow(txns, customer_ids)
    return flows.withColumn("closing_balance", F.sum("month_balance").over(
        Window.partitionBy("customer_id").orderBy("txn_month").rowsBetween(*_UP_TO)))


def month_end_balances(txns: DataFrame, customer_ids=None) -> DataFrame:
    """Closing balance at the last day of every month in which the customer transacted."""
    return monthly_balances(txns, customer_ids).select(
        "customer_id", F.last_day("txn_month").alias("end_of_month"), "closing_balance")


def running_balance_stats(txns: DataFrame, customer_ids=None) -> DataFrame:
    """Minimum, maximum and truncated mean of each customer's running balances."""
    rb = running_balance(txns, customer_ids)
    return (rb.groupBy("customer_id")
            .agg(F.min("running_balance").alias("min_balance"),
                 F.sum("running_balance").alias("_total"),
                 F.count("running_balance").alias("_n"),
                 F.max("running_balance").alias("max_balance"))
            .select("customer_id", "min_balance", "max_balance",
                    trunc_div("_total", "_n").alias("avg_balance")))


def monthly_average_balance(txns: DataFrame, customer_ids=None) -> DataFrame:
    """Truncated mean of the running balances after each active month's rows."""
    rb = running_balance(txns, customer_ids)
    return (rb.groupBy("customer_id", month_start("txn_date").alias("txn_month"))
            .agg(F.sum("running_balance").alias("_total"),
                 F.count("running_balance").alias("number_of_transactions"))
            .select("customer_id", "txn_month",
                    trunc_div("_total", "number_of_transactions").alias("avg_balance"),
                    "number_of_transactions"))


def day_totals(ledger: DataFrame, *keys: str) -> DataFrame:
    """Signed total per customer, day and ``keys`` of a ledger that holds one copy of each row.

    Month-end, average and peak balances take these totals in place of the ledger.
    """
    return ledger.groupBy("customer_id", "txn_date", *keys).agg(F.sum(signed_amount()).alias("amount"))


def _flow_rows(txns: DataFrame) -> DataFrame:
    """Rows whose ``amount`` adds up to every customer's flows: distinct ledger rows, or ``day_totals``.

    A customer has few totals, bounded by the calendar, so these are dealt by
    customer and every later step shares that one shuffle.
    """
    return dealt_by(txns, "customer_id") if "amount" in txns.columns else distinct_ledger(txns)


def default_horizon(txns: DataFrame) -> DataFrame:
    """One-row frame: the last day of the month of the latest txn_date."""
    return ledger_span(txns).select("horizon")


def ledger_span(txns: DataFrame, horizon=None) -> DataFrame:
    """One-row frame with the ledger's ``first_day`` and the ``horizon``.

    The horizon defaults to the last day of the month of the latest txn_date;
    ``horizon`` may be a date, a date string or a one-row frame with a
    ``horizon`` column. Every caller builds the same aggregate, so within one
    query Spark computes it once and reuses the broadcast.
    """
    span = txns.agg(F.min("txn_date").alias("first_day"),
                    F.last_day(F.max("txn_date")).alias("default_horizon"))
    if horizon is None:
        return span.select("first_day", F.col("default_horizon").alias("horizon"))
    if isinstance(horizon, DataFrame):
        return span.crossJoin(horizon.select(F.col("horizon").cast("date").alias("horizon"))).select(
            "first_day", "horizon")
    return span.select("first_day", F.lit(horizon).cast("date").alias("horizon"))


def _horizon_frame(txns: DataFrame, horizon) -> DataFrame:
    """One-row frame holding the horizon date (and the ledger's first day)."""
    return ledger_span(txns, horizon)


def month_end_balances_dense(txns: DataFrame, horizon=None) -> DataFrame:
    """Closing balance at every month end from first activity through the horizon.

    Active months carry their closing balance through the idle months that
    follow; rows dated after the horizon are ignored.
    """
    return dense_months(txns, horizon).select("customer_id", "end_of_month", "closing_balance")


def dense_months(txns: DataFrame, horizon=None) -> DataFrame:
    """``month_end_balances_dense`` plus ``ledger_first_day``, the ledger's first txn_date, and
    ``active``: whether the customer has a ledger row in the month."""
    h = ledger_span(txns, horizon)
    rows = _flow_rows(txns).crossJoin(F.broadcast(h)).where(F.col("txn_date") <= F.col("horizon"))
    flows = (rows.groupBy("customer_id", month_start("txn_date").alias("txn_month"))
             .agg(F.sum("amount").alias("month_balance"), F.first("horizon").alias("horizon"),
                  F.first("first_day").alias("ledger_first_day")))
    per_customer = Window.partitionBy("customer_id").orderBy("txn_month")
    spans = (flows
             .withColumn("closing_balance", F.sum("month_balance").over(per_customer.rowsBetween(*_UP_TO)))
             .withColumn("next_month", F.lead("txn_month").over(per_customer))
             .withColumn("last_month", F.coalesce(F.add_months("next_month", -1),
                                                  month_start("horizon"))))
    return (spans
            .select("customer_id", "closing_balance", "ledger_first_day", "txn_month",
                    F.explode(F.sequence("txn_month", "last_month",
                                         F.expr("interval 1 month"))).alias("m"))
            .select("customer_id", F.last_day("m").alias("end_of_month"), "closing_balance",
                    "ledger_first_day", (F.col("m") == F.col("txn_month")).alias("active")))


def balance_segments(txns: DataFrame, horizon=None) -> DataFrame:
    """Piecewise-constant end-of-day balances, one row per active day.

    Columns: customer_id, from_date, to_date (inclusive, capped at the
    horizon), balance, day_flow, first_date (the customer's first txn_date),
    horizon and ledger_first_day (the ledger's first txn_date).
    The basis of daily balances and of the trailing-average and peak
    allocations, without materialising one row per customer and day.
    """
    h = ledger_span(txns, horizon)
    rows = _flow_rows(txns).crossJoin(F.broadcast(h)).where(F.col("txn_date") <= F.col("horizon"))
    days = (rows.groupBy("customer_id", "txn_date")
            .agg(F.sum("amount").alias("day_flow"), F.first("horizon").alias("horizon"),
                 F.first("first_day").alias("ledger_first_day")))
    per_customer = Window.partitionBy("customer_id").orderBy("txn_date")
    return (days
            .withColumn("balance", F.sum("day_flow").over(per_customer.rowsBetween(*_UP_TO)))
            .withColumn("next_date", F.lead("txn_date").over(per_customer))
            .withColumn("first_date", F.min("txn_date").over(Window.partitionBy("customer_id")))
            .select("customer_id", F.col("txn_date").alias("from_date"),
                    F.coalesce(F.date_sub("next_date", 1), F.col("horizon")).alias("to_date"),
                    "balance", "day_flow", "first_date", "horizon", "ledger_first_day"))


def daily_balances(txns: DataFrame, horizon=None) -> DataFrame:
    """End-of-day balance for every customer and day from its first row to the horizon."""
    seg = balance_segments(txns, horizon)
    return seg.select("customer_id",
                      F.explode(F.sequence("from_date", "to_date")).alias("balance_date"),
                      "balance")


def current_balances(txns: DataFrame, as_of=None) -> DataFrame:
    """Balance, floored allocation and last txn_date of each customer as of a date.

    ``as_of`` defaults to the latest txn_date in the ledger.
    """
    rows = distinct_ledger(txns)
    if as_of is None:
        cutoff = txns.agg(F.max("txn_date").alias("as_of"))
    else:
        cutoff = txns.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("as_of"))
    rows = rows.crossJoin(F.broadcast(cutoff)).where(F.col("txn_date") <= F.col("as_of"))
    return (rows.groupBy("customer_id")
            .agg(F.sum("amount").alias("balance"), F.max("txn_date").alias("last_txn_date"))
            .select("customer_id", "balance", floor_zero("balance").alias("data_allocated"),
                    "last_txn_date"))


def largest_allocations(txns: DataFrame, k: int = 100, as_of=None) -> DataFrame:
    """The k customers with the largest allocation, ties broken by smaller customer_id.

    A top-k report: each partition keeps its own best k before a single final
    sort of at most k rows per partition.
    """
    cur = current_balances(txns, as_of)
    top = cur.orderBy(F.col("data_allocated").desc(), F.col("customer_id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("data_allocated").desc(),
                                           F.col("customer_id").asc())).cast("int").alias("rank_no"),
        "customer_id", "balance", "data_allocated")


def overdrawn_customers(txns: DataFrame) -> DataFrame:
    """Customers whose running balance went below zero: when first, how deep, how often."""
    rb = running_balance(txns)
    neg = rb.where(F.col("running_balance") < 0)
    return (neg.groupBy("customer_id")
            .agg(F.min("txn_date").alias("first_negative_date"),
                 F.min("running_balance").alias("min_balance"),
                 F.count("*").alias("negative_rows")))


def closed_month_restatement(txns: DataFrame, added: DataFrame) -> DataFrame:
    """Month-end balances that change when ``added`` ledger rows are merged in.

    ``added`` holds rows new to the ledger, each a distinct transaction (as
    the feed load's accepted rows are: one per feed reference); their posting
    ids do not matter for month-end balances. Both sides use the ledger's default
    horizon; added rows dated after it are ignored. One row per (customer,
    end_of_month) whose balance differs or exists on one side only.

    Added rows only add to balances, so the new month-end balance is the old
    one plus the customer's cumulative added flow. Only customers with added
    rows are touched: the ledger is read once, for the old balances, and the
    months to restate come from the added rows, not from a second pass.
    """
    cols = ["customer_id", "txn_date", "txn_type", "txn_amount", "id_transaction"]
    horizon = ledger_span(txns).select("horizon")
    flows = (added.select(*cols)
             .crossJoin(F.broadcast(horizon)).where(F.col("txn_date") <= F.col("horizon"))
             .groupBy("customer_id", month_start("txn_date").alias("txn_month"))
             .agg(F.sum(signed_amount()).alias("flow"), F.first("horizon").alias("horizon")))
    touched = flows.groupBy("customer_id").agg(F.min("txn_month").alias("first_added"),
                                              F.first("horizon").alias("horizon"))
    old = (month_end_balances_dense(txns).join(touched.select("customer_id"), "customer_id", "left_semi")
           .withColumnRenamed("closing_balance", "old_closing_balance"))
    old_first = old.groupBy("customer_id").agg(F.min("end_of_month").alias("old_first_eom"))
    start_month = F.least("first_added", F.coalesce(month_start("old_first_eom"), F.col("first_added")))
    months = (touched.join(old_first, "customer_id", "left")
              .select("customer_id", F.explode(F.sequence(start_month, month_start("horizon"),
                                                          F.expr("interval 1 month"))).alias("txn_month")))
    cumulative = (months.join(flows.select("customer_id", "txn_month", "flow"), ["customer_id", "txn_month"], "left")
                  .withColumn("added_total", F.sum(F.coalesce("flow", F.lit(0))).over(
                      Window.partitionBy("customer_id").orderBy("txn_month").rowsBetween(*_UP_TO)))
                  .select("customer_id", F.last_day("txn_month").alias("end_of_month"), "added_total"))
    both = cumulative.join(old, ["customer_id", "end_of_month"], "left")
    return (both.where(F.col("old_closing_balance").isNull() | (F.col("added_total") != 0))
            .select("customer_id", "end_of_month", "old_closing_balance",
                    (F.coalesce("old_closing_balance", F.lit(0)) + F.col("added_total")).alias("new_closing_balance"),
                    F.col("added_total").alias("difference")))
