"""Job parameters: thresholds, as-of dates, horizons, window lengths, top-k."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import activity, allocation, balances, growth, nodes
from ledgerlens.sources.tables import read_ledger, read_nodes


def test_growth_threshold_changes_only_the_flag(spark, small_dir):
    txns = read_ledger(spark, small_dir)
    base = growth.balance_growth(txns, 0.05)
    strict = growth.balance_growth(txns, 0.5)
    assert base.count() == strict.count()
    # A higher threshold never flags more.
    assert (strict.agg(F.sum("flag_more_than_5_perc_increase")).first()[0]
            <= base.agg(F.sum("flag_more_than_5_perc_increase")).first()[0])
    exact = strict.where(F.col("flag_more_than_5_perc_increase") == 1).where(
        (F.col("closing_balance") - F.col("opening_balance")) * 2 <= F.abs("opening_balance"))
    assert exact.count() == 0


def test_as_of_date_limits_current_balances(spark, small_dir):
    txns = read_ledger(spark, small_dir)
    # A month end, so month-end balances up to it give the expected balances.
    as_of = txns.agg(F.last_day(F.date_add(F.min("txn_date"), 60))).first()[0]
    cur = balances.current_balances(txns, as_of=as_of)
    assert cur.agg(F.max("last_txn_date")).first()[0] <= as_of
    mb = balances.month_end_balances(txns).where(F.col("end_of_month") <= F.lit(as_of))
    last = mb.groupBy("customer_id").agg(F.max_by("closing_balance", "end_of_month").alias("balance"))
    assert cur.select("customer_id", "balance").exceptAll(last).count() == 0
    top = balances.largest_allocations(txns, k=7, as_of=as_of).collect()
    assert [r.rank_no for r in top] == list(range(1, 8))
    assert [r.data_allocated for r in top] == sorted((r.data_allocated for r in top), reverse=True)


def test_explicit_horizon_extends_dense_months(spark, small_dir):
    txns = read_ledger(spark, small_dir)
    last = txns.agg(F.max("txn_date")).first()[0]
    later = dt.date(last.year + 1, 1, 31)
    dense = balances.month_end_balances_dense(txns, horizon=later)
    assert dense.agg(F.max("end_of_month")).first()[0] == later
    default = balances.month_end_balances_dense(txns)
    # Months after the last activity carry the last closing balance.
    tail = dense.where(F.col("end_of_month") == F.lit(later)).select("customer_id", "closing_balance")
    final = default.groupBy("customer_id").agg(F.max_by("closing_balance", "end_of_month").alias("closing_balance"))
    assert tail.exceptAll(final).count() == 0 and final.exceptAll(tail).count() == 0


def test_trailing_window_length(spark, small_dir):
    txns = read_ledger(spark, small_dir)
    daily = balances.daily_balances(txns)
    first = txns.agg(F.min("txn_date")).first()[0]
    m = (first.replace(day=1) + dt.timedelta(days=62)).replace(day=1)
    for days in (7, 45):
        got = {r[0]: r[1] for r in allocation.allocation_trailing_average(txns, days=days).collect()}
        window = daily.where((F.col("balance_date") >= F.lit(m - dt.timedelta(days=days)))
                             & (F.col("balance_date") <= F.lit(m - dt.timedelta(days=1))))
        sums = window.groupBy("customer_id").agg(F.sum("balance").alias("s")).collect()
        want = sum(int(abs(r.s) // days) * (1 if r.s >= 0 else -1) for r in sums)
        assert got[m] == want


def test_repeat_depositors_never_exceed_active_customers(spark, odd_dir):
    txns = read_ledger(spark, odd_dir)
    active = {r[0]: r[1] for r in activity.monthly_active_customers(txns).collect()}
    for month, n in activity.monthly_repeat_depositors(txns).collect():
        assert n <= active[month]


def test_occupancy_horizon(spark, small_dir):
    n = read_nodes(spark, small_dir)
    horizon = n.agg(F.min("start_date")).first()[0] + dt.timedelta(days=45)
    occ = nodes.daily_node_occupancy(n, horizon=horizon)
    assert occ.agg(F.max("occupancy_date")).first()[0] <= horizon
