"""Hand-worked answers on a tiny bank made up for the test.

It covers inclusive interval ends, repeated nodes, returns to a node, one-day
intervals, the open-end marker, a leap day, a region change, an unknown
region, same-day ties broken by posting id, ids out of date order, an unknown
transaction type, idle months, a zero opening balance, growth of exactly 5%,
and growth while negative.
"""

import datetime as dt

import pytest

from ledgerlens.operators import activity, allocation, balances, growth, nodes
from ledgerlens.sources.tables import CUSTOMER_NODES_SCHEMA, CUSTOMER_TRANSACTIONS_SCHEMA, REGIONS_SCHEMA

D = dt.date
OPEN = D(9999, 12, 31)


@pytest.fixture(scope="module")
def bank(spark):
    regions = spark.createDataFrame([(1, "North"), (2, "South"), (3, "Empty")], REGIONS_SCHEMA)
    node_rows = spark.createDataFrame([
        (1, 1, 1, D(2020, 1, 1), D(2020, 1, 10)),
        (1, 1, 1, D(2020, 1, 11), D(2020, 1, 15)),
        (1, 1, 2, D(2020, 1, 16), D(2020, 1, 16)),
        (1, 1, 1, D(2020, 1, 17), D(2020, 1, 20)),
        (1, 1, 3, D(2020, 1, 21), OPEN),
        (2, 1, 2, D(2020, 2, 25), D(2020, 3, 1)),
        (2, 2, 2, D(2020, 3, 2), D(2020, 3, 6)),
        (3, 9, 1, D(2020, 1, 1), D(2020, 1, 3)),
    ], CUSTOMER_NODES_SCHEMA)
    txns = spark.createDataFrame([
        (1, D(2019, 12, 20), "deposit", 100, 1),
        (1, D(2020, 1, 5), "deposit", 50, 2),
        (1, D(2020, 1, 5), "purchase", 45, 3),
        (1, D(2020, 3, 10), "withdrawal", 200, 4),
        (2, D(2020, 1, 10), "deposit", 10, 5),
        (2, D(2020, 1, 20), "withdrawal", 10, 6),
        (2, D(2020, 2, 29), "purchase", 7, 7),
        (2, D(2020, 2, 3), "fee", 4, 8),
        (2, D(2020, 3, 1), "deposit", 3, 9),
        (2, D(2020, 3, 2), "deposit", 4, 10),
        (2, D(2020, 3, 3), "purchase", 1, 11),
    ], CUSTOMER_TRANSACTIONS_SCHEMA)
    return regions, node_rows, txns


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def test_node_counts(bank):
    regions, n, _ = bank
    assert rows(nodes.unique_nodes(n)) == [(3,)]
    assert rows(nodes.nodes_per_region(n, regions)) == [("North", 3), ("South", 1), (None, 1)]
    assert rows(nodes.customers_per_region(n, regions)) == [("North", 2), ("South", 1), (None, 1)]
    assert rows(nodes.multi_region_customers(n)) == [(2, 2)]


def test_tenure(bank):
    regions, n, _ = bank
    assert rows(nodes.average_node_tenure(n)) == [(9,)]
    assert rows(nodes.tenure_percentiles_by_region(n, regions)) == [
        (1, "North", 8, 6, 19, 19), (2, "South", 5, None, None, None), (3, "Empty", None, None, None, None)]


def test_stays(bank):
    _, n, _ = bank
    got = rows(nodes.node_stays(n).select("customer_id", "number_of_days"))
    assert got == [(1, 1), (1, 4), (1, 15), (2, 5), (2, 6), (3, 3)]


def test_activity(bank):
    _, _, t = bank
    assert rows(activity.transaction_type_summary(t)) == [
        ("deposit", 5, 167), ("fee", 1, 4), ("purchase", 3, 53), ("withdrawal", 2, 210)]
    assert rows(activity.average_deposits(t)) == [(2, 83)]
    assert rows(activity.monthly_active_customers(t)) == [(D(2020, 1, 1), 2), (D(2020, 3, 1), 1)]
    assert rows(activity.monthly_repeat_depositors(t)) == [(D(2020, 3, 1), 1)]


def test_balances(bank):
    _, _, t = bank
    rb = rows(balances.running_balance(t).select("id_transaction", "running_balance"))
    assert rb == [(1, 100), (2, 150), (3, 105), (4, -95), (5, 10), (6, 0), (7, -11), (8, -4),
                  (9, -8), (10, -4), (11, -5)]
    assert rows(balances.monthly_balances(t)) == [
        (1, D(2019, 12, 1), 100, 100), (1, D(2020, 1, 1), 5, 105), (1, D(2020, 3, 1), -200, -95),
        (2, D(2020, 1, 1), 0, 0), (2, D(2020, 2, 1), -11, -11), (2, D(2020, 3, 1), 6, -5)]
    assert rows(balances.running_balance_stats(t)) == [(1, -95, 150, 65), (2, -11, 10, -3)]
    dense = rows(balances.month_end_balances_dense(t))
    sparse = rows(balances.month_end_balances(t))
    assert set(sparse) <= set(dense)
    assert set(dense) - set(sparse) == {(1, D(2020, 2, 29), 105)}
    daily = balances.daily_balances(t)
    assert daily.count() == 185
    assert daily.agg({"balance_date": "max"}).first()[0] == D(2020, 3, 31)


def test_growth(bank):
    _, _, t = bank
    assert rows(growth.balance_growth_share(t)) == [(50.0,)]
    assert rows(growth.growing_customer_counts(t)) == [(1, 1)]
    assert rows(growth.growing_customer_share(t)) == [(50.0,)]


def test_allocations_as_computed(bank):
    _, _, t = bank
    m = [D(2019, 12, 1), D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1)]
    assert rows(allocation.allocation_month_end(t)) == [
        (m[0], 100, 100), (m[1], 105, 105), (m[2], -11, 0), (m[3], -100, 0)]
    assert rows(allocation.allocation_average(t)) == [(m[0], 100), (m[1], 132), (m[2], -7), (m[3], -100)]
    assert rows(allocation.allocation_running(t)) == [
        (m[0], 100, 100), (m[1], 265, 265), (m[2], -15, 0), (m[3], -112, 0)]


def test_allocations_as_stated(bank):
    _, _, t = bank
    m = [D(2019, 12, 1), D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1)]
    assert rows(allocation.allocation_previous_month(t)) == [
        (m[1], 100, 100), (m[2], 105, 105), (m[3], 94, 105)]
    assert rows(allocation.allocation_trailing_average(t)) == [
        (m[1], 40, 40), (m[2], 107, 107), (m[3], 102, 105)]
    assert rows(allocation.allocation_peak(t)) == [
        (m[0], 100, D(2019, 12, 20)), (m[1], 115, D(2020, 1, 10)),
        (m[2], 105, D(2020, 2, 1)), (m[3], 105, D(2020, 3, 1))]


def test_current_balances(bank):
    _, _, t = bank
    assert rows(balances.current_balances(t).select("customer_id", "balance", "data_allocated")) == [
        (1, -95, 0), (2, -5, 0)]
