"""Planning jobs against plain-Python versions of what they compute."""

import datetime as dt
import math
import random
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import allocation, balances, cohorts, experiment, reallocation
from ledgerlens.operators.nodes import current_node_assignment
from ledgerlens.plans import loads
from ledgerlens.sources.tables import (
    ALLOCATION_GROUPS_SCHEMA, CUSTOMER_NODES_SCHEMA, CUSTOMER_TRANSACTIONS_SCHEMA, read_groups, read_ledger, read_nodes,
)

OPEN = dt.date(9999, 12, 31)


def signed(row):
    deposit = (row.txn_type or "").strip(" \t\n\r\f\v").lower() == "deposit"
    return (row.txn_amount or 0) * (1 if deposit else -1)


def test_transfer_volume_equals_a_plain_count(spark, odd_dir):
    nodes, txns = read_nodes(spark, odd_dir), read_ledger(spark, odd_dir)
    flows, starts, wanted = defaultdict(list), defaultdict(dict), defaultdict(lambda: [0, 0])
    for row in set(txns.collect()):
        flows[row.customer_id].append((row.txn_date, signed(row)))
    for row in nodes.collect():
        place = (row.region_id, row.node_id)
        starts[row.customer_id][row.start_date] = min(place, starts[row.customer_id].get(row.start_date, place))
    for customer, places in starts.items():
        days = sorted(places)
        for before, day in zip(days, days[1:]):
            if places[before] != places[day]:
                move = wanted[(day.replace(day=1), *places[before], *places[day])]
                move[0] += 1
                move[1] += max(0, sum(amount for when, amount in flows[customer] if when < day))
    got = {tuple(r)[:5]: list(tuple(r)[5:]) for r in reallocation.node_transfer_volume(nodes, txns).collect()}
    assert got == wanted


def check_plan(plan, nodes):
    """Every limit of the plan, in plain Python."""
    region_nodes, rows = defaultdict(set), defaultdict(list)
    for row in nodes.select("region_id", "node_id").distinct().collect():
        region_nodes[row.region_id].add(row.node_id)
    for row in plan.collect():
        rows[row.region_id].append(row)
    assert sum(map(len, rows.values())) == current_node_assignment(nodes).count()
    for region, members in rows.items():
        n, now, planned = len(region_nodes[region]), defaultdict(int), defaultdict(int)
        for row in members:
            assert row.to_node_id in region_nodes[region] and (n == 1 or row.to_node_id != row.from_node_id)
            now[row.from_node_id] += row.data_allocated
            planned[row.to_node_id] += row.data_allocated
        if n > 1:
            share = max(Fraction(sum(now.values()), n), Fraction(max(now.values()), n - 1))
            assert max(planned.values()) <= share + max(row.data_allocated for row in members)


def test_reallocation_keeps_its_limits(spark, odd_dir):
    nodes, txns = read_nodes(spark, odd_dir), read_ledger(spark, odd_dir)
    plan = reallocation.plan_node_reallocation(nodes, txns).cache()
    check_plan(plan, nodes)
    data = balances.current_balances(txns).select("customer_id", F.col("data_allocated").alias("data"))
    wrong = plan.join(data, "customer_id", "left").where("data_allocated <> coalesce(data, 0)")
    assert wrong.count() == 0
    history = reallocation.reallocated_nodes(nodes, plan)
    assert history.count() == history.distinct().count() == nodes.distinct().count() + plan.where("to_node_id <> from_node_id").count()
    now = current_node_assignment(history).select("customer_id", "region_id", "node_id")
    assert sorted(now.collect()) == sorted(plan.select("customer_id", "region_id", "to_node_id").collect())


def test_reallocation_around_one_dominant_customer(spark):
    """One customer has nearly all data of region 1; region 2 has a single node, region 3 an empty one and no data."""
    day = dt.date(2023, 1, 1)
    nodes = [(c, 1, 1 + c % 3, day, OPEN) for c in range(60)] + [(c, 2, 5, day, None) for c in range(100, 105)]
    nodes += [(c, 3, 1, day, OPEN) for c in range(200, 210)] + [(900, 3, 2, day, day)]
    txns = [(c, day, "deposit", 1_000_000 if c == 7 else c, c) for c in range(105)]
    nodes = spark.createDataFrame(nodes, CUSTOMER_NODES_SCHEMA)
    check_plan(reallocation.plan_node_reallocation(nodes, spark.createDataFrame(txns, CUSTOMER_TRANSACTIONS_SCHEMA)), nodes)


def test_every_node_gets_a_segment_without_its_own_data():
    rng = random.Random(4)
    for _ in range(2000):
        held = [rng.choice([0, 1, 3, rng.randint(0, 2000)]) for _ in range(rng.randint(2, 9))] + [1]
        starts, targets, length = reallocation.target_nodes(held)
        assert sorted(targets) == list(range(len(held)))
        for node, (start, amount) in enumerate(zip(starts, held)):
            assert all(targets[int(p / length)] != node for p in {start, start + amount - 1} if amount)


def test_allocation_plan_by_hand(spark):
    """Plan for March: option 1 takes the balance of 28 February, 2 the mean of the last 30 days, others that of today."""
    def day(month, number):
        return dt.date(2023, month, number)

    rows = [(c, day(1, 10), "deposit", 100, c * 10) for c in (1, 2, 3, 4, 5)]
    rows += [(c, day(2, 27), "Deposit ", 60, c * 10 + 1) for c in (1, 2, 3, 4, 5)] + [(c, day(3, 2), "purchase", 50, c * 10 + 2) for c in (1, 2, 3, 4)]
    rows += [(5, day(2, 28), "withdrawal", 5000, 55)]
    ledger = spark.createDataFrame(rows, CUSTOMER_TRANSACTIONS_SCHEMA)
    groups = spark.createDataFrame([(1, 1, None), (2, 2, None), (3, 3, None), (5, 2, None), (6, 1, None)], ALLOCATION_GROUPS_SCHEMA)
    nodes = spark.createDataFrame([(1, 8, 2, day(1, 1), OPEN), (2, 8, 3, day(1, 1), day(2, 1))], CUSTOMER_NODES_SCHEMA)
    month = spark.createDataFrame([(day(3, 1),)], "plan_month date")
    got = sorted(tuple(r) for r in experiment.customer_allocation_plan(ledger, groups, nodes, month).collect())
    # 100 on all 30 days and 60 on two: 3120 / 30. Customer 5 is overdrawn by 5000 on one day of 30.
    assert got == [(1, 1, 8, 2, 160), (2, 2, None, None, 104), (3, 3, None, None, 110), (4, None, None, None, 110), (5, 2, None, None, 0)]


def test_allocation_jobs_change_nothing_when_run_again(spark, small_dir):
    for job in (loads.customer_allocation_plan, loads.refresh_storage_requirements, loads.reallocate_customer_nodes):
        assert sorted(map(str, job(spark, small_dir).collect())) == sorted(map(str, job(spark, small_dir).collect()))
    known = {(r.txn_month, r.option_id): r.previous_data_allocated for r in loads.refresh_storage_requirements(spark, small_dir).collect()}
    for row in allocation.stated_requirements(read_ledger(spark, small_dir)).collect():
        assert known[row.txn_month, row.option_id] == row.data_allocated


@pytest.mark.parametrize("offset", [0, 10**12])
def test_option_effect_equals_two_passes(spark, small_dir, offset):
    txns, groups = read_ledger(spark, small_dir), read_groups(spark, small_dir)
    if offset:  # the same balances on top of very large ones
        txns = txns.where("false")
        rng = random.Random(1)
        rows = [(g.customer_id, dt.date(2023, 1, 1), "deposit", 2_000_000_000 + rng.randint(0, 9), i) for i, g in enumerate(groups.collect())]
        txns = spark.createDataFrame(rows, CUSTOMER_TRANSACTIONS_SCHEMA)
    balance = {r.customer_id: r.balance for r in balances.current_balances(txns).collect()}
    values = defaultdict(list)
    for row in groups.collect():
        values[row.option_id].append(balance.get(row.customer_id, 0))
    rows = experiment.experiment_option_effect(txns, groups).collect()
    assert {(r.option_a, r.option_b) for r in rows} == {(1, 2), (1, 3), (2, 3)}
    for r in rows:
        a, b = values[r.option_a], values[r.option_b]
        error = math.sqrt(statistics.variance(a) / len(a) + statistics.variance(b) / len(b))
        difference = statistics.mean(b) - statistics.mean(a)
        assert (r.customers_a, r.customers_b) == (len(a), len(b))
        assert math.isclose(r.difference, difference, rel_tol=1e-6, abs_tol=1e-5)
        assert math.isclose(r.standard_error, error, rel_tol=1e-7)
        assert math.isclose(r.high - r.low, 2 * 1.96 * error, rel_tol=1e-6)


def test_single_customer_options_have_no_interval(spark):
    groups = spark.createDataFrame([(1, 1, None), (2, 2, None), (3, 2, None)], ALLOCATION_GROUPS_SCHEMA)
    row = experiment.experiment_option_effect(spark.createDataFrame([], CUSTOMER_TRANSACTIONS_SCHEMA), groups).first()
    assert (row.customers_a, row.difference, row.standard_error, row.low, row.high) == (1, 0.0, None, None, None)


def test_cohorts_follow_the_ledger(spark, odd_dir):
    txns = read_ledger(spark, odd_dir)
    active = defaultdict(set)
    for row in txns.collect():
        active[row.customer_id].add(row.txn_date.replace(day=1))
    cohort = {c: min(months) for c, months in active.items()}
    rows = cohorts.customer_retention_by_cohort(txns).collect()
    last = max(max(months) for months in active.values())
    stored = defaultdict(int)
    for r in rows:
        members = [c for c, month in cohort.items() if month == r.cohort_month]
        assert r.cohort_customers == len(members)
        assert r.active_customers == sum(r.txn_month in active[c] for c in members)
        assert r.retention == r.active_customers / r.cohort_customers
        stored[r.txn_month] += r.data_allocated
    for month in set(cohort.values()):
        assert sum(r.cohort_month == month for r in rows) == (last.year - month.year) * 12 + last.month - month.month + 1
    for r in allocation.allocation_previous_month(txns).collect():
        before = (r.txn_month - dt.timedelta(days=1)).replace(day=1)
        assert stored[before] == r.total_positive_data_allocated_per_month


def test_spans_come_from_stored_summaries(spark, odd_dir):
    txns = read_ledger(spark, odd_dir)
    early, late = (txns.where(F.col("id_transaction") % 3 != 0), txns.where(F.col("id_transaction") % 3 == 0))
    stored = cohorts.merged_sketches(cohorts.monthly_customer_sketches(early), cohorts.monthly_customer_sketches(late.union(early)))
    got = {tuple(r)[:2]: r.number_of_customers for r in cohorts.customers_over_spans(stored).collect()}
    assert got == {tuple(r)[:2]: r.number_of_customers for r in loads.approx_customers_over_span(spark, odd_dir).collect()}
    customers = defaultdict(set)
    for row in txns.collect():
        customers[row.txn_date.replace(day=1)].add(row.customer_id)
    assert set(got) == {(a, b) for a in customers for b in customers if a <= b}
    for (first, last), number in got.items():
        exact = len(set().union(*(c for month, c in customers.items() if first <= month <= last)))
        assert abs(number - exact) <= 0.05 * exact
