"""Approximate jobs stay within their error bounds; learned jobs are checked
against brute-force versions and held-out data."""

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators import approx, balances, forecast, nodes, segments
from ledgerlens.sources.tables import read_ledger, read_nodes, read_regions


def test_approx_distinct_counts_within_five_percent(spark, odd_dir):
    n, r, t = read_nodes(spark, odd_dir), read_regions(spark, odd_dir), read_ledger(spark, odd_dir)
    exact = {row[0]: row[1] for row in nodes.customers_per_region(n, r).collect()}
    for name, est in approx.approx_customers_per_region(n, r).collect():
        assert abs(est - exact[name]) <= 0.05 * exact[name]
    exact_m = {row[0]: row[1] for row in t.groupBy(F.trunc("txn_date", "month"))
               .agg(F.count_distinct("customer_id")).collect()}
    got = approx.approx_monthly_active_customers(t).collect()
    assert len(got) == len(exact_m)
    for month, est in got:
        assert abs(est - exact_m[month]) <= 0.05 * exact_m[month]


def _rank_ok(values, v, q):
    """v is one of the values, and its rank (the count of values at or below it) lies within
    0.01 * n of ceil(q * n); where ties leave no such value, v is the smallest one beyond."""
    n, target = len(values), math.ceil(round(q * len(values), 9))
    ranks = {x: sum(y <= x for y in values) for x in set(values)}
    fitting = {x for x, rank in ranks.items() if abs(rank - target) <= 0.01 * n + 1e-9}
    return v in (fitting or {min(x for x, rank in ranks.items() if rank >= target)})


def test_approx_quantiles_have_ranks_near_target(spark, odd_dir):
    n, r, t = read_nodes(spark, odd_dir), read_regions(spark, odd_dir), read_ledger(spark, odd_dir)
    per_region = {}
    for reg, days in nodes.node_tenure(n).select("region_id", "number_of_days").collect():
        per_region.setdefault(reg, []).append(days)
    for reg, p50, p80, p95 in approx.approx_tenure_percentiles_by_region(n, r).collect():
        vals = per_region.get(reg)
        if not vals:
            assert p50 is None
            continue
        for v, q in [(p50, 0.5), (p80, 0.8), (p95, 0.95)]:
            assert _rank_ok(vals, v, q)
    per_month = {}
    for eom, bal in balances.month_end_balances_dense(t).select("end_of_month", "closing_balance").collect():
        per_month.setdefault(eom, []).append(bal)
    for eom, count, q50, q90, q99 in approx.approx_balance_quantiles(t).collect():
        assert count == len(per_month[eom])
        for v, q in [(q50, 0.5), (q90, 0.9), (q99, 0.99)]:
            assert _rank_ok(per_month[eom], v, q)


def test_trend_equals_numpy_least_squares(spark, small_dir):
    t = read_ledger(spark, small_dir)
    points = {}
    first = t.agg(F.trunc(F.min("txn_date"), "month")).first()[0]
    for cid, eom, bal in balances.month_end_balances_dense(t).collect():
        x = (eom.year - first.year) * 12 + eom.month - first.month
        points.setdefault(cid, []).append((x, bal))
    for cid, slope, intercept, n in forecast.closing_balance_trend(t).collect():
        xs, ys = zip(*points[cid])
        assert n == len(xs) >= 2
        b, a = np.polyfit(np.array(xs, float), np.array(ys, float), 1)
        assert math.isclose(slope, b, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(intercept, a, rel_tol=1e-9, abs_tol=1e-6)


def test_segments_are_stable_and_assign_each_customer_to_its_nearest_centre(spark, small_dir):
    t = read_ledger(spark, small_dir)
    found = segments.customer_balance_segments(t)
    rows = found.collect()
    again = segments.customer_balance_segments(t.repartition(5, "txn_amount")).collect()
    assert sorted(rows) == sorted(again)
    assert len(rows) == t.select("customer_id").distinct().count()
    profile = sorted(segments.segment_profile(found, t).collect())
    assert sum(r.number_of_customers for r in profile) == len(rows)
    assert sum(r.data_allocated for r in profile) == balances.current_balances(t).agg(F.sum("data_allocated")).first()[0]
    means = [r.avg_mean_balance for r in profile]
    assert means == sorted(means) and len(profile) == 4
    # Every segment holds a fair share of the customers, and means differ.
    assert min(r.number_of_customers for r in profile) > 0.05 * len(rows)
    assert min(b - a for a, b in zip(means, means[1:])) > 100
    points = {r.customer_id: np.array(r.point, float) for r in segments._standardised(segments.customer_behaviour(t)).collect()}
    centres = {k: np.mean([points[r.customer_id] for r in rows if r.segment == k], axis=0) for k in {r.segment for r in rows}}
    for r in rows:
        distances = {k: np.linalg.norm(points[r.customer_id] - c) for k, c in centres.items()}
        assert math.isclose(distances[r.segment], r.distance_to_centre, abs_tol=0.05)
        assert distances[r.segment] <= min(distances.values()) + 0.05


def test_demand_forecast_fades_growth_by_the_median_share(spark):
    levels = {1: [0.0, 1.0, 1.5, 1.75], 2: [3.0, 3.4, 3.6, 3.7], None: [5.0, 9.0, 2.0, 2.5]}
    rows = [(region, x, math.expm1(level)) for region, values in levels.items() for x, level in enumerate(values)]
    path = forecast._growth_path(spark.createDataFrame(rows, "region_id long, x int, demand double"))
    got = {r.region_id: r for r in path.withColumn("next", forecast._predicted(F.lit(2))).collect()}
    assert {round(r.growth_kept, 9) for r in got.values()} == {0.5}
    for region, values in levels.items():
        growth = values[-1] - values[-2]
        assert math.isclose(got[region].next, math.expm1(values[-1] + growth * 0.75), rel_tol=1e-9)


def test_demand_forecast_beats_repeating_the_last_month(spark, medium_dir):
    regions = [r[0] for r in read_regions(spark, medium_dir).select("region_id").collect()]
    out = forecast.forecast_storage_demand(read_ledger(spark, medium_dir), read_nodes(spark, medium_dir)).where(F.col("region_id").isin(regions))
    errors = {r.region_id: (r.holdout_abs_error, r.repeated_abs_error) for r in out.collect()}
    assert len(errors) == 5 and all(learned < repeated for learned, repeated in errors.values())
