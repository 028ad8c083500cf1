"""Node-history jobs equal plain-Python versions on random dirty histories.

The histories are made up for the test: a few customers, intervals within two
months, repeated rows, overlaps, gaps, one-day intervals, returns to a node,
open ends written both as NULL and as 9999-12-31, and an unknown region.
"""

import calendar
import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import nodes
from ledgerlens.sources.tables import CUSTOMER_NODES_SCHEMA, REGIONS_SCHEMA

START = dt.date(2023, 1, 1)
OPEN = dt.date(9999, 12, 31)

interval = st.tuples(st.integers(1, 3), st.sampled_from([1, 2, 9]), st.integers(1, 3),
                     st.integers(0, 50), st.one_of(st.integers(0, 20), st.just(None), st.just(-1)))


@st.composite
def histories(draw):
    rows = []
    for c, r, n, s, length in draw(st.lists(interval, min_size=1, max_size=12)):
        start = START + dt.timedelta(days=s)
        end = None if length is None else OPEN if length == -1 else start + dt.timedelta(days=length)
        rows.append((c, r, n, start, end))
    return rows + draw(st.lists(st.sampled_from(rows), max_size=3))


def is_open(e):
    return e is None or e == OPEN


def brute_stays(rows):
    out = []
    by_c = defaultdict(list)
    for r in set(rows):
        by_c[r[0]].append(r)
    for c, ivs in by_c.items():
        ivs.sort(key=lambda r: (r[3], r[4] is None or r[4] == OPEN, r[4] or OPEN, r[1], r[2]))
        stay = None
        for _, reg, node, s, e in ivs:
            e2 = None if is_open(e) else e
            continues = (stay is not None and stay[0] == reg and stay[1] == node
                         and stay[3] is not None and stay[3] + dt.timedelta(days=1) == s)
            if continues:
                stay[3] = e2
            else:
                if stay:
                    out.append((c, *stay))
                stay = [reg, node, s, e2]
        out.append((c, *stay))
    return sorted((c, r, n, s, e, (e - s).days + 1) for c, r, n, s, e in out if e is not None)


def brute_occupancy(rows):
    horizon_src = max(r[3] for r in rows)
    horizon = horizon_src.replace(day=calendar.monthrange(horizon_src.year, horizon_src.month)[1])
    seen = defaultdict(set)
    for c, r, n, s, e in set(rows):
        end = horizon if is_open(e) else min(e, horizon)
        d = s
        while d <= end:
            seen[(d, r, n)].add(c)
            d += dt.timedelta(days=1)
    return sorted((d, r, n, len(cs)) for (d, r, n), cs in seen.items())


def brute_percentile(values, p):
    values = sorted(values)
    n = len(values)
    if n < 2:
        return None
    for v in values:
        below = sum(1 for x in values if x < v)
        share = (Decimal(below) / Decimal(n - 1)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if share >= Decimal(p) / 100:
            return v
    return None


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories())
def test_node_jobs_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, CUSTOMER_NODES_SCHEMA)
    regions = spark.createDataFrame([(1, "North"), (2, "South"), (3, "Empty")], REGIONS_SCHEMA)

    assert sorted(tuple(r) for r in nodes.node_stays(df).collect()) == brute_stays(rows)
    assert sorted(tuple(r) for r in nodes.daily_node_occupancy(df).collect()) == brute_occupancy(rows)

    tenure = defaultdict(int)
    for c, r, n, s, e in set(rows):
        if not is_open(e):
            tenure[(r, c, n)] += (e - s).days + 1
    per_region = defaultdict(list)
    for (r, c, n), days in tenure.items():
        per_region[r].append(days)
    want = []
    for rid, name in [(1, "North"), (2, "South"), (3, "Empty")]:
        vals = per_region.get(rid, [])
        mean = None if not vals else int(abs(sum(vals)) // len(vals)) * (1 if sum(vals) >= 0 else -1)
        want.append((rid, name, mean, *[brute_percentile(vals, p) for p in (50, 80, 95)]))
    assert sorted(tuple(r) for r in nodes.tenure_percentiles_by_region(df, regions).collect()) == want

    checks = defaultdict(int)
    for r in set(rows):
        extra = rows.count(r) - 1
        if extra:
            checks[(r[0], "repeated_row")] += extra
    by_c = defaultdict(list)
    for r in set(rows):
        by_c[r[0]].append(r)
    for c, ivs in by_c.items():
        ivs.sort(key=lambda r: (r[3], r[4] is None, r[4] or OPEN, r[1], r[2]))
        prev = None
        opens = 0
        for _, reg, node, s, e in ivs:
            if e is not None and e < s:
                checks[(c, "inverted")] += 1
            if prev is not None:
                pe = prev[4]
                if is_open(pe) or s <= pe:
                    checks[(c, "overlap")] += 1
                elif s > pe + dt.timedelta(days=1):
                    checks[(c, "gap")] += 1
            if reg not in (1, 2, 3):
                checks[(c, "unknown_region")] += 1
            opens += is_open(e)
            prev = (c, reg, node, s, e)
        if opens > 1:
            checks[(c, "several_open")] += opens - 1
    got = sorted(tuple(r) for r in nodes.node_interval_checks(df, regions).collect())
    assert got == sorted((c, issue, k) for (c, issue), k in checks.items())
