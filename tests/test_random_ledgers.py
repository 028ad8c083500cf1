"""Balance and allocation jobs equal plain-Python versions on random ledgers.

The ledgers are made up for the test: a few customers, dates within three
months, repeated rows, NULL types and amounts, types in odd case or with
surrounding white space, unknown types, same-day ties and posting ids out of
date order.
"""

import calendar
import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import allocation, balances
from ledgerlens.sources.tables import CUSTOMER_TRANSACTIONS_SCHEMA

TYPES = ["deposit", "purchase", "withdrawal", " Deposit", "WITHDRAWAL\t", "fee", None]
START = dt.date(2022, 12, 20)

row = st.tuples(st.integers(1, 3), st.integers(0, 80), st.sampled_from(TYPES),
                st.one_of(st.none(), st.integers(0, 500)))


@st.composite
def ledgers(draw):
    rows = draw(st.lists(row, min_size=1, max_size=25))
    ids = draw(st.permutations(list(range(1, len(rows) + 1))))
    out = [(c, START + dt.timedelta(days=d), t, a, i) for (c, d, t, a), i in zip(rows, ids)]
    copies = draw(st.lists(st.sampled_from(out), max_size=4))
    return out + copies


def signed(t, a):
    a = a or 0
    return a if t is not None and t.strip().lower() == "deposit" else -a


def trunc_div(a, b):
    q = abs(a) // b
    return q if a >= 0 else -q


def month(d):
    return d.replace(day=1)


def brute(rows):
    distinct = sorted(set(rows), key=lambda r: (r[0], r[1], r[4]))
    rb, bal = [], defaultdict(int)
    for c, d, t, a, i in distinct:
        bal[c] += signed(t, a)
        rb.append((c, d, i, bal[c]))
    return distinct, rb


def last_day(d):
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def daily(distinct):
    horizon = last_day(max(r[1] for r in distinct))
    flows = defaultdict(int)
    for c, d, t, a, i in distinct:
        flows[(c, d)] += signed(t, a)
    firsts = {}
    for c, d, *_ in distinct:
        firsts[c] = min(firsts.get(c, d), d)
    out = {}
    for c, first in firsts.items():
        b, d = 0, first
        while d <= horizon:
            b += flows.get((c, d), 0)
            out[(c, d)] = b
            d += dt.timedelta(days=1)
    return out, firsts, horizon


def add_month(m):
    return (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ledgers())
def test_balances_and_allocations_match_brute_force(spark, rows):
    txns = spark.createDataFrame(rows, CUSTOMER_TRANSACTIONS_SCHEMA)
    distinct, rb = brute(rows)

    got_rb = sorted(tuple(r) for r in balances.running_balance(txns).drop("amount").collect())
    assert got_rb == sorted(rb)

    closing, per_month_vals = {}, defaultdict(list)
    for c, d, i, b in rb:
        closing[(c, month(d))] = b
        per_month_vals[(c, month(d))].append(b)
    want_me, want_avg, want_run = defaultdict(lambda: [0, 0]), defaultdict(int), defaultdict(lambda: [0, 0])
    for (c, m), b in closing.items():
        want_me[m][0] += b
        want_me[m][1] += max(b, 0)
    for (c, m), vals in per_month_vals.items():
        want_avg[m] += trunc_div(sum(vals), len(vals))
        for b in vals:
            want_run[m][0] += b
            want_run[m][1] += max(b, 0)
    assert sorted(tuple(r) for r in allocation.allocation_month_end(txns).collect()) == \
        sorted((m, a, p) for m, (a, p) in want_me.items())
    assert sorted(tuple(r) for r in allocation.allocation_average(txns).collect()) == sorted(want_avg.items())
    assert sorted(tuple(r) for r in allocation.allocation_running(txns).collect()) == \
        sorted((m, a, p) for m, (a, p) in want_run.items())

    days, firsts, horizon = daily(distinct)
    assert sorted(tuple(r) for r in balances.daily_balances(txns).collect()) == \
        sorted((c, d, b) for (c, d), b in days.items())

    first_month = month(min(firsts.values()))
    trailing, m = {}, add_month(first_month)
    while m <= month(horizon):
        tot = pos = 0
        for c, first in firsts.items():
            if first < m:
                s = sum(days.get((c, m - dt.timedelta(days=k)), 0) for k in range(1, 31))
                mean = trunc_div(s, 30)
                tot, pos = tot + mean, pos + max(mean, 0)
        trailing[m] = (tot, pos)
        m = add_month(m)
    got_tr = {r[0]: (r[1], r[2]) for r in allocation.allocation_trailing_average(txns).collect()}
    assert {k: v for k, v in got_tr.items()} == trailing

    totals = defaultdict(int)
    for (c, d), b in days.items():
        totals[d] += max(b, 0)
    peaks = {}
    for d in sorted(totals):
        m = month(d)
        if m not in peaks or totals[d] > peaks[m][0]:
            peaks[m] = (totals[d], d)
    got_pk = {r[0]: (r[1], r[2]) for r in allocation.allocation_peak(txns).collect()}
    assert got_pk == peaks
