"""Feed validation equals a plain-Python statement of the rules.

All field values are made up for the test, including deliberately malformed
ones: signs, decimals, thousands separators, impossible dates, other date
layouts, values beyond 32 bits, padding, non-ASCII digits and empty text.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.sources import feed as feed_ops
from ledgerlens.sources.tables import TXN_FEED_SCHEMA

PAD = st.sampled_from(["", " ", "  ", "\t", "\n", " \t"])
CUSTOMERS = st.one_of(st.sampled_from(["1000001", "0012", "-5", "12.0", "abc", "", "1234567890123456789",
                                       "123456789012345678", "١٢٣", "1 2"]),
                      st.integers(0, 10**12).map(str))
DATES = st.sampled_from(["2023-07-01", "2023-02-29", "2024-02-29", "2023-04-31", "2023-13-01", "0000-01-01",
                         "01.07.2023", "2023/07/01", "2023-7-1", "20230701", "", "2023-07-01T00:00"])
TYPES = st.sampled_from(["deposit", "Deposit", "PURCHASE", "withdrawal", "fee", "refund", "", "depo sit"])
AMOUNTS = st.one_of(st.sampled_from(["0", "007", "2147483647", "2147483648", "00000000002147483647",
                                     "-10", "+10", "1,000", "10.5", "1e3", "NaN", "", "99999999999"]),
                    st.integers(0, 5000).map(str))


def padded(values):
    return st.one_of(st.none(), st.tuples(PAD, values, PAD).map("".join))


def expected_reason(customer, date, kind, amount):
    def clean(v):
        return None if v is None else v.strip(" \t\n\r\f\v")
    c, d, t, a = map(clean, (customer, date, kind, amount))
    if not c or not re.fullmatch(r"[0-9]{1,18}", c):
        return "bad_customer"
    ok_date = False
    if d and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
        try:
            ok_date = dt.date(int(d[:4]), int(d[5:7]), int(d[8:])).year >= 1
        except ValueError:
            ok_date = False
    if not ok_date:
        return "bad_date"
    if not t or t.lower() not in ("deposit", "purchase", "withdrawal"):
        return "bad_type"
    if not a or not re.fullmatch(r"[0-9]+", a) or int(a) > 2147483647:
        return "bad_amount"
    return None


message = st.tuples(padded(CUSTOMERS), padded(DATES), padded(TYPES), padded(AMOUNTS))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, min_size=1, max_size=40))
def test_validation_matches_the_rules(spark, messages):
    received = dt.datetime(2023, 7, 2, tzinfo=dt.timezone.utc)
    rows = [(f"ref-{i}", c, d, t, a, received) for i, (c, d, t, a) in enumerate(messages)]
    df = spark.createDataFrame(rows, TXN_FEED_SCHEMA)
    got = {r.feed_ref: (r.reason, r.p_customer_id, r.p_txn_amount)
           for r in feed_ops.parsed_feed(df).collect()}
    for ref, c, d, t, a, _ in rows:
        reason, cust, amount = got[ref]
        assert reason == expected_reason(c, d, t, a), (c, d, t, a)
        if reason is None:
            assert cust == int(c.strip(" \t\n\r\f\v"))
            assert amount == int(a.strip(" \t\n\r\f\v"))
