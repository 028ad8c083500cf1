"""Shared column functions: exact rounding, truncating division, trimming, UTC dates."""

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from ledgerlens.functions.columns import canonical_type, round_half_up, trunc_div, utc_date


def test_round_half_up_is_exact_near_halves(spark):
    cases = [(1, 8, 1, Fraction(1, 10)), (5, 100, 1, Fraction(1, 10)), (-5, 100, 1, Fraction(-1, 10)),
             (17, 2, 0, 9), (-17, 2, 0, -9), (5 * 10**15 - 1, 10**17, 1, 0), (1, 3, 2, Fraction(33, 100)),
             (7, 0, 1, None)]
    df = spark.createDataFrame([(a, b) for a, b, _, _ in cases], "a long, b long")
    for (a, b, s, want) in cases:
        got = df.where((F.col("a") == a) & (F.col("b") == b)).select(
            round_half_up(F.col("a"), F.col("b"), s)).first()[0]
        assert (got is None and want is None) or Fraction(got) == want


def test_trunc_div_truncates_toward_zero_exactly(spark):
    big = 2**62 + 7
    df = spark.createDataFrame([(-15, 2), (15, 2), (-7, 7), (big, 3), (5, 0)], "t long, n long")
    got = [r[0] for r in df.select(trunc_div("t", "n")).collect()]
    assert got == [-7, 7, -1, big // 3, None]


def test_canonical_type_trims_white_space_and_case(spark):
    # Made-up type strings with padding of several kinds.
    df = spark.createDataFrame([(" Deposit",), ("\twithdrawal\n",), ("PURCHASE\u000b",), (None,), ("fee",)], "t string")
    assert [r[0] for r in df.select(canonical_type("t")).collect()] == [
        "deposit", "withdrawal", "purchase", None, "fee"]


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 7, 1, 0, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2023, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
