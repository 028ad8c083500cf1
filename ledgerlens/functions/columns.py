"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The transaction types the bank knows, in canonical (trimmed, lower-case) form.
DEPOSIT = "deposit"
PURCHASE = "purchase"
WITHDRAWAL = "withdrawal"
KNOWN_TYPES = (DEPOSIT, PURCHASE, WITHDRAWAL)

# An end date of 9999-12-31 marks an assignment that is still open.
OPEN_END_MARKER = dt.date(9999, 12, 31)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White-space characters removed from both ends of text fields: space, tab,
# line feed, carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_white_space(c: str | Column) -> Column:
    """Text with white space removed from both ends (NULL stays NULL)."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def canonical_type(c: str | Column = "txn_type") -> Column:
    """Transaction type trimmed of surrounding white space and lower-cased."""
    return F.lower(strip_white_space(c))


def signed_amount(type_col: str | Column = "txn_type",
                  amount_col: str | Column = "txn_amount") -> Column:
    """Deposits add; any other or NULL type subtracts; a NULL amount counts as 0."""
    amount = F.coalesce(col_(amount_col).cast("long"), F.lit(0).cast("long"))
    is_deposit = F.coalesce(canonical_type(type_col) == F.lit(DEPOSIT), F.lit(False))
    return F.when(is_deposit, amount).otherwise(-amount)


def month_start(c: str | Column) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(col_(c), "month")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp read in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / 86400).cast("int"))


def floor_zero(c: str | Column) -> Column:
    """The value floored at 0; NULL stays NULL."""
    v = col_(c)
    return F.when(v < 0, F.lit(0).cast("long")).otherwise(v)


def trunc_div(total: str | Column, count: str | Column) -> Column:
    """Integer mean ``total / count`` truncated toward zero (so -7.5 gives -7).

    Exact for any 64-bit operands: the remainder is removed first, so the
    decimal division is exact. NULL when the count is 0 or NULL.
    """
    t = col_(total).cast("long")
    n = col_(count).cast("long")
    exact = (t - t % n).cast("decimal(38,0)") / n.cast("decimal(38,0)")
    return F.when(n != 0, exact.cast("long"))


def is_open_end(c: str | Column = "end_date") -> Column:
    """An assignment is open when its end is NULL or the 9999-12-31 marker."""
    v = col_(c)
    return v.isNull() | (v == F.lit(OPEN_END_MARKER))


def round_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """Exact fraction numerator / denominator rounded to ``scale`` places, halves
    away from zero; NULL when the denominator is 0.

    Integer arithmetic only (one rounding): sign(a) * floor((2|a|10^s + b) / 2b) / 10^s
    for b > 0, so no value near a half is lost to an intermediate rounding.
    """
    a = numerator.cast("decimal(38,0)")
    b = denominator.cast("decimal(38,0)")
    f = 10 ** scale
    sign = F.when(b < 0, -1).otherwise(1) * F.when(a < 0, -1).otherwise(1)
    top = F.abs(a) * F.lit(2 * f).cast("decimal(38,0)") + F.abs(b)
    bottom = F.abs(b) * F.lit(2).cast("decimal(38,0)")
    quotient = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    return F.when(b != 0, (quotient * sign / F.lit(f).cast("decimal(38,0)")).cast(f"decimal(38,{scale})"))
