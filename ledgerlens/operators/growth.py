"""Month-over-month balance growth.

A customer-month is an observation when the customer also transacted in the
calendar month just before it and that month closed with a non-zero balance.
Growth is (closing - opening) / |opening|; it is flagged when strictly above
the threshold, compared exactly in integers: closing - opening > t * |opening|.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import round_half_up
from ledgerlens.operators.balances import monthly_balances


def _flag(opening: F.Column, closing: F.Column, threshold) -> F.Column:
    """1 when closing - opening > threshold * |opening|, exactly; else 0."""
    t = Fraction(str(threshold))
    lhs = (closing - opening).cast("decimal(38,0)") * F.lit(t.denominator).cast("decimal(38,0)")
    rhs = F.abs(opening).cast("decimal(38,0)") * F.lit(t.numerator).cast("decimal(38,0)")
    return F.when(lhs > rhs, 1).otherwise(0).cast("int")


def balance_growth(txns: DataFrame, threshold=0.05) -> DataFrame:
    """Growth of each customer-month over the adjacent previous month."""
    mb = monthly_balances(txns)
    per_customer = Window.partitionBy("customer_id").orderBy("txn_month")
    paired = (mb.withColumn("prev_month", F.lag("txn_month").over(per_customer))
              .withColumn("opening_balance", F.lag("closing_balance").over(per_customer))
              .where((F.add_months("prev_month", 1) == F.col("txn_month"))
                     & (F.col("opening_balance") != 0)))
    return paired.select(
        "customer_id", "txn_month", "opening_balance", "closing_balance",
        ((F.col("closing_balance") - F.col("opening_balance")).cast("double")
         / F.abs(F.col("opening_balance")).cast("double")).alias("perc_increase"),
        _flag(F.col("opening_balance"), F.col("closing_balance"), threshold)
        .alias("flag_more_than_5_perc_increase"))


def balance_growth_share(txns: DataFrame, threshold=0.05) -> DataFrame:
    """Percent of growth observations that are flagged, rounded half up to one place."""
    g = balance_growth(txns, threshold)
    return g.agg(round_half_up(F.sum("flag_more_than_5_perc_increase") * 100, F.count("*"), 1)
                 .cast("double").alias("perc_of_observation_increasing_balance"))


def growing_customer_counts(txns: DataFrame, threshold=0.05) -> DataFrame:
    """Flagged growth observations, and distinct customers among them."""
    g = balance_growth(txns, threshold).where(F.col("flag_more_than_5_perc_increase") == 1)
    return g.agg(F.count("*").alias("number_of_customers"),
                 F.count_distinct("customer_id").alias("number_of_unique_customers"))


def growing_customer_share(txns: DataFrame, threshold=0.05) -> DataFrame:
    """Percent of all ledger customers with at least one flagged growth month."""
    grew = (balance_growth(txns, threshold).where(F.col("flag_more_than_5_perc_increase") == 1)
            .agg(F.count_distinct("customer_id").alias("grew")))
    everyone = txns.agg(F.count_distinct("customer_id").alias("all_customers"))
    return grew.crossJoin(everyone).select(
        round_half_up(F.col("grew") * 100, F.col("all_customers"), 1).cast("double")
        .alias("perc_of_customers"))
