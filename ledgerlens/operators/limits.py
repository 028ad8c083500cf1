"""Storage limits over time: what each customer may store day by day, and how well the options fit the need.

From a month's first day on, option 1 gives the balance at the end of the
previous month and option 2 the mean balance of the 30 days before; any other
option follows the balance every day. Limits are never negative. Both analyses
work on balance segments and months, never on one row per customer and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import floor_zero, month_start
from ledgerlens.operators.allocation import balances_before_months
from ledgerlens.operators.balances import balance_segments


def storage_limit_history(txns: DataFrame, groups: DataFrame) -> DataFrame:
    """Periods of equal storage limit of every experiment customer, from its first ledger row to the horizon.

    A customer's periods follow each other without a gap. One that is listed
    with several options has the smallest.
    """
    members = groups.groupBy("customer_id").agg(F.min("option_id").alias("option_id"))
    segments = balance_segments(txns).join(members, "customer_id")
    monthly = F.coalesce(F.col("option_id").isin(1, 2), F.lit(False))
    # Monthly limits start at 0: nothing is known before the first row.
    daily = segments.where(~monthly | (F.col("from_date") == F.col("first_date"))).select(
        "customer_id", "option_id", F.col("from_date").alias("valid_from"), "horizon",
        F.when(monthly, 0).otherwise(floor_zero("balance")).alias("data_allocated"))
    before = balances_before_months(segments.where(monthly)).join(members, "customer_id").select(
        "customer_id", "option_id", F.col("txn_month").alias("valid_from"), F.lit(None).cast("date").alias("horizon"),
        floor_zero(F.when(F.col("option_id") == 1, F.col("month_end_balance")).otherwise(F.col("mean_balance"))).alias("data_allocated"))
    customer = Window.partitionBy("customer_id")
    by_day = customer.orderBy("valid_from")
    changes = (
        daily.unionByName(before)
        .withColumn("horizon", F.max("horizon").over(customer))
        .withColumn("previous", F.lag("data_allocated").over(by_day))
        .where(~F.col("data_allocated").eqNullSafe(F.col("previous"))))
    return changes.select(
        "customer_id", "option_id", "valid_from",
        F.coalesce(F.date_sub(F.lead("valid_from").over(by_day), 1), F.col("horizon")).alias("valid_to"),
        F.col("data_allocated").cast("long").alias("data_allocated"))


def allocation_option_fit(txns: DataFrame) -> DataFrame:
    """Storage that options 1 and 2 give all customers beyond or below their daily balance, per month.

    Figures are sums over customers and days, from the ledger's second month on.
    """
    segments = balance_segments(txns)
    month = F.col("txn_month")
    needs = (
        segments.select("*", F.explode(F.sequence(
            month_start("from_date"), month_start("to_date"), F.expr("interval 1 month"))).alias("txn_month"))
        .where(month > month_start("ledger_first_day"))
        .select("customer_id", "txn_month", floor_zero("balance").alias("need"),
                (F.datediff(F.least("to_date", F.last_day(month)), F.greatest("from_date", month)) + 1).alias("days")))
    options = F.array(*[
        F.struct(F.lit(number).alias("option_id"), F.coalesce(floor_zero(limit), F.lit(0)).cast("long").alias("limit"))
        for number, limit in ((1, "month_end_balance"), (2, "mean_balance"))])
    both = needs.join(balances_before_months(segments), ["customer_id", "txn_month"], "left").select(
        "txn_month", "need", "days", F.inline(options))
    need, limit, days = F.col("need"), F.col("limit"), F.col("days")
    return both.groupBy("txn_month", "option_id").agg(
        F.sum(need * days).alias("needed_data_days"),
        F.sum(limit * days).alias("allocated_data_days"),
        F.sum(F.greatest(limit - need, F.lit(0)) * days).alias("excess_data_days"),
        F.sum(F.greatest(need - limit, F.lit(0)) * days).alias("shortage_data_days"))
