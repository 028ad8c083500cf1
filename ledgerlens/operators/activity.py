"""Customer activity: transaction mix, deposits, active and new customers.

Repeated ledger rows count once everywhere; types are compared trimmed and
lower-cased. All of these are grouped aggregations with map-side partial
aggregation, so a hot customer only adds to partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (DEPOSIT, PURCHASE, WITHDRAWAL, canonical_type,
                                          month_start, trunc_div)
from ledgerlens.operators.ledger import distinct_rows


def transaction_type_summary(txns: DataFrame) -> DataFrame:
    """Row count and amount total per canonical transaction type (NULL types grouped)."""
    rows = distinct_rows(txns)
    return (rows.groupBy(canonical_type("txn_type").alias("transaction_type"))
            .agg(F.count("*").alias("number_of_transactions"),
                 F.sum("txn_amount").alias("total_amount")))


def transaction_type_monthly(txns: DataFrame) -> DataFrame:
    """Row count, amount total and distinct customers per month and transaction type."""
    rows = distinct_rows(txns)
    return (rows.groupBy(month_start("txn_date").alias("txn_month"),
                         canonical_type("txn_type").alias("transaction_type"))
            .agg(F.count("*").alias("number_of_transactions"),
                 F.sum("txn_amount").alias("total_amount"),
                 F.count_distinct("customer_id").alias("number_of_customers")))


def customer_deposit_totals(txns: DataFrame) -> DataFrame:
    """Per depositing customer: deposit count and deposit amount total."""
    rows = distinct_rows(txns).where(canonical_type("txn_type") == DEPOSIT)
    return (rows.groupBy("customer_id")
            .agg(F.count("*").alias("number_of_deposits"),
                 F.sum("txn_amount").alias("total_amount")))


def average_deposits(txns: DataFrame) -> DataFrame:
    """Truncated means of deposit count and deposit total over depositing customers."""
    per = customer_deposit_totals(txns)
    return per.agg(
        trunc_div(F.sum("number_of_deposits"), F.count("number_of_deposits")).alias("avg_number_of_deposit"),
        trunc_div(F.sum("total_amount"), F.count("total_amount")).alias("avg_total_amount_deposit"))


def customer_monthly_activity(txns: DataFrame) -> DataFrame:
    """Per customer and month: deposit rows and purchase-or-withdrawal rows."""
    rows = distinct_rows(txns).withColumn("t", canonical_type("txn_type"))
    return (rows.groupBy("customer_id", month_start("txn_date").alias("txn_month"))
            .agg(F.count_if(F.col("t") == DEPOSIT).alias("number_of_deposit"),
                 F.count_if(F.col("t").isin(PURCHASE, WITHDRAWAL)).alias("number_of_purchase_or_withdrawal")))


def monthly_active_customers(txns: DataFrame, min_deposits: int = 1) -> DataFrame:
    """Per month, customers with at least ``min_deposits`` deposits and one purchase or withdrawal."""
    act = customer_monthly_activity(txns)
    return (act.where((F.col("number_of_deposit") >= min_deposits)
                      & (F.col("number_of_purchase_or_withdrawal") >= 1))
            .groupBy("txn_month").agg(F.count("*").alias("number_of_customers")))


def monthly_repeat_depositors(txns: DataFrame) -> DataFrame:
    """Per month, customers with two or more deposits and one purchase or withdrawal."""
    return monthly_active_customers(txns, min_deposits=2)


def monthly_new_customers(txns: DataFrame) -> DataFrame:
    """Customers whose first transaction falls in each month, and the cumulative total."""
    firsts = (txns.groupBy("customer_id").agg(F.min("txn_date").alias("first_date"))
              .groupBy(month_start("first_date").alias("txn_month"))
              .agg(F.count("*").alias("new_customers")))
    # One row per calendar month: a single ordered window over it is small.
    return firsts.withColumn("total_customers", F.sum("new_customers").over(
        Window.orderBy("txn_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def customer_activity_span(txns: DataFrame) -> DataFrame:
    """Per customer: first and last txn_date, active months and distinct row count."""
    rows = distinct_rows(txns)
    return (rows.groupBy("customer_id")
            .agg(F.min("txn_date").alias("first_txn_date"),
                 F.max("txn_date").alias("last_txn_date"),
                 F.count_distinct(month_start("txn_date")).alias("active_months"),
                 F.count("*").alias("number_of_transactions")))
