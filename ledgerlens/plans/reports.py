"""End-to-end batch jobs over a folder of bank tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs with their
declared schemas, and returns a lazy DataFrame. Reference SQL for a job, when
there is one, is the file ``sql/<job name>.sql`` beside this module; it runs
on DuckDB over the same tables and is used by the tests.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import (
    activity, allocation, approx, balances, cohorts, experiment, forecast, growth, ledger, limits, nodes, reallocation, segments,
)
from ledgerlens.sources.tables import read_groups, read_ledger, read_nodes, read_regions


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when it has none."""
    path = resources.files("ledgerlens.plans").joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


# Ledger -------------------------------------------------------------------

def ledger_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger rows failing each data-quality check (repeats counted)."""
    return ledger.ledger_quality_checks(read_ledger(spark, data_dir))


# Balances -----------------------------------------------------------------

def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance after each distinct ledger row, in (txn_date, id_transaction) order."""
    return balances.running_balance(read_ledger(spark, data_dir)).drop("amount")


def monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net flow and closing balance per customer and active month."""
    return balances.monthly_balances(read_ledger(spark, data_dir))


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing balance at the last day of every month in which the customer transacted."""
    return balances.month_end_balances(read_ledger(spark, data_dir))


def running_balance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and truncated mean of each customer's running balances."""
    return balances.running_balance_stats(read_ledger(spark, data_dir))


def monthly_average_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean of the running balances after each active month's rows."""
    return balances.monthly_average_balance(read_ledger(spark, data_dir))


def month_end_balances_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing balance at every month end from first activity through the horizon."""
    return balances.month_end_balances_dense(read_ledger(spark, data_dir))


def daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day balance for every customer and day from its first row to the horizon."""
    return balances.daily_balances(read_ledger(spark, data_dir))


def current_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance, floored allocation and last txn_date of each customer as of a date."""
    return balances.current_balances(read_ledger(spark, data_dir))


def largest_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k customers with the largest allocation, ties broken by smaller customer_id."""
    return balances.largest_allocations(read_ledger(spark, data_dir))


def overdrawn_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose running balance went below zero: when first, how deep, how often."""
    return balances.overdrawn_customers(read_ledger(spark, data_dir))


# Allocation ---------------------------------------------------------------

def allocation_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option 1 as computed: per month, the closing balances of that month's active customers."""
    return allocation.allocation_month_end(read_ledger(spark, data_dir))


def allocation_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option 2 as computed: per month, the sum of active customers' truncated mean balance."""
    return allocation.allocation_average(read_ledger(spark, data_dir))


def allocation_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option 3 as computed: per month, the sum of every post-transaction balance."""
    return allocation.allocation_running(read_ledger(spark, data_dir))


def allocation_previous_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option 1 as stated: each month gets every customer's previous month-end balance."""
    return allocation.allocation_previous_month(read_ledger(spark, data_dir))


def allocation_trailing_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option 2 as stated: each month gets every customer's mean end-of-day balance over the
    ``days`` days before the month's first day."""
    return allocation.allocation_trailing_average(read_ledger(spark, data_dir))


def allocation_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option 3 as stated: per month, the peak daily total of floored end-of-day balances, and
    the earliest day it is reached."""
    return allocation.allocation_peak(read_ledger(spark, data_dir))


def experiment_allocation_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage per month and experiment group, each customer under its group's option."""
    return allocation.experiment_allocation_by_group(read_ledger(spark, data_dir),
                                                     read_groups(spark, data_dir))


# Activity and growth ------------------------------------------------------

def transaction_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and amount total per canonical transaction type (NULL types grouped)."""
    return activity.transaction_type_summary(read_ledger(spark, data_dir))


def transaction_type_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, amount total and distinct customers per month and transaction type."""
    return activity.transaction_type_monthly(read_ledger(spark, data_dir))


def average_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated means of deposit count and deposit total over depositing customers."""
    return activity.average_deposits(read_ledger(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, customers with at least ``min_deposits`` deposits and one purchase or
    withdrawal."""
    return activity.monthly_active_customers(read_ledger(spark, data_dir))


def monthly_repeat_depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, customers with two or more deposits and one purchase or withdrawal."""
    return activity.monthly_repeat_depositors(read_ledger(spark, data_dir))


def monthly_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose first transaction falls in each month, and the cumulative total."""
    return activity.monthly_new_customers(read_ledger(spark, data_dir))


def customer_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last txn_date, active months and distinct row count."""
    return activity.customer_activity_span(read_ledger(spark, data_dir))


def balance_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each customer-month over the adjacent previous month."""
    return growth.balance_growth(read_ledger(spark, data_dir))


def balance_growth_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of growth observations that are flagged, rounded half up to one place."""
    return growth.balance_growth_share(read_ledger(spark, data_dir))


def growing_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged growth observations, and distinct customers among them."""
    return growth.growing_customer_counts(read_ledger(spark, data_dir))


def growing_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of all ledger customers with at least one flagged growth month."""
    return growth.growing_customer_share(read_ledger(spark, data_dir))


# Nodes --------------------------------------------------------------------

def unique_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct node numbers anywhere in the history (numbers recur across regions)."""
    return nodes.unique_nodes(read_nodes(spark, data_dir))


def nodes_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct node numbers per region name; unknown region ids form one NULL group."""
    return nodes.nodes_per_region(read_nodes(spark, data_dir), read_regions(spark, data_dir))


def customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers ever assigned per region name; unknown region ids form one NULL group."""
    return nodes.customers_per_region(read_nodes(spark, data_dir), read_regions(spark, data_dir))


def multi_region_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: customers whose assignments span more than one region id."""
    return nodes.multi_region_customers(read_nodes(spark, data_dir))


def node_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total closed-interval days per region, customer and node."""
    return nodes.node_tenure(read_nodes(spark, data_dir))


def average_node_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over (customer, node) of total closed days, regions merged, rounded half away from 0."""
    return nodes.average_node_tenure(read_nodes(spark, data_dir))


def tenure_percentiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean and rank-based percentiles of node tenure, per known region."""
    return nodes.tenure_percentiles_by_region(read_nodes(spark, data_dir), read_regions(spark, data_dir))


def node_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-to-back intervals on one region and node merged into stays; closed stays only."""
    return nodes.node_stays(read_nodes(spark, data_dir))


def average_days_before_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of closed stays and their mean length, rounded half up to one decimal."""
    return nodes.average_days_before_reallocation(read_nodes(spark, data_dir))


def stay_percentiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known region: stay count and rank-based 50th, 80th and 95th percentile of stay length."""
    return nodes.stay_percentiles_by_region(read_nodes(spark, data_dir), read_regions(spark, data_dir))


def current_node_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's open assignment with the latest start (ties: smallest region, node)."""
    return nodes.current_node_assignment(read_nodes(spark, data_dir))


def daily_node_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers on each region and node for each day up to the horizon."""
    return nodes.daily_node_occupancy(read_nodes(spark, data_dir))


def node_interval_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and issue, how often its history breaks a rule."""
    return nodes.node_interval_checks(read_nodes(spark, data_dir), read_regions(spark, data_dir))


# Node allocation, sketches and models ---------------------------------------

def allocation_by_region_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month end, region and node: customers on it and their floored balances."""
    return allocation.allocation_by_region_node(read_ledger(spark, data_dir), read_nodes(spark, data_dir))


def approx_customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per region name (HyperLogLog++, 1% standard error)."""
    return approx.approx_customers_per_region(read_nodes(spark, data_dir), read_regions(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers with any ledger row, per month."""
    return approx.approx_monthly_active_customers(read_ledger(spark, data_dir))


def approx_tenure_percentiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 80th and 95th percentile of node tenure per known region."""
    return approx.approx_tenure_percentiles_by_region(read_nodes(spark, data_dir),
                                                      read_regions(spark, data_dir))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month end: exact customer count and approximate 50th, 90th and 99th percentile balance."""
    return approx.approx_balance_quantiles(read_ledger(spark, data_dir))


def closing_balance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of each customer's month-end balance over the month index."""
    return forecast.closing_balance_trend(read_ledger(spark, data_dir))


def projected_allocation_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected floored balance one month after the horizon, summed per current region."""
    return forecast.projected_allocation_next_month(read_ledger(spark, data_dir), read_nodes(spark, data_dir))


def forecast_storage_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned forecast of storage demand per region for the months after the horizon."""
    return forecast.forecast_storage_demand(read_ledger(spark, data_dir), read_nodes(spark, data_dir))


def customer_balance_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means segments of customers over standardised balance and activity features."""
    return segments.customer_balance_segments(read_ledger(spark, data_dir))


def customer_deposit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per depositing customer: deposit count and deposit amount total."""
    return activity.customer_deposit_totals(read_ledger(spark, data_dir))


def customer_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and month: deposit rows and purchase-or-withdrawal rows."""
    return activity.customer_monthly_activity(read_ledger(spark, data_dir))


# Planning -----------------------------------------------------------------

def node_transfer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves and moved data per month and pair of nodes."""
    return reallocation.node_transfer_volume(read_nodes(spark, data_dir), read_ledger(spark, data_dir))


def plan_node_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move every placed customer to another node of its region, with the stored data evenly spread."""
    return reallocation.plan_node_reallocation(read_nodes(spark, data_dir), read_ledger(spark, data_dir))


def experiment_option_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference in mean balance between each pair of options, with a 95 % confidence interval."""
    return experiment.experiment_option_effect(read_ledger(spark, data_dir), read_groups(spark, data_dir))


def customer_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month's new customers, and every month since: how many are active, and the storage they need."""
    return cohorts.customer_retention_by_cohort(read_ledger(spark, data_dir))


def customer_balance_segments_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean behaviour and storage of each customer segment."""
    txns = read_ledger(spark, data_dir)
    return segments.segment_profile(segments.customer_balance_segments(txns), txns)


def allocation_option_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage that the two monthly options give beyond or below what daily balances earn."""
    return limits.allocation_option_fit(read_ledger(spark, data_dir))
