"""Jobs that load, clean or write tables, taking ``(spark, data_dir)``.

Written tables go to a new folder per run under the session's warehouse
folder; each job returns the table read back. The feed load appends to the
ledger's append table and is safe to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import allocation, balances, cohorts, experiment, ledger, limits, nodes, reallocation
from ledgerlens.sources import appends, store
from ledgerlens.sources import feed as feed_ops
from ledgerlens.sources.tables import read_feed, read_groups, read_ledger, read_nodes


def setup_bank_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the bank tables; one row per table with the number of rows written."""
    return store.setup_bank_tables(spark, data_dir)


def normalize_node_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row kept; an end of 9999-12-31 becomes NULL."""
    return store.write_derived(nodes.normalize_node_intervals(read_nodes(spark, data_dir)),
                               "customer_nodes_normalized")


def assign_dense_sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ledger rows numbered 1, 2, ... in (txn_date, id_transaction) order."""
    return store.write_derived(ledger.assign_dense_sequence_ids(read_ledger(spark, data_dir)),
                               "customer_transactions_sequenced")


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ledger rows with txn_type trimmed and lower-cased (NULL stays NULL)."""
    return store.write_derived(ledger.clean_ledger(read_ledger(spark, data_dir)),
                               "customer_transactions_clean")


def allocation_requirement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three computed options in one table keyed by (txn_month, option_id)."""
    return store.write_derived(allocation.allocation_requirement_report(read_ledger(spark, data_dir)),
                               "allocation_requirement_report")


def load_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed in ``data_dir``, append its accepted rows to that ledger and quarantine the rest."""
    return appends.loaded_rows(spark, appends.load_feed(spark, data_dir))


def ledger_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ledger once the feed is loaded: posted rows, and those that batch or stream loads added."""
    return appends.full_ledger(read_ledger(spark, data_dir), appends.loaded_rows(spark, appends.load_feed(spark, data_dir)))


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every feed row the load does not accept, with its reason, to its own table."""
    return store.write_derived(feed_ops.quarantine(read_feed(spark, data_dir)), "txn_feed_quarantine")


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feed rows received (date read in UTC) after the last day of their month, per
    month."""
    return feed_ops.late_feed_rows(read_feed(spark, data_dir))


def closed_month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balances that change when ``added`` ledger rows are merged in."""
    txns = read_ledger(spark, data_dir)
    # Month-end balances do not depend on posting ids, so the accepted rows
    # need none here.
    added = (feed_ops.first_valid_deliveries(read_feed(spark, data_dir))
             .withColumn("id_transaction", F.lit(None).cast("long")))
    return balances.closed_month_restatement(txns, added)


def customer_allocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then write how much storage each customer gets next month under its option, and where."""
    txns = read_ledger(spark, data_dir)
    plan = experiment.customer_allocation_plan(
        ledger_after_load(spark, data_dir), read_groups(spark, data_dir), read_nodes(spark, data_dir), experiment.next_plan_month(txns))
    return store.write_derived(plan, "customer_allocation_plan")


def refresh_storage_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then write the monthly storage of the three options beside the figures without the feed."""
    loaded = ledger_after_load(spark, data_dir).withColumn("posted", F.col("feed_ref").isNull())
    totals = store.write_derived(balances.day_totals(loaded, "posted"), "ledger_day_totals")
    now = allocation.stated_requirements(totals.drop("posted"))
    before = allocation.stated_requirements(totals.where("posted").drop("posted")).withColumnRenamed("data_allocated", "previous_data_allocated")
    return store.write_derived(now.join(before, ["txn_month", "option_id"], "left"), "storage_requirements")


def storage_limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the periods of equal storage limit of every experiment customer, for the storage platform and billing."""
    periods = limits.storage_limit_history(read_ledger(spark, data_dir), read_groups(spark, data_dir))
    return store.write_derived(periods, "storage_limit_history")


def reallocate_customer_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry out the planned reallocation and write the new node history."""
    history = read_nodes(spark, data_dir)
    plan = reallocation.plan_node_reallocation(history, read_ledger(spark, data_dir))
    return store.write_derived(reallocation.reallocated_nodes(history, plan), "customer_nodes_reallocated")


def approx_customers_over_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary of active customers per month, and estimate from these how many any span of months has."""
    summaries = store.write_derived(cohorts.monthly_customer_sketches(read_ledger(spark, data_dir)), "monthly_customer_sketches")
    return cohorts.customers_over_spans(summaries)
