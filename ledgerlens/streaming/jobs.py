"""Streaming jobs taking ``(spark, data_dir)``: each starts a stream over the
given table, runs it until every available row is processed, and returns the
resulting serving table.

Every run uses a new store folder under the warehouse and a new checkpoint
under the session's checkpoint folder. To keep a stream running, use the
``start_*`` functions with a fixed store and checkpoint and
``available_now=False``, and call ``ledger_stream.compact_store`` on the store
from time to time (for example every few hundred batches).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import checkpoint_root, warehouse_root
from ledgerlens.sources import appends
from ledgerlens.sources.tables import read_ledger, table_path
from ledgerlens.streaming import feed_stream, ledger_stream


def _locations(spark: SparkSession, name: str) -> tuple[str, str]:
    run = uuid.uuid4().hex
    return (f"{warehouse_root(spark)}/streams/{name}/run_{run}",
            f"{checkpoint_root(spark)}/streams/{name}/run_{run}")


def _run_ledger_stream(spark: SparkSession, data_dir: str, name: str, outputs: tuple[str, ...]) -> str:
    root, ckpt = _locations(spark, name)
    stream = ledger_stream.read_ledger_stream(spark, table_path(data_dir, "customer_transactions"))
    ledger_stream.start_balance_stream(stream, root, ckpt, outputs=outputs).awaitTermination()
    return root


def stream_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and keep every posting id's running balance current, restating rows that
    late arrivals change."""
    root = _run_ledger_stream(spark, data_dir, "running_balance", ("balance",))
    return ledger_stream.running_balances(spark, root)


def stream_monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and keep month net flows and closing balances current, restating months
    that late rows change."""
    root = _run_ledger_stream(spark, data_dir, "monthly_balances", ("month",))
    return ledger_stream.monthly_balances(spark, root)


def stream_current_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and keep each customer's balance and floored storage allocation current."""
    root = _run_ledger_stream(spark, data_dir, "current_allocation", ("customer",))
    return ledger_stream.current_allocation(spark, root)


def stream_late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and report, per month, the rows that were posted after later-dated ones and
    so restate their customer's storage."""
    root = _run_ledger_stream(spark, data_dir, "late_arrivals", ())
    return ledger_stream.late_arrivals_by_month(spark, root)


def stream_load_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in arrival order, validate it, and append accepted rows to the ledger
    exactly once."""
    _, ckpt = _locations(spark, "feed_load")
    path = appends.appends_path(spark, table_path(data_dir, "customer_transactions"))
    stream = feed_stream.read_feed_stream(spark, table_path(data_dir, "txn_feed"))
    feed_stream.start_feed_stream(stream, read_ledger(spark, data_dir), path, ckpt).awaitTermination()
    return appends.loaded_rows(spark, path)
