"""The blocked running balance and dense numbering equal plain window versions,
also when every customer spans many blocks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import signed_amount
from ledgerlens.operators import balances, ledger
from ledgerlens.operators.reallocation import reallocated_nodes
from ledgerlens.sources.tables import read_ledger


def plain_running_balance(txns):
    rows = txns.select(*ledger.LEDGER_COLUMNS).dropDuplicates().withColumn("amount", signed_amount())
    w = Window.partitionBy("customer_id").orderBy("txn_date", "id_transaction")
    return rows.select("customer_id", "txn_date", "id_transaction",
                       F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_balance"))


@pytest.mark.parametrize("bits", [0, 3, 16])
def test_blocked_running_balance_equals_plain_window(spark, small_dir, monkeypatch, bits):
    monkeypatch.setattr(ledger, "BLOCK_BITS", bits)
    txns = read_ledger(spark, small_dir)
    got = balances.running_balance(txns).drop("amount")
    want = plain_running_balance(txns)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


@pytest.mark.parametrize("bits", [0, 4, 16])
def test_dense_sequence_ids_equal_row_number(spark, small_dir, monkeypatch, bits):
    monkeypatch.setattr(ledger, "BLOCK_BITS", bits)
    txns = read_ledger(spark, small_dir)
    got = ledger.assign_dense_sequence_ids(txns)
    want = txns.dropDuplicates().withColumn(
        "seq_id", F.row_number().over(Window.orderBy("txn_date", "id_transaction")).cast("long"))
    assert got.exceptAll(want).count() == 0
    assert got.count() == want.count()


def test_results_do_not_depend_on_input_partitioning(spark, small_dir):
    txns = read_ledger(spark, small_dir)
    shuffled = txns.repartition(13, F.rand(seed=3))
    a = balances.monthly_balances(txns)
    b = balances.monthly_balances(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_last_running_balance_of_month_is_its_closing_balance(spark, small_dir):
    txns = read_ledger(spark, small_dir)
    rb = balances.running_balance(txns).withColumn("txn_month", F.trunc("txn_date", "month"))
    last = (rb.groupBy("customer_id", "txn_month")
            .agg(F.max_by("running_balance", F.struct("txn_date", "id_transaction")).alias("closing_balance")))
    mb = balances.monthly_balances(txns).select("customer_id", "txn_month", "closing_balance")
    assert last.exceptAll(mb).count() == 0 and mb.exceptAll(last).count() == 0


def test_batch_plans_use_no_python(spark, small_dir):
    from ledgerlens.plans import reports
    for name in ["running_balance", "allocation_trailing_average", "allocation_peak",
                 "tenure_percentiles_by_region", "daily_node_occupancy"]:
        plan = getattr(reports, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name


def test_scan_reads_only_needed_columns(spark, small_dir):
    from ledgerlens.plans import reports
    plan = reports.unique_nodes(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<node_id:bigint>" in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_is_scanned_once_and_never_gathered_in_one_task(spark, small_dir):
    from ledgerlens.plans import reports
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for name in ["running_balance", "monthly_balances", "allocation_running", "allocation_average",
                     "monthly_average_balance", "running_balance_stats", "overdrawn_customers"]:
            plan = _plan(getattr(reports, name)(spark, small_dir))
            assert plan.count("FileScan parquet") == 1, name
            assert "SinglePartition" not in plan, name
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_ledger_rows_are_spread_over_all_partitions(spark, small_dir):
    """Merged partitions would let one task sort a share of the ledger that grows with it."""
    txns = read_ledger(spark, small_dir)
    for rows in (ledger.distinct_ledger(txns), ledger.distinct_rows(txns)):
        assert rows.select(F.spark_partition_id()).distinct().count() == 8


def test_checks_and_occupancy_spread_their_rows_over_all_partitions(spark, small_dir):
    from ledgerlens.plans import reports
    for name in ("ledger_quality_checks", "daily_node_occupancy"):
        plan = _plan(getattr(reports, name)(spark, small_dir))
        dealt = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
        assert dealt and all(", 8)" in line for line in dealt), name


def test_running_balances_keep_all_partitions(spark):
    """Merged partitions would let one task join a share of the ledger that grows with it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        txns = spark.range(400).select(
            (F.col("id") % 50).alias("customer_id"), F.expr("date_add(date'2024-01-01', int(id % 20))").alias("txn_date"),
            F.lit("deposit").alias("txn_type"), F.lit(1).alias("txn_amount"), F.col("id").alias("id_transaction"))
        running = balances.running_balance(txns)
        assert running.select(F.spark_partition_id()).distinct().count() == 8
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_reallocated_history_keeps_all_partitions(spark):
    nodes = spark.range(400).select(
        F.col("id").alias("customer_id"), F.lit(1).cast("long").alias("region_id"), (F.col("id") % 5).alias("node_id"),
        F.lit("2024-01-01").cast("date").alias("start_date"), F.lit("9999-12-31").cast("date").alias("end_date"))
    plan = nodes.select("customer_id", "region_id", F.col("node_id").alias("from_node_id"), F.lit(-1).alias("to_node_id")).limit(0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moved = reallocated_nodes(nodes, plan, "2030-01-01")
        assert moved.select(F.spark_partition_id()).distinct().count() == 8
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
