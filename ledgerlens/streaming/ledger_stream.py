"""Live balances over a stream of ledger rows arriving in any order.

Every micro-batch:

1. keeps one copy of each row in the batch and drops rows already stored by
   earlier batches (copies share customer, day and posting id, so only those
   customer-days of the store are read);
2. stores the new rows and their per-customer-day flows;
3. restates only what the new rows change: for each affected customer,
   everything from the day of its earliest new row onward;
4. writes the restated values as new versions of their keys, plus a count of
   the rows that arrived after later-dated rows of the same customer.

Outputs (``outputs``): 'balance' (running balance per posting id), 'month'
(month net flow and closing balance per customer and month) and 'customer'
(balance and floored allocation per customer). The final state of each is the
latest version of every key, which equals the batch computation over all rows
however late they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import floor_zero, month_start
from ledgerlens.operators.balances import running_balance, running_balance_of_blocks
from ledgerlens.operators.ledger import LEDGER_COLUMNS, distinct_ledger
from ledgerlens.sources.tables import CUSTOMER_TRANSACTIONS_SCHEMA
from ledgerlens.streaming.store import (committed_attempts, latest_snapshot, latest_versions, read_store,
                                        readable_parts, snapshot_folder, stream_reader_target, write_batch)

STORE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("txn_date", T.DateType(), True),
    T.StructField("txn_type", T.StringType(), True),
    T.StructField("txn_amount", T.IntegerType(), True),
    T.StructField("id_transaction", T.LongType(), True),
    T.StructField("value", T.LongType(), True),
    T.StructField("value2", T.LongType(), True),
])
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]
# Entries are also partitioned by the month of their date, so a batch reads only
# the stored rows of the months it touches.
MONTH_PARTITION = [T.StructField("part_month", T.DateType(), True)]


def read_ledger_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger at ``path`` as a stream of rows, with its declared schema."""
    reader = spark.readStream.schema(CUSTOMER_TRANSACTIONS_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader, target = stream_reader_target(spark, reader, path)
    return reader.parquet(target)


def _entries(kind: str, df: DataFrame, **cols) -> DataFrame:
    exprs = [cols.get(c, F.col(c) if c in df.columns else F.lit(None)).cast(STORE_SCHEMA[c].dataType).alias(c)
             for c in STORE_COLUMNS]
    return df.select(*exprs, F.lit(kind).alias("kind"))


def process_batch(batch: DataFrame, batch_id: int, root: str, outputs: tuple[str, ...]) -> None:
    """Fold one micro-batch of ledger rows into the store at ``root``."""
    spark = batch.sparkSession
    rows = distinct_ledger(batch).persist()
    try:
        # One scalar per batch: the earliest day it touches bounds which stored
        # months can hold copies of its rows or balances it changes.
        first_day = rows.agg(F.min("txn_date")).first()[0]
        if first_day is None:
            return
        # The first batch of a store has nothing to be compared with or added to.
        is_first = readable_parts(spark, root, before_batch=batch_id) == (None, [])
        new = rows
        if not is_first:
            earlier = read_store(spark, root, STORE_SCHEMA, before_batch=batch_id,
                                 extra_partitions=MONTH_PARTITION)
            stored_rows = (earlier.where((F.col("kind") == "row")
                                         & (F.col("part_month") >= F.lit(first_day.replace(day=1))))
                           .select(*LEDGER_COLUMNS))
            day_keys = rows.select("customer_id", "txn_date").distinct()
            seen = stored_rows.join(day_keys, ["customer_id", "txn_date"], "left_semi").select("id_transaction")
            new = rows.join(seen, "id_transaction", "left_anti")
            starts = new.groupBy("customer_id").agg(F.min("txn_date").alias("from_date"))
            # Flows of earlier batches of the affected customers (one row per customer-day per batch).
            old_flows = (earlier.where(F.col("kind") == "flow")
                         .select("customer_id", "txn_date", F.col("value").alias("flow"))
                         .join(starts, "customer_id"))

        flows = new.groupBy("customer_id", "txn_date").agg(F.sum("amount").alias("value"))
        parts = [_entries("row", new.select(*LEDGER_COLUMNS, F.col("amount").alias("value"))),
                 _entries("flow", flows)]

        if "balance" in outputs:
            if is_first:
                rb = running_balance_of_blocks(new).withColumn("value", F.col("running_balance"))
            else:
                affected = (stored_rows.join(starts, "customer_id")
                            .where(F.col("txn_date") >= F.col("from_date"))
                            .select(*LEDGER_COLUMNS)
                            .unionByName(new.select(*LEDGER_COLUMNS)))
                prior = (old_flows.where(F.col("txn_date") < F.col("from_date"))
                         .groupBy("customer_id").agg(F.sum("flow").alias("prior")))
                rb = (running_balance(affected).join(prior, "customer_id", "left")
                      .withColumn("value", F.col("running_balance") + F.coalesce("prior", F.lit(0))))
            parts.append(_entries("balance", rb))

        if "month" in outputs or "customer" in outputs:
            all_flows = new.select("customer_id", "txn_date", F.col("amount").alias("flow"))
            if not is_first:
                all_flows = all_flows.unionByName(old_flows.select("customer_id", "txn_date", "flow"))
            if "month" in outputs:
                per_month = (all_flows.groupBy("customer_id", month_start("txn_date").alias("txn_month"))
                             .agg(F.sum("flow").alias("month_balance"))
                             .withColumn("closing", F.sum("month_balance").over(
                                 Window.partitionBy("customer_id").orderBy("txn_month")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))))
                if not is_first:
                    month_from = starts.select("customer_id", month_start("from_date").alias("from_month"))
                    per_month = (per_month.join(month_from, "customer_id")
                                 .where(F.col("txn_month") >= F.col("from_month")))
                parts.append(_entries("month", per_month, txn_date=F.col("txn_month"),
                                      value=F.col("month_balance"), value2=F.col("closing")))
            if "customer" in outputs:
                totals = all_flows.groupBy("customer_id").agg(F.sum("flow").alias("balance"))
                parts.append(_entries("customer", totals, value=F.col("balance"),
                                      value2=floor_zero("balance")))

        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        write_batch(out.withColumn("part_month", month_start("txn_date")), root, batch_id,
                    partition_by=("kind", "part_month"))
    finally:
        rows.unpersist()


def start_balance_stream(stream: DataFrame, root: str, checkpoint: str,
                         outputs: tuple[str, ...] = ("balance", "month", "customer"),
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start folding ``stream`` into the store at ``root``; restartable from ``checkpoint``."""
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, root, outputs))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def _current(spark: SparkSession, root: str, kind: str, keys: list[str]) -> DataFrame:
    """The latest entry of every key; a single batch or snapshot holds each key once."""
    entries = read_store(spark, root, STORE_SCHEMA, kinds=[kind], extra_partitions=MONTH_PARTITION)
    snapshot, attempts = readable_parts(spark, root)
    return entries if len(attempts) + (snapshot is not None) == 1 else latest_versions(entries, keys)


def running_balances(spark: SparkSession, root: str) -> DataFrame:
    """Current running balance of every posting id in the store."""
    return _current(spark, root, "balance", ["id_transaction"]).select(
        "customer_id", "txn_date", "id_transaction", F.col("value").alias("running_balance"))


def monthly_balances(spark: SparkSession, root: str) -> DataFrame:
    """Current month net flow and closing balance per customer and month."""
    return _current(spark, root, "month", ["customer_id", "txn_date"]).select(
        "customer_id", F.col("txn_date").alias("txn_month"),
        F.col("value").alias("month_balance"), F.col("value2").alias("closing_balance"))


def current_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Current balance and floored allocation per customer."""
    return _current(spark, root, "customer", ["customer_id"]).select(
        "customer_id", F.col("value").alias("balance"), F.col("value2").alias("data_allocated"))


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored ledger rows that were posted after a later-dated row of their customer.

    Adds ``days_late``, the days up to the latest date among the customer's
    rows with a smaller posting id. Found from the smallest id of every customer
    and day, so the answer doesn't depend on how the stream was cut into batches
    and no task holds a customer's rows, only its days.
    """
    rows = read_store(spark, root, STORE_SCHEMA, kinds=["row"], extra_partitions=MONTH_PARTITION)
    days = rows.groupBy("customer_id", "txn_date").agg(
        F.min("id_transaction").alias("first_id"), F.max("id_transaction").alias("last_id"))
    later = Window.partitionBy("customer_id").orderBy(F.desc("txn_date")).rowsBetween(Window.unboundedPreceding, -1)
    passed = (days.withColumn("overtaken_from", F.min("first_id").over(later))
              .withColumn("later_days", F.collect_list(F.struct("txn_date", "first_id")).over(later))
              .where(F.col("last_id") > F.col("overtaken_from"))
              .select("customer_id", "txn_date", "overtaken_from", "later_days"))
    overtaking = F.filter("later_days", lambda d: d["first_id"] < F.col("id_transaction"))
    return (rows.join(passed, ["customer_id", "txn_date"])
            .where(F.col("id_transaction") > F.col("overtaken_from"))
            .withColumn("days_late", F.datediff(F.array_max(overtaking)["txn_date"], "txn_date"))
            .select("batch_id", "customer_id", "txn_date", "id_transaction", "days_late"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Late rows per micro-batch; batches folded into a snapshot count as its last one."""
    return late_rows(spark, root).groupBy("batch_id").agg(
        F.count("*").alias("late_rows"), F.min("txn_date").alias("earliest_late_date"))


def late_arrivals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Late rows, their customers and the longest delay for each month that late rows restate."""
    return late_rows(spark, root).groupBy(month_start("txn_date").alias("txn_month")).agg(
        F.count("*").alias("late_rows"), F.count_distinct("customer_id").alias("late_customers"),
        F.max("days_late").alias("max_days_late"))


def compact_store(spark: SparkSession, root: str) -> int | None:
    """Write a snapshot of every committed batch so far; returns the last batch id in it.

    Rows are kept, flows are summed per customer and
    day, and only the latest version of each balance, month and customer
    entry is kept. Later batches and readers start from the newest snapshot,
    so each batch's work no longer grows with the number of batches before it.
    Nothing is deleted; older batch folders simply stop being read.
    """
    attempts = committed_attempts(spark, root)
    if not attempts:
        return None
    upto = attempts[-1][0]
    current = latest_snapshot(spark, root)
    if current is not None and current[0] >= upto:
        return current[0]
    entries = read_store(spark, root, STORE_SCHEMA, extra_partitions=MONTH_PARTITION)
    cols = [*STORE_COLUMNS, "kind", "part_month"]
    kept = entries.where(F.col("kind") == "row").select(*cols)
    flows = (entries.where(F.col("kind") == "flow")
             .groupBy("customer_id", "txn_date", "kind", "part_month")
             .agg(F.sum("value").alias("value"), F.max("id_transaction").alias("id_transaction"))
             .select(*[F.col(c) if c in ("customer_id", "txn_date", "kind", "part_month", "value",
                                          "id_transaction") else F.lit(None).cast(STORE_SCHEMA[c].dataType).alias(c)
                       for c in cols]))
    latest = [latest_versions(entries.where(F.col("kind") == kind), keys).select(*cols)
              for kind, keys in (("balance", ["id_transaction"]), ("month", ["customer_id", "txn_date"]),
                                 ("customer", ["customer_id"]))]
    out = kept.unionByName(flows)
    for part in latest:
        out = out.unionByName(part)
    out.write.mode("errorifexists").partitionBy("kind", "part_month").parquet(snapshot_folder(root, upto))
    return upto
