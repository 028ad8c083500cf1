"""The ledger's append table: what batch and stream loads add to the posted ledger.

A load records every feed message once, either accepted with a new posting id or
quarantined with a reason. Batch and stream loads write to the same table:

* A load writes its rows to a folder of its own, then publishes the folder under
  the next commit number. A number can be taken only once. A load that loses it
  to another reads what that one recorded and starts over, so a feed_ref is
  accepted once and posting ids never repeat. What a stopped load left behind
  was never published and is not read.
* A commit also names the last posting id it gave out and, for a stream, its
  micro-batch, so a restarted stream passes over batches that it has recorded.

Commits are one small file per load, so a stream should run with triggers of
minutes rather than seconds.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.ledger import LEDGER_COLUMNS, distinct_rows
from ledgerlens.session import cut_lineage, warehouse_root
from ledgerlens.sources import feed as feed_ops
from ledgerlens.sources.tables import TXN_FEED_SCHEMA, read_feed, read_ledger, table_path

ACCEPTED, QUARANTINED = "accepted", "quarantined"
RECORDED_SCHEMA = T.StructType([
    *TXN_FEED_SCHEMA.fields,
    T.StructField("reason", T.StringType(), True),
    T.StructField("p_customer_id", T.LongType(), True),
    T.StructField("p_txn_date", T.DateType(), True),
    T.StructField("p_txn_type", T.StringType(), True),
    T.StructField("p_txn_amount", T.IntegerType(), True),
    T.StructField("id_transaction", T.LongType(), True),
    T.StructField("writer", T.StringType(), True),
    T.StructField("kind", T.StringType(), True),
])
COMMIT_SCHEMA = "number long, folder string, writer string, batch long, last_id long"


def _hadoop_path(spark: SparkSession, path: str):
    """The path object and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def appends_path(spark: SparkSession, ledger_location: str) -> str:
    """Location of the append table that belongs to the ledger at ``ledger_location``."""
    p, fs = _hadoop_path(spark, ledger_location)
    key = hashlib.sha256(fs.makeQualified(p).toString().encode()).hexdigest()[:16]
    return f"{warehouse_root(spark)}/ledger_appends/{key}"


def commits(spark: SparkSession, path: str) -> list[Row]:
    """The table's published loads, oldest first: one row per load, not per message."""
    folder, fs = _hadoop_path(spark, f"{path}/commits")
    if not fs.exists(folder):
        return []
    return sorted(spark.read.schema(COMMIT_SCHEMA).json(f"{path}/commits").collect())


def _publish(spark: SparkSession, path: str, commit: dict) -> bool:
    """Take the commit's number for its folder; False if another load has it."""
    draft, fs = _hadoop_path(spark, f"{path}/drafts/{uuid.uuid4().hex}.json")
    out = fs.create(draft, True)
    out.write(bytearray(json.dumps(commit).encode()))
    out.close()
    final, _ = _hadoop_path(spark, f"{path}/commits/{commit['number']:09d}.json")
    fs.mkdirs(final.getParent())
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:  # renaming without the option to overwrite fails if the number is taken
        files.rename(draft, final, spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0))
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def recorded_messages(spark: SparkSession, path: str, published: list[Row] | None = None) -> DataFrame:
    """Every message recorded by published loads."""
    published = commits(spark, path) if published is None else published
    folders = [f"{path}/{c.folder}" for c in published]
    if not folders:
        return spark.createDataFrame([], RECORDED_SCHEMA)
    return spark.read.schema(RECORDED_SCHEMA).option("basePath", path).parquet(*folders).select(*RECORDED_SCHEMA.names)


def record_messages(messages: DataFrame, ledger_last_id: int, path: str, writer: str = "batch", batch: int | None = None) -> None:
    """Record the messages that the table does not hold yet.

    A batch load may bring any message again; it counts as known as often as it was
    recorded. A stream (``writer`` names it, ``batch`` its micro-batch) brings each
    message once, so only what other loads recorded can be known. New posting ids
    lie above ``ledger_last_id`` and above all ids given out before.
    """
    spark = messages.sparkSession
    while True:
        published = commits(spark, path)
        if batch is not None and any((c.writer, c.batch) == (writer, batch) for c in published):
            return
        known = None
        if published:
            again = F.lit(True) if batch is None else F.col("writer") != writer
            known = recorded_messages(spark, path, published).withColumn("again", again)
            if batch is not None:
                known = known.join(messages.select("feed_ref").distinct(), "feed_ref", "left_semi")
        new = cut_lineage(feed_ops.judged_messages(feed_ops.deliveries(messages, known)))
        if new.isEmpty():
            return
        floor = max([ledger_last_id, *(c.last_id for c in published)])
        floor_row = spark.range(1).select(F.lit(floor).alias("id_floor"))
        taken = new.where(F.col("reason").isNull())
        ids = feed_ops.assign_ledger_ids(taken.select(
            "feed_ref", F.col("p_customer_id").alias("customer_id"), F.col("p_txn_date").alias("txn_date"),
            F.col("p_txn_type").alias("txn_type"), F.col("p_txn_amount").alias("txn_amount"), "received_at"), floor_row)
        rows = taken.join(ids.select("feed_ref", "id_transaction"), "feed_ref").withColumn("kind", F.lit(ACCEPTED)).unionByName(
            new.where(F.col("reason").isNotNull()).withColumns({"id_transaction": F.lit(None).cast("long"), "kind": F.lit(QUARANTINED)}))
        folder = f"load={uuid.uuid4().hex}"
        rows.withColumn("writer", F.lit(writer)).select(*RECORDED_SCHEMA.names).write.partitionBy("kind").parquet(f"{path}/{folder}")
        if _publish(spark, path, {"number": len(published), "folder": folder, "writer": writer, "batch": batch,
                                  "last_id": floor + taken.count()}):
            return


def loaded_rows(spark: SparkSession, path: str) -> DataFrame:
    """Ledger rows that loads have added, with their feed_ref and receipt time."""
    rows = recorded_messages(spark, path).where(F.col("kind") == ACCEPTED)
    return rows.select(
        "feed_ref", F.col("p_customer_id").alias("customer_id"), F.col("p_txn_date").alias("txn_date"),
        F.col("p_txn_type").alias("txn_type"), F.col("p_txn_amount").alias("txn_amount"), "received_at", "id_transaction")


def quarantined_rows(spark: SparkSession, path: str) -> DataFrame:
    """Feed messages that loads did not accept, with their reason."""
    rows = recorded_messages(spark, path).where(F.col("kind") == QUARANTINED)
    return rows.select(*feed_ops.FEED_COLUMNS, "reason")


def last_posting_id(ledger: DataFrame) -> int:
    return ledger.agg(F.max("id_transaction")).first()[0] or 0


def load_feed(spark: SparkSession, data_dir: str) -> str:
    """Load the feed of ``data_dir`` into its ledger's append table, and return the table's path."""
    path = appends_path(spark, table_path(data_dir, "customer_transactions"))
    record_messages(read_feed(spark, data_dir), last_posting_id(read_ledger(spark, data_dir)), path)
    return path


def full_ledger(ledger: DataFrame, loaded: DataFrame) -> DataFrame:
    """One copy of each posted row, and all rows that loads have added; ``feed_ref`` is NULL for the former."""
    return (distinct_rows(ledger).withColumn("feed_ref", F.lit(None).cast("string"))
            .unionByName(loaded.select(*LEDGER_COLUMNS, "feed_ref")))
