"""Declared schemas of the bank tables and typed readers.

Schemas are always declared, never inferred. Every column is nullable; the
readers never assume the data is clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REGIONS_SCHEMA = T.StructType([
    T.StructField("region_id", T.LongType(), True),
    T.StructField("region_name", T.StringType(), True),
])

CUSTOMER_NODES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("region_id", T.LongType(), True),
    T.StructField("node_id", T.LongType(), True),
    T.StructField("start_date", T.DateType(), True),
    T.StructField("end_date", T.DateType(), True),
])

CUSTOMER_TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("txn_date", T.DateType(), True),
    T.StructField("txn_type", T.StringType(), True),
    T.StructField("txn_amount", T.IntegerType(), True),
    T.StructField("id_transaction", T.LongType(), True),
])

TXN_FEED_SCHEMA = T.StructType([
    T.StructField("feed_ref", T.StringType(), True),
    T.StructField("customer_ref", T.StringType(), True),
    T.StructField("txn_date", T.StringType(), True),
    T.StructField("txn_type", T.StringType(), True),
    T.StructField("txn_amount", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

ALLOCATION_GROUPS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("option_id", T.IntegerType(), True),
    T.StructField("assigned_on", T.DateType(), True),
])

SCHEMAS: dict[str, T.StructType] = {
    "regions": REGIONS_SCHEMA,
    "customer_nodes": CUSTOMER_NODES_SCHEMA,
    "customer_transactions": CUSTOMER_TRANSACTIONS_SCHEMA,
    "txn_feed": TXN_FEED_SCHEMA,
    "allocation_groups": ALLOCATION_GROUPS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one bank table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regions")


def read_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_nodes")


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_transactions")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_feed")


def read_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "allocation_groups")
