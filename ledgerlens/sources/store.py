"""Writing tables: typed bank tables and derived tables.

Derived tables are written to a new folder per run under the session's
warehouse folder and read back, so a caller always gets what was committed.
Nothing here deletes or overwrites an existing folder. Rows loaded from the feed
go to the ledger's append table (see ``sources.appends``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import fresh_table_path
from ledgerlens.sources.tables import SCHEMAS, read_table

def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet to a new folder and return the table read back."""
    schema = df.schema
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def write_derived(df: DataFrame, name: str) -> DataFrame:
    """Write a derived table to a fresh folder of this run and read it back."""
    return write_table(df, fresh_table_path(df.sparkSession, name))


BANK_TABLES = ("regions", "customer_nodes", "customer_transactions")


def write_bank_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Write typed regions, customer_nodes and customer_transactions tables from
    the given data, every row kept, and return each table read back."""
    written = {}
    for name in BANK_TABLES:
        source = read_table(spark, data_dir, name)
        typed = source.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name]])
        written[name] = write_derived(typed, f"bank/{name}")
    return written


def setup_bank_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the bank tables; one row per table with the number of rows written."""
    counts = [t.agg(F.count("*").cast("long").alias("rows_written"))
              .select(F.lit(name).alias("table_name"), "rows_written")
              for name, t in write_bank_tables(spark, data_dir).items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
