"""Ledger hygiene: one copy of repeated rows, canonical types, quality counts
and dense sequence ids.

Repeated deliveries of a ledger row are identical in every column, posting id
included, so every analysis first keeps one copy of each row.

Block layout. Ledger rows are placed in blocks keyed by customer, day and
``id_transaction >> BLOCK_BITS`` (``BLOCK_KEY``). Posting ids are
unique per distinct row, so a block never holds more than ``2**BLOCK_BITS``
rows, however much of the ledger one customer or one day owns. Running sums
are computed inside blocks and stitched together with per-customer block
offsets (see ``operators.balances``), so no single task ever has to hold a
whole hot customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import KNOWN_TYPES, canonical_type, signed_amount
from ledgerlens.operators.sequence import dense_sequence
from ledgerlens.session import dealt_by

# A block spans 2**16 consecutive posting ids: at most 65,536 rows per block.
BLOCK_BITS = 16

LEDGER_COLUMNS = ["customer_id", "txn_date", "txn_type", "txn_amount", "id_transaction"]

# Keys of customers, their days and blocks. None is ever NULL, so plain joins by them keep every row and its partition.
CUSTOMER_KEY = ["account", "no_account"]
DAY_KEY = [*CUSTOMER_KEY, "day"]
BLOCK_KEY = [*DAY_KEY, "blk"]
# Day and block of rows without a date or posting id: before all others, as NULLs sort.
NO_DAY = -2**31
NO_BLOCK = -2**63


def block_of(id_col: str = "id_transaction") -> F.Column:
    """Block number of a posting id; blocks are contiguous id ranges."""
    return F.shiftright(F.col(id_col), BLOCK_BITS)


def distinct_ledger(txns: DataFrame) -> DataFrame:
    """One copy of each ledger row, hash-partitioned by block.

    The rows are shuffled once by ``BLOCK_KEY``; the de-duplication and every
    later per-block step reuse that partitioning. Adds the columns of
    ``BLOCK_KEY`` and ``amount`` (the signed amount).
    """
    keyed = txns.select(
        F.coalesce("customer_id", F.lit(0)).alias("account"), F.col("customer_id").isNull().alias("no_account"),
        F.coalesce(F.unix_date("txn_date"), F.lit(NO_DAY)).alias("day"), F.coalesce(block_of(), F.lit(NO_BLOCK)).alias("blk"),
        "txn_type", "txn_amount", "id_transaction")
    return dealt_by(keyed, *BLOCK_KEY).dropDuplicates().select(
        F.when(~F.col("no_account"), F.col("account")).alias("customer_id"),
        F.when(F.col("day") != NO_DAY, F.date_from_unix_date("day")).alias("txn_date"),
        "txn_type", "txn_amount", "id_transaction", *BLOCK_KEY, signed_amount().alias("amount"))


def distinct_rows(txns: DataFrame) -> DataFrame:
    """One copy of each ledger row."""
    return dealt_by(txns.select(*LEDGER_COLUMNS), *LEDGER_COLUMNS).dropDuplicates()


def clean_ledger(txns: DataFrame) -> DataFrame:
    """Distinct ledger rows with txn_type trimmed and lower-cased (NULL stays NULL)."""
    return (distinct_rows(txns)
            .withColumn("txn_type", canonical_type("txn_type"))
            .select(*LEDGER_COLUMNS))


def ledger_quality_checks(txns: DataFrame) -> DataFrame:
    """Count the ledger rows failing each data-quality check (repeats counted).

    Checks: repeated_row, null_type, noncanonical_type, unknown_type,
    null_amount, zero_amount, late_posting. Every check appears, with 0 when
    nothing fails.

    A row posts late when a row with a later business date has a smaller id,
    so each date's smallest later id is computed once per calendar day (a
    small table) and every row is compared with its date's threshold. The
    row-level checks ride on the same pass; repeated rows need one grouped
    count of identical rows.
    """
    canon = canonical_type("txn_type")
    per_date = txns.groupBy("txn_date").agg(F.min("id_transaction").alias("min_id"))
    later = Window.orderBy(F.col("txn_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # One row per calendar day, so a single ordered window and a broadcast are small.
    thresholds = per_date.select("txn_date", F.min("min_id").over(later).alias("min_later_id"))
    checks = (txns.join(F.broadcast(thresholds), "txn_date", "left")
              .agg(F.count_if(F.col("txn_type").isNull()).alias("null_type"),
                   F.count_if(F.col("txn_type").isNotNull() & ~F.col("txn_type").isin(*KNOWN_TYPES)
                              & canon.isin(*KNOWN_TYPES)).alias("noncanonical_type"),
                   F.count_if(F.col("txn_type").isNotNull() & ~canon.isin(*KNOWN_TYPES)).alias("unknown_type"),
                   F.count_if(F.col("txn_amount").isNull()).alias("null_amount"),
                   F.count_if(F.col("txn_amount") == 0).alias("zero_amount"),
                   F.count_if(F.col("id_transaction") > F.col("min_later_id")).alias("late_posting")))
    repeated = (dealt_by(txns.select(*LEDGER_COLUMNS), *LEDGER_COLUMNS).groupBy(*LEDGER_COLUMNS).count()
                .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_row")))
    wide = checks.crossJoin(repeated)
    names = ["repeated_row", "null_type", "noncanonical_type", "unknown_type",
             "null_amount", "zero_amount", "late_posting"]
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("rows_found"))
        for n in names])).alias("c")).select("c.*")


def assign_dense_sequence_ids(txns: DataFrame) -> DataFrame:
    """Distinct ledger rows numbered 1, 2, ... in (txn_date, id_transaction) order.

    Numbered by ``dense_sequence`` with days as coarse buckets and posting-id
    blocks as fine buckets, so no task sorts more than one block of rows.
    """
    rows = distinct_rows(txns)
    return dense_sequence(rows, F.col("txn_date"), block_of(), ["id_transaction"]).select(
        *LEDGER_COLUMNS, "seq_id")
