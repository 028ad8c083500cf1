"""Reproducible shuffle of a table into shards by a keyed permutation of row numbers.

Every row gets a global number, a Feistel network permutes the numbers, and the
permuted number gives the shard and the slot in it by arithmetic alone. Any
reader can therefore compute where a row went, and a rerun deals out the same
shards whatever the partitioning of the input.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 50_000
FEISTEL_ROUNDS = 6


def number_rows(df: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Add ``row_number``: 0 to ``total`` - 1 without gaps, decided by the values of ``keys`` alone.

    Rows fall into hashed blocks of about ``ROWS_PER_BLOCK``; a window numbers
    each block, and a table with one row per block gives where it starts. Rows
    that are equal in every key are interchangeable.
    """
    blocks = max(1, -(-total // ROWS_PER_BLOCK))
    placed = df.withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(blocks)))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("block").agg(F.count("*").alias("rows"))
        .select("block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("block").orderBy(*keys)
    numbered = placed.withColumn("position", F.row_number().over(within) - 1)
    return (
        numbered.join(starts, "block")
        .withColumn("row_number", F.col("start") + F.col("position"))
        .drop("block", "start", "position")
    )


def permuted(number: Column, total: int, seed: int) -> Column:
    """A pseudo-random permutation of 0 to ``total`` - 1, applied to one number.

    The network works on pairs (left, right) with left < a and right < b, where
    a * b is the smallest near-square product that holds ``total``. A result
    outside the range is sent through again (cycle walking); the walk is at most
    as long as there are numbers outside, and fewer than one row in sqrt(total)
    needs it.
    """
    a = isqrt(max(total - 1, 0)) + 1
    b = max(1, -(-total // a))

    def network(x: Column) -> Column:
        left, right = F.floor(x / F.lit(b)), F.pmod(x, F.lit(b))
        for i in range(0, FEISTEL_ROUNDS, 2):
            left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(i)), F.lit(a)), F.lit(a))
            right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(i + 1)), F.lit(b)), F.lit(b))
        return left * F.lit(b) + right

    outside = a * b - total
    once = network(number.cast("long"))
    if outside == 0:
        return once
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(outside)), once,
        lambda at, _: F.when(at < total, at).otherwise(network(at)),
    )
    return F.when(once < total, once).otherwise(walk)


def shard_rows(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal all documents into ``shards`` shards whose row counts differ by at most one.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``; slots of a shard run from 0 without gaps and are the
    order in which to write it. A null text counts as empty. Repeated rows and
    null ids are rows like any other: each gets a slot of its own. An empty
    table gives an empty result. Other columns of the input are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    )
    total = docs.count()
    place = permuted(F.col("row_number"), total, seed)
    return (
        number_rows(rows, ["doc_id", "text_crc32", "size"], total)
        .withColumn("place", place)
        .select(
            "doc_id", "size", "text_crc32",
            F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
            F.floor(F.col("place") / shards).cast("long").alias("slot"),
        )
    )
