"""Mix sources to target weights and deal the result out to shards.

Each source is cut into blocks of documents. Its target says how many whole
passes over the source the mix takes and how much of one more; the quotas are
exact. A splitting tree then divides the drawn blocks among the shards: at every
node a random half of the blocks goes left, so the sources' counts on each side
follow a multivariate hypergeometric draw, as if all blocks had been shuffled
together. Documents are shuffled only inside their shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import word_count

WEIGHTS = (5, 2, 1)
SHARE_OF_INPUT = 1.5
MAX_REPEATS = 2
DOCS_PER_BLOCK = 512
SHARDS_LOG2 = 3
#: Tasks that shuffle and write one shard; each holds a random part of it.
PARTS_PER_SHARD = 64


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source, from rows of ``source`` and ``source_size``.

    Sources in order of code points, null last, weigh ``WEIGHTS`` in turn and
    share ``SHARE_OF_INPUT`` of all words. None gets more than ``MAX_REPEATS``
    times its size; what is cut off goes to the others by weight. With the
    sources in order of size per weight, the capped ones come first, so running
    sums find the common rate at which the rest is filled.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    cap = MAX_REPEATS * F.col("source_size")
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    earlier, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rate = (F.sum("source_size").over(everything) * SHARE_OF_INPUT - F.coalesce(F.sum("cap").over(earlier), F.lit(0))) / F.sum("weight").over(onward)
    filled = F.max(F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.col("rate"))).over(everything)
    return (
        sizes.withColumn("weight", weight).withColumn("cap", cap)
        .withColumn("rate", rate)
        .withColumn("filled", filled)
        .select("source", "source_size", F.coalesce(
            F.least(F.col("filled") * F.col("weight"), F.col("cap").cast("double")), F.col("cap").cast("double")).alias("target"))
    )


def draw_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document, and into which shards.

    Returns ``doc_id``, ``source``, ``row_key``, ``size`` (words), ``source_size``, ``target`` and
    ``shards``, an array with one shard for every copy taken: the mix takes a
    document at most ``MAX_REPEATS`` times. Null or blank texts have size 0 and
    come with their block; null sources form one source. Repeated rows count as
    rows of their own. An empty table gives an empty result.
    """
    rows = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("row_key"),
    )
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = (
        source_targets(sources.select("source", "source_size")).withColumnRenamed("source", "of")
        .join(sources.select("source", "rows"), F.col("of").eqNullSafe(F.col("source"))).drop("of")
        .select(
            F.col("source").alias("of"), "source_size", "target",
            F.ceil(F.col("rows") / DOCS_PER_BLOCK).alias("blocks"),
            F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("passes"),
        )
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    )
    placed = rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "block", F.pmod(F.xxhash64("row_key", F.lit(1)), F.col("blocks")))
    blocks = drawn_blocks(placed, seed)
    inside = Window.partitionBy("source", "block").orderBy("row_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    dealt = placed.join(blocks, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
    # Of the block in which the quota ends, the documents up to the nearest word count are drawn.
    last = (F.sum("size").over(inside) - F.col("size") / 2 <= F.col("rest") - F.col("start"))
    return dealt.withColumn("in_rest", last).select(
        "doc_id", "source", "row_key", "size", "source_size", "target",
        F.transform(
            F.filter("slots", lambda s: (s["copy"] < F.col("passes")) | F.col("in_rest")), lambda s: s["shard"],
        ).alias("shards"),
    )


def drawn_blocks(placed: DataFrame, seed: int) -> DataFrame:
    """One row per source and block: ``start``, the words of its source before it, and ``slots``, a shard for each copy drawn."""
    permuted = Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed), F.lit("order")), "block")
    blocks = (
        placed.groupBy("source", "block").agg(
            F.sum("size").alias("words"), F.first("passes").alias("passes"), F.first("rest").alias("rest"))
        .withColumn("start", F.coalesce(F.sum("words").over(permuted.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    copies = F.col("passes") + F.when(F.col("start") < F.col("rest"), 1).otherwise(0)
    slots = blocks.withColumn("copy", F.explode(F.when(copies > 0, F.sequence(F.lit(0), copies.cast("int") - 1)).otherwise(F.array(F.lit(-1)))))
    slots = split_among_shards(slots, seed)
    return slots.groupBy(F.col("source").alias("of"), F.col("block").alias("of_block")).agg(
        F.first("start").alias("start"),
        F.sort_array(F.collect_list(F.when(F.col("copy") >= 0, F.struct("copy", "shard")))).alias("slots"))


def split_among_shards(slots: DataFrame, seed: int) -> DataFrame:
    """Add ``shard`` by halving the blocks of every tree node at random, ``SHARDS_LOG2`` times."""
    out = slots.withColumn("shard", F.lit(0))
    for level in range(SHARDS_LOG2):
        key: Column = F.xxhash64("source", "block", "copy", F.lit(seed), F.lit(level))
        node = Window.partitionBy("shard")
        rank = F.row_number().over(node.orderBy(key, "source", "block", "copy"))
        out = out.withColumn("right", (rank * 2 > F.count("*").over(node)).cast("int"))
        out = out.withColumn("shard", F.col("shard") * 2 + F.col("right")).drop("right")
    return out


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: the input's columns, one row for every copy taken, shuffled inside each shard.

    The rows keep the columns of ``docs``, whatever their names.
    """
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    drawn = draw_documents(docs, seed).groupBy(F.col("row_key").alias("drawn_key")).agg(F.collect_list("shards").alias("by_row"))
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("kept"), key.alias("kept_key"))
    # Rows that are equal share a key; each takes the shards of one of them.
    nth = F.row_number().over(Window.partitionBy("kept_key").orderBy("kept_key"))
    copies = (
        whole.withColumn("nth", nth).join(drawn, F.col("kept_key") == F.col("drawn_key"))
        .select("kept", "kept_key", F.posexplode(F.element_at("by_row", F.col("nth"))).alias("copy", "shard"))
        .withColumn("place", F.xxhash64("kept_key", "copy"))
    )
    part = F.pmod("place", F.lit(PARTS_PER_SHARD))
    return copies.repartition("shard", part).sortWithinPartitions("shard", part, "place").select("kept.*")
