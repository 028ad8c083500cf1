"""Merkle manifest of a table: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a source form a tree whose parents cover
``FANOUT`` consecutive children each, and the tops of all sources form one more
tree. A parent has one column for each child's slot, filled by conditional
aggregates: all slots together give its digest, all but a child's own slot are
that child's siblings. Whoever holds a row, the siblings on its way up and the
root can tell whether the row is unchanged, without reading any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.ordering import number_in_order
from ledgerlens.session import cut_lineage

FANOUT = 16


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row's fields: each as text after its length in bytes and a colon, or a dash for null."""
    texts = [field.cast("string") for field in fields]
    return digest(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its ``path`` imply."""
    return F.aggregate(path, leaf, lambda below, level: digest(F.concat(level["before"], below, level["after"])))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf's up to those below the root."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""))


def prove_rows(leaves: DataFrame, source: str, order: str, leaf: str) -> DataFrame:
    """Add ``subroot`` (the source's digest), ``root`` (the table's) and ``path`` to every row.

    ``leaf`` names the column with a row's digest, ``source`` that with its
    source. Leaves stand in the order of column ``order`` within their source,
    sources in that of their names' bytes; nulls come first in both, and a null
    source is a source like any other. ``path`` lists, from the leaf to the root,
    the joined digests of the siblings ``before`` and ``after`` the row's
    ancestor. Rows that tie in ``order`` stand by their digests, and repeated rows
    are leaves of their own. An empty table gives an empty result. Further
    columns are kept, whatever their names.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    packed = leaves.select(tree.alias("tree"), F.col(order).alias("rank"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    levels = _levels(number_in_order(packed, "tree", ["rank", "digest"]))
    tops = levels[0].where("width = 1").select("tree", "digest")
    for level in levels[1:]:
        tops = tops.union(level.where("width = 1").select("tree", "digest"))
    sources = _levels(number_in_order(tops.select(F.lit("").alias("table"), F.col("tree").alias("name"), "digest"), "table", ["name"])
                      .withColumnRenamed("table", "tree"))
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    root = sources[-1].select("tree", no_path.alias("path"), F.col("digest").alias("root"))
    above = _paths(sources, root).select(F.col("name").alias("tree"), "path", F.struct(F.col("digest").alias("subroot"), "root").alias("root"))
    return _paths(levels, above).select("row.*", "root.subroot", "root.root", "path")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every tree by height: ``tree``, ``place``, ``width`` (the tree's nodes at this height), ``digest``.

    Nodes above the leaves also have ``slots``, their children's digests.
    """
    levels = [leaves]
    widest = leaves.agg(F.max("width")).first()[0] or 0
    slots = [f"slot_{i}" for i in range(FANOUT)]
    while widest > 1:
        own = F.col("place") % FANOUT
        spread = levels[-1].where("width > 1").groupBy("tree", "width", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            *[F.max(F.when(own == i, F.col("digest"))).alias(name) for i, name in enumerate(slots)])
        levels.append(cut_lineage(spread.select(
            "tree", "place", F.ceil(F.col("width") / FANOUT).alias("width"), digest(F.concat_ws("", *slots)).alias("digest"),
            F.array(*slots).alias("slots"))))
        widest = -(-widest // FANOUT)
    return levels


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``path`` and ``root``; ``above`` has both for each tree's top node."""
    own = (F.col("place") % FANOUT).cast("int")
    siblings = F.struct(
        F.array_join(F.slice("family", F.lit(1), own), "").alias("before"),
        F.array_join(F.slice("family", own + 2, F.lit(FANOUT)), "").alias("after"))
    known = None
    for level in reversed(levels):
        found = level.where("width = 1").join(above, "tree")
        if known is not None:
            parents = known.select(
                "tree", F.col("place").alias("parent"), F.col("slots").alias("family"), F.col("path").alias("upper"), "root")
            below = level.where("width > 1").withColumn("parent", F.floor(F.col("place") / FANOUT)).join(parents, ["tree", "parent"])
            found = found.unionByName(below.withColumn("path", F.concat(F.array(siblings), "upper")).drop("parent", "family", "upper"))
        known = found
    return known
