"""Near-duplicate embeddings by cosine, found with binary codes and checked exactly.

Vectors are turned by a random rotation and kept as the signs of their
coordinates, with the factor that makes products with the code unbiased. A
product estimated from a code comes with a confidence bound; only pairs whose
bound reaches the threshold are computed again in double precision.

Signs of random projections also sort the vectors into buckets, in several
tables, so that a pair at the threshold meets in one of them all but surely
(see ``MISS``) while few others do. Buckets hold a bounded number of vectors on
average; larger ones are split into blocks that are compared two by two.
"""

from __future__ import annotations

from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.session import cut_lineage

MIN_COSINE = 0.9
#: Chance that a pair at exactly ``MIN_COSINE`` shares no bucket; closer pairs are missed far more rarely.
MISS = 1e-4
#: Distinct vectors per bucket on average, and per block of a split bucket.
BUCKET_ROWS = 2_000
#: Width of the confidence bound in standard errors of the estimate.
CONFIDENCE = 6.0


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0]


@lru_cache(maxsize=4)
def directions(size: int, count: int) -> np.ndarray:
    return np.random.default_rng(13).standard_normal((size, count))


def bucket_plan(rows: int) -> tuple[int, int]:
    """Bits per bucket and number of tables for so many distinct vectors."""
    bits = max(0, round(log2(max(rows, 1) / BUCKET_ROWS)))
    agree = (1 - acos(MIN_COSINE) / pi) ** bits
    return bits, 1 if bits == 0 else ceil(log(MISS) / log(1 - agree))


def linked_pairs(x: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (one of ``left``, one of ``right``) of rows of ``x``, unit vectors, with a cosine of ``MIN_COSINE`` or more."""
    size = x.shape[1]
    turned = (x @ rotation(size)).astype(np.float32)
    codes = np.where(turned[left] >= 0, 1, -1).astype(np.float32) / np.float32(size**0.5)
    factor = np.sum(codes * turned[left], axis=1, keepdims=True)
    error = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0)) / (factor * max(size - 1, 1) ** 0.5)
    estimate = codes @ turned[right].T
    estimate /= factor
    a, b = np.nonzero(estimate >= MIN_COSINE - error - 1e-4)
    a, b = left[a], right[b]
    exact = np.concatenate([np.einsum("ij,ij->i", x[a[i : i + 100_000]], x[b[i : i + 100_000]]) for i in range(0, len(a), 100_000)] or [np.zeros(0)])
    return a[exact >= MIN_COSINE], b[exact >= MIN_COSINE]


def _compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links of one block pair: per vector the copies it links to here, and the smallest vector it hangs together with."""
    table, _, first, second = key[:4]
    ids, part = rows["id"].to_numpy(), rows["part"].to_numpy()
    x = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = linked_pairs(x, np.flatnonzero(part == first), np.flatnonzero(part == second))
    if first == second:
        a, b = a[a < b], b[a < b]
    root = np.arange(len(ids))[np.argsort(np.argsort(ids))]
    while len(a):
        low = np.minimum(root[a], root[b])
        if np.array_equal(low, root[a]) and np.array_equal(low, root[b]):
            break
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
    buckets = np.stack(rows["buckets"].to_numpy())
    new = np.argmax(buckets[a] == buckets[b], axis=1) == table if len(a) else np.zeros(0, bool)
    copies = rows["copies"].to_numpy()
    links = np.bincount(a[new], copies[b[new]], len(ids)) + np.bincount(b[new], copies[a[new]], len(ids))
    out = pd.DataFrame({"id": ids, "links": links.astype(np.int64), "root": np.sort(ids)[root]})
    return out[(out["links"] > 0) | (out["id"] != out["root"])]


def link_embeddings(vectors: DataFrame) -> DataFrame:
    """Links and groups of near-equal vectors.

    Takes ``vec_id`` and ``embedding``. Returns ``vec_id``, ``n_links`` (other
    vectors with a cosine of ``MIN_COSINE`` or more), ``component_id`` (the
    smallest ``vec_id`` reachable by links) and ``kept``, true for that vector.
    A vector that is null, empty, zero or has a null or non-finite component
    links with nothing; vectors of different length never link. Equal vectors
    are compared once and counted as often as they occur. Further columns are ignored.
    """
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.when(sound, F.col("embedding")).alias("embedding"),
    ).withColumn("key", F.when(F.col("embedding").isNotNull(), F.struct(F.xxhash64("embedding").alias("x"), F.xxhash64(F.reverse("embedding")).alias("y"))))
    distinct = cut_lineage(
        rows.where("key is not null and vec_id is not null").groupBy("key")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("vector")))
    bits, tables = bucket_plan(distinct.count())

    def place(parts):
        for part in parts:
            part["buckets"] = [_buckets(v, bits, tables) for v in part["vector"]]
            yield part[["id", "copies", "vector", "buckets"]]

    kind = distinct.schema["vector"].dataType.simpleString()
    placed = cut_lineage(distinct.select("id", "copies", "vector").mapInPandas(
        place, f"id long, copies long, vector {kind}, buckets array<long>"))
    slots = placed.select("*", F.posexplode("buckets").alias("table", "bucket")).withColumn("size", F.size("vector"))
    blocks = slots.groupBy("table", "bucket", "size").agg(F.ceil(F.count("*") / (2 * BUCKET_ROWS)).alias("parts"), F.count("*").alias("n")).where("n > 1")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    paired = (
        slots.join(blocks, ["table", "bucket", "size"])
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).withColumn("other", other)
        .withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))
    )
    found = cut_lineage(
        paired.groupBy("table", "bucket", "first", "second", "size").applyInPandas(_compare, "id long, links long, root long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        distinct.select("key", "id", "copies").join(counted, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return rows.join(known, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _buckets(vector: np.ndarray, bits: int, tables: int) -> np.ndarray:
    if not bits:
        return np.zeros(1, np.int64)
    v = np.asarray(vector, np.float64)
    signs = (v / np.abs(v).max()) @ directions(len(v), bits * tables) >= 0
    return signs.reshape(tables, bits) @ (1 << np.arange(bits))
