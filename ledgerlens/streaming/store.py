"""Versioned store written by streaming micro-batches.

Each micro-batch writes everything it produces in one write job to
``<root>/batch_id=<n>/attempt=<uuid>/kind=<kind>/...`` (optionally further
partitioned, for example by month, so readers prune what a batch does not
touch). A batch replayed after a restart writes a new attempt; readers keep
exactly one committed attempt per batch, chosen from the folder listing, so a
replay never double counts, and nothing is ever deleted. Values that a later
batch restates are new versions; readers take the latest batch's version of
each key. A snapshot compacts every batch up to some id into one copy under
``<root>/_snapshot/``; readers start from the newest snapshot and add the
batches after it, so the work of a batch stops growing with the number of
batches before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_FIELDS = [
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("attempt", T.StringType(), True),
    T.StructField("kind", T.StringType(), True),
]


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def stream_reader_target(spark: SparkSession, reader, path: str):
    """Point a file-stream reader at ``path``: a folder of files, or a single file
    (read as its folder filtered to that file name)."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()), jpath.getParent().toString()
    return reader, path


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ("kind",)) -> None:
    """Write one attempt of a micro-batch's output (``df`` has a ``kind`` column)."""
    target = f"{root}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)


def _committed_attempt_dirs(spark: SparkSession, pattern: str) -> list[tuple[int, str, str]]:
    """(number, attempt, folder) of every committed attempt folder matching
    ``pattern`` (``.../<name>=<number>/attempt=<id>``); committed means its
    write job finished and left a _SUCCESS marker."""
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.globStatus(glob) or []:
        attempt_dir = status.getPath().getParent()
        attempt = attempt_dir.getName().split("=", 1)[1]
        number = int(attempt_dir.getParent().getName().split("=", 1)[1])
        found.append((number, attempt, attempt_dir.toString()))
    return found


def committed_attempts(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """One committed attempt per batch: (batch_id, attempt), from the folder listing.

    The list has one entry per micro-batch, not per row.
    """
    chosen: dict[int, str] = {}
    for batch, attempt, _ in _committed_attempt_dirs(spark, f"{root}/batch_id=*/attempt=*"):
        if attempt > chosen.get(batch, ""):
            chosen[batch] = attempt
    return sorted(chosen.items())


def snapshot_folder(root: str, upto: int) -> str:
    """Folder for a compacted copy of every batch up to and including ``upto``.

    Its name starts with an underscore, so readers of the batch folders skip it.
    """
    return f"{root}/_snapshot/upto={upto}/attempt={uuid.uuid4().hex}"


def latest_snapshot(spark: SparkSession, root: str, before_batch: int | None = None):
    """(upto, attempt, folder) of the newest committed snapshot usable before ``before_batch``."""
    usable = [s for s in _committed_attempt_dirs(spark, f"{root}/_snapshot/upto=*/attempt=*")
              if before_batch is None or s[0] < before_batch]
    return max(usable) if usable else None


def readable_parts(spark: SparkSession, root: str, before_batch: int | None = None):
    """What readers take: the newest snapshot, if any, and one attempt of every later batch."""
    snap = latest_snapshot(spark, root, before_batch)
    lower = snap[0] if snap else -1
    return snap, [(b, a) for b, a in committed_attempts(spark, root)
                  if b > lower and (before_batch is None or b < before_batch)]


def read_store(spark: SparkSession, root: str, data_schema: T.StructType,
               before_batch: int | None = None, kinds: list[str] | None = None,
               extra_partitions: list[T.StructField] | None = None) -> DataFrame:
    """Committed store entries: the newest snapshot, then one attempt of every
    later batch; optionally only what precedes ``before_batch``."""
    extra = list(extra_partitions or [])
    schema = T.StructType(list(data_schema.fields) + PARTITION_FIELDS + extra)
    snap, attempts = readable_parts(spark, root, before_batch)
    parts = []
    if attempts:
        folders = [f"{root}/batch_id={batch}/attempt={attempt}" for batch, attempt in attempts]
        parts.append(spark.read.schema(schema).option("basePath", root).parquet(*folders))
    if snap:
        upto, attempt, folder = snap
        snap_schema = T.StructType(list(data_schema.fields) + [PARTITION_FIELDS[2]] + extra)
        sdf = (spark.read.schema(snap_schema).option("basePath", folder).parquet(folder)
               .withColumn("batch_id", F.lit(upto).cast("long"))
               .withColumn("attempt", F.lit(attempt)))
        parts.append(sdf.select(*schema.fieldNames()))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0].select(*schema.fieldNames())
    for p in parts[1:]:
        out = out.unionByName(p)
    if kinds is not None:
        out = out.where(F.col("kind").isin(*kinds))
    return out


def latest_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Of several versions of a key, the one written by the latest batch.

    A grouped ``max_by`` with map-side partial aggregation, so a key restated
    by every batch never gathers all its versions in one task. One ``max_by`` per
    column lets Spark leave out columns that the caller doesn't use, and
    aggregate numbers and dates without sorting.
    """
    values = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])
