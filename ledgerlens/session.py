"""Session helpers: building a session, and the shared folders jobs write to.

Written tables live under the session's warehouse folder
(``spark.sql.warehouse.dir``); lineage cuts use the session's checkpoint folder
(``spark.checkpoint.dir``). On a cluster both point at shared storage. When the
checkpoint folder is unset, one is placed inside the warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """Folder where jobs write their tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set inside the warehouse only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir().rstrip("/")


def fresh_table_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run's copy of a written table; never reused."""
    return f"{warehouse_root(spark)}/{name}/run_{uuid.uuid4().hex}"


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into as many partitions as the session's shuffles have.

    Without a number Spark merges partitions by their size in the shuffle. Narrow
    rows are compressed well there, so one task would sort or group millions.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    The shuffle files that this took are removed afterwards, so a job of many
    steps needs disk for its largest step only.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(REMOVE_SHUFFLE_FILES, "false")
    spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
    try:
        # The setting holds for plans made under it; this one shares no shuffle with ``df``.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(REMOVE_SHUFFLE_FILES, before)
