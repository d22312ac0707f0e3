"""Session helpers: building a session and materialising shared tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "staylens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume.

    AQE re-plans joins and coalesces shuffle partitions at run time, skew
    join splitting handles hot listings, and the session time zone is UTC so
    dates never shift.  The UI stays off for batch runs.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A single-machine session (``local`` master) without one gets a fresh
    folder of its own, as tests do; on a cluster the setting is required,
    because a machine-local folder is not shared by the executors.
    """
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and spark.sparkContext.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="staylens-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as a Parquet table in the shared checkpoint folder
    and read back, so a lost executor costs no recomputation of the
    upstream joins, and every later reader gets column pruning and filter
    pushdown (a wide table read for two columns scans two).  Without a
    shared folder the rows are persisted to memory and disk and lineage
    stays intact, which still survives executor loss.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        path = scratch_path(spark, "table")
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for written tables."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    return f"{base.rstrip('/')}/staylens-{purpose}-{uuid.uuid4().hex[:12]}"
