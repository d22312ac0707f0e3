"""Running streaming aggregates into a keyed table with restartable upserts.

A streaming aggregation in update mode emits, per micro-batch, the current
values of the keys that changed.  Each batch is written as its own
partition of a change log (``epoch=N``), overwriting that partition only,
so replaying a batch after a failure rewrites the same rows; the table's
current state is the latest epoch's row per key.  Progress and operator
state live in the query's checkpoint, so a restart neither loses nor
double-counts rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.session import checkpoint_dir


def stream_base(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for a streaming job over ``source`` under the shared checkpoint folder."""
    checkpoint_dir(spark)
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("streaming jobs need spark.checkpoint.dir set to a shared folder")
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/staylens-stream/{job}-{tag}"


def row_key(df: DataFrame) -> DataFrame:
    """Add ``_row_key``, a SHA-256 of the whole row, so duplicate state keeps
    32 bytes per distinct row rather than the row itself."""
    return df.withColumn("_row_key", F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256))


def run_upsert(updates: DataFrame, keys: list[str], base: str) -> None:
    """Run a streaming aggregate to completion of the available input (trigger
    ``availableNow``) into the change log under ``base``."""
    log_path = f"{base}/changes"

    def write_batch(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(log_path))

    query = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def current_table(spark: SparkSession, base: str, keys: list[str], schema: str) -> DataFrame:
    """The latest row per key of the change log (empty if nothing was written)."""
    log_path = f"{base}/changes"
    try:
        log = spark.read.parquet(log_path)
    except Exception:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "epoch")
