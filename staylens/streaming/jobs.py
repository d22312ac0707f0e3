"""Streaming jobs over the review and calendar feeds.

Each reads its table as a file stream (so new files dropped into the feed
folder are picked up by the next run), keeps its aggregate in streaming
state and upserts changed keys into a metrics table.  Late rows are never
dropped: there is no watermark, and the state is keyed by listing or
month, whose number is bounded by the market, not by time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.config import DEFAULT_CONFIG
from staylens.functions.text import parse_iso_date
from staylens.sources.raw import bind_columns, null_tokens_to_null, table_path
from staylens.sources.schemas import struct_type
from staylens.streaming.upsert import current_table, row_key, run_upsert, stream_base


def read_feed(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The raw table as a stream of rows with the declared schema."""
    path = table_path(tables_dir, table)
    if path is None:
        raise FileNotFoundError(f"{table} not found in {tables_dir}")
    src = spark.read.parquet(path) if path.endswith(".parquet") else None
    schema = src.schema if src is not None else struct_type(table)
    fmt = "parquet" if path.endswith(".parquet") else "csv"
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("escape", '"')
    if os.path.isdir(path) or "://" in path:
        stream = reader.load(path)
    else:
        # A single file: watch its folder, admitting only files of that name.
        stream = reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return null_tokens_to_null(bind_columns(stream, table))


def _use_rocksdb_state(spark: SparkSession) -> None:
    # Duplicate-row state grows with distinct rows; RocksDB keeps it off-heap.
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBacked" in spark.conf.get(key, ""):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def stream_review_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-listing review count, first and last date, kept current from the review stream."""
    _use_rocksdb_state(spark)
    base = stream_base(spark, "review-metrics", tables_dir)
    feed = row_key(read_feed(spark, tables_dir, "reviews")).dropDuplicates(["_row_key"])
    d = parse_iso_date("date")
    updates = feed.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.min(d).alias("first_review_date"),
        F.max(d).alias("last_review_date"))
    run_upsert(updates, ["listing_id"], base)
    cur = current_table(spark, base, ["listing_id"],
                        "listing_id bigint, review_count bigint, first_review_date date, last_review_date date")
    return cur.select("listing_id", "review_count", "first_review_date", "last_review_date",
                      F.datediff(F.lit(DEFAULT_CONFIG.snapshot_date), F.col("last_review_date"))
                      .alias("days_since_last_review"))


def stream_monthly_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly review counts from the review stream; late reviews update past months."""
    base = stream_base(spark, "monthly-reviews", tables_dir)
    feed = read_feed(spark, tables_dir, "reviews")
    d = parse_iso_date("date")
    updates = (feed.filter(d.isNotNull()).groupBy(F.trunc(d, "month").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("n")))
    run_upsert(updates, ["month_start"], base)
    cur = current_table(spark, base, ["month_start"], "month_start date, n bigint")
    spine = cur.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).filter(
        F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return spine.join(cur, "month_start", "left").select(
        "month_start", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_reviews")).orderBy("month_start")


def stream_calendar_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-listing nights, booked nights and occupancy from the calendar stream."""
    _use_rocksdb_state(spark)
    base = stream_base(spark, "calendar-occupancy", tables_dir)
    feed = row_key(read_feed(spark, tables_dir, "calendar")).dropDuplicates(["_row_key"])
    updates = feed.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("total_nights"), F.count_if(F.col("available") == "f").alias("booked_nights"))
    run_upsert(updates, ["listing_id"], base)
    cur = current_table(spark, base, ["listing_id"], "listing_id bigint, total_nights bigint, booked_nights bigint")
    return cur.select("listing_id", "total_nights", "booked_nights",
                      (F.col("booked_nights") / F.col("total_nights")).alias("occupancy_rate"))
