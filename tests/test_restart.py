"""Restart behaviour of the streaming jobs and the snapshot refresh, on feeds
that the tests write from the sample tables."""

import os
import tempfile

from pyspark.sql import functions as F

from staylens.operators.enrichment import calendar_metrics, review_metrics
from staylens.plans.refresh import refresh_snapshot
from staylens.streaming.jobs import stream_calendar_occupancy, stream_monthly_review_counts, stream_review_metrics
from staylens.plans.market import monthly_counts
from staylens.sources.sinks import TableStore
from staylens.functions.text import parse_iso_date


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_review_stream_matches_batch_across_deliveries(spark, sf001):
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reviews = spark.read.parquet(os.path.join(sf001, "reviews.parquet"))
    first = reviews.filter(F.col("id") % 3 != 0)
    # The second delivery holds the rest, late rows of every month, plus
    # repeats of rows already delivered.
    second = reviews.filter(F.col("id") % 3 == 0).unionByName(first.limit(50))
    target = os.path.join(feed, "reviews.parquet")
    first.write.mode("overwrite").parquet(target)
    got1 = _rows(stream_review_metrics(spark, feed))
    want1 = _rows(review_metrics(first).select(
        "listing_id", "review_count_computed", "first_review_date_computed", "last_review_date_computed",
        "days_since_last_review"))
    assert got1 == want1
    second.write.mode("append").parquet(target)
    both = first.unionByName(second)
    want2 = _rows(review_metrics(both).select(
        "listing_id", "review_count_computed", "first_review_date_computed", "last_review_date_computed",
        "days_since_last_review"))
    assert _rows(stream_review_metrics(spark, feed)) == want2
    assert _rows(stream_review_metrics(spark, feed)) == want2

    months = _rows(stream_monthly_review_counts(spark, feed))
    batch = _rows(monthly_counts(both.select(parse_iso_date("date").alias("d")).filter("d is not null")))
    assert months == batch


def test_calendar_stream_drops_repeats_across_deliveries(spark, sf001):
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cal = spark.read.parquet(os.path.join(sf001, "calendar.parquet"))
    target = os.path.join(feed, "calendar.parquet")
    cal.write.mode("overwrite").parquet(target)
    stream_calendar_occupancy(spark, feed).count()
    cal.limit(500).write.mode("append").parquet(target)
    got = _rows(stream_calendar_occupancy(spark, feed))
    want = _rows(calendar_metrics(cal))
    assert got == want


def test_refresh_reruns_only_stale_stages(spark, sf001):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ("listings", "calendar", "reviews", "neighbourhoods"):
        spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).write.parquet(os.path.join(src, f"{t}.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _rows(refresh_snapshot(spark, src, out))
    store = TableStore(spark, out)
    stamp = store.written_at("listings_master")
    assert _rows(refresh_snapshot(spark, src, out)) == first
    assert store.written_at("listings_master") == stamp
    # A newer delivery of the listings redoes the stages that depend on it.
    listings = spark.read.parquet(os.path.join(src, "listings.parquet"))
    newer = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    listings.write.parquet(os.path.join(newer, "listings.parquet"))
    for t in ("calendar", "reviews", "neighbourhoods"):
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).write.parquet(os.path.join(newer, f"{t}.parquet"))
    assert _rows(refresh_snapshot(spark, newer, out)) == first
    assert store.written_at("listings_master") > stamp
    names = {r[0] for r in first}
    assert {"landed_listings", "listings_clean", "rejected_rows", "listings_master", "fact_calendar_daily"} <= names
