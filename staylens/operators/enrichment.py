"""Per-listing calendar and review metrics, attached to clean listings.

Both facts are reduced to listing grain before the join (aggregate before
join): the calendar and reviews are far larger than the listing table.
Exact repeated rows count once; they are found by hashes of the whole
row, so review text is hashed where it is read and never shuffled.  A hot listing (one listing may hold a
large share of all reviews) only feeds a partial aggregate per task, so no
task receives its rows whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.config import DEFAULT_CONFIG, MarketConfig
from staylens.functions.text import parse_iso_date
from staylens.operators.dedup import drop_exact_copies


def calendar_metrics(calendar: DataFrame) -> DataFrame:
    """Per listing: ``total_nights``, ``booked_nights`` (available = 'f': booked
    or blocked) and ``occupancy_rate``; null availability counts in the total."""
    return (drop_exact_copies(calendar, ["listing_id", "available"])
            .groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("total_nights"),
                 F.count_if(F.col("available") == "f").alias("booked_nights"))
            .withColumn("occupancy_rate", F.col("booked_nights") / F.col("total_nights")))


def review_metrics(reviews: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per listing: review count, first and last review date, days since the last."""
    d = parse_iso_date("date")
    return (drop_exact_copies(reviews, ["listing_id", "date"])
            .groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("review_count_computed"),
                 F.min(d).alias("first_review_date_computed"),
                 F.max(d).alias("last_review_date_computed"))
            .withColumn("days_since_last_review",
                        F.datediff(F.lit(cfg.snapshot_date), F.col("last_review_date_computed"))))


def enrich_listings(clean: DataFrame, calendar: DataFrame, reviews: DataFrame,
                    cfg: MarketConfig = DEFAULT_CONFIG, revenue: str = "price") -> DataFrame:
    """Attach the metrics.  ``revenue='price'`` gives price × booked nights;
    ``revenue='nights'`` gives booked nights alone (the coded variant).

    The facts are aggregated to one row per listing first, over narrow
    columns and hashes, and only those rows meet the listings in a left
    join, so metrics of listings missing from ``clean`` are simply not
    picked up and no fact row is shuffled whole.
    """
    cal = calendar_metrics(calendar)
    rev = review_metrics(reviews, cfg)
    out = (clean
           .join(cal.withColumnRenamed("listing_id", "id"), "id", "left")
           .join(rev.withColumnRenamed("listing_id", "id"), "id", "left"))
    if revenue == "nights":
        est = F.col("booked_nights").cast("double")
    else:
        est = F.col("price_clean") * F.col("booked_nights")
    return out.withColumns({
        "review_count_computed": F.coalesce(F.col("review_count_computed"), F.lit(0)).cast("bigint"),
        "estimated_annual_revenue": est,
    })


ENRICH_COLUMNS = [
    "id", "total_nights", "booked_nights", "occupancy_rate", "estimated_annual_revenue",
    "review_count_computed", "first_review_date_computed", "last_review_date_computed",
    "days_since_last_review",
]
