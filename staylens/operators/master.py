"""The master listing table: derived fields and neighbourhood measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.config import DEFAULT_CONFIG, MarketConfig
from staylens.functions.numeric import haversine_km
from staylens.functions.text import first_number


def neighbourhood_measures(df: DataFrame) -> DataFrame:
    """Per neighbourhood: median price, mean rating, listing count.

    The result has one row per neighbourhood.  It is joined back without a
    broadcast hint: adaptive execution measures it at run time and
    broadcasts it only when it is small.
    """
    aggs = [F.median("price_clean").alias("neighbourhood_median_price")]
    if "review_scores_rating" in df.columns:
        aggs.append(F.avg("review_scores_rating").alias("neighbourhood_avg_rating"))
    else:
        aggs.append(F.lit(None).cast("double").alias("neighbourhood_avg_rating"))
    aggs.append(F.count(F.lit(1)).alias("neighbourhood_listing_count"))
    return df.groupBy("neighbourhood_cleansed").agg(*aggs)


def place_and_tenure(cfg: MarketConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Host tenure and distance from the centre of clean listings."""
    return {"host_tenure_years": F.datediff(F.lit(cfg.snapshot_date), F.col("host_since")) / F.lit(365.25),
            "distance_from_centre_km": haversine_km("latitude", "longitude", F.lit(cfg.centre_lat),
                                                    F.lit(cfg.centre_lon), cfg.earth_radius_km)}


def with_bathrooms(df: DataFrame, table: DataFrame) -> DataFrame:
    """Add ``bathrooms_numeric``, chosen for the whole of ``table``: the numeric
    column when it holds any value there, else the first number of the text."""
    has_numeric = table.agg((F.count("bathrooms") > 0).alias("_has_bath"))
    number = F.when(F.col("_has_bath"), F.col("bathrooms")).otherwise(first_number("bathrooms_text"))
    return df.crossJoin(F.broadcast(has_numeric)).withColumn("bathrooms_numeric", number).drop("_has_bath")


def build_master(enriched: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add tenure, review frequency, price per bedroom, bathrooms, distance
    from the centre, and the neighbourhood measures of every row."""
    snap = F.lit(cfg.snapshot_date)
    days_first = F.datediff(snap, F.col("first_review_date_computed"))
    n = F.col("review_count_computed")
    df = enriched.withColumns({
        **place_and_tenure(cfg),
        "reviews_per_month": F.when((n > 0) & (days_first > 0), n / (days_first / F.lit(30.44))),
        "price_per_bedroom": F.when(F.col("bedrooms") != 0, F.col("price_clean") / F.col("bedrooms")),
    })
    df = with_bathrooms(df, df)
    stats = neighbourhood_measures(df)
    return df.join(stats, "neighbourhood_cleansed", "left")


MASTER_COLUMNS = [
    "id", "host_tenure_years", "reviews_per_month", "price_per_bedroom",
    "neighbourhood_cleansed", "neighbourhood_median_price", "neighbourhood_avg_rating",
    "neighbourhood_listing_count", "bathrooms_numeric", "distance_from_centre_km",
]
