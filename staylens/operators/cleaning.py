"""Listing cleaning: price parsing and rejection, dates, categories,
coordinates and quality flags.

The order matters and is fixed: invalid prices are rejected first, then
coordinates are rounded, then the outlier fences and the near-duplicate
pairs are computed on the kept, rounded rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.config import DEFAULT_CONFIG, MarketConfig
from staylens.functions.numeric import round_half_even_scaled
from staylens.functions.text import (clean_category, parse_iso_date, parse_price,
                                     property_type_group)
from staylens.operators.near_duplicates import flag_near_duplicates
from staylens.operators.quality import DATE_COLUMNS, iqr_fences, outlier_test
from staylens.session import materialize

REJECT_REASON = "price missing or <= 0"
#: Columns that the reject log shows as delivered.
REJECT_TEXTS = ("name", "price")

# Fields whose IQR outliers are flagged on clean rows: (source, flag).
OUTLIER_FLAGS = [
    ("price_clean", "price_is_outlier"),
    ("minimum_nights", "minimum_nights_is_outlier"),
    ("number_of_reviews", "number_of_reviews_is_outlier"),
]


@dataclass
class CleanResult:
    clean: DataFrame
    rejected: DataFrame


def add_price_clean(df: DataFrame) -> DataFrame:
    return df.withColumn("price_clean", parse_price("price"))


def split_on_price(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, rejected)``: kept rows have ``price_clean > 0``; the reject log
    keeps id, raw name and raw price text with a constant reason.  Where landing
    kept the texts as delivered (``name_text``, ``price_text``), the log has those."""
    valid = F.coalesce(F.col("price_clean") > 0, F.lit(False))
    kept = df.filter(valid)
    texts = [F.col(f"{c}_text" if f"{c}_text" in df.columns else c).alias(c) for c in REJECT_TEXTS]
    rejected = df.filter(~valid).select("id", *texts, F.lit(REJECT_REASON).alias("reason"))
    return kept.drop(*[f"{c}_text" for c in REJECT_TEXTS]), rejected


def date_columns(df: DataFrame, columns: list[str] = DATE_COLUMNS) -> dict:
    """Parsed ``host_since``, ``first_review``, ``last_review`` where present."""
    return {c: parse_iso_date(c) for c in columns if c in df.columns}


def categorical_columns() -> dict:
    return {"room_type": clean_category("room_type"),
            "neighbourhood_cleansed": clean_category("neighbourhood_cleansed"),
            "property_type_group": property_type_group("property_type")}


def coordinate_columns(cfg: MarketConfig = DEFAULT_CONFIG) -> dict:
    """Coordinates rounded to 5 decimals, and the box flag on the rounded values
    (bounds inclusive; null is outside)."""
    lat = round_half_even_scaled("latitude", 5)
    lon = round_half_even_scaled("longitude", 5)
    inside = lat.between(cfg.lat_min, cfg.lat_max) & lon.between(cfg.lon_min, cfg.lon_max)
    return {"latitude": lat, "longitude": lon, "coord_outside_expected_bbox": ~F.coalesce(inside, F.lit(False))}


def flag_outliers(df: DataFrame) -> DataFrame:
    """Flag IQR outliers of the clean rows; null values are not flagged.

    The fences are one row computed from the whole table and joined to
    every row by a broadcast cross join.
    """
    cols = [c for c, _ in OUTLIER_FLAGS]
    fences = iqr_fences(df, cols)
    joined = df.crossJoin(F.broadcast(fences))
    flags = {flag: F.coalesce(outlier_test(c), F.lit(False)) for c, flag in OUTLIER_FLAGS}
    return joined.withColumns(flags).drop(*fences.columns)


def clean_listings(deduped: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> CleanResult:
    """Clean one-row-per-id listings.

    Returns the kept rows with every raw column plus the derived ones, and
    the reject log.  The flagged rows are materialised before the search for
    near duplicates, which reads them more than once.
    """
    priced = add_price_clean(deduped)
    kept, rejected = split_on_price(priced)
    # One projection for all the per-row rewrites (wide rows re-analysed once).
    kept = kept.withColumns({**date_columns(kept), **categorical_columns(), **coordinate_columns(cfg)})
    kept = materialize(flag_outliers(kept))
    return CleanResult(flag_near_duplicates(kept, cfg.near_duplicate_threshold), rejected)


CLEAN_COLUMNS = [
    "id", "price_clean", "host_since", "first_review", "last_review", "room_type",
    "neighbourhood_cleansed", "property_type_group", "latitude", "longitude",
    "coord_outside_expected_bbox", "price_is_outlier", "minimum_nights_is_outlier",
    "number_of_reviews_is_outlier", "is_potential_duplicate",
]
