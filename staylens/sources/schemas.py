"""Declared schemas of the four raw scrape tables.

Dates, prices and ``t``/``f`` flags stay text on landing; cleaning parses
them.  Ids are BIGINT and never pass through a double (many exceed 2^53).
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()

# Listing columns in scrape order, with their declared types.
LISTINGS_COLUMNS = [
    ("id", _L), ("listing_url", _S), ("scrape_id", _L), ("last_scraped", _S), ("source", _S),
    ("name", _S), ("description", _S), ("neighborhood_overview", _S), ("picture_url", _S),
    ("host_id", _L), ("host_url", _S), ("host_name", _S), ("host_since", _S),
    ("host_location", _S), ("host_about", _S), ("host_response_time", _S),
    ("host_response_rate", _S), ("host_acceptance_rate", _S), ("host_is_superhost", _S),
    ("host_neighbourhood", _S), ("host_listings_count", _D), ("host_total_listings_count", _D),
    ("host_verifications", _S), ("host_has_profile_pic", _S), ("host_identity_verified", _S),
    ("neighbourhood", _S), ("neighbourhood_cleansed", _S), ("neighbourhood_group_cleansed", _S),
    ("latitude", _D), ("longitude", _D), ("property_type", _S), ("room_type", _S),
    ("accommodates", _L), ("bathrooms", _D), ("bathrooms_text", _S), ("bedrooms", _D),
    ("beds", _D), ("amenities", _S), ("price", _S), ("minimum_nights", _L),
    ("maximum_nights", _L), ("has_availability", _S), ("availability_30", _L),
    ("availability_60", _L), ("availability_90", _L), ("availability_365", _L),
    ("calendar_last_scraped", _S), ("number_of_reviews", _L), ("number_of_reviews_ltm", _L),
    ("number_of_reviews_l30d", _L), ("first_review", _S), ("last_review", _S),
    ("review_scores_rating", _D), ("review_scores_accuracy", _D),
    ("review_scores_cleanliness", _D), ("review_scores_checkin", _D),
    ("review_scores_communication", _D), ("review_scores_location", _D),
    ("review_scores_value", _D), ("license", _S), ("instant_bookable", _S),
    ("calculated_host_listings_count", _L), ("reviews_per_month", _D),
]

CALENDAR_COLUMNS = [
    ("listing_id", _L), ("date", _S), ("available", _S), ("price", _S),
    ("adjusted_price", _S), ("minimum_nights", _L), ("maximum_nights", _L),
]

REVIEWS_COLUMNS = [
    ("listing_id", _L), ("id", _L), ("date", _S), ("reviewer_id", _L),
    ("reviewer_name", _S), ("comments", _S),
]

NEIGHBOURHOODS_COLUMNS = [("neighbourhood_group", _S), ("neighbourhood", _S)]

RAW_TABLES = {
    "listings": LISTINGS_COLUMNS,
    "calendar": CALENDAR_COLUMNS,
    "reviews": REVIEWS_COLUMNS,
    "neighbourhoods": NEIGHBOURHOODS_COLUMNS,
}


def struct_type(table: str) -> T.StructType:
    """The declared schema of a raw table."""
    return T.StructType([T.StructField(n, t, True) for n, t in RAW_TABLES[table]])
