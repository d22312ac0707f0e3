"""Star schema: four dimensions and two facts built from the master table.

Dimensions come before facts, as the foreign keys require.  The daily fact
keeps calendar rows of listings present in ``dim_listing`` (a left semi
join, so the calendar is never widened), exact copies once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import parse_iso_date, parse_price, tf_to_bool


@dataclass
class StarSchema:
    dim_host: DataFrame
    dim_neighbourhood: DataFrame
    dim_listing: DataFrame
    dim_date: DataFrame
    fact_listing_snapshot: DataFrame
    fact_calendar_daily: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_host": self.dim_host,
            "dim_neighbourhood": self.dim_neighbourhood,
            "dim_listing": self.dim_listing,
            "dim_date": self.dim_date,
            "fact_listing_snapshot": self.fact_listing_snapshot,
            "fact_calendar_daily": self.fact_calendar_daily,
        }


def date_attributes(d) -> list:
    """Calendar attributes of a date column: Monday is day 0."""
    d = F.col(d) if isinstance(d, str) else d
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.quarter(d).alias("quarter"),
    ]


def build_dim_date(calendar: DataFrame) -> DataFrame:
    """Every day from the least to the greatest parsed calendar date."""
    d = parse_iso_date("date")
    bounds = calendar.agg(F.min(d).alias("lo"), F.max(d).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select("date", *date_attributes("date"))


def build_dim_host(master: DataFrame) -> DataFrame:
    """One row per host from the host's listing row with the least id."""
    picked = master.groupBy("host_id").agg(F.min_by(F.struct(
        "host_since", "host_tenure_years", "host_is_superhost", "host_response_rate",
        "host_listings_count"), F.col("id")).alias("h"))
    return picked.select(
        "host_id", F.col("h.host_since").alias("host_since"),
        F.col("h.host_tenure_years").alias("host_tenure_years"),
        tf_to_bool(F.col("h.host_is_superhost")).alias("host_is_superhost"),
        F.col("h.host_response_rate").alias("host_response_rate"),
        F.col("h.host_listings_count").try_cast("int").alias("host_listings_count"))


def build_dim_neighbourhood(master: DataFrame) -> DataFrame:
    return master.select(
        "neighbourhood_cleansed", "neighbourhood_median_price", "neighbourhood_avg_rating",
        F.col("neighbourhood_listing_count").cast("int").alias("neighbourhood_listing_count"),
    ).dropDuplicates(["neighbourhood_cleansed"])


def build_dim_listing(master: DataFrame) -> DataFrame:
    return master.select(
        F.col("id").alias("listing_id"), "name", "host_id", "neighbourhood_cleansed",
        "latitude", "longitude", "room_type", "property_type_group",
        F.col("accommodates").cast("int").alias("accommodates"), "bedrooms",
        F.col("bathrooms_numeric").alias("bathrooms"),
        F.col("minimum_nights").cast("int").alias("minimum_nights"),
        F.col("maximum_nights").cast("int").alias("maximum_nights"))


def build_fact_listing_snapshot(master: DataFrame) -> DataFrame:
    return master.select(
        F.col("id").alias("listing_id"), F.col("price_clean").alias("price"),
        "price_is_outlier", "occupancy_rate", "estimated_annual_revenue",
        F.col("review_count_computed").cast("int").alias("review_count"),
        "reviews_per_month", "price_per_bedroom", "is_potential_duplicate",
        "coord_outside_expected_bbox")


def build_fact_calendar_daily(calendar: DataFrame, dim_listing: DataFrame) -> DataFrame:
    """Calendar rows of known listings: parsed date and price, boolean availability; rows equal in these count once."""
    kept = calendar.join(dim_listing.select("listing_id"), "listing_id", "left_semi")
    return kept.select(
        "listing_id", parse_iso_date("date").alias("date"),
        parse_price("price").alias("price"),
        (F.col("available") == "t").alias("available")).distinct()


def build_star_schema(master: DataFrame, calendar: DataFrame) -> StarSchema:
    dim_listing = build_dim_listing(master)
    return StarSchema(
        dim_host=build_dim_host(master),
        dim_neighbourhood=build_dim_neighbourhood(master),
        dim_listing=dim_listing,
        dim_date=build_dim_date(calendar),
        fact_listing_snapshot=build_fact_listing_snapshot(master),
        fact_calendar_daily=build_fact_calendar_daily(calendar, dim_listing),
    )


PRIMARY_KEYS = [
    ("dim_host", "pk_dim_host", ["host_id"]),
    ("dim_neighbourhood", "pk_dim_neighbourhood", ["neighbourhood_cleansed"]),
    ("dim_listing", "pk_dim_listing", ["listing_id"]),
    ("dim_date", "pk_dim_date", ["date"]),
    ("fact_listing_snapshot", "pk_fact_listing_snapshot", ["listing_id"]),
    ("fact_calendar_daily", "pk_fact_calendar_daily", ["listing_id", "date"]),
]

FOREIGN_KEYS = [
    ("dim_listing", "fk_listing_host", "host_id", "dim_host", "host_id"),
    ("dim_listing", "fk_listing_neighbourhood", "neighbourhood_cleansed",
     "dim_neighbourhood", "neighbourhood_cleansed"),
    ("fact_listing_snapshot", "fk_snapshot_listing", "listing_id", "dim_listing", "listing_id"),
    ("fact_calendar_daily", "fk_calendar_listing", "listing_id", "dim_listing", "listing_id"),
    ("fact_calendar_daily", "fk_calendar_date", "date", "dim_date", "date"),
]


def key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per constraint.

    Primary key: rows with a null key column plus every row whose key
    occurs more than once.  Foreign key: child rows with a non-null key
    absent from the parent (left anti join).
    """
    parts = []
    for table, name, cols in PRIMARY_KEYS:
        df = tables[table].select(*cols)
        any_null = None
        for c in cols:
            cond = F.col(c).isNull()
            any_null = cond if any_null is None else (any_null | cond)
        counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"), any_null.alias("has_null"))
        v = counts.agg(F.coalesce(F.sum(F.when(F.col("has_null") | (F.col("n") > 1), F.col("n"))),
                                  F.lit(0)).cast("bigint").alias("violations"))
        parts.append(v.select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
                              "violations"))
    for child, name, ckey, parent, pkey in FOREIGN_KEYS:
        c = tables[child].select(F.col(ckey).alias("k")).filter(F.col("k").isNotNull())
        p = tables[parent].select(F.col(pkey).alias("k"))
        v = c.join(p, "k", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
        parts.append(v.select(F.lit(child).alias("table_name"), F.lit(name).alias("constraint_name"),
                              "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_count(fact: DataFrame, dim_listing: DataFrame) -> DataFrame:
    """Facts with no ``dim_listing`` row."""
    return (fact.join(dim_listing.select("listing_id"), "listing_id", "left_anti")
            .agg(F.count(F.lit(1)).alias("n_orphans")))


def orphan_facts(star: dict[str, DataFrame]) -> DataFrame:
    """Rows of each fact table with no ``dim_listing`` row."""
    counts = [orphan_count(star[fact], star["dim_listing"]).select(F.lit(fact).alias("table_name"), "n_orphans")
              for fact in ("fact_listing_snapshot", "fact_calendar_daily")]
    return counts[0].unionByName(counts[1])
