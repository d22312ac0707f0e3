"""Price-model features and the design matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.text import AMENITY_PATTERNS, amenity_flag, strip_unicode
from staylens.operators.quantiles import exact_percentiles

NUMERIC_FEATURES = [
    "accommodates", "bedrooms", "bathrooms_numeric", "minimum_nights", "review_scores_rating",
    "host_tenure_years", "distance_from_centre_km", "entire_home_x_accommodates",
]
BINARY_FEATURES = ["host_is_superhost", "has_no_reviews"] + [n for n, _ in AMENITY_PATTERNS]
CATEGORICAL_FEATURES = [("room_type", "room"), ("property_type_group", "ptype"), ("neighbourhood_top", "nbhd")]


def top_levels(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``col`` (ties by value ascending)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col(col).asc()).limit(k).select(col)


def encode_features(listings: DataFrame, master: DataFrame, top_k: int = 15) -> DataFrame:
    """Flags and encodings of ``listings``; the rating median and the top
    neighbourhoods are those of ``master``."""
    area = {"nb_trim": strip_unicode("neighbourhood_cleansed")}
    df = listings.withColumns({**area, **{name: amenity_flag("amenities", pattern) for name, pattern in AMENITY_PATTERNS}})
    top = top_levels(master.withColumns(area), "nb_trim", top_k).withColumn("_top", F.lit(True))
    med = exact_percentiles(master, "review_scores_rating", [0.5]).select(F.col("q0").alias("_med"))
    entire = (F.col("room_type") == "Entire home/apt").cast("int")
    return (df.join(F.broadcast(top), "nb_trim", "left").crossJoin(F.broadcast(med))
          .withColumns({
              "neighbourhood_top": F.when(F.col("_top"), F.col("nb_trim")).otherwise(F.lit("Other")),
              "has_no_reviews": F.col("review_scores_rating").isNull().cast("int"),
              "review_scores_rating": F.coalesce("review_scores_rating", "_med"),
              "host_is_superhost": F.when(F.col("host_is_superhost") == "t", 1).otherwise(0),
              "is_entire_home": entire,
              "entire_home_x_accommodates": entire * F.col("accommodates"),
          }))


def feature_columns() -> list[Column]:
    return [F.col("id"), *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
            *[F.col(c).cast("int").alias(c) for c in BINARY_FEATURES],
            *[F.col(c) for c, _ in CATEGORICAL_FEATURES]]


def build_price_features(master: DataFrame, top_k: int = 15) -> DataFrame:
    """Feature table keyed by ``id``, in the established order: flags and
    encodings on all master rows, then incomplete rows dropped, then the
    log-price label."""
    df = encode_features(master, master, top_k).na.drop(
        subset=["host_tenure_years", "bedrooms", "bathrooms_numeric", "price_clean"])
    return df.select(*feature_columns(), F.log1p("price_clean").alias("label"))


def dummy_levels(features: DataFrame) -> list[tuple[str, str, str]]:
    """``(column, level, dummy name)`` for every level but the alphabetically
    first, per categorical column.  The level lists are small (bounded by
    the encodings), so they are read to the driver to name columns."""
    out = []
    rows = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c, _ in CATEGORICAL_FEATURES])).alias("x")
    ).select("x.c", "x.v").distinct().collect()
    for col, prefix in CATEGORICAL_FEATURES:
        levels = sorted(r["v"] for r in rows if r["c"] == col and r["v"] is not None)
        out += [(col, lvl, f"{prefix}_{lvl}") for lvl in levels[1:]]
    return out


def design_columns(features: DataFrame, dummies: list[tuple[str, str, str]]) -> list[tuple[str, object]]:
    """Named feature expressions; a null numeric value (e.g. a missing
    coordinate) becomes the column's median over all rows."""
    cells = features.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in NUMERIC_FEATURES]))
                            .alias("cell")).select("cell.*")
    meds = {r.feature: r.q0 for r in exact_percentiles(cells, "value", [0.5], ["feature"]).collect()}
    cols = []
    for c in NUMERIC_FEATURES:
        fill = meds.get(c, 0.0)
        cols.append((c, F.coalesce(F.col(c), F.lit(float(fill)))))
    cols += [(c, F.col(c).cast("double")) for c in BINARY_FEATURES]
    cols += [(name, (F.col(col) == F.lit(lvl)).cast("double")) for col, lvl, name in dummies]
    return cols


def with_folds(df: DataFrame, k: int = 5, seed: int = 42, buckets: int = 1024) -> DataFrame:
    """Assign folds 0..k-1 of near-equal size, independent of the label.

    Rows are ordered by a seeded hash of ``id`` inside hash buckets; a
    bucket's offset is the row count of earlier buckets (a table with one
    row per bucket), so each row's global position is known without a
    single-partition window.  The fold is the position modulo ``k``.  The
    bucket count is fixed (not taken from the cluster's settings), so the
    folds are the same on every cluster.
    """
    h = F.xxhash64(F.col("id"), F.lit(seed))
    keyed = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    w = Window.partitionBy("_b").orderBy("_h", "id")
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    return (keyed.withColumn("_r", F.row_number().over(w))
            .join(F.broadcast(offsets.select("_b", "_off")), "_b")
            .withColumn("fold", F.pmod(F.col("_off") + F.col("_r") - 1, F.lit(k)).cast("int"))
            .drop("_h", "_b", "_r", "_off"))
