"""Market summaries over the master table and the raw calendar and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.numeric import round_half_even_scaled
from staylens.functions.text import host_segment, parse_iso_date, strip_unicode
from staylens.operators.quantiles import exact_percentiles
from staylens.plans.snapshot import snapshot

# Numeric columns described by the summary table.
SUMMARY_COLUMNS = [
    "price_clean", "accommodates", "bedrooms", "bathrooms", "minimum_nights",
    "number_of_reviews", "review_scores_rating", "host_tenure_years", "occupancy_rate",
    "reviews_per_month",
]

# Review sub-scores.
SUB_SCORES = [
    "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
    "review_scores_communication", "review_scores_location", "review_scores_value",
]


def _master(spark, tables_dir) -> DataFrame:
    return snapshot(spark, tables_dir).master()


def _r2(c):
    return round_half_even_scaled(c, 2)


def numeric_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of ten columns (2 dp).

    The table is unpivoted to ``(column, value)`` and aggregated per column;
    quartiles are exact, from the two-pass quantile (no task holds a
    column's values).
    """
    m = _master(spark, tables_dir)
    long = m.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c in SUMMARY_COLUMNS])).alias("x")).select("x.*")
    names = spark.createDataFrame([(c, i) for i, c in enumerate(SUMMARY_COLUMNS)],
                                  "column_name string, pos int")
    agg = (long.groupBy("column_name")
           .agg(F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                F.min("v").alias("min"), F.max("v").alias("max")))
    quart = exact_percentiles(long, "v", [0.25, 0.5, 0.75], ["column_name"]).drop("n")
    return (F.broadcast(names).join(agg, "column_name", "left").join(quart, "column_name", "left")
            .orderBy("pos").select(
                "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), _r2("mean").alias("mean"),
                _r2(F.when(F.col("n") >= 2, F.col("std"))).alias("std"), _r2("min").alias("min"),
                _r2("q0").alias("q25"), _r2("q1").alias("q50"), _r2("q2").alias("q75"), _r2("max").alias("max")))


def host_sizes(master: DataFrame) -> DataFrame:
    """Portfolio size (master rows) per host."""
    return master.groupBy("host_id").agg(F.count(F.lit(1)).alias("portfolio_size"))


def host_portfolio_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts and listings per portfolio size, from 1 to the largest size."""
    sizes = host_sizes(_master(spark, tables_dir))
    dist = sizes.groupBy("portfolio_size").agg(F.count(F.lit(1)).alias("n_hosts"))
    spine = sizes.agg(F.max("portfolio_size").alias("mx")).select(
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("mx").cast("bigint"))).alias("portfolio_size"))
    return (spine.join(dist, "portfolio_size", "left")
            .select(F.col("portfolio_size").cast("bigint"),
                    F.coalesce("n_hosts", F.lit(0)).cast("bigint").alias("n_hosts"))
            .withColumn("n_listings", F.col("n_hosts") * F.col("portfolio_size"))
            .orderBy("portfolio_size"))


def host_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of single-listing hosts and of listings held by the largest tenth.

    Works on the size distribution (one row per size), so the running sum
    over sizes from largest down is a small window; the boundary size
    contributes only as many hosts as remain, which makes the figure
    independent of tie order.
    """
    sizes = host_sizes(_master(spark, tables_dir))
    dist = sizes.groupBy("portfolio_size").agg(F.count(F.lit(1)).alias("h"))
    totals = dist.agg(F.sum("h").alias("n_hosts"), F.sum(F.col("h") * F.col("portfolio_size")).alias("n_rows"),
                      F.sum(F.when(F.col("portfolio_size") == 1, F.col("h"))).alias("n_single"))
    w = Window.orderBy(F.col("portfolio_size").desc()).rowsBetween(Window.unboundedPreceding, -1)
    k = F.floor(F.col("n_hosts") * F.lit(0.1)).cast("bigint")
    ranked = (dist.crossJoin(F.broadcast(totals))
              .withColumn("before", F.coalesce(F.sum("h").over(w), F.lit(0)))
              .withColumn("take", F.greatest(F.least(F.col("h"), k - F.col("before")), F.lit(0))))
    top = ranked.groupBy("n_hosts", "n_rows", "n_single").agg(
        F.sum(F.col("take") * F.col("portfolio_size")).alias("top_listings"))
    return top.select(
        F.col("n_hosts").cast("bigint"),
        (F.lit(100.0) * F.coalesce("n_single", F.lit(0)) / F.col("n_hosts")).alias("pct_single_listing_hosts"),
        k.alias("top_k"),
        (F.lit(100.0) * F.col("top_listings") / F.col("n_rows")).alias("pct_listings_top_decile"))


def high_rating_share(spark: SparkSession, tables_dir: str, threshold: float = 4.8) -> DataFrame:
    """Share of listings rated at least 4.8, of all listings and of rated ones."""
    m = _master(spark, tables_dir)
    r = F.col("review_scores_rating")
    agg = m.agg(F.count(F.lit(1)).alias("n_listings"), F.count(r).alias("n_rated"),
                F.count_if(r >= threshold).alias("n_high"))
    return agg.select(
        "n_listings", "n_rated", "n_high",
        (F.lit(100.0) * F.col("n_high") / F.col("n_listings")).alias("pct_of_all"),
        F.when(F.col("n_rated") > 0, F.lit(100.0) * F.col("n_high") / F.col("n_rated")).alias("pct_of_rated"))


def with_host_segment(master: DataFrame) -> DataFrame:
    """Master rows with the host's portfolio size and segment (counted on master rows)."""
    sizes = host_sizes(master)
    return master.join(sizes, "host_id").withColumn("host_segment", host_segment("portfolio_size"))


def host_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, median price and mean occupancy per host segment (2 dp)."""
    seg = with_host_segment(_master(spark, tables_dir))
    return (seg.groupBy("host_segment")
            .agg(F.count(F.lit(1)).alias("n_listings"), _r2(F.median("price_clean")).alias("median_price"),
                 _r2(F.avg("occupancy_rate")).alias("avg_occupancy"))
            .orderBy("host_segment"))


def superhost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Superhosts against other hosts (unknown status left out), 2 dp."""
    m = _master(spark, tables_dir).filter(F.col("host_is_superhost").isNotNull())
    return (m.groupBy("host_is_superhost")
            .agg(_r2(F.median("price_clean")).alias("median_price"),
                 _r2(F.avg("review_scores_rating")).alias("avg_review_score"),
                 _r2(F.avg("occupancy_rate")).alias("avg_occupancy"),
                 F.count(F.lit(1)).alias("n_listings"))
            .orderBy("host_is_superhost"))


def review_sub_score_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each review sub-score, lowest first."""
    m = _master(spark, tables_dir)
    agg = m.agg(*[F.avg(c).alias(f"m_{c}") for c in SUB_SCORES],
                *[F.count(c).alias(f"n_{c}") for c in SUB_SCORES])
    long = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("sub_score"), F.col(f"m_{c}").alias("mean_score"),
                 F.col(f"n_{c}").alias("n_scored")) for c in SUB_SCORES])).alias("x")).select("x.*")
    order = [F.col("mean_score").asc_nulls_last(), F.col("sub_score").asc()]
    return long.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                       "sub_score", "mean_score", "n_scored").orderBy("rank_no")


def room_type_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room types by median price, dearest first."""
    m = _master(spark, tables_dir)
    g = m.groupBy("room_type").agg(F.median("price_clean").alias("median_price"),
                                   F.count(F.lit(1)).alias("n_listings"))
    order = [F.col("median_price").desc_nulls_last(), F.col("room_type").asc()]
    return g.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                    "room_type", "median_price", "n_listings").orderBy("rank_no")


def high_volume_low_score_listings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Listings reviewed more than the 75th percentile but rated below 4.5: the ten most reviewed."""
    m = _master(spark, tables_dir)
    p75 = m.agg(F.percentile(F.col("number_of_reviews").cast("double"), F.lit(0.75)).alias("p75"))
    flagged = (m.crossJoin(F.broadcast(p75))
               .filter((F.col("number_of_reviews") > F.col("p75")) & (F.col("review_scores_rating") < 4.5)))
    n = flagged.agg(F.count(F.lit(1)).alias("n_matching"))
    order = [F.col("number_of_reviews").desc(), F.col("id").asc()]
    top = flagged.orderBy(*order).limit(k)
    return (top.crossJoin(F.broadcast(n))
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                    "id", "name", "room_type", "price_clean", "number_of_reviews",
                    "review_scores_rating", "n_matching", "p75")
            .orderBy("rank_no"))


def minimum_nights_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minimum stay per calendar month over the whole raw calendar, years pooled."""
    cal = snapshot(spark, tables_dir).raw("calendar")
    d = parse_iso_date("date")
    return (cal.filter(F.col("minimum_nights").isNotNull() & d.isNotNull())
            .groupBy(F.month(d).cast("int").alias("month"))
            .agg(F.avg("minimum_nights").alias("avg_min_nights"), F.count(F.lit(1)).alias("n_rows"))
            .orderBy("month"))


def monthly_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reviews per calendar month, empty months as zero."""
    rev = snapshot(spark, tables_dir).raw("reviews")
    return monthly_counts(rev.select(parse_iso_date("date").alias("d")).filter(F.col("d").isNotNull()))


def monthly_counts(dates: DataFrame, col: str = "d") -> DataFrame:
    """Rows per month of ``col`` on a consecutive month spine (one row per month)."""
    months = dates.groupBy(F.trunc(col, "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_reviews"))
    # One row per calendar month seen (bounded by the time span, not by the
    # row count) is gathered into a map, so the spine needs no second scan.
    gathered = months.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"),
                          F.map_from_entries(F.collect_list(F.struct("month_start", "n_reviews"))).alias("m"))
    return (gathered.filter(F.col("lo").isNotNull())
            .select("m", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
            .select("month_start", F.coalesce(F.element_at("m", F.col("month_start")), F.lit(0))
                    .cast("bigint").alias("n_reviews"))
            .orderBy("month_start"))


def neighbourhood_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per neighbourhood: price, rating, occupancy, revenue, outliers,
    review recency, hosts and the calendar booked rate."""
    snap = snapshot(spark, tables_dir)
    m = snap.master().withColumn("nb", strip_unicode("neighbourhood_cleansed"))
    listing_side = m.groupBy("nb").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count_distinct("host_id").alias("n_hosts"),
        F.median("price_clean").alias("median_price"), F.avg("review_scores_rating").alias("avg_rating"),
        F.avg("occupancy_rate").alias("avg_occupancy"), F.sum("estimated_annual_revenue").alias("total_revenue"),
        (F.lit(100.0) * F.count_if(F.col("price_is_outlier")) / F.count(F.lit(1))).alias("pct_price_outliers"),
        F.median("days_since_last_review").cast("double").alias("median_days_since_last_review"))
    fact = snap.star().fact_calendar_daily
    nights = (fact.join(m.select(F.col("id").alias("listing_id"), "nb"), "listing_id")
              .groupBy("nb").agg(F.avg(F.when(F.col("available") == F.lit(False), 1).otherwise(0))
                                 .alias("booked_rate")))
    return (listing_side.join(nights, "nb", "left")
            .select(F.col("nb").alias("neighbourhood_cleansed"), "n_listings", "n_hosts", "median_price",
                    "avg_rating", "avg_occupancy", "total_revenue", "pct_price_outliers",
                    "median_days_since_last_review", "booked_rate"))


def host_performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: portfolio, segment, superhost status, rating, occupancy, revenue, reviews, price."""
    snap = snapshot(spark, tables_dir)
    m = snap.master()
    per_host = m.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg("review_scores_rating").alias("avg_rating"), F.avg("occupancy_rate").alias("avg_occupancy"),
        F.sum("estimated_annual_revenue").alias("total_revenue"),
        F.sum("review_count_computed").cast("bigint").alias("total_reviews"),
        F.median("price_clean").alias("median_price"))
    dim_host = snap.star().dim_host.select("host_id", "host_is_superhost")
    return (per_host.join(dim_host, "host_id", "left")
            .select("host_id", "n_listings", host_segment("n_listings").alias("host_segment"),
                    "host_is_superhost", "avg_rating", "avg_occupancy", "total_revenue", "total_reviews",
                    "median_price"))


def revenue_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue estimate by room type and property group.  Blocked nights count
    as booked, so revenue is an upper estimate."""
    m = _master(spark, tables_dir)
    return (m.groupBy("room_type", "property_type_group")
            .agg(F.count(F.lit(1)).alias("n_listings"),
                 F.count("booked_nights").alias("n_with_calendar"),
                 F.sum("booked_nights").cast("bigint").alias("total_booked_nights"),
                 F.sum(F.col("price_clean") * F.col("booked_nights")).alias("total_revenue"),
                 F.median(F.col("price_clean") * F.col("booked_nights")).alias("median_revenue"),
                 F.sum("booked_nights").cast("bigint").alias("revenue_coded_form")))


def approx_neighbourhood_price_quantiles(spark: SparkSession, tables_dir: str,
                                         accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles and 90th percentile per neighbourhood.

    ``percentile_approx`` keeps a bounded sketch per group instead of every
    distinct value, so hot neighbourhoods cost fixed memory.
    """
    m = _master(spark, tables_dir).filter(F.col("price_clean").isNotNull())
    q = F.percentile_approx("price_clean", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (m.groupBy(strip_unicode("neighbourhood_cleansed").alias("neighbourhood_cleansed"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("price_clean").alias("min_price"), q.alias("q"),
                 F.max("price_clean").alias("max_price"))
            .select("neighbourhood_cleansed", "n", "min_price", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), F.col("q")[3].alias("p90"),
                    "max_price"))


def calendar_unavailable_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive unavailable nights of each listing as runs, to tell long host blocks from likely bookings.

    Repeated rows collapse to one night first, so a listing's window holds no
    more than its calendar dates.  ``is_cut_off`` marks runs that touch the
    listing's first or last date and may be longer in truth.
    """
    nights = (snapshot(spark, tables_dir).raw("calendar")
              .groupBy("listing_id", parse_iso_date("date").alias("night"))
              .agg(F.bool_or(F.coalesce(F.col("available") == "f", F.lit(False))).alias("taken"))
              .where(F.col("night").isNotNull()))
    listing = Window.partitionBy("listing_id")
    # Nights less their place among the taken ones stay equal within a run.
    place = F.row_number().over(Window.partitionBy("listing_id", "taken").orderBy("night"))
    marked = nights.select("listing_id", "night", "taken", F.min("night").over(listing).alias("first"),
                           F.max("night").over(listing).alias("last"), F.date_sub("night", place).alias("run"))
    return (marked.where("taken").groupBy("listing_id", "run")
            .agg(F.min("night").alias("run_start"), F.max("night").alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("n_nights"),
                 F.bool_or((F.col("night") == F.col("first")) | (F.col("night") == F.col("last"))).alias("is_cut_off"))
            .drop("run"))
