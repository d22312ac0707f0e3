"""Statistical tests, correlations and regressions.

Spark reduces the rows to small aggregates (moments, rank sums, Gram
matrices); the few resulting numbers are turned into test statistics and
tail probabilities on the driver.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.special import chi2_sf, f_sf, normal_sf
from staylens.functions.text import strip_unicode
from staylens.operators.bootstrap import replicate_sums
from staylens.operators.ranks import rank_sums, value_ranks
from staylens.plans.snapshot import snapshot
from staylens.session import materialize

CORRELATION_COLUMNS = [
    "price_clean", "accommodates", "bedrooms", "bathrooms_numeric", "minimum_nights",
    "number_of_reviews", "review_scores_rating", "host_tenure_years", "occupancy_rate",
    "distance_from_centre_km",
]


def _corr_rows(m: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Pearson r per column pair, from pairwise-complete co-moments.

    Rows are unpivoted into one ``(pair, x, y)`` record per pair with both
    values present and aggregated per pair (partial aggregation keeps the
    shuffle at one small buffer per pair and task).
    """
    long = m.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for i, (a, b) in enumerate(pairs)])).alias("p")).select("p.*").filter(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = long.groupBy("pair").agg(F.count(F.lit(1)).alias("n"), F.regr_sxy("y", "x").alias("sxy"),
                                   F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    names = m.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                                           "pair int, x_column string, y_column string")
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    return (F.broadcast(names).join(agg, "pair", "left")
            .select("x_column", "y_column", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_pairs"),
                    r.alias("r")))


def price_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of uncapped price with distance from centre and with host tenure."""
    m = snapshot(spark, tables_dir).master()
    out = _corr_rows(m, [("distance_from_centre_km", "price_clean"), ("host_tenure_years", "price_clean")])
    return out.select("x_column", "n_pairs", "r")


def numeric_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10 × 10 Pearson matrix with pairwise deletion, from one aggregate pass."""
    m = snapshot(spark, tables_dir).master()
    cols = CORRELATION_COLUMNS
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    half = _corr_rows(m, pairs)
    mirrored = half.filter(F.col("x_column") != F.col("y_column")).select(
        F.col("y_column").alias("x_column"), F.col("x_column").alias("y_column"), "n_pairs", "r")
    return half.unionByName(mirrored)


# --------------------------------------------------------------------------- two-group tests

TEST_COLUMNS = ("n_a bigint, n_b bigint, mean_a double, mean_b double, median_a double, median_b double, "
                "skew_a double, skew_b double, levene_w double, levene_p double, u_statistic double, "
                "z double, p_value double, rank_biserial_r double, r_magnitude double, cohens_d double")


def levene_parts(values: DataFrame) -> DataFrame:
    """Per group ``g``: n, mean of z = |x - group median|, and Σ(z - z̄_g)²."""
    med = values.groupBy("g").agg(F.median("x").alias("med"))
    z = values.join(med, "g").withColumn("z", F.abs(F.col("x") - F.col("med")))
    zbar = z.groupBy("g").agg(F.avg("z").alias("zbar"), F.count(F.lit(1)).alias("n"))
    return (z.join(zbar, "g").groupBy("g", "n", "zbar")
            .agg(F.sum((F.col("z") - F.col("zbar")) ** 2).alias("ssw")))


def levene_from_parts(parts: list) -> tuple[float | None, float | None]:
    k = len(parts)
    n_tot = int(sum(p["n"] for p in parts))
    if k < 2 or n_tot <= k:
        return None, None
    grand = sum(p["n"] * p["zbar"] for p in parts) / n_tot
    ssb = sum(p["n"] * (p["zbar"] - grand) ** 2 for p in parts)
    ssw = sum(p["ssw"] for p in parts)
    if ssw == 0:
        return None, None
    w = (n_tot - k) / (k - 1) * ssb / ssw
    return w, f_sf(w, k - 1, n_tot - k)


def _collect_parts(parts: dict[str, DataFrame]) -> dict[str, list]:
    """Collect several small aggregates in one job: each is packed into
    ``(part, g, values)`` rows and the packs are unioned."""
    packed = None
    for name, df in parts.items():
        cols = [c for c in df.columns if c != "g"]
        g = F.col("g").cast("string") if "g" in df.columns else F.lit(None).cast("string")
        row = df.select(F.lit(name).alias("part"), g.alias("g"),
                        F.array(*[F.col(c).cast("double") for c in cols]).alias("vals"),
                        F.array(*[F.lit(c) for c in cols]).alias("names"))
        packed = row if packed is None else packed.unionByName(row)
    out: dict[str, list] = {name: [] for name in parts}
    for r in packed.collect():
        rec = dict(zip(r["names"], r["vals"]))
        rec["g"] = r["g"]
        out[r["part"]].append(rec)
    return out


def two_group_test(values: DataFrame, a_label: str, b_label: str):
    """Moments, Levene, one-sided Mann–Whitney (a greater), rank-biserial r and Cohen's d.

    ``values`` has columns ``g`` (group label) and ``x`` (value).  The four
    aggregates (moments, Levene parts, rank sums, ties) are collected in one
    job; each is a few numbers per group.
    """
    spark = values.sparkSession
    v = values.filter(F.col("g").isin(a_label, b_label) & F.col("x").isNotNull()).select("g", "x")
    per_group, tie = rank_sums(v, "x", "g")
    got = _collect_parts({
        "moments": v.groupBy("g").agg(
            F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.median("x").alias("median"),
            F.skewness("x").alias("skew"), F.var_samp("x").alias("var")),
        "levene": levene_parts(v),
        "ranks": per_group,
        "ties": tie,
    })
    moments = {r["g"]: r for r in got["moments"]}
    ranks = {r["g"]: r for r in got["ranks"]}
    tie_row = got["ties"][0] if got["ties"] else {"T": 0.0, "N": 0}
    a, b = moments.get(a_label), moments.get(b_label)
    na = int(a["n"]) if a else 0
    nb = int(b["n"]) if b else 0

    def skew(m):
        if not m or m["n"] < 3 or m["skew"] is None or math.isnan(m["skew"]):
            return None
        n = m["n"]
        return m["skew"] * math.sqrt(n * (n - 1)) / (n - 2)

    w, wp = levene_from_parts(got["levene"]) if a and b else (None, None)
    u = z = p = r = d = None
    if na > 0 and nb > 0:
        ra = ranks[a_label]["rank_sum"]
        u = ra - na * (na + 1) / 2.0
        n_all = na + nb
        t_term = tie_row["T"] or 0.0
        var = na * nb / 12.0 * (n_all + 1 - t_term / (n_all * (n_all - 1))) if n_all > 1 else 0.0
        if var > 0:
            z = (u - na * nb / 2.0 - 0.5) / math.sqrt(var)
            p = normal_sf(z)
        r = 1.0 - 2.0 * u / (na * nb)
        if na + nb > 2 and a["var"] is not None and b["var"] is not None \
                and not math.isnan(a["var"]) and not math.isnan(b["var"]):
            pooled = math.sqrt(((na - 1) * a["var"] + (nb - 1) * b["var"]) / (na + nb - 2))
            d = (a["mean"] - b["mean"]) / pooled if pooled > 0 else None
    row = (na, nb, a["mean"] if a else None, b["mean"] if b else None, a["median"] if a else None,
           b["median"] if b else None, skew(a), skew(b), w, wp, u, z, p, r,
           abs(r) if r is not None else None, d)
    return spark.createDataFrame([tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in row)],
                                 TEST_COLUMNS)


def hypothesis_entire_vs_private_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Are entire homes priced above private rooms?"""
    m = snapshot(spark, tables_dir).master()
    vals = m.select(strip_unicode("room_type").alias("g"), F.col("price_clean").alias("x"))
    return two_group_test(vals, "Entire home/apt", "Private room")


def hypothesis_superhost_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do superhosts receive higher ratings than other hosts?"""
    m = snapshot(spark, tables_dir).master()
    vals = m.select(F.col("host_is_superhost").alias("g"), F.col("review_scores_rating").alias("x"))
    return two_group_test(vals, "t", "f")


def kruskal_wallis(vals: DataFrame):
    """``(N, levene_w, levene_p, H, df, p, epsilon²)`` for groups ``g`` of values ``x``."""
    per_group, tie = rank_sums(vals, "x", "g")
    got = _collect_parts({"ranks": per_group, "ties": tie, "levene": levene_parts(vals)})
    groups = got["ranks"]
    tie_row = got["ties"][0] if got["ties"] else {"T": 0.0, "N": 0}
    k = len(groups)
    n = int(tie_row["N"] or 0)
    h = dfree = p = eps = w = wp = None
    untied = 1 - (tie_row["T"] or 0.0) / (n ** 3 - n) if n > 1 else 0.0
    if k >= 2 and untied > 0:  # no statistic exists when all values are equal
        s = sum(g["rank_sum"] ** 2 / g["n"] for g in groups)
        h = (12.0 / (n * (n + 1)) * s - 3 * (n + 1)) / untied
        dfree = k - 1
        p = chi2_sf(h, dfree)
        eps = h / (n - 1)
        w, wp = levene_from_parts(got["levene"])
    return n, w, wp, h, dfree, p, eps


def _neighbourhood_prices(spark: SparkSession, tables_dir: str, min_size: int) -> tuple[DataFrame, DataFrame]:
    """Listings per neighbourhood ``g``, and the prices ``x`` of those with more than ``min_size``."""
    m = snapshot(spark, tables_dir).master().withColumn("g", strip_unicode("neighbourhood_cleansed"))
    sizes = m.groupBy("g").agg(F.count(F.lit(1)).alias("size"))
    vals = (m.join(sizes.filter(F.col("size") > min_size).select("g"), "g", "left_semi")
            .filter(F.col("price_clean").isNotNull()).select("g", F.col("price_clean").alias("x")))
    return sizes, vals


def hypothesis_neighbourhood_price(spark: SparkSession, tables_dir: str, min_size: int = 20) -> DataFrame:
    """Do prices differ across neighbourhoods with more than 20 listings (Levene, Kruskal–Wallis)?"""
    sizes, vals = _neighbourhood_prices(spark, tables_dir, min_size)
    counts = sizes.agg(F.count_if(F.col("size") > min_size).alias("kept"),
                       F.count_if(F.col("size") <= min_size).alias("excluded")).first()
    n, w, wp, h, dfree, p, eps = kruskal_wallis(vals)
    return spark.createDataFrame(
        [(int(counts["kept"]), int(counts["excluded"]), n, w, wp, h, dfree, p, eps)],
        "n_groups_kept bigint, n_groups_excluded bigint, n_values bigint, levene_w double, levene_p double, "
        "h_statistic double, degrees_of_freedom int, p_value double, epsilon_squared double")


@F.pandas_udf(T.DoubleType())
def _two_sided_p(z: pd.Series) -> pd.Series:
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2)), na_action="ignore")


def dunn_pairs(vals: DataFrame) -> DataFrame:
    """Dunn's test of every two groups ``g`` of the values ``x``, with Holm's correction.

    Values are reduced to one rank sum per group before groups are paired.
    Without any difference between values there is no statistic.
    """
    per_group, ties = rank_sums(vals, "x", "g")
    groups = materialize(per_group.select("g", "n", (F.col("rank_sum") / F.col("n")).alias("mean_rank")))
    a, b = (groups.select(F.col("g").alias(f"g_{s}"), F.col("n").alias(f"n_{s}"),
                          F.col("mean_rank").alias(f"mean_rank_{s}")) for s in "ab")
    size = F.col("N").cast("double")
    spread = ties.select(F.when(F.col("T") < size ** 3 - size, size * (size + 1) / 12 - F.col("T") / (12 * (size - 1)))
                         .alias("spread"))
    z = (F.col("mean_rank_a") - F.col("mean_rank_b")) / F.sqrt(F.col("spread") * (1 / F.col("n_a") + 1 / F.col("n_b")))
    pairs = (a.join(b, F.col("g_a") < F.col("g_b")).crossJoin(F.broadcast(spread)).withColumn("z", z)
             .withColumn("p_value", _two_sided_p("z")))
    pairs = materialize(pairs)  # a row for each two groups
    ascending = Window.orderBy("p_value", "g_a", "g_b")
    step = F.least(F.lit(1.0), F.col("p_value") * (F.lit(pairs.count()) - F.row_number().over(ascending) + 1))
    steps = pairs.withColumn("_step", F.when(F.col("p_value").isNotNull(), step))
    return steps.withColumn("p_adjusted", F.max("_step").over(ascending)).drop("_step", "spread")


def neighbourhood_price_posthoc(spark: SparkSession, tables_dir: str, min_size: int = 20) -> DataFrame:
    """Which two neighbourhoods with more than 20 listings differ in price?"""
    _, vals = _neighbourhood_prices(spark, tables_dir, min_size)
    return dunn_pairs(vals).select(
        F.col("g_a").alias("neighbourhood_a"), F.col("g_b").alias("neighbourhood_b"), "n_a", "n_b",
        "mean_rank_a", "mean_rank_b", "z", "p_value", "p_adjusted")


# --------------------------------------------------------------------------- bootstrap

def bootstrap_mean_intervals(spark: SparkSession, tables_dir: str, replicates: int = 5000,
                             seed: int = 42) -> DataFrame:
    """95% percentile intervals of group means from a Poisson bootstrap.

    Each row gets an independent Poisson(1) weight per replicate, and a
    replicate's mean is the weighted mean of its group.
    """
    m = snapshot(spark, tables_dir).master()
    a = m.select("id", F.lit("room_type_price").alias("test"), strip_unicode("room_type").alias("group_value"),
                 F.col("price_clean").alias("x")).filter(
        F.col("group_value").isin("Entire home/apt", "Private room"))
    b = m.select("id", F.lit("superhost_rating").alias("test"), F.col("host_is_superhost").alias("group_value"),
                 F.col("review_scores_rating").alias("x")).filter(F.col("group_value").isin("t", "f"))
    vals = a.unionByName(b).filter(F.col("x").isNotNull())
    exact = vals.groupBy("test", "group_value").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"))
    boot = (replicate_sums(vals, ["test", "group_value"], ["x"], replicates, seed)
            .filter("w > 0").withColumn("bm", F.col("x") / F.col("w")))
    ci = boot.groupBy("test", "group_value").agg(
        F.percentile("bm", F.array(F.lit(0.025), F.lit(0.975))).alias("ci"))
    return (exact.join(ci, ["test", "group_value"])
            .select("test", "group_value", "n", "mean",
                    F.least(F.col("ci")[0], F.col("mean")).alias("ci_low"),
                    F.greatest(F.col("ci")[1], F.col("mean")).alias("ci_high")))


def signed_rank_test(differences: DataFrame) -> DataFrame:
    """Wilcoxon's signed-rank test of whether the column ``d`` tends to be above 0, as one row.

    Zeros are left out of the ranks, ties share their mid-rank, and the normal
    approximation has corrections for ties and continuity.
    """
    totals = differences.agg(F.count("d").alias("n"), F.count_if(F.col("d") > 0).alias("higher"),
                             F.count_if(F.col("d") < 0).alias("lower"), F.median("d").alias("median")).first()
    ranks = value_ranks(differences.where("d <> 0").select(F.abs("d").alias("size"), (F.col("d") > 0).alias("up")), "size", "up")
    t = F.col("t").cast("double")
    sums = ranks.agg(F.sum(F.when(F.col("g"), F.col("c") * F.col("mid_rank")).otherwise(0.0)).alias("w"),
                     F.sum(F.col("c") * (t * t - 1)).alias("ties")).first()
    m, w, z, p, r = totals.higher + totals.lower, None, None, None, None
    if m:
        w = sums.w
        z = (w - m * (m + 1) / 4 - 0.5) / math.sqrt(m * (m + 1) * (2 * m + 1) / 24 - sums.ties / 48)
        p, r = normal_sf(z), 1 - 4 * w / (m * (m + 1))
    return differences.sparkSession.createDataFrame(
        [(totals.n, totals.higher, totals.lower, totals.median, w, z, p, r)],
        "n_listings long, n_higher long, n_lower long, median_difference double, w_statistic double, z double, "
        "p_value double, rank_biserial_r double")


def hypothesis_weekend_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do weekend nights cost more than weekday nights of the same listing?"""
    star = snapshot(spark, tables_dir).star()
    nights = star.fact_calendar_daily.where("price > 0").join(F.broadcast(star.dim_date.select("date", "is_weekend")), "date")
    medians = nights.groupBy("listing_id").agg(F.median(F.when(F.col("is_weekend"), F.col("price"))).alias("weekend"),
                                               F.median(F.when(~F.col("is_weekend"), F.col("price"))).alias("weekday"))
    return signed_rank_test(medians.select(F.round(F.col("weekend") - F.col("weekday"), 3).alias("d")).where("d is not null"))
