"""Trend lines with bootstrap bands, and robust LOWESS curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.bootstrap import replicate_sums
from staylens.operators.local_lines import lowess_curve
from staylens.plans.regression import OLS_NUMERIC
from staylens.plans.snapshot import snapshot

TREND_PREDICTORS = ["distance_from_centre_km", "host_tenure_years"]


def price_trend_bands(spark: SparkSession, tables_dir: str, replicates: int = 1000, grid: int = 100,
                      seed: int = 42, cap: float = 1000.0) -> DataFrame:
    """Least-squares line of price (below ``cap``) on each predictor, with a
    95% band from a Poisson bootstrap of rows.

    Each replicate's line comes from weighted sums aggregated per
    (predictor, replicate); the fitted values at the grid points then give
    the 2.5% and 97.5% points per grid point.
    """
    m = snapshot(spark, tables_dir).master()
    long = m.select("id", F.col("price_clean").alias("y"), F.explode(F.array(*[
        F.struct(F.lit(p).alias("predictor"), F.col(p).cast("double").alias("x")) for p in TREND_PREDICTORS]))
        .alias("p")).select("id", "y", "p.*").filter(
        (F.col("y") < cap) & F.col("x").isNotNull() & F.col("y").isNotNull())
    fit = long.groupBy("predictor").agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.min("x").alias("lo"), F.max("x").alias("hi"))
    products = long.withColumns({"xx": F.col("x") * F.col("x"), "xy": F.col("x") * F.col("y")})
    sums = replicate_sums(products, ["predictor"], ["x", "y", "xx", "xy"], replicates, seed)
    den = F.col("w") * F.col("xx") - F.col("x") * F.col("x")
    boot = (sums.filter(den > 0).withColumn("b1", (F.col("w") * F.col("xy") - F.col("x") * F.col("y")) / den)
            .select("predictor", "b1", ((F.col("y") - F.col("b1") * F.col("x")) / F.col("w")).alias("b0")))
    points = fit.select("predictor", "slope", "intercept", "lo", "hi",
                        F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("k"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(grid - 1))
    points = points.withColumn("x", F.when(F.col("k") == grid - 1, F.col("hi"))
                               .otherwise(F.col("lo") + F.col("k").cast("double") * step))
    band = (boot.join(points.select("predictor", "k", "x"), "predictor")
            .withColumn("f", F.col("b0") + F.col("b1") * F.col("x"))
            .groupBy("predictor", "k")
            .agg(F.percentile("f", F.array(F.lit(0.025), F.lit(0.975))).alias("band")))
    return (points.join(band, ["predictor", "k"], "left")
            .select("predictor", F.col("k").cast("int"), "x", "slope", "intercept",
                    (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted"),
                    F.col("band")[0].alias("band_low"), F.col("band")[1].alias("band_high"))
            .orderBy("predictor", "k"))


def lowess_price_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LOWESS of price on capacity, and of price below 1000 on distance, over
    the regression's complete cases."""
    m = snapshot(spark, tables_dir).master()
    cc = m.filter(F.col("host_is_superhost").isin("t", "f"))
    for c in ["price_clean", "room_type", *OLS_NUMERIC]:
        cc = cc.filter(F.col(c).isNotNull())
    a = lowess_curve(cc.select(F.col("accommodates").cast("double").alias("x"), F.col("price_clean").alias("y")))
    b = lowess_curve(cc.filter(F.col("price_clean") < 1000).select(
        F.col("distance_from_centre_km").alias("x"), F.col("price_clean").alias("y")))
    return (a.select(F.lit("accommodates").alias("curve"), "x", "fitted", "n_at_x")
            .unionByName(b.select(F.lit("distance").alias("curve"), "x", "fitted", "n_at_x")))
