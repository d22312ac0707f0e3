"""Cross-validated price models.

Ridge is solved in closed form from per-fold sufficient statistics: every
partition computes, with NumPy, the Gram matrix of ``[1, x, y]`` for each
fold's rows; Spark sums them; the small ``p × p`` systems are solved on
the driver.  A fold's training statistics are the total minus its own, so
one pass over the rows serves all folds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAM_SCHEMA = T.StructType([
    T.StructField("fold", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])


def assemble(df: DataFrame, columns: list[tuple[str, object]], keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``x``, an array of the named feature expressions."""
    return df.select(*keep, F.array(*[expr for _, expr in columns]).alias("x"))


def fold_gram(rows: DataFrame, n_features: int) -> np.ndarray:
    """Per-fold Gram matrices of ``[1, x, y]``, shape ``(folds, p+2, p+2)``.

    Each task reduces its rows to one matrix per fold, so the shuffle
    carries ``partitions × folds × (p+2)²`` numbers whatever the row count.
    """
    d = n_features + 2

    def per_partition(batches):
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy()).astype("float64")
            z = np.column_stack([np.ones(len(pdf)), x, pdf["label"].to_numpy(dtype="float64")])
            for f in np.unique(pdf["fold"].to_numpy()):
                zf = z[pdf["fold"].to_numpy() == f]
                acc[int(f)] = acc.get(int(f), np.zeros((d, d))) + zf.T @ zf
        for f, g in acc.items():
            yield pd.DataFrame({"fold": np.int32(f), "pos": np.arange(d * d, dtype="int32"),
                                "value": g.ravel()})

    summed = (rows.select("fold", "x", "label").mapInPandas(per_partition, GRAM_SCHEMA)
              .groupBy("fold", "pos").agg(F.sum("value").alias("value")))
    got = summed.collect()
    folds = sorted({r["fold"] for r in got})
    out = np.zeros((max(folds) + 1 if folds else 0, d, d))
    for r in got:
        out[r["fold"]].flat[r["pos"]] = r["value"]
    return out


def ridge_from_gram(g: np.ndarray, alpha: float = 1.0) -> tuple[float, np.ndarray]:
    """Ridge on standardised features from a Gram matrix of ``[1, x, y]``.

    Features are standardised by mean and population standard deviation;
    ``Σ residual² + alpha·‖w‖²`` is minimised with the intercept free.
    Returns the intercept and slopes on the original scale; a constant
    feature gets slope 0.
    """
    n = g[0, 0]
    p = g.shape[0] - 2
    sx = g[0, 1:p + 1]
    sy = g[0, p + 1]
    mean = sx / n
    ybar = sy / n
    sxx = g[1:p + 1, 1:p + 1] - np.outer(sx, sx) / n
    sxy = g[1:p + 1, p + 1] - sx * sy / n
    var = np.clip(np.diag(sxx) / n, 0.0, None)
    sd = np.sqrt(var)
    live = sd > 1e-12 * np.maximum(1.0, np.abs(mean))
    w = np.zeros(p)
    if live.any():
        s = sd[live]
        zz = sxx[np.ix_(live, live)] / np.outer(s, s)
        zy = sxy[live] / s
        w_std = np.linalg.solve(zz + alpha * np.eye(live.sum()), zy)
        w[live] = w_std / s
    return float(ybar - mean @ w), w


@dataclass
class LinearModel:
    """``base`` plus the features times their ``slopes``."""

    base: float
    slopes: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.base + x @ self.slopes

    def save(self, spark: SparkSession, path: str) -> None:
        terms = [(-1, float(self.base)), *enumerate(map(float, self.slopes))]
        spark.createDataFrame(terms, "feature int, slope double").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        terms = [r.slope for r in spark.read.parquet(path).orderBy("feature").collect()]
        return cls(terms[0], np.array(terms[1:]))


def ridge_standardised_coefficients(g: np.ndarray, alpha: float = 1.0) -> np.ndarray:
    """Coefficients on the standardised scale (slope × population std)."""
    n = g[0, 0]
    p = g.shape[0] - 2
    sx = g[0, 1:p + 1]
    sxx = g[1:p + 1, 1:p + 1] - np.outer(sx, sx) / n
    sd = np.sqrt(np.clip(np.diag(sxx) / n, 0.0, None))
    _, w = ridge_from_gram(g, alpha)
    return w * sd


def linear_predict(rows: DataFrame, coefs: DataFrame) -> DataFrame:
    """Join per-fold ``(fold, b0, beta)`` and predict ``b0 + beta·x``."""
    dot = F.aggregate(F.zip_with("x", "beta", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return (rows.join(F.broadcast(coefs), "fold")
            .withColumn("predicted", F.col("b0") + dot)
            .drop("b0", "beta"))


def ridge_cv(rows: DataFrame, n_features: int, alpha: float = 1.0) -> DataFrame:
    """Out-of-fold ridge predictions ``(id, fold, label, predicted)``."""
    spark = rows.sparkSession
    g = fold_gram(rows, n_features)
    total = g.sum(axis=0)
    coef_rows = []
    for f in range(g.shape[0]):
        b0, beta = ridge_from_gram(total - g[f], alpha)
        coef_rows.append((f, b0, [float(v) for v in beta]))
    coefs = spark.createDataFrame(coef_rows, "fold int, b0 double, beta array<double>")
    return linear_predict(rows, coefs).select("id", "fold", "label", "predicted")


def error_metrics(pred: DataFrame, group: list[str] | None = None) -> DataFrame:
    """MAE, median AE, RMSE and MAPE in price units (after ``expm1``), pooled.

    The median absolute error is exact, from the two-pass quantile, so no
    task holds all errors.
    """
    from staylens.operators.quantiles import exact_percentiles
    by = list(group or [])
    actual = F.expm1("label")
    p = F.expm1("predicted")
    e = pred.select(*by, (actual - p).alias("err"), actual.alias("actual")).withColumn("ae", F.abs("err"))
    aggs = [F.avg("ae").alias("mae"), F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
            (F.lit(100.0) * F.avg(F.col("ae") / F.col("actual"))).alias("mape")]
    base = e.groupBy(*by).agg(*aggs) if by else e.agg(*aggs)
    med = exact_percentiles(e, "ae", [0.5], by).select(*by, F.col("q0").alias("median_ae"))
    joined = base.join(med, by) if by else base.crossJoin(med)
    return joined.select(*by, "mae", "median_ae", "rmse", "mape")
