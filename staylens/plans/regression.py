"""Log-price regression: coefficients, fit statistics and collinearity.

One aggregate pass builds the Gram matrix of ``[1, X, y]`` (NumPy per
partition, summed by Spark); the normal equations, standard errors and
VIFs come from that small matrix.  Residual moments and the Durbin–Watson
sum are a second distributed pass with the fitted coefficients.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.special import chi2_sf, f_sf, t_ppf, t_sf
from staylens.operators.models import fold_gram
from staylens.plans.snapshot import snapshot

OLS_NUMERIC = ["accommodates", "bedrooms", "bathrooms_numeric", "review_scores_rating", "minimum_nights",
               "distance_from_centre_km"]


def ols_design(spark: SparkSession, tables_dir: str):
    """``(rows, terms)``: complete cases with ``x`` (no constant) and ``label``, and term names."""
    snap = snapshot(spark, tables_dir)

    def build():
        m = snap.master()
        cc = m.filter(F.col("host_is_superhost").isin("t", "f"))
        for c in ["price_clean", "room_type", *OLS_NUMERIC]:
            cc = cc.filter(F.col(c).isNotNull())
        levels = sorted(r["room_type"] for r in cc.select("room_type").distinct().collect())
        dummies = [(f"room_{lvl}", (F.col("room_type") == F.lit(lvl)).cast("double")) for lvl in levels[1:]]
        cols = ([(c, F.col(c).cast("double")) for c in OLS_NUMERIC] + dummies
                + [("is_superhost", (F.col("host_is_superhost") == "t").cast("double"))])
        rows = cc.select("id", F.lit(0).alias("fold"), F.log1p("price_clean").alias("label"),
                         F.array(*[e for _, e in cols]).alias("x"))
        return rows, [n for n, _ in cols]
    return snap.shared("ols_design", build)


def _floats(values: tuple) -> tuple:
    """Python floats (NaN as null) for building a result row; text stays as is."""
    out = []
    for v in values:
        if v is None or isinstance(v, str):
            out.append(v)
        else:
            f = float(v)
            out.append(None if math.isnan(f) or math.isinf(f) else f)
    return tuple(out)


def _fit(spark, tables_dir):
    snap = snapshot(spark, tables_dir)

    def build():
        rows, terms = ols_design(spark, tables_dir)
        p = len(terms)
        gram = fold_gram(rows, p)
        g = gram[0] if len(gram) else np.zeros((p + 2, p + 2))
        xtx = g[:p + 1, :p + 1]
        xty = g[:p + 1, p + 1]
        n = g[0, 0]
        beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
        return rows, ["const"] + terms, g, xtx, beta, n
    return snap.shared("ols_fit", build)


def _residual_moments(rows: DataFrame, beta: np.ndarray) -> dict:
    """SSE, residual moments and the Durbin–Watson numerator (residuals ordered by id)."""
    spark = rows.sparkSession
    coef = spark.createDataFrame([(float(beta[0]), [float(b) for b in beta[1:]])], "b0 double, beta array<double>")
    dot = F.aggregate(F.zip_with("x", "beta", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    e = rows.crossJoin(F.broadcast(coef)).select("id", (F.col("label") - F.col("b0") - dot).alias("e"))
    mom = e.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("e") ** 2).alias("sse"), F.avg("e").alias("mean"),
                F.skewness("e").alias("skew"), F.kurtosis("e").alias("exkurt")).first()
    # Successive differences in id order: rows are range-bucketed by id,
    # and the last residual of each bucket is carried to the next bucket.
    buckets = 64
    edges = e.agg(F.percentile_approx("id", [i / buckets for i in range(1, buckets)], 10000).alias("edges"))
    b = (e.crossJoin(F.broadcast(edges))
         .withColumn("b", F.size(F.filter("edges", lambda x: x < F.col("id")))).drop("edges"))
    w = Window.partitionBy("b").orderBy("id")
    inner = b.withColumn("prev", F.lag("e").over(w))
    first_last = b.groupBy("b").agg(F.min_by("e", "id").alias("first_e"), F.max_by("e", "id").alias("last_e"))
    chain = first_last.withColumn("prev_last", F.lag("last_e").over(Window.orderBy("b")))
    dw_in = inner.agg(F.sum((F.col("e") - F.col("prev")) ** 2).alias("s")).first()["s"] or 0.0
    dw_cross = chain.agg(F.sum((F.col("first_e") - F.col("prev_last")) ** 2).alias("s")).first()["s"] or 0.0
    return {"n": mom["n"], "sse": mom["sse"], "skew": mom["skew"], "exkurt": mom["exkurt"],
            "dw_num": dw_in + dw_cross}


def log_price_ols_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OLS of log1p(price) on size, rating, minimum stay, distance, room type and superhost."""
    rows, terms, g, xtx, beta, n = _fit(spark, tables_dir)
    p = len(terms)
    yty = g[-1, -1]
    sse = float(yty - 2 * beta @ g[:p, -1] + beta @ xtx @ beta)
    dof = n - p
    out = []
    if dof > 0:
        sigma2 = max(sse, 0.0) / dof
        cov = sigma2 * np.linalg.pinv(xtx)
        tq = t_ppf(0.975, dof)
        for i, term in enumerate(terms):
            se = math.sqrt(max(cov[i, i], 0.0))
            t = beta[i] / se if se > 0 else None
            pv = 2 * t_sf(abs(t), dof) if t is not None else None
            out.append(_floats((term, beta[i], se, t, pv, beta[i] - tq * se, beta[i] + tq * se,
                                100.0 * math.expm1(beta[i]))))
    return spark.createDataFrame(out, "term string, coef double, std_err double, t_value double, p_value double, "
                                      "ci_low double, ci_high double, pct_effect double")


def log_price_ols_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R², F test, likelihood, information criteria and residual diagnostics."""
    rows, terms, g, xtx, beta, n = _fit(spark, tables_dir)
    p = len(terms)
    res = _residual_moments(rows, beta)
    sse = res["sse"]
    ybar = g[0, -1] / n
    sst = g[-1, -1] - n * ybar * ybar
    r2 = 1 - sse / sst
    adj = 1 - (1 - r2) * (n - 1) / (n - p)
    fstat = (r2 / (p - 1)) / ((1 - r2) / (n - p))
    fp = f_sf(fstat, p - 1, n - p)
    ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(sse / n) + 1)
    aic = 2 * p - 2 * ll
    bic = p * math.log(n) - 2 * ll
    dw = res["dw_num"] / sse
    s = res["skew"]
    k = res["exkurt"] + 3.0
    jb = n / 6.0 * (s * s + (k - 3.0) ** 2 / 4.0)
    jbp = chi2_sf(jb, 2)
    om = _dagostino_k2(s, k, n)
    omp = chi2_sf(om, 2) if om is not None else None
    eig = np.linalg.eigvalsh(xtx)
    cond = math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else None
    return spark.createDataFrame(
        [(int(n), p) + _floats((r2, adj, fstat, fp, ll, aic, bic, dw, jb, jbp, om, omp, s, k, cond))],
        "n_obs bigint, n_params int, r_squared double, adj_r_squared double, f_statistic double, "
        "f_p_value double, log_likelihood double, aic double, bic double, durbin_watson double, "
        "jarque_bera double, jb_p_value double, omnibus double, omnibus_p_value double, resid_skew double, "
        "resid_kurtosis double, condition_number double")


def _dagostino_k2(skew: float, kurt: float, n: float):
    """D'Agostino–Pearson K² from sample skewness and (non-excess) kurtosis."""
    if n < 8:
        return None
    y = skew * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    y = y if y != 0 else 1e-300
    zs = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurt - e) / math.sqrt(varb2)
    sqrtbeta1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(
        6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sqrtbeta1 * (2.0 / sqrtbeta1 + math.sqrt(1 + 4.0 / sqrtbeta1 ** 2))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * math.sqrt(2 / (a - 4.0))
    term2 = math.copysign(1.0, denom) * ((1 - 2.0 / a) / abs(denom)) ** (1 / 3.0) if denom != 0 else float("nan")
    zk = (term1 - term2) / math.sqrt(2 / (9.0 * a))
    return zs * zs + zk * zk


def inflation_factors(cross: np.ndarray) -> list[float | None]:
    """1 / (1 - R²) of each variable on the others, from their centred cross-products.

    Null for a constant variable and for one that the others give exactly;
    collinearity among the others does not matter to a variable.
    """
    spread = np.sqrt(np.diag(cross))
    varies = spread > 0
    found: list[float | None] = []
    for j in range(len(cross)):
        others = varies & (np.arange(len(cross)) != j)
        if not varies[j]:
            found.append(None)
            continue
        scale = spread[others]
        r = cross[j, others] / (spread[j] * scale)
        explained = r @ np.linalg.pinv(cross[np.ix_(others, others)] / np.outer(scale, scale), rcond=1e-10, hermitian=True) @ r
        found.append(float(1 / (1 - explained)) if 1 - explained > 1e-9 else None)
    return found


def predictor_vif(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance inflation factor of each regression predictor, largest first."""
    rows, terms, g, xtx, beta, n = _fit(spark, tables_dir)
    p = len(terms)
    sx = g[0, 1:p]
    s = g[1:p, 1:p] - np.outer(sx, sx) / n
    out = [_floats((term, v)) for term, v in zip(terms[1:], inflation_factors(s))]
    df = spark.createDataFrame(out, "term string, vif double")
    order = [F.col("vif").desc_nulls_first(), F.col("term").asc()]
    return (df.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank_no", "term", "vif").orderBy("rank_no"))

