"""Poisson-bootstrap jobs against large multinomial bootstraps in NumPy."""

import math
import os

import numpy as np

from staylens.functions.text import strip_unicode
from staylens.plans import market, smoothing, stats


def test_mean_intervals_within_allowed_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    m = market._master(spark, tables).select(
        strip_unicode("room_type").alias("room_type"), "price_clean", "host_is_superhost",
        "review_scores_rating").toPandas()
    groups = {
        ("room_type_price", "Entire home/apt"): m.loc[m.room_type == "Entire home/apt", "price_clean"],
        ("room_type_price", "Private room"): m.loc[m.room_type == "Private room", "price_clean"],
        ("superhost_rating", "t"): m.loc[m.host_is_superhost == "t", "review_scores_rating"],
        ("superhost_rating", "f"): m.loc[m.host_is_superhost == "f", "review_scores_rating"],
    }
    rng = np.random.default_rng(0)
    got = {(r["test"], r["group_value"]): r for r in stats.bootstrap_mean_intervals(spark, tables).collect()}
    for key, series in groups.items():
        x = series.dropna().to_numpy(dtype=float)
        n = len(x)
        means = x[rng.integers(0, n, size=(20000, n))].mean(axis=1)
        lo, hi = np.percentile(means, [2.5, 97.5])
        tol = 0.25 * x.std(ddof=1) / math.sqrt(n)
        r = got[key]
        assert r["n"] == n and abs(r["mean"] - x.mean()) < 1e-9
        assert abs(r["ci_low"] - lo) <= tol and abs(r["ci_high"] - hi) <= tol
        assert r["ci_low"] <= r["mean"] <= r["ci_high"]


def test_trend_bands_within_allowed_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    m = market._master(spark, tables).select("price_clean", *smoothing.TREND_PREDICTORS).toPandas()
    rng = np.random.default_rng(1)
    rows = {(r["predictor"], r["k"]): r for r in smoothing.price_trend_bands(spark, tables).collect()}
    for pred in smoothing.TREND_PREDICTORS:
        d = m[(m.price_clean < 1000) & m[pred].notna()]
        x, y = d[pred].to_numpy(dtype=float), d.price_clean.to_numpy(dtype=float)
        n = len(x)
        slope, intercept = np.polyfit(x, y, 1)
        grid = np.linspace(x.min(), x.max(), 100)
        idx = rng.integers(0, n, size=(4000, n))
        xs, ys = x[idx], y[idx]
        xm, ym = xs.mean(1, keepdims=True), ys.mean(1, keepdims=True)
        b1 = ((xs - xm) * (ys - ym)).sum(1) / ((xs - xm) ** 2).sum(1)
        b0 = ym[:, 0] - b1 * xm[:, 0]
        fits = b0[:, None] + b1[:, None] * grid[None, :]
        lo, hi = np.percentile(fits, [2.5, 97.5], axis=0)
        e = y - (intercept + slope * x)
        xc = x - x.mean()
        sxx = (xc ** 2).sum()
        for k in range(100):
            r = rows[(pred, k)]
            assert abs(r["slope"] - slope) <= 1e-9 * max(1, abs(slope))
            assert abs(r["fitted"] - (intercept + slope * grid[k])) <= 1e-6 * max(1, abs(r["fitted"]))
            a = 1.0 / n + (grid[k] - x.mean()) * xc / sxx
            se = math.sqrt(((a * e) ** 2).sum())
            assert abs(r["band_low"] - lo[k]) <= 0.2 * 1.96 * se
            assert abs(r["band_high"] - hi[k]) <= 0.2 * 1.96 * se
