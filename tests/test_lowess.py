"""LOWESS against a direct NumPy implementation of the same definition on made-up rows."""

import numpy as np
import pytest

from staylens.operators import local_lines
from staylens.operators.local_lines import lowess_curve


def _numpy_lowess(x, y, frac=2 / 3, iters=3):
    n = len(x)
    k = int(frac * n)
    grid = np.unique(x)

    def fit(r):
        out = {}
        for x0 in grid:
            d = np.abs(x - x0)
            h = np.sort(d)[k - 1]
            w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0) if h > 0 else (d == 0).astype(float)
            w = w * r
            sw = w.sum()
            xb, yb = (w * x).sum() / sw, (w * y).sum() / sw
            sxx = (w * x * x).sum() / sw - xb * xb
            sxy = (w * x * y).sum() / sw - xb * yb
            slope = sxy / sxx if sxx > 1e-12 * max(1.0, xb * xb) else 0.0
            out[x0] = yb + slope * (x0 - xb)
        return out

    r = np.ones(n)
    f = fit(r)
    for _ in range(iters):
        e = y - np.array([f[v] for v in x])
        s = np.median(np.abs(e))
        u = e / (6 * s)
        r = np.where(np.abs(u) < 1, (1 - u * u) ** 2, 0.0)
        f = fit(r)
    return f


def test_matches_numpy_definition(spark):
    rng = np.random.default_rng(11)
    x = rng.integers(1, 12, size=80).astype(float)
    y = 20 * x + rng.normal(scale=15, size=80)
    y[:4] += 400  # outliers the robustness passes should damp
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = {r["x"]: r["fitted"] for r in lowess_curve(df).collect()}
    want = _numpy_lowess(x, y)
    assert set(got) == set(want)
    for v in want:
        assert abs(got[v] - want[v]) < 1e-6 * max(1.0, abs(want[v]))


def test_more_than_a_thousand_different_x(spark):
    rng = np.random.default_rng(12)
    x = rng.uniform(0, 10, 1100)
    y = np.sin(x) + rng.normal(scale=0.2, size=1100)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = {r["x"]: r["fitted"] for r in lowess_curve(df).collect()}
    want = _numpy_lowess(x, y)
    assert len(got) == 1100 and max(abs(got[v] - want[v]) for v in want) < 1e-6


@pytest.mark.parametrize("shape", ["even", "clusters", "tail", "ties"])
def test_many_small_blocks(spark, monkeypatch, shape):
    """Made-up points whose windows cross many blocks, gaps, far outliers and ties."""
    monkeypatch.setattr(local_lines, "_VALUES_A_BLOCK", 7)
    rng = np.random.default_rng(13)
    x = {"even": rng.uniform(-3, 3, 300), "clusters": np.concatenate([rng.normal(0, 1e-3, 170), rng.normal(50, 2, 130)]),
         "tail": rng.pareto(1.2, 300) * 10, "ties": np.concatenate([np.full(230, 4.0), rng.uniform(0, 9, 70)])}[shape]
    y = np.cos(x) * 50 + rng.normal(scale=9, size=300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double").repartition(3)
    got = {r.x: r.fitted for r in lowess_curve(df, iterations=2).collect()}
    want = _numpy_lowess(x, y, iters=2)
    assert len(got) == len(want) and max(abs(got[v] - want[v]) for v in want) < 1e-6


def test_no_points(spark):
    assert lowess_curve(spark.createDataFrame([(None, 1.0)], "x double, y double")).count() == 0
