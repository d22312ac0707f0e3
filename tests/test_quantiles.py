"""Exact quantiles against NumPy on rows built here, with ties, nulls and tiny groups."""

import numpy as np

from staylens.operators.quantiles import exact_percentiles


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 7), ("d", 5000)]:
        vals = rng.normal(size=n).round(2)
        rows += [(g, float(x)) for x in vals]
    rows += [("c", None), ("e", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0, 1 / 3]
    got = {r["g"]: r for r in exact_percentiles(df, "x", probs, ["g"], accuracy=50).collect()}
    assert set(got) == {"a", "b", "c", "d"}
    for g in got:
        vals = np.array([x for gg, x in rows if gg == g and x is not None])
        assert got[g]["n"] == len(vals)
        for i, p in enumerate(probs):
            assert abs(got[g][f"q{i}"] - np.quantile(vals, p)) < 1e-9


def test_global_and_empty(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 3, 3, 9]], "x double")
    r = exact_percentiles(df, "x", [0.5, 0.9]).first()
    assert r["n"] == 5 and r["q0"] == 3.0 and abs(r["q1"] - 7.4) < 1e-12
    e = exact_percentiles(df.filter("x > 100"), "x", [0.5]).first()
    assert e["n"] == 0 and e["q0"] is None


def test_bracketed_path_matches_numpy(spark):
    from staylens.operators.quantiles import exact_percentiles_long
    rng = np.random.default_rng(9)
    vals = rng.normal(size=3000).round(3)
    df = spark.createDataFrame([("g", float(x)) for x in vals], "g string, x double")
    probs = [0.1, 0.5, 0.75]
    got = {r["i"]: r["q"] for r in exact_percentiles_long(df, "x", probs, ["g"], accuracy=50).collect()}
    for i, p in enumerate(probs):
        assert abs(got[i] - np.quantile(vals, p)) < 1e-9
