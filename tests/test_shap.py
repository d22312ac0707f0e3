"""Tree Shapley values against brute-force enumeration on a small model
trained here on made-up rows."""

import itertools
import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor

from staylens.operators import trees
from staylens.operators.boosting import boost
from staylens.operators.trees import from_mllib, shap_table
from staylens.session import scratch_path


def _brute_force(model, x, background, p):
    def f(v):
        return model.predict(np.array([v]))[0]

    phi = np.zeros(p)
    for z in background:
        for i in range(p):
            others = [j for j in range(p) if j != i]
            for k in range(p):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
                    with_i = np.array([x[j] if (j in s or j == i) else z[j] for j in range(p)])
                    without = np.array([x[j] if j in s else z[j] for j in range(p)])
                    phi[i] += w * (f(with_i) - f(without))
    return phi / len(background)


def _data(spark, rng, n=120, p=4):
    x = rng.normal(size=(n, p))
    x[:, 3] = np.round(x[:, 3])  # a discrete feature with ties
    y = 2 * x[:, 0] - x[:, 1] * x[:, 2] + 0.5 * (x[:, 3] > 0) + rng.normal(scale=0.1, size=n)
    rows = [(i, float(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    return x, spark.createDataFrame(rows, "id long, label double, x array<double>")


def test_forest_matches_enumeration(spark):
    rng = np.random.default_rng(1)
    x, df = _data(spark, rng)
    model = RandomForestRegressor(numTrees=3, maxDepth=4, seed=5, featureSubsetStrategy="all").fit(
        df.select("label", array_to_vector("x").alias("features")))
    trees = from_mllib(spark, model, scratch_path(spark, "forest"))
    bg = x[:7]
    phi = trees.shap_values(x[10:14], bg)
    for r, row in enumerate(x[10:14]):
        assert np.allclose(phi[r], _brute_force(trees, row, bg, 4), atol=1e-9)
    from pyspark.ml.linalg import Vectors
    assert np.allclose(trees.predict(x[:20]), [model.predict(Vectors.dense(v)) for v in x[:20]], atol=1e-12)


def test_boosting_sums_to_prediction(spark):
    rng = np.random.default_rng(2)
    x, df = _data(spark, rng)
    model, = boost(df.selectExpr("*", "0 fold"), 4, [-1], rounds=5, depth=2, rate=0.3)
    bg = x[:9]
    base = model.predict(bg).mean()
    got = {r["id"]: r for r in shap_table(df, model, bg, ["a", "b", "c", "d"])
           .groupBy("id").agg({"shap_value": "sum", "prediction": "first"}).collect()}
    for i, r in got.items():
        assert abs(base + r["sum(shap_value)"] - r["first(prediction)"]) < 1e-9
    row = x[30]
    assert np.allclose(model.shap_values(row[None, :], bg)[0], _brute_force(model, row, bg, 4), atol=1e-9)


def test_job_laws_on_sample_tables(spark, sf001):
    from pyspark.sql import functions as F

    from staylens.plans.models import design, tree_shap_importance
    df = tree_shap_importance(spark, sf001)
    _, names = design(spark, sf001)
    n_ids = df.select("id").distinct().count()
    assert df.count() == n_ids * len(names)
    worst = (df.groupBy("id").agg((F.first("base_value") + F.sum("shap_value") - F.first("prediction"))
                                  .alias("gap")).agg(F.max(F.abs("gap"))).first()[0])
    assert worst < 1e-6
    ranks = df.groupBy("feature").agg(F.first("importance_rank").alias("r"),
                                      F.avg(F.abs("shap_value")).alias("imp")).toPandas()
    ranks = ranks.sort_values("r")
    assert list(ranks.r) == list(range(1, len(names) + 1))
    assert all(ranks.imp.to_numpy()[:-1] >= ranks.imp.to_numpy()[1:] - 1e-15)


def test_only_ways_to_fail_without_a_common_feature_are_paired(monkeypatch):
    """Codes hold the leaf above three bits for its features."""
    monkeypatch.setattr(trees, "_PAIRS_AT_ONCE", 5)
    own, other = (np.unique(np.random.default_rng(seed).integers(0, 6 << 3, 30)) for seed in (1, 2))
    want = {(i, j) for i, a in enumerate(own) for j, b in enumerate(other) if a >> 3 == b >> 3 and not a & b & 7}
    found = [pair for case, partner in trees._able_pairs(own, other, 6, 3) for pair in zip(case.tolist(), partner.tolist())]
    assert set(found) == want and len(found) == len(want)
