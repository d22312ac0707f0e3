"""Boosted trees against a plain NumPy implementation, and models read back from disk, on made-up rows."""

import numpy as np
import pytest

from staylens.operators import boosting
from staylens.operators.boosting import boost
from staylens.operators.trees import TreeModel, with_predictions
from staylens.session import scratch_path


def _plain_tree(x, r, depth):
    """The tree as nested tuples, by trying every threshold."""
    best = (r.sum() ** 2 / len(r) * (1 + 1e-12) + 1e-15, None)
    for f in range(x.shape[1]):
        for t in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= t
            score = r[left].sum() ** 2 / left.sum() + r[~left].sum() ** 2 / (~left).sum()
            if score > best[0] + 1e-9:
                best = (score, (f, t))
    if not depth or best[1] is None:
        return r.mean()
    f, t = best[1]
    left = x[:, f] <= t
    return f, t, _plain_tree(x[left], r[left], depth - 1), _plain_tree(x[~left], r[~left], depth - 1)


def _plain_predict(tree, row):
    while isinstance(tree, tuple):
        f, t, left, right = tree
        tree = left if row[f] <= t else right
    return tree


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 20, 240), rng.integers(0, 2, 240), rng.integers(-5, 5, 240), np.ones(240)]).astype(float)
    y = x[:, 0] * x[:, 1] + x[:, 2] ** 2 + rng.normal(size=240)
    data = [(i, i % 3, float(b), a.tolist()) for i, (a, b) in enumerate(zip(x, y))]
    return x, y, spark.createDataFrame(data, "id long, fold int, label double, x array<double>").repartition(4).cache()


@pytest.mark.parametrize("block", [50, 1 << 16])
def test_every_tree_is_scaled_alike(spark, rows, monkeypatch, block):
    monkeypatch.setattr(boosting, "_ROWS_A_BLOCK", block)
    monkeypatch.setattr(boosting, "_ROUNDS_A_TABLE", 2)
    monkeypatch.setattr(boosting, "_SUMS_AT_ONCE", 1)
    x, y, df = rows
    for fold, model in zip([1, -1], boost(df, 4, [1, -1], rounds=5, depth=3, rate=0.05)):
        used = np.arange(240) % 3 != fold
        assert abs(model.base - y[used].mean()) < 1e-9
        predicted = np.full(240, y[used].mean())
        for tree in model.trees:  # the first one too
            plain = _plain_tree(x[used], (y - predicted)[used], 3)
            step = 0.05 * np.array([_plain_predict(plain, row) for row in x])
            assert np.allclose(tree.predict(x), step, atol=1e-9)
            predicted += step


def test_all_rows_count_however_few_arrive_at_a_time(spark, rows):
    _, _, df = rows
    whole = boost(df, 4, [1, -1], rounds=3)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "50")
    try:
        parts = boost(df, 4, [1, -1], rounds=3)
    finally:
        spark.conf.set(name, before)
    x = np.array([r.x for r in df.collect()])
    for a, b in zip(whole, parts):
        assert np.allclose(a.predict(x), b.predict(x), atol=1e-9)


def test_a_stored_model_scores_like_the_fitted_one(spark, rows):
    x, _, df = rows
    model, = boost(df, 4, [-1], rounds=3)
    path = scratch_path(spark, "model")
    model.save(spark, path)
    found = with_predictions(df, TreeModel.load(spark, path), ["id"]).toPandas().sort_values("id")
    assert np.array_equal(found["predicted"], model.predict(x))
