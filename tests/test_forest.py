"""Forests on made-up rows: what their trees learn, and nodes too large for one task."""

import numpy as np
import pytest

from staylens.operators import forest
from staylens.operators.forest import grow_forests


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.integers(0, 20, 600), rng.integers(0, 2, 600), np.ones(600)]).astype(float)
    y = x[:, 0] * x[:, 1] + rng.normal(scale=0.1, size=600)
    data = [(i, i % 3, float(b), a.tolist()) for i, (a, b) in enumerate(zip(x, y))]
    return x, y, spark.createDataFrame(data, "id long, fold int, label double, x array<double>")


def test_forests_predict_rows_they_have_not_seen(rows):
    x, y, df = rows
    for fold, model in zip([0, -1], grow_forests(df, 3, [0, -1], trees=20, depth=8)):
        seen = np.arange(600) % 3 != fold
        predicted = model.predict(x)
        assert len(model.trees) == 20 and np.sqrt(np.mean((predicted - y)[np.arange(600) % 3 == 0] ** 2)) < 0.2
        assert y[seen].min() <= predicted.min() and predicted.max() <= y[seen].max()
        assert all((tree.left >= 0).sum() < 1 << 8 for tree in model.trees)


def test_partitions_and_large_nodes_do_not_change_the_trees(rows, monkeypatch):
    x, _, df = rows
    whole, = grow_forests(df, 3, [1], trees=5, depth=4)
    monkeypatch.setattr(forest, "_ROWS_A_TASK", 60)
    split, = grow_forests(df.repartition(7), 3, [1], trees=5, depth=4)
    assert np.allclose(whole.predict(x), split.predict(x), atol=1e-9)


def test_a_cut_forest_is_the_one_grown_to_that_depth(rows, monkeypatch):
    x, _, df = rows
    monkeypatch.setattr(forest, "_ROWS_A_TASK", 200)  # the upper levels come from sums over all rows
    (deep,), (flat,) = (grow_forests(df, 3, [1], trees=5, depth=depth) for depth in (7, 2))
    for whole, expected in zip(deep.trees, flat.trees):
        assert np.allclose(whole.cut(2).predict(x), expected.predict(x), atol=1e-9)
        assert np.array_equal(whole.cut(9).predict(x), whole.predict(x))
