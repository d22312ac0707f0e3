"""Gradient boosting in which every tree is scaled alike.

The rows are binned once and written in blocks with their running
predictions.  Each level of a tree takes one pass: tasks add up residuals by
node, feature and bin, for the models of all folds together, and only their
total, whose size does not depend on the rows, reaches the driver.  Rows that fit
one block need no passes: a task for each model takes all steps itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.trees import Tree, TreeModel
from staylens.session import materialize

_BINS = 64
_ROWS_A_BLOCK = 1 << 19
_ROUNDS_A_TABLE = 50
_SUMS_AT_ONCE = 1  # tasks whose sums the driver adds itself
_BLOCK = "n long, bins binary, fold binary, label binary, predicted binary"


def quantile_edges(rows: DataFrame, n_features: int) -> list[np.ndarray]:
    """At most 63 thresholds of each feature, at its quantiles."""
    at = F.array(*[F.lit(i / _BINS) for i in range(1, _BINS)])
    found = rows.agg(*[F.struct(F.percentile_approx(F.col("x")[i], at, 10_000), F.max(F.col("x")[i])) for i in range(n_features)]).first()
    return [np.setdiff1d(values, [most]) for values, most in found]


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of every value: the number of its feature's thresholds below it."""
    return np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)], axis=1).astype(np.uint8)


def _in_blocks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """A task's rows in blocks of ``size``, the last one shorter, however many rows arrive at a time."""
    kept, n = [], 0
    for batch in batches:
        while n + len(batch) >= size:
            yield pd.concat([*kept, batch.iloc[:size - n]])
            batch, kept, n = batch.iloc[size - n:], [], 0
        if len(batch):
            kept, n = [*kept, batch], n + len(batch)
    if n:
        yield pd.concat(kept)


def _leaf_of(bins: np.ndarray, splits: np.ndarray, depth: int) -> np.ndarray:
    """Each row's node below ``depth`` levels of splits (feature and last bin on the left), numbered in their level."""
    node, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
    for level in range(depth):
        feature, last = splits[(1 << level) - 1 + node].T
        node = 2 * node + (bins[rows, feature] > last)
    return node


class _Trees:
    """The trees grown so far: splits by round, model and inner node, and values of the leaves."""

    def __init__(self, rounds: int, models: int, depth: int, rate: float, n_features: int):
        self.depth, self.rate, self.n_features, self.models = depth, rate, n_features, models
        self.splits = np.zeros((rounds, models, (1 << depth) - 1, 2), np.int64)
        self.values = np.zeros((rounds, models, 1 << depth))

    def add_predictions(self, bins: np.ndarray, predicted: np.ndarray, first: int, last: int) -> None:
        """Add rounds ``first`` to ``last`` to each model's predictions."""
        for k in range(first, last):
            for m in range(self.models):
                predicted[m] += self.values[k, m, _leaf_of(bins, self.splits[k, m], self.depth)]

    def sums(self, block: pd.Series, left_out: list[int], predicted: np.ndarray, done: int, level: int) -> np.ndarray:
        """Rows and residuals of a block by model, node of ``level``, feature and bin."""
        total = np.zeros((self.models, 1 << level, self.n_features, _BINS, 2))
        bins, fold, label = _bins(block, self.n_features), np.frombuffer(block["fold"], np.int32), np.frombuffer(block["label"])
        for m, without in enumerate(left_out):
            used = fold != without
            node = _leaf_of(bins[used], self.splits[done, m], level)
            cell = ((node[:, None] * self.n_features + np.arange(self.n_features)) * _BINS + bins[used]).ravel()
            size = total[m, ..., 0].size
            total[m, ..., 0] = np.bincount(cell, minlength=size).reshape(total.shape[1:4])
            residual = np.repeat((label - predicted[m])[used], self.n_features)
            total[m, ..., 1] = np.bincount(cell, residual, size).reshape(total.shape[1:4])
        return total

    def split(self, done: int, level: int, sums: np.ndarray) -> None:
        """Choose the splits of a level; without a gain every row stays on the left."""
        left = np.cumsum(sums, axis=3)
        whole = left[:, :, :, -1:]
        right, shape = whole - left, (self.models, 1 << level, -1)

        def mean(part: np.ndarray) -> np.ndarray:
            return part[..., 1] / np.maximum(part[..., 0], 1)

        none = mean(whole) * whole[..., 1]
        gain = mean(left) * left[..., 1] + mean(right) * right[..., 1]
        gain = np.where(gain > none * (1 + 1e-12) + 1e-15, gain - none, 0)
        gain[..., -1] = 0
        gain = gain.reshape(shape)
        best = np.where(gain.max(axis=2) > 0, gain.argmax(axis=2), _BINS - 1)
        at = slice((1 << level) - 1, (2 << level) - 1)
        self.splits[done, :, at, 0], self.splits[done, :, at, 1] = best // _BINS, best % _BINS
        if level == self.depth - 1:
            means = self.rate * np.stack([mean(left), mean(right)], axis=-1).reshape(*shape, 2)
            self.values[done] = np.take_along_axis(means, best[..., None, None], axis=2).reshape(self.models, -1)


def _bins(block: pd.Series, n_features: int) -> np.ndarray:
    return np.frombuffer(block["bins"], np.uint8).reshape(block["n"], n_features)


def _predicted(block: pd.Series, models: int) -> np.ndarray:
    return np.frombuffer(block["predicted"]).reshape(models, -1).copy()


def boost(rows: DataFrame, n_features: int, left_out: list[int], rounds: int = 200, depth: int = 3, rate: float = 0.05) -> list[TreeModel]:
    """One model for each fold in ``left_out``, fitted to the rows (``fold``, ``label``, ``x``) of all other folds.

    A model starts at its rows' mean label; then ``rounds`` trees of at most
    ``depth`` levels are fitted in sequence to the residuals, each scaled by
    ``rate``.  Splits lie at up to 63 quantiles of a feature and have the largest
    drop in squared error, the first feature and lowest threshold of equals.
    """
    edges, rows_a_block = quantile_edges(rows, n_features), _ROWS_A_BLOCK

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _in_blocks(batches, rows_a_block):
            yield pd.DataFrame({"n": [len(part)], "bins": [binned(np.stack(part["x"]), edges).tobytes()],
                                "fold": [part["fold"].to_numpy(np.int32).tobytes()],
                                "label": [part["label"].to_numpy(np.float64).tobytes()],
                                "predicted": [np.tile(base, (len(part), 1)).T.tobytes()]})

    sums = {r.fold: (r.n, r.s) for r in rows.groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("s")).collect()}
    train = [[v for f, v in sums.items() if f != fold] for fold in left_out]
    base = np.array([sum(s for _, s in t) / max(sum(n for n, _ in t), 1) for t in train])
    # Small tables take one task a model: a round's time would else be mostly that of starting it.
    most = -(-sum(n for n, _ in sums.values()) // _ROWS_A_BLOCK)
    blocks = materialize(rows.select("fold", "label", "x").coalesce(max(most, 1)).mapInPandas(cut, _BLOCK))
    trees = _Trees(rounds, len(left_out), depth, rate, n_features)
    if most <= 1:
        def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for _, block in (row for batch in batches for row in batch.iterrows()):
                m = block["model"]
                own, predicted = _Trees(rounds, 1, depth, rate, n_features), _predicted(block, len(left_out))[m:m + 1]
                for done in range(rounds):
                    for level in range(depth):
                        own.split(done, level, own.sums(block, left_out[m:m + 1], predicted, done, level))
                    own.add_predictions(_bins(block, n_features), predicted, done, done + 1)
                yield pd.DataFrame({"model": [m], "splits": [own.splits.tobytes()], "values": [own.values.tobytes()]})

        each = blocks.withColumn("model", F.explode(F.lit(list(range(len(left_out)))))).repartition(len(left_out))
        for found in each.mapInPandas(fit, "model int, splits binary, values binary").collect():
            trees.splits[:, found.model] = np.frombuffer(found.splits, np.int64).reshape(rounds, -1, 2)
            trees.values[:, found.model] = np.frombuffer(found["values"]).reshape(rounds, -1)
    else:
        _fit_in_passes(blocks, trees, rounds, left_out)
    return [TreeModel(float(base[m]), [_tree(trees.splits[k, m], trees.values[k, m], edges) for k in range(rounds)])
            for m in range(trees.models)]


def _fit_in_passes(blocks: DataFrame, trees: _Trees, rounds: int, left_out: list[int]) -> None:
    """Grow all trees with one pass over the blocks for each level; predictions are written anew now and then."""
    tasks, stored = blocks.rdd.getNumPartitions(), 0

    def current(block: pd.Series, done: int, stored: int) -> np.ndarray:
        predicted = _predicted(block, trees.models)
        trees.add_predictions(_bins(block, trees.n_features), predicted, stored, done)
        return predicted

    def summed(done: int, level: int, stored: int) -> np.ndarray:
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for _, block in (row for batch in batches for row in batch.iterrows()):
                yield pd.DataFrame({"sums": [trees.sums(block, left_out, current(block, done, stored), done, level).tobytes()]})

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for sums in (np.frombuffer(s) for batch in batches for s in batch["sums"]):
                total = sums if total is None else total + sums
            if total is not None:
                yield pd.DataFrame({"sums": [total.tobytes()]})

        found, parts = blocks.mapInPandas(count, "sums binary").mapInPandas(add, "sums binary"), tasks
        while parts > _SUMS_AT_ONCE:
            parts = -(-parts // 16)
            found = found.repartition(parts).mapInPandas(add, "sums binary")
        return sum(np.frombuffer(r.sums) for r in found.collect()).reshape(trees.models, 1 << level, trees.n_features, _BINS, 2)

    for done in range(rounds):
        if done - stored == _ROUNDS_A_TABLE:
            def store(batches: Iterator[pd.DataFrame], done=done, stored=stored) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    yield batch.assign(predicted=[current(block, done, stored).tobytes() for _, block in batch.iterrows()])

            blocks, stored = materialize(blocks.mapInPandas(store, _BLOCK)), done
            tasks = blocks.rdd.getNumPartitions()
        for level in range(trees.depth):
            trees.split(done, level, summed(done, level, stored))


def _tree(splits: np.ndarray, values: np.ndarray, edges: list[np.ndarray]) -> Tree:
    inner, leaves = len(splits), len(values)
    node = np.arange(inner)
    threshold = [edges[f][b] if b < len(edges[f]) else np.inf for f, b in splits]
    none = np.full(leaves, -1)
    return Tree(np.concatenate([splits[:, 0], np.zeros(leaves, np.int64)]), np.concatenate([threshold, np.zeros(leaves)]),
                np.concatenate([2 * node + 1, none]), np.concatenate([2 * node + 2, none]), np.concatenate([np.zeros(inner), values]))
