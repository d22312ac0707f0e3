"""Ensembles of regression trees as plain node tables, whichever way they were fitted.

A stored model is a Parquet table with one row per node.  Scoring and Shapley
values work on whole trees and batches of rows at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FACT = np.array([math.factorial(i) for i in range(64)], dtype="float64")
_PAIRS_AT_ONCE = 1 << 18
_CODES_IN_A_TABLE = 1 << 26
_ROWS_AT_ONCE = 4096
NODES = "tree int, node int, feature int, threshold double, left int, right int, value double"


@dataclass
class Tree:
    """Nodes by number, the root first; a leaf has ``left`` -1 and rows with ``x[feature] <= threshold`` go left."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(rows):
            rows = rows[self.left[node[rows]] >= 0]
            at = node[rows]
            node[rows] = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return self.value[node]

    def cut(self, depth: int) -> Tree:
        """The tree as it was before it grew below ``depth`` levels of splits."""
        left, last = self.left.copy(), np.array([0])
        for _ in range(depth):
            last = last[left[last] >= 0]
            last = np.concatenate([left[last], self.right[last]])
        left[last] = -1
        return Tree(self.feature, self.threshold, left, np.where(left < 0, -1, self.right), self.value)

    @cached_property
    def paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For every leaf the features on its path (-1: none) with the interval that leads there, and its value."""
        found, waiting = [], [(0, {})]
        while waiting:
            node, bounds = waiting.pop()
            if self.left[node] < 0:
                found.append((bounds, self.value[node]))
                continue
            f, t = int(self.feature[node]), float(self.threshold[node])
            lo, hi = bounds.get(f, (-np.inf, np.inf))
            waiting += [(int(self.left[node]), bounds | {f: (lo, min(hi, t))}), (int(self.right[node]), bounds | {f: (max(lo, t), hi)})]
        longest = max(len(b) for b, _ in found)
        rows = [[(f, *b) for f, b in bounds.items()] + [(-1, -np.inf, np.inf)] * (longest - len(bounds)) for bounds, _ in found]
        table = np.array(rows, dtype="float64").reshape(len(found), longest, 3)
        return table[:, :, 0].astype(np.int64), table[:, :, 1], table[:, :, 2], np.array([v for _, v in found])

    def failing(self, x: np.ndarray) -> np.ndarray:
        """For each row and leaf, a bit for every feature on the path whose value leads elsewhere."""
        feature, lo, hi, _ = self.paths
        masks = np.zeros((len(x), len(feature)), np.int32 if feature.shape[1] < 31 else np.int64)
        for f in np.unique(feature[feature >= 0]):
            leaf, k = np.nonzero(feature == f)
            cuts = np.unique([lo[leaf, k], hi[leaf, k]])
            part = np.arange(len(cuts) + 1)[:, None]  # part i holds the values up to cut i
            table = np.zeros((len(part), len(feature)), masks.dtype)
            table[:, leaf] = ((part <= np.searchsorted(cuts, lo[leaf, k])) | (part > np.searchsorted(cuts, hi[leaf, k]))).astype(masks.dtype) << k
            masks |= table[np.searchsorted(cuts, x[:, f])]
        return masks

    def add_shap_values(self, x: np.ndarray, background: np.ndarray, phi: np.ndarray) -> None:
        """Add this tree's interventional Shapley values, averaged over the background, to ``phi``.

        Take a leaf of value v and a pair of a row and a background row.  If every
        feature on the path leads to the leaf for one of them, each of the a features
        that do so only for the row gains v (a-1)! b! / (a+b)!, and each of the b that do
        so only for the other loses v a! (b-1)! / (a+b)!.  These terms depend on the
        failing features alone, so rows that fail alike are worked out once.
        """
        feature, _, _, value = self.paths
        leaves, width = feature.shape
        if not width:
            return
        leaf = np.arange(leaves) << width
        own, of_row = _numbered(self.failing(x) + leaf, leaves << width)
        other, times = np.unique(self.failing(background) + leaf, return_counts=True)
        parts = np.zeros((len(own), width))
        for case, partner in _able_pairs(own, other, leaves, width):
            at = slice(case[0], case[-1] + 1)
            parts[at] += self._parts(own[at], other, times / len(background), case - case[0], partner)
        # One leaf at a time, the ways to fail there are a table small enough to stay at hand.
        of_leaf, gained = np.ascontiguousarray(of_row.T), np.zeros(phi.shape[::-1])
        first = np.searchsorted(own, np.arange(leaves + 1) << width)
        for i in np.unique(own[parts.any(axis=1)] >> width):
            way = of_leaf[i] - first[i]
            for f, part in zip(feature[i], np.ascontiguousarray(parts[first[i]:first[i + 1]].T)):
                if f >= 0:
                    gained[f] += part[way]
        phi += gained.T

    def _parts(self, own: np.ndarray, other: np.ndarray, share: np.ndarray, case: np.ndarray, partner: np.ndarray) -> np.ndarray:
        """What each feature on a leaf's path gains, for coded ways to fail and their pairs with background ways."""
        feature, _, _, value = self.paths
        width = feature.shape[1]
        low = (1 << width) - 1
        fails, other_fails = own[case] & low, other[partner] & low
        a, b = np.bitwise_count(other_fails).astype(int), np.bitwise_count(fails).astype(int)
        weight = value[own[case] >> width] * share[partner] / _FACT[a + b]
        gain = weight * _FACT[np.maximum(a - 1, 0)] * _FACT[b]
        loss = weight * _FACT[a] * _FACT[np.maximum(b - 1, 0)]
        return np.stack([np.bincount(case, gain * (other_fails >> k & 1) - loss * (fails >> k & 1), len(own))
                         for k in range(width)], axis=1)


def _able_pairs(own: np.ndarray, other: np.ndarray, leaves: int, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the ways to fail at one leaf that have no feature in common, about ``_PAIRS_AT_ONCE`` at a time.

    Most ways at a leaf exclude each other, so they are compared leaf by leaf,
    as a small table, and only the pairs that are left are ever listed.
    """
    ends = np.arange(leaves + 1) << width
    mine, theirs = np.searchsorted(own, ends), np.searchsorted(other, ends)
    own, other = ((codes & (1 << width) - 1).astype(np.int32 if width < 31 else np.int64) for codes in (own, other))
    found, n = [], 0
    for a, b, c, d in zip(mine[:-1], mine[1:], theirs[:-1], theirs[1:]):
        case, partner = np.divmod(np.flatnonzero((own[a:b, None] & other[c:d]) == 0), max(d - c, 1))
        if len(case):
            found.append((case + a, partner + c))
            n += len(case)
        if n >= _PAIRS_AT_ONCE:
            yield tuple(np.concatenate(part) for part in zip(*found))
            found, n = [], 0
    if found:
        yield tuple(np.concatenate(part) for part in zip(*found))


def _numbered(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different codes below ``size`` in order, and the place of every code among them."""
    if size > _CODES_IN_A_TABLE:
        found, place = np.unique(codes, return_inverse=True)
        return found, place.reshape(codes.shape)
    seen = np.zeros(size, bool)
    seen[codes] = True
    found, place = np.flatnonzero(seen), np.zeros(size, np.int32)
    place[found] = np.arange(len(found))
    return found, place[codes]


@dataclass
class TreeModel:
    """``base`` plus the sum of all trees."""

    base: float
    trees: list[Tree]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.base + sum(tree.predict(x) for tree in self.trees)

    def shap_values(self, x: np.ndarray, background: np.ndarray) -> np.ndarray:
        """Shapley values of each row and feature; with the background's mean prediction they sum to the row's."""
        phi = np.zeros(x.shape)
        for tree in self.trees:
            tree.add_shap_values(x, background, phi)
        return phi

    def save(self, spark: SparkSession, path: str) -> None:
        tables = [pd.DataFrame({"tree": i, "node": np.arange(len(t.value)), **vars_of(t)}) for i, t in enumerate(self.trees)]
        constant = pd.DataFrame([(-1, 0, 0, 0.0, -1, -1, self.base)], columns=["tree", "node", *_FIELDS])
        spark.createDataFrame(pd.concat([constant, *tables], ignore_index=True), NODES).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        nodes = spark.read.parquet(path).toPandas().sort_values(["tree", "node"])
        trees = [Tree(*(part[c].to_numpy() for c in _FIELDS)) for i, part in nodes.groupby("tree") if i >= 0]
        return cls(float(nodes.loc[nodes["tree"] == -1, "value"].iloc[0]), trees)


_FIELDS = ["feature", "threshold", "left", "right", "value"]


def vars_of(tree: Tree) -> dict[str, np.ndarray]:
    return {name: getattr(tree, name) for name in _FIELDS}


def from_mllib(spark: SparkSession, model, path: str) -> TreeModel:
    """The node tables of a fitted forest, which MLlib writes to ``path``."""
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.split.featureIndex",
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.prediction").toPandas().sort_values(["treeID", "id"])
    return TreeModel(0.0, [
        Tree(part["featureIndex"].to_numpy(), part["threshold"].fillna(0).to_numpy(), part["leftChild"].to_numpy(),
             part["rightChild"].to_numpy(), part["prediction"].to_numpy() / model.getNumTrees)
        for _, part in nodes.groupby("treeID")])


def with_predictions(rows: DataFrame, model: TreeModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``rows`` and ``predicted`` from their features ``x``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)  # bounded by the number and depth of trees

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch[keep].assign(predicted=shared.value.predict(np.stack(batch["x"])))

    kinds = dict(rows.dtypes)
    return rows.select(*keep, "x").mapInPandas(run, ", ".join(f"{c} {kinds[c]}" for c in keep) + ", predicted double")


def shap_table(rows: DataFrame, model: TreeModel, background: np.ndarray, names: list[str]) -> DataFrame:
    """``id``, ``feature``, ``feature_value``, ``shap_value`` and ``prediction`` for every row (``id``, ``x``) and feature."""
    shared = rows.sparkSession.sparkContext.broadcast((model, background))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, background = shared.value
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.iloc[at:at + _ROWS_AT_ONCE]
                x = np.stack(part["x"])
                yield pd.DataFrame({
                    "id": np.repeat(part["id"].to_numpy(), len(names)), "feature": np.tile(np.array(names, object), len(part)),
                    "feature_value": x.ravel(), "shap_value": model.shap_values(x, background).ravel(),
                    "prediction": np.repeat(model.predict(x), len(names))})

    # Explaining a row takes far longer than reading it, so the rows are spread over all cores.
    return rows.select("id", "x").repartition(rows.sparkSession.sparkContext.defaultParallelism).mapInPandas(
        run, "id long, feature string, feature_value double, shap_value double, prediction double")
