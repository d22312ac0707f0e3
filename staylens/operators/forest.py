"""Random forests whose trees are grown where the rows that they drew are gathered.

Rows are binned and dealt to the trees that drew them, so a tree costs one
shuffle of its rows and none for its levels.  A node that more rows reach than
one task should hold is first split from sums over all of its rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.boosting import binned, quantile_edges
from staylens.operators.trees import Tree, TreeModel

_ROWS_A_TASK = 1 << 19
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
_FOUND = ["node", "feature", "last", "value"]


def _times_drawn(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree drew each row: Poisson counts from a hash, so they don't depend on the partitions."""
    h = keys ^ np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_POISSON, ((h ^ (h >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53, "right")


def _sums(bins: np.ndarray, at: np.ndarray, nodes: int, times: np.ndarray, label: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows and labels by node and cell; ``bins`` has a line for each feature, whose cells start at ``first``."""
    out = np.empty((2, nodes, first[-1]))
    for f, own in enumerate(bins):
        size = first[f + 1] - first[f]
        cell = at * size + own
        for k, weight in enumerate((times, times * label)):
            out[k, :, first[f]:first[f + 1]] = np.bincount(cell, weight, nodes * size).reshape(nodes, size)
    return out


def _best_splits(sums: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The feature and last bin on the left with the largest drop in squared error at each node, or feature -1."""
    before = np.repeat(first[:-1], np.diff(first))
    running = np.cumsum(sums, axis=2)
    left = running - (running - sums)[:, :, before]
    whole = left[:, :, first[1] - 1:first[1]]
    right = whole - left
    gain = sum(part[1] ** 2 / np.maximum(part[0], 1) for part in (left, right)) - whole[1] ** 2 / np.maximum(whole[0], 1)
    gain = np.where((left[0] > 0) & (right[0] > 0), gain, 0)
    best = gain.argmax(axis=1)
    feature = np.searchsorted(first, best, "right") - 1
    return np.where(gain.max(axis=1) > 1e-10, feature, -1), best - first[feature]


def _grow(bins: np.ndarray, times: np.ndarray, label: np.ndarray, first: np.ndarray, root: int, depth: int) -> list[np.ndarray]:
    """All nodes from ``root`` down, as in ``_FOUND``; the children of node i are 2i and 2i + 1."""
    names, at, found, middle = np.array([root]), np.zeros(len(label), np.int64), [], label.mean()
    while len(names):
        value = np.bincount(at, times * label, len(names)) / np.bincount(at, times, len(names))
        feature, last = np.full(len(names), -1), np.zeros(len(names), np.int64)
        if names[0] < 1 << depth:
            feature, last = _best_splits(_sums(bins, at, len(names), times, label - middle, first), first)
        found.append((names, feature, last, value))
        split = feature >= 0
        kept = np.flatnonzero(split[at])
        bins, times, label, at = bins[:, kept], times[kept], label[kept], at[kept]
        right = bins[feature[at], np.arange(len(at))] > last[at]
        at = 2 * (np.cumsum(split) - 1)[at] + right
        names = (2 * names[split][:, None] + [0, 1]).ravel()
    return [np.concatenate(part) for part in zip(*found)]


def _route(bins: np.ndarray, splits: dict[int, tuple[int, int]]) -> np.ndarray:
    """The node that each row reaches below the given splits."""
    node = np.ones(bins.shape[1], np.int64)
    for at, (feature, last) in sorted(splits.items()):
        here = np.flatnonzero(node == at)
        node[here] = 2 * at + (bins[feature, here] > last)
    return node


def grow_forests(rows: DataFrame, n_features: int, left_out: list[int], trees: int = 200, depth: int = 12,
                 seed: int = 42) -> list[TreeModel]:
    """One forest for each fold in ``left_out``, grown on the rows (``id``, ``fold``, ``label``, ``x``) of all other folds.

    Every tree has its own bootstrap sample and at most ``depth`` levels, and
    may split at up to 63 quantiles of every feature.  A forest predicts the
    mean of its trees.
    """
    edges = quantile_edges(rows, n_features)
    first = np.cumsum([0, *[len(e) + 1 for e in edges]])
    cores = rows.sparkSession.sparkContext.defaultParallelism
    spread = rows.select(F.xxhash64("id").alias("key"), "fold", "label", "x").repartition(cores)
    tops: dict[int, dict[int, tuple[int, int]]] = {t: {} for t in range(len(left_out) * trees)}
    leaves: dict[tuple[int, int], float] = {}
    means: dict[tuple[int, int], float] = {}

    def samples(batches: Iterator[pd.DataFrame], wanted: set[int]) -> Iterator[tuple]:
        """The rows drawn by each wanted tree, with the node they reach."""
        for batch in batches:
            if len(batch):
                bins = np.ascontiguousarray(binned(np.stack(batch["x"]), edges).T)
                keys, fold, label = batch["key"].to_numpy().view(np.uint64), batch["fold"].to_numpy(), batch["label"].to_numpy()
                for tree in wanted:
                    times = _times_drawn(keys, tree, seed) * (fold != left_out[tree // trees])
                    drew = np.flatnonzero(times)
                    part = bins[:, drew]
                    yield tree, _route(part, tops[tree]), part, times[drew], label[drew]

    large = {(t, 1) for t in tops} if rows.count() > _ROWS_A_TASK else set()
    while large:
        def count(batches: Iterator[pd.DataFrame], large=large) -> Iterator[pd.DataFrame]:
            for tree, node, bins, times, label in samples(batches, {t for t, _ in large}):
                for at in (int(n) for n in np.unique(node) if (tree, n) in large):
                    here = np.flatnonzero(node == at)
                    sums = _sums(bins[:, here], np.zeros(len(here), np.int64), 1, times[here], label[here], first)
                    yield pd.DataFrame({"tree": [tree], "node": [at], "sums": [sums.tobytes()]})

        def choose(part: pd.DataFrame) -> pd.DataFrame:
            sums = sum(np.frombuffer(s) for s in part["sums"]).reshape(2, 1, -1)
            n, total = sums[:, 0, :first[1]].sum(axis=1)
            (feature,), (last,) = _best_splits(sums, first)
            if part["node"][0] >= 1 << depth:
                feature = -1
            on_left = sums[0, 0, first[feature]:first[feature] + last + 1].sum()
            return pd.DataFrame({"tree": part["tree"][:1], "node": part["node"][:1], "feature": feature, "last": last,
                                 "value": total / n, "n_left": on_left, "n_right": n - on_left})

        found = spread.mapInPandas(count, "tree int, node int, sums binary").groupBy("tree", "node").applyInPandas(
            choose, "tree int, node int, feature int, last int, value double, n_left double, n_right double").collect()
        large = set()
        for r in found:
            if r.feature < 0:
                leaves[r.tree, r.node] = r.value
            else:
                tops[r.tree][r.node], means[r.tree, r.node] = (r.feature, r.last), r.value
                large |= {(r.tree, 2 * r.node + side) for side, n in enumerate((r.n_left, r.n_right)) if n > _ROWS_A_TASK}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree, node, bins, times, label in samples(batches, set(tops)):
            for at in (int(n) for n in np.unique(node) if (tree, n) not in leaves):
                here = np.flatnonzero(node == at)
                yield pd.DataFrame({"tree": [tree], "node": [at], "bins": [bins[:, here].tobytes()],
                                    "times": [times[here].astype(np.uint8).tobytes()], "label": [label[here].tobytes()]})

    def grow(part: pd.DataFrame) -> pd.DataFrame:
        bins = np.concatenate([np.frombuffer(b, np.uint8).reshape(n_features, -1) for b in part["bins"]], axis=1)
        times, label = np.frombuffer(b"".join(part["times"]), np.uint8), np.frombuffer(b"".join(part["label"]))
        order = np.lexsort((times, label))  # sums don't depend on the order of arrival
        nodes = _grow(bins[:, order], times[order].astype(float), label[order], first, int(part["node"][0]), depth)
        return pd.DataFrame({"tree": part["tree"][:1], **{
            name: [v.astype(np.float64 if name == "value" else np.int32).tobytes()] for name, v in zip(_FOUND, nodes)}})

    # Growing a tree takes far longer than reading its rows, so the trees are spread by their number, not their size.
    dealt = spread.mapInPandas(deal, "tree int, node int, bins binary, times binary, label binary").repartition(
        4 * cores, "tree", "node")
    grown = dealt.groupBy("tree", "node").applyInPandas(
        grow, "tree int, node binary, feature binary, last binary, value binary").collect()
    nodes: dict[int, list] = {t: [] for t in tops}
    for r in grown:  # bounded by the number and depth of trees
        nodes[r.tree].append([np.frombuffer(r[name], np.float64 if name == "value" else np.int32) for name in _FOUND])
    for tree, splits in tops.items():
        nodes[tree] += [[np.array([v]) for v in (at, *split, means[tree, at])] for at, split in splits.items()]
    for (tree, at), value in leaves.items():
        nodes[tree].append([np.array([v]) for v in (at, -1, 0, value)])
    thresholds = np.concatenate([*edges, [0.0]])
    models = []
    for m in range(len(left_out)):
        drew = [nodes[t] for t in range(m * trees, (m + 1) * trees) if nodes[t]]  # a tree may draw no row of a tiny table
        models.append(TreeModel(0.0, [_tree(parts, thresholds, first, len(drew)) for parts in drew]))
    return models


def _tree(parts: list[list[np.ndarray]], thresholds: np.ndarray, first: np.ndarray, trees: int) -> Tree:
    node, feature, last, value = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(node)
    node, feature, last, value = node[order], feature[order], last[order], value[order]
    inner = feature >= 0
    used = np.where(inner, feature, 0)
    left = np.where(inner, np.searchsorted(node, 2 * node), -1)
    return Tree(used, np.where(inner, thresholds[np.where(inner, first[used] - used + last, 0)], 0.0), left,
                np.where(inner, left + 1, -1), value / trees)
