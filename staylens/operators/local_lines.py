"""Robust locally weighted lines over data of any size.

The different values of ``x`` are kept in order, cut into blocks.  A local
line at ``x0`` weighs the rows of its window by a polynomial of their distance
to ``x0``, so a block that lies inside the window adds only its power sums; no
more than the blocks where the windows of a block begin and end, and the block
itself, are read row by row.  Power sums are taken from the block's edge
nearest to ``x0``, where all their terms have one sign and nothing cancels.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.quantiles import exact_percentiles
from staylens.session import materialize

_VALUES_A_BLOCK = 256
_MOST_BLOCKS = 1 << 14
_POWERS = 12  # a squared distance times the weight's ninth power, and 0
_COMB = np.array([[comb(p, q) for q in range(_POWERS)] for p in range(_POWERS)], dtype="float64")
_LIFT = np.maximum(np.subtract.outer(np.arange(_POWERS), np.arange(_POWERS)), 0)


def _power_sums(distance: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums of ``weights`` (two rows) times every power of the distances."""
    return weights @ distance[:, None] ** np.arange(_POWERS)


def _moved(sums: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Power sums of distances that are longer by ``by``; the last axes are weights and powers."""
    return np.einsum("...wq,...pq->...wp", sums, _COMB * by[..., None, None] ** _LIFT)


def _cut_into_blocks(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame({"x": [], "n": [], "r": [], "ry": []})
        for batch in batches:
            waiting = pd.concat([waiting, batch], ignore_index=True)
            while len(waiting) >= size:
                yield block(waiting.iloc[:size])
                waiting = waiting.iloc[size:]
        if len(waiting):
            yield block(waiting)

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        x, weights = rows["x"].to_numpy(), rows[["r", "ry"]].to_numpy().T
        return pd.DataFrame({
            "lo": [x[0]], "hi": [x[-1]], "n": [int(rows["n"].sum())],
            "values": [np.ascontiguousarray(rows[["x", "n", "r", "ry"]].to_numpy(dtype="float64").T).tobytes()],
            "sums": [np.stack([_power_sums(x[-1] - x, weights), _power_sums(x - x[0], weights)]).tobytes()]})
    return run


class _Windows:
    """Where windows of ``k`` rows begin, among rows known by the ranges of their values.

    ``first`` is the number of rows before each range.  The ``k`` rows nearest to
    ``x0`` begin at the first row whose sum with the ``k``-th after it reaches ``2 * x0``.
    """

    def __init__(self, first: np.ndarray, lo: np.ndarray, hi: np.ndarray, n: int, k: int, begins: tuple[int, int] | None = None):
        self.first, self.n, self.k = first, n, k
        least, most = begins or (0, n - k)
        starts = np.unique(np.concatenate([first, first - k, [least, most]]))
        self.starts = starts[(starts >= least) & (starts <= most)]
        a, b = self.range_of(self.starts), self.range_of(np.minimum(self.starts + k, n - 1))
        last = self.starts + k >= n
        self._least, self._most = (np.where(last, np.inf, edge[a] + edge[b]) for edge in (lo, hi))

    def range_of(self, row: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, row, "right") - 1

    def begin(self, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last row at which the window of a point between ``lo`` and ``hi`` can begin."""
        last = len(self.starts) - 1
        return (self.starts[np.minimum(np.searchsorted(self._most, 2 * lo), last)],
                self.starts[np.minimum(np.searchsorted(self._least, 2 * hi), last)])


def _local_lines(by_x: DataFrame, n: int, k: int, size: int) -> DataFrame:
    """``x``, ``fitted`` and ``n_at_x`` from ``x``, ``n`` rows there, their weights ``r`` and weighted values ``ry``."""
    blocks = materialize(by_x.select("x", "n", "r", "ry").repartitionByRange("x").sortWithinPartitions("x").mapInPandas(
        _cut_into_blocks(size), "lo double, hi double, n long, values binary, sums binary"))
    # A bounded number of blocks, whatever the number of rows.
    edges = blocks.select("lo", "hi", "n", "sums").toPandas().sort_values("lo", ignore_index=True)
    lo, hi = edges["lo"].to_numpy(), edges["hi"].to_numpy()
    first = np.cumsum(edges["n"].to_numpy()) - edges["n"].to_numpy()
    sums = np.frombuffer(b"".join(edges["sums"])).reshape(-1, 2, 2, _POWERS)
    windows = _Windows(first, lo, hi, n, k)
    least, most = windows.begin(lo, hi)
    begins = windows.range_of(least), windows.range_of(most)
    ends = windows.range_of(least + k - 1), windows.range_of(np.minimum(most + k, n - 1))
    read = [np.unique(np.concatenate([[b], np.arange(begins[0][b], begins[1][b] + 1), np.arange(ends[0][b], ends[1][b] + 1)]))
            for b in range(len(lo))]
    spark = by_x.sparkSession
    needed = spark.createDataFrame(pd.DataFrame({
        "block": np.repeat(np.arange(len(lo)), [len(r) for r in read]), "lo": lo[np.concatenate(read)],
        "place": np.concatenate(read)}))
    shared = spark.sparkContext.broadcast((lo, hi, first, sums, least, most, begins[1], ends[0]))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        lo, hi, first, sums, least, most, begun, ending = shared.value
        rows, b = rows.sort_values("place"), int(rows["block"].iloc[0])
        places = rows["place"].to_numpy()
        values = [np.frombuffer(v).reshape(4, -1) for v in rows["values"]]
        x, count, *weights = np.concatenate(values, axis=1)
        before = np.concatenate([first[p] + np.cumsum(v[1]) - v[1] for p, v in zip(places, values)]).astype(np.int64)
        points, at_point = values[int(np.searchsorted(places, b))][:2]
        exact = _Windows(before, x, x, n, k, (least[b], most[b]))
        begin, _ = exact.begin(points, points)
        h = np.maximum(points - x[exact.range_of(begin)], x[exact.range_of(begin + k - 1)] - points)
        total = np.zeros((2, 3, len(points)))  # of weights and weighted values, times each power of x - x0
        scale = np.where(h > 0, h, 1)
        for side, inside, edge in ((0, np.arange(begun[b] + 1, b), lo[b]), (1, np.arange(b + 1, ending[b]), hi[b])):
            inside = np.setdiff1d(inside, places)
            if len(inside):
                there = _moved(sums[inside, side], np.abs(edge - (hi, lo)[side][inside])).sum(axis=0)
                d = _moved(np.broadcast_to(there, (len(points), *there.shape)), np.abs(points - edge))
                for power in range(3):
                    w = sum(c * d[:, :, power + 3 * j] / scale[:, None] ** (3 * j) for j, c in enumerate((1, -3, 3, -1)))
                    total[:, power] += np.where(h > 0, w.T, 0) * (-1 if side == 0 else 1) ** power
        by_value = np.column_stack(weights)
        for at in range(0, len(points), 64):
            part = slice(at, at + 64)
            d = x - points[part, None]
            u = np.abs(d) / scale[part, None]
            w = np.maximum(1 - u * u * u, 0)
            w = np.where(h[part, None] > 0, w * w * w, d == 0)
            for power in range(3):
                total[:, power, part] += (w @ by_value).T
                w = w * d
        with np.errstate(divide="ignore", invalid="ignore"):
            (_, mean, square), (y, xy, _) = total / total[0, 0]
            spread = square - mean * mean
            slope = np.where(spread > 1e-12 * np.maximum(1, (points + mean) ** 2), (xy - mean * y) / spread, 0)
            fitted = np.where(total[0, 0] > 0, y - slope * mean, np.nan)
        return pd.DataFrame({"x": points, "fitted": fitted, "n_at_x": at_point.astype(np.int64)})

    return (needed.join(blocks.select("lo", "values"), "lo").groupBy("block")
            .applyInPandas(fit, "x double, fitted double, n_at_x long")
            .withColumn("fitted", F.nullif("fitted", F.lit(float("nan")))))


def lowess_curve(points: DataFrame, frac: float = 2.0 / 3.0, iterations: int = 3) -> DataFrame:
    """Robust LOWESS of ``y`` on ``x`` (Cleveland 1979), one row per distinct ``x``.

    Every distinct ``x`` gets its own line over the ``frac`` of all rows nearest
    to it.  Between the ``iterations`` the rows are weighed anew by their
    residuals, whose exact median absolute value is the scale.  Rows with a null
    are left out.  Returns ``x``, ``fitted`` and ``n_at_x``.
    """
    rows = materialize(points.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        (F.col("x").cast("double") + 0.0).alias("x"), F.col("y").cast("double").alias("y")))
    by_x = rows.groupBy("x").agg(F.count("*").alias("n"), F.count("*").cast("double").alias("r"), F.sum("y").alias("ry"))
    n, different = by_x.agg(F.sum("n"), F.count("*")).first()
    if not n:
        return points.sparkSession.createDataFrame([], "x double, fitted double, n_at_x long")
    size = max(_VALUES_A_BLOCK, -(-different // _MOST_BLOCKS))
    fitted = materialize(_local_lines(by_x, n, max(int(frac * n), 1), size))
    for _ in range(iterations):
        residuals = rows.join(fitted, "x").select("x", "y", (F.col("y") - F.col("fitted")).alias("e"))
        scale = exact_percentiles(residuals.select(F.abs("e").alias("e")), "e", [0.5]).select(F.col("q0").alias("s"))
        u = F.col("e") / (6 * F.col("s"))
        weight = (F.when(F.col("s") == 0, (F.col("e") == 0).cast("double"))
                  .when(F.abs(u) < 1, F.pow(1 - u * u, F.lit(2.0))).otherwise(0.0))
        by_x = (residuals.crossJoin(F.broadcast(scale)).withColumn("r", weight).groupBy("x")
                .agg(F.count("*").alias("n"), F.sum("r").alias("r"), F.sum(F.col("r") * F.col("y")).alias("ry")))
        fitted = materialize(_local_lines(by_x, n, max(int(frac * n), 1), size))
    return fitted
