"""Labelled examples for text classifiers, and the calibration of their scores."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.session import materialize


def fold(key: Column, folds: int) -> Column:
    """A row's fold, 0 to ``folds`` - 1, from the CRC-32 of its key as text."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def is_held_out(key: Column, folds: int, held_out: int) -> Column:
    return F.coalesce(fold(key, folds) == held_out, F.lit(False))


def examples(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, max_rows: int = 20_000,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with a label of 0 or 1, without the fold ``held_out``.

    At most about ``max_rows`` labelled ids are taken, by a hash of the id, so
    what the classifiers gather stays bounded; the ids are broadcast under
    that bound.  Ids with conflicting labels count as 1; null labels and ids
    are left out.  Returns ``text``, ``label`` and ``calibrates``, true for a
    fifth of the ids, which models leave to their calibration.
    """
    known = labels.where(labels[label].isNotNull() & labels[id_col].isNotNull()).groupBy(
        labels[id_col].alias("labelled_id")).agg(F.max(labels[label]).cast("int").alias("label"))
    known = known.where(~is_held_out(F.col("labelled_id"), folds, held_out))
    share = min(1.0, max_rows / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < max(int(share * 1_000_000), 1))
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return materialize(texts.join(F.broadcast(picked), F.col("id") == F.col("labelled_id")).select(
        "text", "label", (F.pmod(F.xxhash64("labelled_id", F.lit("calibrate")), F.lit(5)) == 0).alias("calibrates")))


@dataclass(frozen=True)
class Calibration:
    """Turns measurements of a text into the probability of label 1."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the first is the constant

    @classmethod
    def fit(cls, measures: np.ndarray, labels: np.ndarray, balanced: bool, ridge: float = 0.1) -> Calibration:
        """Logistic regression by Newton's method.

        Scores are probabilities as often as the labels occur; ``balanced``
        counts both labels as equally frequent, which finds more of a rare one.
        """
        centre, scale = measures.mean(axis=0), measures.std(axis=0) + 1e-12
        x = np.column_stack([np.ones(len(labels)), (measures - centre) / scale])
        share = labels.mean() if balanced else 0.5
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        w = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (weight * (labels - p)) - ridge * w
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
            step = np.linalg.solve(curve, slope)
            w += step * min(1.0, 2 / (np.abs(step).max() + 1e-12))
        return cls(centre, scale, w)

    def __call__(self, measures: np.ndarray) -> np.ndarray:
        z = self.weights[0] + ((measures - self.centre) / self.scale) @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def calibrated(examples_measured: list, default: float, balanced: bool = False):
    """A calibration from rows of ``(measures, label)``, or ``default`` for all texts if a label is missing."""
    labels = np.array([r[1] for r in examples_measured], dtype=float)
    if not len(labels) or labels.min() == labels.max():
        return lambda measures: np.full(len(measures), default)
    return Calibration.fit(np.array([r[0] for r in examples_measured], dtype=float), labels, balanced)


def add_scores(docs: DataFrame, make_measure: Callable, score: Callable, folds: int, held_out: int, threshold: float,
               id_col: str, text_col: str) -> DataFrame:
    """Run a measure over all whole texts and keep the other columns as they are."""
    kept = docs.select(*[docs[c] for c in docs.columns if c not in ("held_out", "score", "predicted")])
    schema = T.StructType([*kept.schema, T.StructField("score", T.DoubleType(), False)])
    at = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = make_measure()
        for batch in batches:
            measures = np.array([measure(t) for t in batch.column(at).to_pylist()], dtype=float).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score(measures))], schema.names)

    return kept.mapInArrow(run, schema).withColumns({
        "held_out": is_held_out(F.col(id_col), folds, held_out),
        "predicted": (F.col("score") >= threshold).cast("int")})
