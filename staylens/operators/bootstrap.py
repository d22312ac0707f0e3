"""Poisson bootstrap: weighted sums of rows for many replicates at once."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ROWS_AT_ONCE = 256
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])


def poisson_weights(keys: np.ndarray, replicates: int) -> np.ndarray:
    """A Poisson(1) draw for each key (unsigned 64-bit) and replicate, the same on every machine."""
    h = keys[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    uniform = ((h ^ (h >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    return np.searchsorted(_POISSON, uniform, side="right").astype(float)


def replicate_sums(rows: DataFrame, by: list[str], values: list[str], replicates: int, seed: int,
                   id_col: str = "id") -> DataFrame:
    """Per group and replicate, the sum of the rows' weights (``w``) and of weight times each of ``values``.

    Weights follow from ``seed``, the group and the row's id, whatever the
    partitions.  Tasks emit only their sums, never a copy of a row for each
    replicate.  Values must not be null.
    """
    keyed = rows.select(*by, F.xxhash64(F.lit(seed), *by, id_col).alias("_key"),
                        *[F.col(v).cast("double").alias(v) for v in values])
    names = ["w", *values]
    schema = T.StructType([*[keyed.schema[c] for c in by], T.StructField("rep", T.IntegerType()),
                           *[T.StructField(n, T.DoubleType()) for n in names]])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for group, part in batch.groupby(by, dropna=False):
                keys = part["_key"].to_numpy().astype(np.uint64)
                x = np.column_stack([np.ones(len(part)), part[values].to_numpy()])
                for at in range(0, len(part), _ROWS_AT_ONCE):
                    some = slice(at, at + _ROWS_AT_ONCE)
                    sums[group] = sums.get(group, 0) + poisson_weights(keys[some], replicates).T @ x[some]
        for group, total in sums.items():
            yield pd.DataFrame({**dict(zip(by, group)), "rep": np.arange(replicates, dtype=np.int32),
                                **{n: total[:, i] for i, n in enumerate(names)}})

    return keyed.mapInPandas(add, schema).groupBy(*by, "rep").agg(*[F.sum(n).alias(n) for n in names])
