"""Neighbour search: recall against brute force, ties, copies and unusable vectors."""

import os

import numpy as np
from pyspark.sql import functions as F

from staylens.llm.neighbours import nearest_neighbours


def brute(ids, x, query, k):
    own = ids != query
    score = (x[own] * x[~own][0]).sum(axis=1)
    return ids[own][np.lexsort((ids[own], -score))[:k]].tolist()


def test_recall_against_brute_force(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = df.select("vec_id", "embedding").collect()
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)
    found = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == {i for i in ids.tolist() if i % 20 == 0} and all(len(v) == 20 for v in found.values())
    hits = [len(set(v) & set(brute(ids, x, q, 20))) / 20 for q, v in found.items()]
    assert np.mean(hits) >= 0.9


def test_recall_where_all_parts_are_used(spark, data_root):
    given = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet")).select("embedding").collect()
    given = np.array([r[0] for r in given], dtype=float)
    # Made up: random vectors with the mean and covariance of the sample's.
    x = np.random.default_rng(5).multivariate_normal(given.mean(axis=0), np.cov(given.T), 8000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(v & set(brute(np.arange(len(x)), x, q, 20))) / 20 for q, v in found.items()]
    assert len(found) == 400 and np.mean(hits) >= 0.9


def test_copies_ties_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0], "c") for i in range(1, 40)] + [(0, [2.0, 1.0], "c"), (50, [9.0, 9.0], "c")]
    bad = [(60, None), (61, [0.0, 0.0]), (62, [nan, 1.0]), (63, [inf, 1.0]), (64, [None, 1.0]), (65, []), (None, [9.0, 9.0]),
           (66, [9.0, 9.0, 9.0])]
    df = spark.createDataFrame(rows + [(a, b, "c") for a, b in bad] + [rows[0]],
                               "vec_id long, embedding array<float>, score string")
    found = nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    got = {q: [r.vec_id for r in found if r.query_id == q] for q in {r.query_id for r in found}}
    assert got == {0: [50, 1, 2, 3, 4], 20: [50, 1, 2, 3, 4]}
    assert found[0].score == 27.0
    few = nearest_neighbours(df.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id) for r in sorted(few)] == [(1, 1), (2, 2), (3, 3)]
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
