"""Nearest neighbours by inner product, with partitions learned from a neighbour graph.

A bounded sample of the vectors is joined into a graph of near neighbours, and
the graph is cut into parts of equal size that keep neighbours together.  A
small classifier learns to tell a vector's part; it files every vector under
its likeliest part and sends each query to several, where the candidates are
compared exactly.  How many parts that takes is measured on a sample of queries
whose exact neighbours are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import materialize

_BLOCK = 4096  # vectors, and queries, that meet in one task
_MEASURED = 300  # queries that are answered exactly to measure recall


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors of one length, so that the largest inner product with a query is the nearest direction."""
    x = x / longest
    return np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))]).astype(np.float32)


def _graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest others of each row."""
    near = []
    for at in range(0, len(x), 1024):
        s = x[at:at + 1024] @ x.T
        s[np.arange(len(s)), np.arange(at, at + len(s))] = -np.inf
        near.append(np.argpartition(-s, k, axis=1)[:, :k])
    return np.concatenate(near)


def _balanced(x: np.ndarray, near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """A part for each row: halves along random directions first, then moves that join neighbours."""
    part = np.zeros(len(x), dtype=int)
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        split = []
        for g in groups:
            a, b = x[rng.choice(g, 2, replace=False)]
            order = g[np.argsort(x[g] @ (a - b), kind="stable")]
            split += [order[:len(g) // 2], order[len(g) // 2:]]
        groups = split
    for k, g in enumerate(groups):
        part[g] = k
    sizes = np.bincount(part, minlength=parts)
    most, least = 1.15 * len(x) / parts, 0.85 * len(x) / parts
    for _ in range(8):
        moved = 0
        for i in rng.permutation(len(x)):
            votes = np.bincount(part[near[i]], minlength=parts)
            votes[sizes >= most] = 0
            to = int(votes.argmax())
            if votes[to] > np.count_nonzero(part[near[i]] == part[i]) and sizes[part[i]] > least:
                sizes[part[i]] -= 1
                sizes[to] += 1
                part[i] = to
                moved += 1
        if moved < len(x) // 200:
            break
    return part


@dataclass(frozen=True)
class Router:
    """Probabilities of the parts for any vector."""

    longest: float
    weights: np.ndarray
    sizes: tuple[int, ...] = ()  # indexed vectors of each part

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, parts: int, seed: int = 0) -> Router:
        """Learn from a sample; with one part there is nothing to learn."""
        if parts == 1:
            return cls(longest, np.zeros((sample.shape[1] + 2, 1), np.float32))
        rng = np.random.default_rng(seed)
        x = _lifted(sample, longest)
        part = _balanced(x, _graph(x, 10), parts, rng)
        x = np.column_stack([x, np.ones(len(x), np.float32)])
        w = np.stack([x[part == k].mean(axis=0) if (part == k).any() else x.mean(axis=0)
                      for k in range(parts)], axis=1) * 8
        speed = np.zeros_like(w)
        for step in range(1500):
            rows = rng.integers(0, len(x), 256)
            z = x[rows] @ w
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), part[rows]] -= 1
            speed = 0.9 * speed - (2.0 if step < 1000 else 0.5) * x[rows].T @ p / len(rows)
            w = w + speed
        return cls(longest, w.astype(np.float32))

    def order(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """All parts for each vector, likeliest first.  A query counts by its direction alone."""
        if queries:
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            x = np.column_stack([unit, np.zeros(len(unit)), np.ones(len(unit))])
        else:
            x = np.column_stack([_lifted(vectors, self.longest), np.ones(len(vectors))])
        return np.argsort(-(x @ self.weights), axis=1, kind="stable")


def _nearest(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest of ``x``, ties to the smaller id."""
    out = []
    for at in range(0, len(q), 256):
        rough = q[at:at + 256] @ x.T
        rough[query_ids[at:at + 256, None] == ids[None, :]] = -np.inf
        for row, query_id, query in zip(rough, query_ids[at:at + 256], q[at:at + 256]):
            # Matrix products round equal vectors differently, so near ties are computed again, alike.
            edge = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            found = np.flatnonzero((row >= edge - 1e-9 * (1 + abs(edge) if np.isfinite(edge) else 0))
                                   & np.isfinite(row))
            score = (x[found] * query).sum(axis=1)
            best = np.lexsort((ids[found], -score))[:k]
            out.append((np.full(len(best), query_id), ids[found][best], score[best]))
    columns = map(np.concatenate, zip(*out)) if out else ([], [], [])
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def _parts_needed(index: DataFrame, router: Router, parts: int, k: int, recall: float) -> int:
    """The fewest likeliest parts that hold a mean share ``recall`` of the queries' true neighbours.

    A sample of the queries is compared with every vector.  Three standard
    errors of the sample's mean count against the recall.
    """
    asked = index.where("asks").orderBy(F.xxhash64("id"), "id").limit(_MEASURED).select("id", "v").collect()
    if parts == 1 or not asked:
        return 1
    query_ids, q = np.array([r.id for r in asked]), np.array([r.v for r in asked])

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = []
        for x in batches:
            if len(x):
                near = _nearest(x["id"].to_numpy(), np.stack(x["v"]), query_ids, q, k)
                near["part"] = x.set_index("id")["part"].loc[near["vec_id"]].to_numpy()
                best = [pd.concat([*best, near]).sort_values(["score", "vec_id"], ascending=[False, True])
                        .groupby("query_id").head(k)]
        yield from best

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    near = (index.select("id", "v", "part").mapInPandas(exact, "query_id long, vec_id long, score double, part int")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "part").toPandas())
    row = pd.Series(np.arange(len(q)), query_ids).loc[near["query_id"]].to_numpy()
    place = np.argsort(router.order(q, queries=True), axis=1)[row, near["part"]]
    held = np.zeros((len(q), parts))
    np.add.at(held, (row, place), 1)
    found = np.cumsum(held, axis=1) / held.sum(axis=1, keepdims=True)
    sure = found.mean(axis=0) - 3 * found.std(axis=0) / np.sqrt(len(q))
    return int(np.argmax(sure >= recall)) + 1


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, probes: int = 12, parts: int = 64,
                       max_sample: int = 8192, recall: float = 0.9, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of each query row, by inner product in double precision.

    ``is_query`` is a condition on ``vectors``; every other row is a candidate.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  Ids and
    vectors that are null, zero vectors, and vectors with a null or non-finite
    component or another dimension than most take no part; rows that share an
    id count as one, with the smallest vector.  With at most ``k`` candidates
    all are returned.  The parts are learned from at most about ``max_sample`` vectors;
    every vector is indexed.  Each query searches ``probes`` parts, or more where
    a mean ``recall`` of the true neighbours takes more.  Large parts are searched in blocks, so no task
    holds a whole part.
    """
    given = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    norm = F.aggregate("v", F.lit(0.0), lambda a, c: a + c * c)
    valid = materialize(given.where("id IS NOT NULL AND v IS NOT NULL").where(finite).withColumn("norm", F.sqrt(norm))
                        .where("norm > 0").groupBy("id")
                        .agg(F.min("v").alias("v"), F.max("asks").alias("asks"), F.max("norm").alias("norm")))
    sizes = valid.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.max("norm").alias("longest"))
    most = sizes.orderBy(F.desc("rows"), "n").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("v") == most.n).drop("norm")
    share = min(1.0, max_sample / most.rows)
    # Copies of one vector teach nothing, so each vector is sampled once.
    sample = np.array([r.v for r in valid.select("v").where(
        F.pmod(F.xxhash64("v"), F.lit(1_000_000)) < max(1, int(share * 1_000_000))).distinct().limit(
            2 * max_sample).collect()])
    while parts > max(1, len(sample) // 64):
        parts //= 2
    router = Router.fit(sample, most.longest, parts) if len(sample) else Router(
        most.longest, np.zeros((most.n + 2, 1), np.float32))

    @F.pandas_udf("int")
    def filed(v: pd.Series) -> pd.Series:
        return pd.Series(router.order(np.stack(v))[:, 0])

    index = materialize(valid.withColumn("part", filed("v")))
    probes = max(probes, _parts_needed(index, router, parts, k, recall))
    rows = {r["part"]: (r["count"], r["asks"]) for r in index.groupBy("part").agg(
        F.count("*").alias("count"), F.sum(F.col("asks").cast("int")).alias("asks")).collect()}
    held = np.array([rows.get(p, (0, 0))[0] for p in range(parts)])
    asked = sum(r[1] for r in rows.values())
    blocks = np.maximum(1, -(-held // _BLOCK)).tolist()
    query_blocks = max(1, -(-asked * min(probes, parts) // parts // _BLOCK))

    @F.pandas_udf("array<int>")
    def sent(v: pd.Series) -> pd.Series:
        order = router.order(np.stack(v), queries=True)
        # More parts than asked for where the first ones hold too few vectors.
        enough = np.argmax(np.cumsum(held[order], axis=1) > min(k, held.sum() - 1), axis=1) + 1
        return pd.Series([row[:max(probes, n)].tolist() for row, n in zip(order, enough)])

    def block(count: Column) -> Column:
        return F.pmod(F.xxhash64("id"), count).cast("int")

    of_part = F.get(F.array(*map(F.lit, blocks)), F.col("part"))
    candidates = index.select("id", "v", "part", block(of_part).alias("block"), F.explode(
        F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("queries"))
    asks = (index.where("asks").select("id", "v", F.explode(sent("v")).alias("part"),
                                       block(F.lit(query_blocks)).alias("queries"))
            .select("id", "v", "part", "queries", F.explode(F.sequence(F.lit(0), of_part - 1)).alias("block")))

    def search(x: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        if x.empty or q.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _nearest(x["id"].to_numpy(), np.stack(x["v"]), q["id"].to_numpy(), np.stack(q["v"]), k)

    cell = ["part", "block", "queries"]
    found = candidates.groupBy(*cell).cogroup(asks.groupBy(*cell)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
