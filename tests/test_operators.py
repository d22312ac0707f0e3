"""Operators on small rows built here, against brute force or worked examples."""

import difflib
import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from staylens.operators.features import with_folds
from staylens.operators.models import fold_gram, ridge_from_gram
from staylens.operators.near_duplicates import near_duplicate_pairs
from staylens.operators.quality import iqr_fences, outlier_summary
from staylens.plans.distributions import histogram
from staylens.plans.stats import kruskal_wallis, two_group_test


def _listings(spark, rows):
    return spark.createDataFrame(rows, "id long, host_id long, latitude double, longitude double, name string")


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    stems = ["Loft no. ", "Loft ", "Cosy flat ", "Sunny studio by the park ", "Flat "]
    rows = []
    for i in range(300):
        host = rng.randrange(6)
        site = rng.randrange(4)
        name = rng.choice(stems) + str(rng.randrange(12)) if rng.random() < 0.95 else None
        if rng.random() < 0.05:
            name = "ZZZ"
        rows.append((i, host, 55.9 + site * 0.001, -3.2, name))
    got = {(r["listing_id_a"], r["listing_id_b"]): r["name_similarity"]
           for r in near_duplicate_pairs(_listings(spark, rows)).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(rows), 2):
        if a[1] == b[1] and a[2] == b[2] and a[4] is not None and b[4] is not None:
            r = difflib.SequenceMatcher(None, a[4], b[4]).ratio()
            if r >= 0.9:
                want[(a[0], b[0])] = r
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_pair_orientation_and_ratio(spark):
    rows = [(1, 7, 55.9, -3.2, "Loft no. 1"), (2, 7, 55.9, -3.2, "Loft no. 2"),
            (3, 8, 55.9, -3.2, "Loft 1"), (4, 8, 55.9, -3.2, "Loft 2")]
    got = near_duplicate_pairs(_listings(spark, rows)).collect()
    assert [(r["listing_id_a"], r["listing_id_b"]) for r in got] == [(1, 2)]
    assert abs(got[0]["name_similarity"] - 0.9) < 1e-12


def test_iqr_fences_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "v double")
    s = outlier_summary(df, ["v"], iqr_fences(df, ["v"])).first()
    assert (s["lower_fence"], s["upper_fence"], s["n_outliers"], s["n"]) == (-1.0, 7.0, 1, 5)


def test_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "v double")
    got = [r["n"] for r in histogram(df, "x", 2).orderBy("bin").collect()]
    assert got == [2, 3]


def test_two_group_worked_example(spark):
    a = [3, 5, 5, 8, 13]
    b = [1, 3, 4, 5]
    df = spark.createDataFrame([("a", float(x)) for x in a] + [("b", float(x)) for x in b], "g string, x double")
    r = two_group_test(df, "a", "b").first()
    assert abs(r["skew_a"] - 1.220037) < 1e-6
    assert abs(r["levene_w"] - 0.616975) < 1e-6
    assert r["u_statistic"] == 16.5
    assert abs(r["z"] - 1.501304) < 1e-6
    assert abs(r["p_value"] - 0.066639) < 1e-6
    assert abs(r["rank_biserial_r"] + 0.65) < 1e-12
    assert abs(r["cohens_d"] - 1.126234) < 1e-6


def test_kruskal_worked_example(spark):
    groups = {"a": [3, 5, 5, 8, 13], "b": [1, 3, 4, 5], "c": [2, 9, 10]}
    df = spark.createDataFrame([(g, float(x)) for g, xs in groups.items() for x in xs], "g string, x double")
    n, w, wp, h, dfree, p, eps = kruskal_wallis(df)
    assert n == 12 and dfree == 2
    assert abs(h - 2.649852) < 1e-6 and abs(p - 0.265823) < 1e-6 and abs(eps - 0.240896) < 1e-6


def test_folds_balanced_and_label_blind(spark):
    df = spark.range(1003).select(F.col("id"), (F.col("id") % 7).cast("double").alias("label"))
    sizes = [r["count"] for r in with_folds(df).groupBy("fold").count().collect()]
    assert sorted(sizes) in ([200, 200, 201, 201, 201],) and sum(sizes) == 1003


def test_ridge_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 4))
    x[:, 3] = 2.0
    y = x @ np.array([1.0, -2.0, 0.5, 0.0]) + rng.normal(size=200)
    df = spark.createDataFrame([(i, 0, float(y[i]), [float(v) for v in x[i]]) for i in range(200)],
                               "id long, fold int, label double, x array<double>")
    g = fold_gram(df, 4)[0]
    b0, w = ridge_from_gram(g, 1.0)
    mu, sd = x.mean(axis=0), x.std(axis=0)
    live = sd > 0
    z = (x[:, live] - mu[live]) / sd[live]
    ws = np.linalg.solve(z.T @ z + np.eye(live.sum()), z.T @ (y - y.mean()))
    want = np.zeros(4)
    want[live] = ws / sd[live]
    assert np.allclose(w, want, rtol=1e-9) and w[3] == 0.0
    assert math.isclose(b0, y.mean() - mu @ want, rel_tol=1e-9)


def test_hot_block_is_not_expanded_into_all_pairs(spark):
    """One host at one address with 1,500 unrelated made-up names: few candidate pairs."""
    from staylens.operators.near_duplicates import _candidate_pairs, block_keys
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(3, 9))) for _ in range(3000)]
    rows = [(i, 1, 55.95, -3.19, " ".join(rng.sample(words, 4))) for i in range(1500)]
    rows += [(2000 + i, 1, 55.95, -3.19, f"Serviced apartment no. {i}") for i in range(10)]
    named = block_keys(_listings(spark, rows)).select("id", "host_id", "_lat_cell", "_lon_cell", "name")
    cands = _candidate_pairs(named, 0.9)
    assert cands.count() < 0.01 * len(rows) * (len(rows) - 1) / 2
    got = {(r["id_a"], r["id_b"]) for r in cands.filter("id_a >= 2000").collect()}
    assert {(2000 + i, 2000 + j) for i in range(10) for j in range(i + 1, 10)
            if difflib.SequenceMatcher(None, f"Serviced apartment no. {i}",
                                       f"Serviced apartment no. {j}").ratio() >= 0.9} <= got


def test_latest_per_id_with_a_hot_id(spark):
    """Made-up re-scrapes: one id holds most rows, with copies, ties and bad dates."""
    from staylens.operators.dedup import latest_per_id
    rows = [(7, f"2025-09-{d:02d}", f"${100 + d}.00", d) for d in range(1, 29)] * 3
    rows += [(7, "2025-09-28", "$99.00", 5), (7, "not a date", "$1.00", 1), (8, "2025-01-01", "$5.00", 2)]
    df = spark.createDataFrame(rows, "id long, last_scraped string, price string, availability_365 long")
    got = {r["id"]: tuple(r) for r in latest_per_id(df.repartition(6)).collect()}
    assert got[7] == (7, "2025-09-28", "$99.00", 5)
    assert got[8] == (8, "2025-01-01", "$5.00", 2)
    plan = latest_per_id(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan


def test_a_valid_price_wins_on_the_same_day(spark):
    """Made-up re-scrapes of one day: missing, zero, tied and text-ordered prices."""
    from staylens.operators.dedup import latest_per_id
    day = "2025-09-21"
    rows = [(1, day, None, 3), (1, day, "$50.00", 9), (2, day, "$100.00", 1), (2, day, "$99.00", 2),
            (3, day, "$0.00", 1), (3, day, None, 1), (3, day, "$7.00", 5), (3, day, "$7.00", 4), (4, day, "$0.00", 8)]
    df = spark.createDataFrame(rows, "id long, last_scraped string, price string, availability_365 long")
    got = {r.id: (r.price, r.availability_365) for r in latest_per_id(df.repartition(5)).collect()}
    assert got == {1: ("$50.00", 9), 2: ("$99.00", 2), 3: ("$7.00", 4), 4: ("$0.00", 8)}


def test_nights_that_differ_in_unkept_columns_are_one_fact(spark):
    from staylens.operators.warehouse import build_fact_calendar_daily
    rows = [(1, "2025-09-21", "t", "$80.00", 2), (1, "2025-09-21", "t", "$80", 3), (1, "2025-09-22", "f", None, 2), (9, "2025-09-22", "f", None, 2)]
    calendar = spark.createDataFrame(rows, "listing_id long, date string, available string, price string, minimum_nights long")
    fact = build_fact_calendar_daily(calendar, spark.createDataFrame([(1,)], "listing_id long"))
    assert sorted((str(r.date), r.price, r.available) for r in fact.collect()) == [("2025-09-21", 80.0, True), ("2025-09-22", None, False)]
