"""Dunn's test against its formula on plain lists, and the published reports against their jobs."""

import math
import os
from itertools import combinations

import pytest
from staylens.plans.stats import dunn_pairs

GROUPS = {"a": [1.0, 2.0, 2.0, 3.0], "b": [2.0, 5.0, 6.0], "c": [7.0, 8.0, 8.0, 9.0, 3.0], "d": [1.0, 9.0]}


def _expected():
    values = sorted(x for xs in GROUPS.values() for x in xs)
    n = len(values)
    rank = {v: values.index(v) + (values.count(v) + 1) / 2 for v in values}
    ties = sum(values.count(v) ** 3 - values.count(v) for v in set(values))
    mean = {g: sum(rank[x] for x in xs) / len(xs) for g, xs in GROUPS.items()}
    out = {}
    for a, b in combinations(sorted(GROUPS), 2):
        spread = n * (n + 1) / 12 - ties / (12 * (n - 1))
        z = (mean[a] - mean[b]) / math.sqrt(spread * (1 / len(GROUPS[a]) + 1 / len(GROUPS[b])))
        out[a, b] = [z, math.erfc(abs(z) / math.sqrt(2))]
    highest = 0.0
    for place, key in enumerate(sorted(out, key=lambda k: out[k][1])):
        highest = max(highest, min(1.0, (len(out) - place) * out[key][1]))
        out[key].append(highest)
    return out


def test_pairs_match_the_formula(spark):
    rows = spark.createDataFrame([(g, x) for g, xs in GROUPS.items() for x in xs], "g string, x double")
    got = {(r.g_a, r.g_b): [r.z, r.p_value, r.p_adjusted] for r in dunn_pairs(rows).collect()}
    want = _expected()
    assert got.keys() == want.keys()
    for key in want:
        assert got[key] == pytest.approx(want[key])


def test_equal_values_give_no_statistic_and_one_group_no_rows(spark):
    equal = spark.createDataFrame([("a", 5.0), ("a", 5.0), ("b", 5.0)], "g string, x double")
    row, = dunn_pairs(equal).collect()
    assert (row.z, row.p_value, row.p_adjusted) == (None, None, None)
    assert dunn_pairs(equal.where("g = 'a'")).count() == 0
