"""Approximate jobs against their exact counterparts and stated error bounds."""

import math
import os

import numpy as np

from staylens.plans import market


def _rank_ok(values, got, p, tol):
    s = np.sort(values)
    n = len(s)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - target) <= max(1, tol * n) for r in ranks)


def test_approx_neighbourhood_quantiles(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    m = market._master(spark, tables)
    from staylens.functions.text import strip_unicode
    groups = {}
    for r in m.select(strip_unicode("neighbourhood_cleansed").alias("g"), "price_clean").collect():
        if r["price_clean"] is not None:
            groups.setdefault(r["g"], []).append(r["price_clean"])
    for r in market.approx_neighbourhood_price_quantiles(spark, tables).collect():
        vals = groups[r["neighbourhood_cleansed"]]
        assert r["n"] == len(vals) and r["min_price"] == min(vals) and r["max_price"] == max(vals)
        for col, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            assert _rank_ok(vals, r[col], p, 0.01), (r["neighbourhood_cleansed"], col)
