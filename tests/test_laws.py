"""Identities between jobs and a pandas re-computation of a tie-heavy rank test."""

import math
import os

import numpy as np
import pytest

from staylens.plans import market, stats


def test_superhost_rating_test_matches_pandas(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    m = market._master(spark, tables).select("host_is_superhost", "review_scores_rating").toPandas()
    m = m[m["host_is_superhost"].isin(["t", "f"]) & m["review_scores_rating"].notna()]
    ranks = m["review_scores_rating"].rank(method="average")
    a = m["host_is_superhost"] == "t"
    na, nb = int(a.sum()), int((~a).sum())
    u = ranks[a].sum() - na * (na + 1) / 2
    counts = m["review_scores_rating"].value_counts().to_numpy(dtype=float)
    t = (counts ** 3 - counts).sum()
    n = na + nb
    z = (u - na * nb / 2 - 0.5) / math.sqrt(na * nb / 12 * (n + 1 - t / (n * (n - 1))))
    r = stats.hypothesis_superhost_rating(spark, tables).first()
    assert (r["n_a"], r["n_b"]) == (na, nb)
    assert abs(r["u_statistic"] - u) < 1e-9 and abs(r["z"] - z) < 1e-9
    assert abs(r["p_value"] - 0.5 * math.erfc(z / math.sqrt(2))) < 1e-12
    xa = m.loc[a, "review_scores_rating"].to_numpy()
    xb = m.loc[~a, "review_scores_rating"].to_numpy()
    pooled = math.sqrt(((na - 1) * xa.var(ddof=1) + (nb - 1) * xb.var(ddof=1)) / (n - 2))
    assert abs(r["cohens_d"] - (xa.mean() - xb.mean()) / pooled) < 1e-9
    za = np.abs(xa - np.median(xa))
    zb = np.abs(xb - np.median(xb))
    zbar = np.concatenate([za, zb]).mean()
    w = (n - 2) * (na * (za.mean() - zbar) ** 2 + nb * (zb.mean() - zbar) ** 2) / (
        ((za - za.mean()) ** 2).sum() + ((zb - zb.mean()) ** 2).sum())
    assert abs(r["levene_w"] - w) < 1e-9 * max(1.0, w)
