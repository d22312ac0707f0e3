"""Results follow the rows, files and parameters they are made from."""

import datetime
import os
import shutil
from dataclasses import replace

import numpy as np
import pytest

from staylens.config import DEFAULT_CONFIG
from staylens.operators.dedup import drop_exact_copies
from staylens.operators.quality import date_parse_loss
from staylens.plans.refresh import refresh_snapshot
from staylens.plans.regression import inflation_factors
from staylens.plans.snapshot import snapshot
from staylens.sources.sinks import TableStore
from staylens.plans.stats import kruskal_wallis


def test_nulls_in_swapped_columns_are_different_rows(spark):
    rows = [(1, None, "x"), (1, "x", None), (1, "x", "x"), (1, None, "x")]
    assert drop_exact_copies(spark.createDataFrame(rows, "id int, a string, b string"), ["id"]).count() == 3


def test_parse_loss_names_its_columns_and_skips_absent_ones(spark):
    found = date_parse_loss(spark.createDataFrame([("2019-02-29",), ("2019-02-28",), (None,)], "host_since string"))
    assert found.dtypes == [("column_name", "string"), ("n_non_null", "bigint"), ("n_parsed", "bigint"), ("n_lost", "bigint")]
    assert [tuple(r) for r in found.collect()] == [("host_since", 2, 1, 1)]


def test_one_collinear_pair_leaves_the_other_factors(spark):
    x = np.random.default_rng(1).normal(size=(500, 4))
    x[:, 1] = 2 * x[:, 0]
    x[:, 3] += x[:, 2]
    c = x - x.mean(axis=0)
    found = inflation_factors(c.T @ c)
    r = np.corrcoef(x[:, 2], x[:, 3])[0, 1]
    assert found[:2] == [None, None] and found[2] == pytest.approx(1 / (1 - r * r), rel=0.02)


def test_equal_values_have_no_rank_statistic(spark):
    n, w, wp, h, _, p, eps = kruskal_wallis(spark.createDataFrame([(g, 5.0) for g in "aabbb"], "g string, x double"))
    assert (n, w, wp, h, p, eps) == (5, None, None, None, None, None)


def test_new_files_and_parameters_give_new_tables(spark, data_root, tmp_path):
    source = str(tmp_path / "scrape")
    os.mkdir(source)
    for name in ("listings", "calendar", "reviews", "neighbourhoods"):
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{name}.parquet"), os.path.join(source, f"{name}.parquet"))
    before = snapshot(spark, source).raw("reviews").count()
    out = str(tmp_path / "out")
    refresh_snapshot(spark, source, out)
    tenure = TableStore(spark, out).read("listings_master").agg({"host_tenure_years": "max"}).first()[0]
    later = replace(DEFAULT_CONFIG, snapshot_date=DEFAULT_CONFIG.snapshot_date + datetime.timedelta(days=3653))
    refresh_snapshot(spark, source, out, later)
    now = TableStore(spark, out).read("listings_master").agg({"host_tenure_years": "max"}).first()[0]
    assert now == pytest.approx(tenure + 10, abs=0.1)
    shutil.copyfile(os.path.join(data_root, "sf0.01", "reviews.parquet"), os.path.join(source, "reviews.parquet"))
    assert snapshot(spark, source).raw("reviews").count() > before
