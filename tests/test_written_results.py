"""Jobs that keep their results write them whole and replace them on a rerun."""

import os

import numpy as np
import pytest

from staylens.operators.bootstrap import poisson_weights, replicate_sums
from staylens.operators.quality import profile_columns
from staylens.sources.sinks import TableStore, results


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_long_texts_that_differ_in_one_byte_are_distinct(spark):
    texts = ["a" * 500, "a" * 499 + "b", "a" * 500, "A" * 500, "a" * 64, "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for approximate in (False, True):
        assert profile_columns(df, "x", approximate=approximate).first()[-1] == 5


def test_replicate_sums_match_their_definition(spark):
    rows = [("a", i, float(i % 7)) for i in range(600)] + [("b", 1, 2.0)]
    df = spark.createDataFrame(rows, "g string, id long, x double")
    got = {(r.g, r.rep): (r.w, r.x) for r in replicate_sums(df.repartition(5), ["g"], ["x"], 50, 1).collect()}
    assert got == {(r.g, r.rep): (r.w, r.x) for r in replicate_sums(df.coalesce(1), ["g"], ["x"], 50, 1).collect()}
    assert len(got) == 100 and all(got["b", k][1] == 2 * got["b", k][0] for k in range(50))
    draws = poisson_weights(np.random.default_rng(0).integers(0, 2**63, 2000, dtype=np.uint64), 500)
    assert abs(draws.mean() - 1) < 0.01 and abs(draws.var() - 1) < 0.01


def test_an_interrupted_write_leaves_the_old_tables(spark, tmp_path):
    """Made-up tables; the second one of the new set fails while it is written."""
    from pyspark.sql import functions as F
    store = TableStore(spark, str(tmp_path))
    store.write({"a": spark.range(3), "b": spark.range(2)})
    broken = spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id").cast("string")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.write({"a": spark.range(5), "b": broken})
    assert store.read("a").count() == 3 and store.read("b").count() == 2
    (tmp_path / "_catalog" / "00000002").write_text('{"a": "a/')  # a pointer cut short
    assert TableStore(spark, str(tmp_path)).read("a").count() == 3
    store.write({"a": spark.range(5)})
    assert store.read("a").count() == 5 and store.read("b").count() == 2
    with pytest.raises(LookupError):
        store.read("c")
