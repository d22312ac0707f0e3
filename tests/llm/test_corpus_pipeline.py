"""The corpus pipeline on a sample table: each step keeps whole rows and does its work."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_in_order(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf001)
        assert found.columns == docs.columns
        rows = found.collect()
        assert len({r.doc_id for r in rows}) == len(rows)
        docs = spark.createDataFrame(rows, docs.schema)
        sizes.append(len(rows))
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 100
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert encoded.count() == sizes[-1]


def test_odd_rows_and_extra_columns_pass_every_stage(spark, sf001):
    extra = ["_id", "_node", "row", "_passes", "_words", "domain", "score", "predicted", "held_out", "times_used"]
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "odd", 0), (-2, "", "en", "odd", 0),
                                 (-3, "word " * 50_000, "en", "odd", 250_000)], docs.schema)
    docs = docs.limit(300).union(odd).withColumns({c: F.concat(F.lit(c), "doc_id") for c in extra})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf001)
        assert found.columns == docs.columns
        assert all(r[c] == f"{c}{r.doc_id}" for r in found.collect() for c in extra), name
