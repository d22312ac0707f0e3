"""Quality and toxicity scores: held-out accuracy, and odd tables."""

import os
import random

import pytest

from staylens.llm.compression_quality import score_quality
from staylens.llm.toxicity import ToxicWords, _grams, score_toxicity


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels")]


@pytest.mark.parametrize("score, label, least", [(score_quality, "quality", (0.9, 0.97)),
                                                 (score_toxicity, "toxic", (0.95, 0.88))])
def test_accuracy_on_labels_that_were_not_learned(tables, score, label, least):
    docs, labels = tables
    found = score(docs, labels)
    assert found.columns[:len(docs.columns)] == docs.columns
    rows = found.where("held_out").join(labels, "doc_id").select(label, "predicted").collect()
    for value in (0, 1):
        right = [r.predicted == value for r in rows if r[label] == value]
        assert sum(right) / len(right) > least[value]


@pytest.mark.parametrize("score, default", [(score_quality, 1.0), (score_toxicity, 0.0)])
def test_odd_rows_and_missing_labels(spark, score, default):
    rng = random.Random(5)
    names = ["red", "green", "blue", "stone", "water", "light"]
    rows = [(i, " ".join(rng.choices(names if (i % 2) else ["zzkra", "zzkro", "qx"], k=60)), "x") for i in range(300)]
    rows += [(None, None, "x"), (None, "", "x"), (7, "word " * 50_000, "x"), (7, "日本 #", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    known = [(i, i % 2, 1 - i % 2) for i in range(250)] + [(None, 1, 0), (9, None, None), (9, 1, 0)]
    labels = spark.createDataFrame(known, "doc_id long, quality int, toxic int")
    found = score(docs, labels)
    got = found.collect()
    assert len(got) == len(rows) and dict(found.dtypes)["score"] == "double"
    assert all(0 <= r.score <= 1 and r.held_out is not None for r in got)
    new = [r for r in got if r.doc_id is not None and 250 <= r.doc_id]
    good = default == 1.0
    assert all(r.predicted == (r.doc_id % 2 if good else 1 - r.doc_id % 2) for r in new)
    assert {r.score for r in score(docs, labels.limit(0)).collect()} == {default}
    assert score(docs.limit(0), labels).count() == 0


def test_abuse_with_a_new_ending_is_told_by_its_stem():
    # Invented words stand for abuse.
    counts = {}
    for word, ordinary, toxic in (("water", 500, 60), ("stone", 400, 50), ("grumpfel", 0, 20), ("grumpfox", 0, 9)):
        for gram in _grams(word):
            a, b = counts.get(gram, (0, 0))
            counts[gram] = a + ordinary, b + toxic
    model = ToxicWords([(g, a, b) for g, (a, b) in counts.items()])
    assert model.word("grumpfish") > 2 > abs(model.word("water"))
