"""The word model against the same formulas over plain Python counts."""

import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staylens.llm import language_model
from staylens.llm.language_model import _discounts, score_texts


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + ["<end>"]


def plain_scores(train, texts):
    single, triples = Counter(), Counter()
    for t in train:
        found = tokens(t)
        single.update(found)
        triples.update(zip(["<start>", "<start>", *found], ["<start>", *found], found))
    pairs, longer = Counter((v, w) for _, v, w in triples), defaultdict(Counter)
    for (u, v, w), n in triples.items():
        longer[u, v][w] = n
    before, after = Counter(w for _, w in pairs), defaultdict(Counter)
    for (v, w), n in pairs.items():
        after[v][w] = n
    d3 = _discounts([sum(n == k for n in triples.values()) for k in (1, 2, 3, 4)])
    d2 = _discounts([sum(n == k for n in pairs.values()) for k in (1, 2, 3, 4)])
    d1 = _discounts([sum(n == k for n in before.values()) for k in (1, 2, 3, 4)])
    spare = sum(d1[min(n, 3)] for n in before.values()) / (len(single) + 1)

    def share(w):
        return (max(before[w] - d1[min(before[w], 3)], 0) + spare) / len(pairs)

    # All words and one unknown word share everything.
    assert abs(sum(map(share, single)) + share("?") - 1) < 1e-9
    totals = [{v: (sum(n.values()), sum(d[min(x, 3)] for x in n.values())) for v, n in counts.items()}
              for counts, d in ((after, d2), (longer, d3))]

    def mixed(n, d, context, lower):
        total, rest = context
        return (max(n - d[min(n, 3)], 0) + rest * lower) / total if total else lower

    out, n_train = [], sum(single.values())
    for t in texts:
        found, base, full = tokens(t), 0.0, 0.0
        for u, v, w in zip(["<start>", "<start>", *found], ["<start>", *found], found):
            base += math.log10((single[w] + 1) / (n_train + len(single) + 1))
            lower = mixed(pairs[v, w], d2, totals[0].get(v, (0, 0)), share(w))
            full += math.log10(mixed(triples[u, v, w], d3, totals[1].get((u, v), (0, 0)), lower))
        out.append((len(found), sum(single[w] > 0 for w in found), n_train, base, full))
    return out


def test_scores_match_plain_counts(spark, sf001):
    rows = [(r.doc_id, r.text, 1) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    rows += [(-1, None, 1), (-2, "", 1), (-3, "Word " * 30_000, 1), (-3, "İ ÄÖ\x1ca", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(5)
    found = {(r.doc_id, r.n_tokens): r for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    want = plain_scores([t for i, t, _ in rows if i % 3], [t for _, t, _ in rows])
    for (i, _, _), w in zip(rows, want):
        assert tuple(found[i, w[0]])[1:6] == pytest.approx(w, rel=1e-9)


def test_several_shards_score_as_one(spark, sf001, monkeypatch):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    one = dict(score_texts(docs, F.col("doc_id") % 3 != 0).select("doc_id", "score").collect())
    monkeypatch.setattr(language_model, "_CHARS_A_SHARD", 700_000)
    many = dict(score_texts(docs, F.col("doc_id") % 3 != 0).select("doc_id", "score").collect())
    assert many == pytest.approx(one, rel=1e-9)


def test_tables_without_texts_or_training(spark):
    docs = spark.createDataFrame([(None, None), (1, "a b")], "doc_id long, text string")
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert {(r.n_tokens, r.n_known, r.score) for r in score_texts(docs, F.lit(False)).collect()} == {(1, 0, 0.0), (3, 0, 0.0)}
