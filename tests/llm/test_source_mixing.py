"""The training mix against a plain water-filling of the tree."""

import random
from collections import defaultdict

import pytest

from staylens.llm.source_mixing import mix_sources


def pour(budget, children):
    """Shares of children given as name: (capacity, weight), by exhausting them one at a time."""
    got, left = dict.fromkeys(children, 0.0), {c: v for c, v in children.items() if v[1] > 0}
    while left and budget > 1e-9:
        rate = budget / sum(w for _, w in left.values())
        full = [c for c, (cap, w) in left.items() if cap <= rate * w + 1e-9]
        for c in full or left:
            got[c] = left[c][0] if full else rate * left[c][1]
        budget -= sum(got[c] for c in full) if full else budget
        left = {c: v for c, v in left.items() if c not in full} if full else {}
    return got


@pytest.mark.parametrize("epochs, share", [(1, 0.5), (3, 0.9), (1, 1.0), (2, 5.0)])
def test_leaves_follow_the_weights(spark, epochs, share):
    rng = random.Random(epochs)
    rows = []
    for i in range(3000):
        lang, source = rng.choice(["en"] * 8 + ["fr", "de"]), rng.choice(["a"] * 5 + ["b", None])
        rows.append((i, "w " * rng.randint(0, 9), lang, source, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, times int")
    weights = {"en": 1.0, "fr": 2.0, "de": 0.0}
    used = mix_sources(docs, [("lang", weights), ("source", {"b": 3.0})], share, epochs).collect()
    has, took, n = defaultdict(int), defaultdict(int), {r[0]: len(r[1].split()) for r in rows}
    for i, _, lang, source, _ in rows:
        has[lang, source] += n[i]
    for r in used:
        took[r.lang, r.source] += n[r.doc_id] * r.times
    caps = {x: sum(v for (a, _), v in has.items() if a == x) * epochs for x in weights}
    top = pour(share * sum(has.values()), {x: (caps[x], weights[x]) for x in weights})
    for lang in weights:
        want = pour(top[lang], {s: (has[lang, s] * epochs, 3.0 if s == "b" else 1.0) for s in ("a", "b", None)})
        for source, tokens in want.items():
            assert tokens - 9 <= took[lang, source] <= tokens + 1e-3
    assert len({r.doc_id for r in used}) == len(used) and all(1 <= r.times <= epochs for r in used)


def test_order_depends_on_the_seed_only(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "repeat('w ', 5) text", "'x' lang")
    pick = lambda d, s: {r.doc_id for r in mix_sources(d, [("lang", {})], 0.3, seed=s).collect()}
    assert pick(docs, 1) == pick(docs.repartition(7), 1) != pick(docs, 2)
    assert len(pick(docs, 1)) == 600


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string"
    assert mix_sources(spark.createDataFrame([], schema), [("lang", {})]).count() == 0
    rows = [(None, None, None)] * 3 + [(1, "", "en"), (2, "a b", "en"), (2, "a b", "en"), (3, "long " * 40_000, None)]
    found = mix_sources(spark.createDataFrame(rows, schema), [("lang", {})], 1.0).collect()
    assert {r.doc_id for r in found} >= {2, 3}


def test_a_branch_counts_only_on_leaves_that_may_give(spark):
    rows = [(i, "w " * 10, lang, source) for i, (lang, source) in enumerate(
        [("en", "barred")] * 10 + [("en", "open")] * 1 + [("fr", "open")] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    used = mix_sources(docs, [("lang", {}), ("source", {"barred": 0.0})], 0.5).collect()
    assert sorted(r.lang for r in used) == ["en"] + ["fr"] * 14  # 155 words are wanted, in texts of ten


def test_other_columns_come_back_unchanged(spark):
    docs = spark.range(50).selectExpr("id doc_id", "'a b' text", "'x' lang", "id _words", "-id _passes", "id row", "1 id")
    found = mix_sources(docs, [("lang", {})], 1.0).collect()
    assert len(found) == 50 and all((r._words, r._passes, r.row, r.id) == (r.doc_id, -r.doc_id, r.doc_id, 1) for r in found)
