"""Ranked documents against scores worked out for every document."""

import math
import random
import re
from collections import Counter

import pytest

from staylens.llm import ranked_search
from staylens.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    found_in = Counter(t for _, c in counted for t in c)
    texts = {}
    for item, text in items:
        if item is not None:
            texts.setdefault(item, set()).update(terms(text))
    out = []
    for item, asked in texts.items():
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in asked if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("held", "step"), [(200, 2), (4_000_000, 512)])
def test_ranks_match_brute_force(spark, monkeypatch, held, step):
    monkeypatch.setattr(ranked_search, "_TERMS_A_ROW", held)
    monkeypatch.setattr(ranked_search, "_RANGES_A_STEP", step)
    monkeypatch.setattr(ranked_search, "_BYTES_A_SLICE", 500)
    monkeypatch.setattr(ranked_search, "_TERMS_A_SEARCH", 100)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "日本", "Tea", "tea", "a_b", "x\xa0y", "٣"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights, k=n))

    docs = [(rng.randint(-50, 5000), text(rng.randint(0, 40))) for _ in range(900)]
    docs += [(None, "w1 w2"), (7000, None), (7001, ""), (7002, "w5 " * 30_000), *[(i, "copy of w7 and w8") for i in range(8000, 8090)], (8000, "copy of w7 and w8")]
    items = [(i, text(rng.randint(1, 25))) for i in range(40)] + [(90, "w7 W8"), (91, None), (92, "..."), (None, "w1"), (5, "more w9"), (93, "unheardof")]
    found = search(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(3),
                   spark.createDataFrame(items, "item_id long, text string"), k=20)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items, 20)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert [r.doc_id for r in search(docs, items).collect()] == [1]
    assert search(docs.limit(0), items).count() == 0 and search(docs, items.limit(0)).count() == 0
