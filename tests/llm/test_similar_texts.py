"""The similarity join against every pair compared in plain Python."""

import os
import random
from collections import defaultdict

import pytest

from staylens.llm.similar_texts import _BLOCK, banding, similar_texts


def sequences(text):
    w = (text or "").lower().replace("\n", " ").split(" ")
    w = [x for x in w if x]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(rows):
    """Number of links, and the smallest id that links lead to."""
    sets, links, root = [sequences(t) for _, t in rows], defaultdict(int), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            a, b = sets[i], sets[j]
            if (rows[i][1] or "") == (rows[j][1] or "") or len(a & b) >= 0.8 * len(a | b) and a:
                links[i] += 1
                links[j] += 1
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {rows[i][0]: (rows[find(i)][0], links[i]) for i in range(len(rows))}


def edited(rng, text, changes):
    w = text.split(" ")
    for _ in range(changes):
        w[rng.randrange(len(w))] = f"new{rng.random()}"
    return " ".join(w)


def test_bands_reach_the_wanted_recall():
    bands, rows = banding(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and rows > 3


def test_classes_and_links_match_all_pairs(spark):
    rng, rows = random.Random(3), []
    passage = " ".join(f"p{i}" for i in range(40))
    for k in range(60):
        text = " ".join(f"w{k}x{rng.randint(0, 999)}" for _ in range(rng.choice([3, 30, 200])))
        rows += [(len(rows) + i, t) for i, t in enumerate(
            [text, text, edited(rng, text, 1), edited(rng, text, 3), f"{passage} {text}"])]
    rows += [(1000 + i, t) for i, t in enumerate([None, "", "one", "ONE", "a b", "x " * 30_000])]
    # More near copies than a block holds, all different.
    base = " ".join(f"base{i}" for i in range(400))
    rows += [(2000 + i, edited(rng, base, 2)) for i in range(_BLOCK + 40)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, node string")
    found = similar_texts(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == brute(rows)
    stays = defaultdict(int)
    for r in found:
        stays[r.class_id] += r.stays
    assert set(stays.values()) == {1}


def test_sample_table(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(docs).collect()}
    want = brute([tuple(r) for r in docs.orderBy("doc_id").select("doc_id", "text").collect()])
    assert found == want


@pytest.mark.parametrize("rows, classes", [([], 0), ([(None, None)] * 3, 1), ([(1, "a b c")] * 3 + [(None, "a b c")], 1)])
def test_odd_rows(spark, rows, classes):
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows) and sum(r.stays for r in found) == classes
    assert all(r.n_links == len(rows) - 1 for r in found)
