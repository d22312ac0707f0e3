"""Mined phrases against a count of every run of words."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from staylens.llm import phrases
from staylens.llm.phrases import mine_phrases
from staylens.llm.words import utf8


def brute_force(rows, min_count, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [300, 8 << 20])
def test_phrases_match_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(phrases, "_BYTES_A_ROW", size)
    rng = random.Random(3)
    bits = ["a", "b", "B", "cat", "é", "日本", "new york", "in new york city", "a a a a", ".", ",", "\n", "\t", "  ", "\x0b", "x\xa0y", "-"]
    rows = [(rng.choice(["en", "fr", None, "und", ""]), " ".join(rng.choices(bits, k=rng.randint(0, 30)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("en", "word " * 20_000), ("de", "so gut"), *[("fr", "tel quel, oui tel quel")] * 9]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, id int").repartition(4)
    for top in (7, 2000):
        found = mine_phrases(docs, min_count=5, top=top).collect()
        assert sorted(map(tuple, found)) == brute_force(rows, 5, 5, top)


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([("en", "one two"), ("en", None)], "lang string, text string")
    assert mine_phrases(docs).count() == 0 and mine_phrases(docs.limit(0)).count() == 0


def test_cutting_words_takes_a_few_times_the_memory_of_the_text():
    text = pa.array(["some plain words, one after another. " * 2000] * 50)
    bounds, data = utf8(text)
    tracemalloc.start()
    phrases._words_of(bounds, data, pa.array(["en"] * 50))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 16 * len(data)
