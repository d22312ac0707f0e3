"""Line rules against counts made word by word in plain Python."""

import os
import re
from collections import Counter

import pytest

from staylens.llm import line_rules
from staylens.llm.line_rules import apply_rules
from staylens.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "a b a b a b a b", "x\n\nx\n x\nX\nx", "é #1 *\n日本 & é #1 *",
       "a\xa0b c\x0bd\x1ce", "same line\r\nsame line\nsame line", "w " * 60, "z" * 5000 + " end"]


def expected(text):
    found = WORD.findall(text or "")
    spans = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    count = Counter(spans)
    covered = {i + k for i, s in enumerate(spans) if count[s] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_match_plain_counts(spark, sf001):
    texts = [r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(300).collect()]
    rows = [(i, t, f"host{i % 3}", True) for i, t in enumerate(ODD + texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept boolean")
    for r in apply_rules(docs).collect():
        want = expected(rows[r.doc_id][1])
        assert tuple(r)[1:6] == want, rows[r.doc_id][1]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed)


def words(seed, n):
    return " ".join(f"w{seed}x{k}" for k in range(n))


def test_frequent_lines_go_and_depleted_documents_with_them(spark):
    menu = words("menu", 60)
    rows = [(i, f"{menu}\n{words(i, 80)}", "a") for i in range(20)]
    rows += [(100 + i, f"{menu.upper()}\nshort {i} tail", "a") for i in range(5)]
    rows += [(200, f"{menu}\nshort tail", "b")]  # the line is rare on this host
    rows += [(300 + i, words("copy", 70) + "\n" + words("more", 70), None) for i in range(30)]
    found = {r.doc_id: r for r in apply_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), limit=10).collect()}
    assert all(found[i].kept and found[i].words_left == 80 for i in range(20))
    assert not any(found[100 + i].kept for i in range(5)) and found[100].words_left == 3
    assert found[200].kept
    assert all(found[300 + i].kept for i in range(30))  # copies of one text are one document


def test_frequent_lines_are_cut_from_the_texts_of_small_hosts(spark):
    menu = words("menu", 20)
    rows = [(i, f"{menu}\n\n{words(i, 80)}\n{menu.upper()}\n", "a" if i < 90 else None) for i in range(100)] + [(100, None, "a")]
    found = apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for r in found:  # ten documents without a host are too few to call a line frequent
        assert r.text == (f"\n{words(r.doc_id, 80)}\n" if r.doc_id < 90 else rows[r.doc_id][1])
        assert r.words_left == len(WORD.findall(r.text or ""))


def test_documents_that_share_several_lines_count_each(spark):
    menu = "\n".join(words(f"menu{k}", 5) for k in range(8))
    rows = [(i, f"{menu}\n{words(i, 80)}", "a") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert [r.words_left for r in apply_rules(docs, limit=11).collect()] == [80] * 12
    assert [r.words_left for r in apply_rules(docs, limit=12).collect()] == [120] * 12


@pytest.mark.parametrize("rows", [[], [(None, None, None), (None, None, None)], [(1, "a b", "h")] * 3])
def test_empty_null_and_repeated_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = apply_rules(docs).collect()
    assert len(found) == len(rows) and not any(r.kept for r in found)


def test_stored_figures_do_not_hold_the_texts(spark, monkeypatch):
    stored = []

    def remember(df):
        stored.append(materialize(df))
        return stored[-1]

    monkeypatch.setattr(line_rules, "materialize", remember)
    docs = spark.createDataFrame([(i, words(i % 3, 60), "a") for i in range(9)], "doc_id long, text string, source string")
    assert {r.text for r in apply_rules(docs).collect()} == {words(k, 60) for k in range(3)}
    assert all("text" not in df.columns and df.count() == 3 for df in stored)
