"""Placement: equal shares, small moves, and agreement with the table."""

from collections import Counter

import pytest

from staylens.llm.placement import fill_table, place


def test_every_shard_holds_an_equal_share_of_slots():
    names = [f"shard-{i}" for i in range(48)]
    counts = Counter(fill_table(names))
    assert len(counts) == 48 and max(counts.values()) - min(counts.values()) <= 1
    shuffled = names[::-1]
    assert [names[i] for i in fill_table(names, 1009)] == [shuffled[i] for i in fill_table(shuffled, 1009)]


def test_a_shard_that_leaves_moves_little_else():
    names = [f"shard-{i}" for i in range(20)]
    before = [names[i] for i in fill_table(names)]
    after = [names[i] for i in fill_table(names[:-1])]
    moved = sum(a != b for a, b in zip(before, after) if a != names[-1])
    assert moved < 0.1 * len(before)


def test_shares_need_distinct_names_and_a_prime_table():
    for names, slots in ([], 7), (["a", "a"], 7), (["a"], 8), (list("abc"), 2):
        with pytest.raises(ValueError):
            fill_table(names, slots)


def test_rows_are_placed_by_key(spark):
    rows = [(i, "old") for i in range(3000)] + [(5, "x"), (None, None), (None, "y")]
    df = spark.createDataFrame(rows, "doc_id long, shard string")
    names = [f"s{i}" for i in range(7)]
    placed = place(df, "doc_id", names, 1009)
    assert placed.columns == ["doc_id", "shard", "slot"]
    found = placed.collect()
    table = fill_table(names, 1009)
    assert len(found) == len(rows) and all(r.shard == names[table[r.slot]] for r in found)
    assert len({r.shard for r in found if r.doc_id is None}) == len({r.shard for r in found if r.doc_id == 5}) == 1
    assert min(Counter(r.shard for r in found).values()) > 300
    assert place(df.limit(0), "doc_id", names).count() == 0
