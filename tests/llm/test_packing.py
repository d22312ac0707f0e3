"""Packed sequences against the tokenizers library, a plain best fit and the packing laws."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from staylens.llm import packing
from staylens.llm.packing import best_fit, pack_documents

BITS = [" ", "  ", "   ", "a", "E", "the", "\n", "\t", "é", "日本", "🎉", "1", "23", ".", "'s", "\0", "\x1c", "\x85", " \n",
        "<|endoftext|>", "\xa0", "̈", "======", ",", "in", "\r\n", " re'll"]


@pytest.fixture(scope="module")
def model():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices(BITS, k=rng.randint(0, 60)))) for i in range(1500)]
    rows += [(None, "no id"), (9000, None), (9001, ""), (9002, "long word " * 3000), (9003, "0" * 5000), (5, "again"), (5, "again")]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, _node int").repartition(5).cache()


@pytest.mark.parametrize("capacity", [64, 1024])
def test_every_token_has_one_place(docs, model, capacity, monkeypatch):
    monkeypatch.setattr(packing, "_FAN_IN", 2)
    want = defaultdict(int)
    for r in docs.collect():
        ids = np.array(model.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4")
        first = len(ids) % capacity or capacity
        for piece, at in enumerate([0, *range(first, len(ids), capacity)]):
            upto = min(first if piece == 0 else at + capacity, len(ids))
            want[r.doc_id, piece, at, upto - at, zlib.crc32(ids[at:upto].tobytes())] += 1
    found, sequences = defaultdict(int), defaultdict(list)
    for r in pack_documents(docs, capacity=capacity).collect():
        found[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    assert found == want
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= capacity
    total = sum(k[3] * n for k, n in want.items())
    assert len(sequences) <= -(-total // (capacity - 4)) + 1


def test_equal_long_documents_cannot_share(spark):
    rows = spark.range(3000).selectExpr("id doc_id", "repeat(' word', 600) text").repartition(7)
    found = pack_documents(rows)
    assert found.select("sequence_id").distinct().count() == 3000 and found.where("offset <> 0 or length <> 601").count() == 0


def test_empty_table(docs):
    assert pack_documents(docs.limit(0)).count() == 0


def test_groups_are_packed_like_single_items():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.randint(3, 40)
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 60))]
        rooms = []
        for size in sorted(sizes, reverse=True):  # one at a time, into the fullest with room
            fitting = [r for r in rooms if r >= size]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else capacity) - size)
        groups = best_fit({s: sizes.count(s) for s in sizes}, capacity)
        assert sorted(capacity - fill for n, fill, _ in groups for _ in range(n)) == sorted(rooms)
        placed = sorted((size, item + k) for n, _, held in groups for size, item, _ in held for k in range(n))
        assert placed == sorted((s, k) for s in set(sizes) for k in range(sizes.count(s)))
