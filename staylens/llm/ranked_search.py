"""Ranked search for words over a grid of terms and documents, kept as K2-treaps.

Each row of a written index covers some thousand documents.  Their grid of
terms and documents is a quadtree of which only occupied cells are stored, as
four bits for each cell's quarters and the highest impact in the cell, told as
its difference from the parent's.  A search follows the rows of all its terms
down together: the range of documents that could hold the highest score is
halved first, and ranges that cannot reach the best found are never opened.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.words import hash_bytes, hash_spans, lower_case, utf8
from staylens.session import materialize

_BYTES_A_SLICE = 1 << 22
_TERMS_A_ROW = 4_000_000
_TERMS_A_SEARCH = 2_000_000
_RANGES_A_STEP = 512
_APART = np.ones(256, bool)  # bytes that part terms: ASCII but letters and digits
_APART[0x80:] = _APART[ord("0"):ord("9") + 1] = _APART[ord("A"):ord("Z") + 1] = _APART[ord("a"):ord("z") + 1] = False
_BITS = np.array([bin(m).count("1") for m in range(16)], np.uint8)
_BELOW = np.array([[bin(m & ((1 << q) - 1)).count("1") for q in range(4)] for m in range(16)], np.uint8)

_INDEX = "ids binary, terms binary, found_in binary, cells long, leaves long, quarters binary, drops binary"


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, number of terms of each text, and all terms' hashes, some texts at a time."""
    offsets, data = utf8(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + _BYTES_A_SLICE, "right")) - 1
        last = min(max(last, first + 1), len(column))
        bounds, part = offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        inside = ~_APART[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        at = bounds[:-1][bounds[:-1] < len(part)]
        begins[at] = inside[at]
        starts = np.flatnonzero(begins)
        hashes = (hash_spans(hash_bytes(lower_case(part[inside])), (np.cumsum(inside) - 1)[starts])
                  if len(starts) else np.zeros(0, np.uint64))
        yield first, np.diff(np.searchsorted(starts, bounds)), hashes
        first = last


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero before each of the lower 32 bits."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def _depths(terms: int, documents: int) -> tuple[int, int]:
    return max(terms - 1, 0).bit_length(), max(documents - 1, 0).bit_length()


def _index_row(ids: np.ndarray, n: np.ndarray, hashes: np.ndarray, documents: int, terms: int) -> pa.RecordBatch:
    """The treap of some documents; ``documents`` and ``terms`` are those of the whole table."""
    order = np.argsort(ids, kind="stable")
    column = np.empty(len(ids), np.int64)
    column[order] = np.arange(len(ids))
    different, term = np.unique(hashes, return_inverse=True)
    cell, times = np.unique(term * len(ids) + np.repeat(column, n), return_counts=True)
    term, column = cell // len(ids), cell % len(ids)
    length = 50 + 50 * n[order] * documents // terms
    impact = 1_000_000_000 * times // (1000 * times + 20 * length[column])
    # Frequent terms share cells with frequent ones, and cells of rare terms stay empty.
    found_in = np.bincount(term, minlength=len(different))
    by_count = np.argsort(-found_in, kind="stable")
    row = np.empty(len(different), np.int64)
    row[by_count] = np.arange(len(different))
    down, across = _depths(len(different), len(ids))
    both = min(down, across)
    low = (1 << both) - 1
    row, high = row[term], row[term] >> both if down > across else column >> both
    key = (high.astype(np.uint64) << np.uint64(2 * both)) | (_spread(row & low) << np.uint64(1)) | _spread(column & low)
    order = np.argsort(key)
    key, top = key[order], impact[order]
    quarters, drops = [], []
    for level in range(max(down, across)):
        bits = np.uint64(2 if level < both else 1)
        parent = key >> bits
        at = np.flatnonzero(np.diff(parent, prepend=~parent[:1]) != 0)
        quarters.append(np.bitwise_or.reduceat(np.left_shift(1, (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)), at).astype(np.uint8))
        highest = np.maximum.reduceat(top, at)
        drops.append((np.repeat(highest, np.diff(np.append(at, len(key)))) - top).astype(np.uint32))
        key, top = parent[at], highest
    drops.append(top.astype(np.uint32))
    drops = np.concatenate(drops[::-1])
    pack = lambda a: pa.array([pa.compress(a.tobytes(), codec="zstd", asbytes=True)])
    return pa.RecordBatch.from_arrays(
        [pa.array([np.sort(ids).tobytes()]), pa.array([different[by_count].tobytes()]),
         pa.array([found_in[by_count].astype(np.uint32).tobytes()]), pa.array([len(drops)]), pa.array([len(order)]),
         pack(np.concatenate([np.zeros(0, np.uint8), *quarters[::-1]])), pack(drops)],
        ["ids", "terms", "found_in", "cells", "leaves", "quarters", "drops"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """Write the index of all texts; returns it and the number of documents with a term."""
    docs = docs.where(docs[id_col].isNotNull()).select(docs[id_col].cast("long"), docs[text_col])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.concatenate([np.zeros(0, np.int64), *(n for _, n, _ in _terms(batch.column(1)))])
            yield pa.RecordBatch.from_pydict({"documents": [int((n > 0).sum())], "terms": [int(n.sum())]})

    total = docs.mapInArrow(count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    documents, terms = total[0] or 0, total[1] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, n, hashes in _terms(batch.column(1)):
                if len(hashes):
                    waiting.append((ids[first:first + len(n)][n > 0], n[n > 0], hashes))
                    held += len(hashes)
                if held >= _TERMS_A_ROW:
                    yield _index_row(*map(np.concatenate, zip(*waiting)), documents, terms)
                    waiting, held = [], 0
        if waiting:
            yield _index_row(*map(np.concatenate, zip(*waiting)), documents, terms)

    return materialize(docs.mapInArrow(build, _INDEX)), documents


class _Treap:
    """One row of the index, unpacked; ``top`` holds the highest impact in each cell, by level from the root."""

    def __init__(self, batch: pa.RecordBatch, k: int):
        def unpack(name: str, kind: type, n: int) -> np.ndarray:
            data = batch.column(name)[k].as_buffer()
            return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, codec="zstd"), kind)

        self.ids = np.frombuffer(batch.column("ids")[k].as_buffer(), np.int64)
        self.terms = np.frombuffer(batch.column("terms")[k].as_buffer(), np.uint64)
        cells, leaves = (batch.column(name)[k].as_py() for name in ("cells", "leaves"))
        quarters, drops = unpack("quarters", np.uint8, cells - leaves), unpack("drops", np.uint32, cells)
        self.down, self.across = _depths(len(self.terms), len(self.ids))
        self.quarters, self.first, self.top = [], [], [drops[:1].astype(np.int64)]
        at, size = 0, 1
        for _ in range(max(self.down, self.across)):
            mask = quarters[at:at + size]
            n, at = _BITS[mask], at + size
            ends = np.cumsum(n, dtype=np.int64)
            size = int(ends[-1])
            self.quarters.append(mask)
            self.first.append(ends - n)
            self.top.append(np.repeat(self.top[-1], n) - drops[at:at + size])

    def search(self, rows: np.ndarray, weights: np.ndarray, best: _Best) -> None:
        """Add the documents that rank among the ``best`` for terms in ``rows`` with their ``weights``."""
        levels = len(self.top) - 1
        # A heap of groups of document ranges of one level, by their highest bound; each range
        # has its number on the level, its bound and, for every term that may occur, its cell.
        waiting, made = [], 0

        def add(level: int, ranges: np.ndarray, owner: np.ndarray, term: np.ndarray, cell: np.ndarray) -> None:
            nonlocal made
            bound = np.zeros(len(ranges), np.int64)
            if len(term) * 24_000_000_000 < 1 << 53:  # doubles hold such sums exactly
                bound = np.bincount(owner, weights[term] * self.top[level][cell], len(ranges)).astype(np.int64)
            else:
                np.add.at(bound, owner, weights[term] * self.top[level][cell])
            if level == levels:
                best.add(bound, self.ids[ranges])
                return
            order = np.argsort(-bound, kind="stable")
            group = np.empty(len(order), np.int64)
            group[order] = np.arange(len(order)) // _RANGES_A_STEP
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order)) % _RANGES_A_STEP
            for g in range(-(-len(order) // _RANGES_A_STEP)):
                chosen = order[g * _RANGES_A_STEP:(g + 1) * _RANGES_A_STEP]
                held = group[owner] == g if len(order) > _RANGES_A_STEP else slice(None)
                made += 1
                heapq.heappush(waiting, (-int(bound[chosen[0]]), made, level, ranges[chosen], bound[chosen],
                                         place[owner[held]], term[held], cell[held]))

        add(0, np.zeros(1, np.int64), np.zeros(len(rows), np.int64), np.arange(len(rows)), np.zeros(len(rows), np.int64))
        while waiting:
            bound, _, level, ranges, bounds, owner, term, cell = heapq.heappop(waiting)
            if -bound < best.least:
                return
            left = levels - level - 1  # halvings that remain below the next level
            split_rows, split_columns = left < self.down, left < self.across
            width = min(left + 1, self.across)
            open_ = best.can_hold(bounds, self.ids[ranges << width])
            held = open_[owner]
            owner, term, cell = (np.cumsum(open_) - 1)[owner[held]], term[held], cell[held]
            ranges, mask = ranges[open_], self.quarters[level][cell]
            row_half = rows[term] >> left & 1 if split_rows else np.zeros(len(term), np.int64)
            found = []
            for half in range(2 if split_columns else 1):
                quarter = 2 * row_half + half if split_columns and split_rows else row_half + half
                there = np.flatnonzero(mask >> quarter & 1)
                found.append((owner[there] + half * len(ranges), term[there],
                              self.first[level][cell[there]] + _BELOW[mask[there], quarter[there]]))
            owner, term, cell = map(np.concatenate, zip(*found))
            ranges = np.concatenate([2 * ranges, 2 * ranges + 1]) if split_columns else ranges
            used = np.bincount(owner, minlength=len(ranges)) > 0
            if used.any():
                add(level + 1, ranges[used], (np.cumsum(used) - 1)[owner], term, cell)


class _Best:
    """The ``k`` documents with the highest scores above 0 so far, equal scores by ascending id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.least, self.last = k, np.zeros(0, np.int64), np.zeros(0, np.int64), 1, None

    def can_hold(self, bound: np.ndarray, id_: np.ndarray) -> np.ndarray:
        return bound >= self.least if self.last is None else (bound > self.least) | ((bound == self.least) & (id_ <= self.last))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        able = self.can_hold(scores, ids)
        scores, ids = np.concatenate([self.scores, scores[able]]), np.concatenate([self.ids, ids[able]])
        order = np.lexsort([ids, -scores])[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least, self.last = int(self.scores[-1]), int(self.ids[-1])


def _searched(index: DataFrame, documents: int, items: dict[int, np.ndarray], k: int) -> DataFrame:
    """The best of each task's documents for each item, given by its terms."""
    asked = np.unique(np.concatenate(list(items.values())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, n in zip(batch.column(0), batch.column(1)):
                terms, n = np.frombuffer(terms.as_buffer(), np.uint64), np.frombuffer(n.as_buffer(), np.uint32)
                at = np.flatnonzero(np.isin(terms, asked))
                yield pa.RecordBatch.from_pydict({"term": np.searchsorted(asked, terms[at]), "n": n[at].astype(np.int64)})

    found_in = np.zeros(len(asked), np.int64)
    for term, n in (index.select("terms", "found_in").mapInArrow(count, "term long, n long")
                    .groupBy("term").agg(F.sum("n")).collect()):  # no more than the items have terms
        found_in[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in found_in.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: _Best(k) for item in items}
        for batch in batches:
            for row in range(len(batch)):
                treap = _Treap(batch, row)
                where = np.flatnonzero(np.isin(treap.terms, asked))
                where = where[np.argsort(treap.terms[where])]
                known = treap.terms[where]
                for item, terms in items.items():
                    at = np.minimum(np.searchsorted(known, terms), len(known) - 1) if len(known) else np.zeros(0, np.int64)
                    there = known[at] == terms if len(known) else np.zeros(len(terms), bool)
                    weights = weight[np.searchsorted(asked, terms[there])]
                    rows = where[at[there]]
                    if weights.any():
                        treap.search(rows[weights > 0], weights[weights > 0], best[item])
        for item, found in best.items():
            yield pa.RecordBatch.from_pydict({"item": np.full(len(found.ids), item), "id": found.ids, "score": found.scores})

    return index.drop("found_in").mapInArrow(run, "item long, id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", item_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """The ``k`` documents that rank highest for the terms of each item.

    Terms are runs of ASCII letters and digits and of all other characters,
    with A-Z in lower case.  A document's score is the sum, over the item's
    different terms, of the term's rarity times its saturated count, both
    rounded down to integers.  Only scores above 0 count; equal ones rank by
    ascending id.  Rows of one item count as one text.  Rows without an id take
    no part, null texts have no terms, repeated rows of a document each have a
    rank, and other columns are ignored.  Without documents or items there are
    no rows.

    Returns ``item_col``, ``rank``, ``id_col`` and ``score``.  Items come to the
    driver a few million terms at a time.
    """
    index, documents = build_index(docs, id_col, text_col)
    found, waiting, held = [], {}, 0

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, hashes in _terms(batch.column(1)):
                parts = np.split(hashes, np.cumsum(n)[:-1])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(n)),
                                                  pa.array([np.unique(p).tobytes() for p in parts], pa.binary())], ["item", "terms"])

    one_each = (items.where(items[item_col].isNotNull()).select(items[item_col].cast("long"), items[text_col])
                .mapInArrow(terms, "item long, terms binary").groupBy("item").agg(F.collect_set("terms").alias("terms")))
    for row in one_each.toLocalIterator():
        waiting[row.item] = np.unique(np.concatenate([np.frombuffer(t, np.uint64) for t in row.terms]))
        held += len(waiting[row.item])
        if held >= _TERMS_A_SEARCH:
            found.append(_searched(index, documents, waiting, k))
            waiting, held = {}, 0
    if held:
        found.append(_searched(index, documents, waiting, k))
    ranked = found[0] if found else docs.sparkSession.createDataFrame([], "item long, id long, score long")
    for more in found[1:]:
        ranked = ranked.union(more)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
