"""Set-oriented mining of phrases whose words keep company.

Occurrences are kept as written relations in the order of the text, each row
holding those of a few megabytes.  A relation of phrases is joined with itself
at adjacent places of a piece, which gives phrases one word longer; these are
counted over all texts, and only occurrences of frequent ones are kept for the
next length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.words import lower_case, utf8
from staylens.session import materialize

_BYTES_A_ROW = 8 << 20
_PAIRS_A_BATCH = 1 << 16
_BUCKETS = 64
_BLANK, _PIECE_END = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = _PIECE_END

#: Occurrences in text order.  ``phrases`` are indices of ``ids`` (before words have ids, of
#: ``words``); ``gaps`` are the distances of their places, 1 only within a piece.
_WORDS = ("block long, phrases binary, gaps binary, words array<struct<code: int, lang: string, word: string, n: long>>")
_PHRASES = "block long, phrases binary, gaps binary, ids array<long>"


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 24
    for batch in batches:
        lang, text = batch.columns
        offsets, data = utf8(text)
        first = 0
        while first < len(text):
            last = int(np.searchsorted(offsets, offsets[first] + _BYTES_A_ROW, "right")) - 1
            last = min(max(last, first + 1), len(text))
            found = _words_of(offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]],
                              lang.slice(first, last - first))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *found], ["block", "phrases", "gaps", "words"])
                block += 1
            first = last


def _words_of(bounds: np.ndarray, data: np.ndarray, lang: pa.Array) -> list[pa.Array] | None:
    kind = _KIND[data]
    inside = kind == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = bounds[:-1][bounds[:-1] < len(data)]
    begins[at] = inside[at]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return None
    # Numbers are kept for each word, never for each byte, which would take eight times the text.
    firsts = np.append(0, np.cumsum(np.add.reduceat(inside, starts, dtype=np.int64)))
    text = (np.searchsorted(bounds, starts, "right") - 1).astype(np.int32)
    piece = np.searchsorted(np.flatnonzero(kind == _PIECE_END), starts).astype(np.int32)
    gaps = np.full(len(starts), 2, np.uint8)
    gaps[1:][(piece[1:] == piece[:-1]) & (text[1:] == text[:-1])] = 1
    del kind, begins, piece
    word = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(firsts), pa.py_buffer(lower_case(data[inside]))).dictionary_encode()
    langs = lang.dictionary_encode()
    key = langs.indices.to_numpy()[text].astype(np.int64) * len(word.dictionary) + word.indices.to_numpy()
    different, phrases, n = np.unique(key, return_inverse=True, return_counts=True)
    group = pa.StructArray.from_arrays(
        [pa.array(np.arange(len(n), dtype=np.int32)), langs.dictionary.take(pa.array(different // len(word.dictionary))).cast(pa.string()),
         word.dictionary.take(pa.array(different % len(word.dictionary))).cast(pa.string()), pa.array(n)], ["code", "lang", "word", "n"])
    return [pa.array([phrases.astype(np.int32).tobytes()]), pa.array([gaps.tobytes()]),
            pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), group)]


def _relation(batch: pa.RecordBatch, k: int) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(batch.column("phrases")[k].as_buffer(), np.int32),
            np.frombuffer(batch.column("gaps")[k].as_buffer(), np.uint8))


def _joined(phrases: np.ndarray, gaps: np.ndarray, different: int) -> tuple[np.ndarray, ...]:
    """Merge-join a relation with itself at adjacent places.

    Returns where the longer phrases begin, the different pairs of phrases, and
    the pair at each of these places.
    """
    at = np.flatnonzero(gaps[1:] == 1)
    return at, *np.unique(_pairs(phrases, gaps, different), return_inverse=True)


def _pairs(phrases: np.ndarray, gaps: np.ndarray, different: int) -> np.ndarray:
    """The pair of phrases at each adjacent place, as one number."""
    adjacent = gaps[1:] == 1
    pairs = phrases[:-1][adjacent].astype(np.int64)
    pairs *= different
    pairs += phrases[1:][adjacent]
    return pairs


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            ids = batch.column("ids")[k].values.to_numpy()
            pairs, n = np.unique(_pairs(*_relation(batch, k), len(ids)), return_counts=True)
            for first in range(0, len(n), _PAIRS_A_BATCH):
                some = pairs[first:first + _PAIRS_A_BATCH]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(some), batch.column("block")[k].as_py())),
                     pa.array(np.arange(first, first + len(some), dtype=np.int32)),
                     pa.array(ids[some // len(ids)]), pa.array(ids[some % len(ids)]), pa.array(n[first:first + len(some)])],
                    ["block", "code", "head", "tail", "n"])


def _keep(batch: pa.RecordBatch, k: int, phrases: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """A row with the occurrences whose phrase is among the frequent ones that the batch's row ``k`` names."""
    frequent = batch.column("frequent")[k].values
    code, ids = (frequent.field(name).to_numpy() for name in ("code", "id"))
    new = np.full(int(max(phrases.max(initial=0), code.max(initial=0))) + 1, -1, np.int32)
    new[code] = np.arange(len(code))
    kept = np.flatnonzero(new[phrases] >= 0)
    gaps = np.minimum(np.diff(place[kept], prepend=-2), 2).astype(np.uint8)
    return pa.RecordBatch.from_arrays(
        [batch.column("block").slice(k, 1), pa.array([new[phrases[kept]].tobytes()]), pa.array([gaps.tobytes()]),
         pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(ids))], ["block", "phrases", "gaps", "ids"])


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            phrases, gaps = _relation(batch, k)
            yield _keep(batch, k, phrases, np.cumsum(gaps, dtype=np.int64))


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            phrases, gaps = _relation(batch, k)
            at, _, pairs = _joined(phrases, gaps, len(batch.column("ids")[k].values))
            yield _keep(batch, k, pairs, np.cumsum(gaps, dtype=np.int64)[at])


def _changed(relation: DataFrame, change: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Apply ``change`` to one row at a time, so that a worker never holds all rows of its task."""
    return relation.groupBy("block").applyInArrow(
        lambda row: pa.Table.from_batches(change(iter(row.to_batches()))), _PHRASES)


def _by_block(occurring: DataFrame, frequent: DataFrame, keys: list[str]) -> DataFrame:
    """The frequent phrases of each row of a relation; none has more than the row has occurrences."""
    return occurring.join(frequent, keys).groupBy("block").agg(F.collect_list(F.struct("code", "id")).alias("frequent"))


def _best_cut(a: str, n: str) -> Column:
    """The cut of a phrase with the lowest score, the first of equals: ``score``, ``cut``, ``l`` and ``r``."""
    return F.expr(f"""array_min(transform(sequence(1, size(heads)), k -> struct(
        (cast(1000 as decimal(4, 0)) * cast({a} as decimal(15, 0)) * cast({n} as decimal(17, 0)))
            div (cast(heads[k - 1] as decimal(18, 0)) * cast(tails[k - 1] as decimal(18, 0))) as score,
        k as cut, heads[k - 1] as l, tails[k - 1] as r)))""")


def mine_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more than their parts would by chance.

    A-Z are lower-cased; texts are split into pieces at ``.,;:!?`` and line
    ends, and those into words at spaces and tabs.  Candidates have 2 to
    ``longest`` words and occur ``min_count`` times within pieces.  A
    candidate's score is 1000 * a * n / (l * r), rounded down, for its own
    count a, all words n and the counts l and r of the two parts it is cut
    into, at the cut where that is lowest.  A candidate inside a longer one that
    occurs as often is left out.

    A null text counts as empty and a null language as ``und``.  Repeated rows
    count each time, other columns are ignored, and an empty table gives no
    rows.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    relation = materialize(docs.select(F.coalesce(docs[lang_col], F.lit("und")), docs[text_col]).mapInArrow(_read_words, _WORDS))
    words = relation.select("block", F.inline("words"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = materialize(words.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
                           .withColumn("id", F.monotonically_increasing_id()))
    relation = materialize(_changed(relation.select("block", "phrases", "gaps").join(
        _by_block(words, frequent, ["lang", "word"]), "block"), _keep_words))
    none = F.array().cast("array<long>")
    shorter = frequent.select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "a",
                              none.alias("heads"), none.alias("tails"))
    candidates = []
    for length in range(2, longest + 1):
        pairs = relation.mapInArrow(_count_pairs, "block long, code int, head long, tail long, n long")
        frequent = materialize(pairs.groupBy("head", "tail").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
                               .withColumn("id", F.monotonically_increasing_id()))
        parts = shorter.select("id", "lang", "phrase", "last", "a", "heads", "tails")
        longer = materialize(frequent.alias("f").join(parts.alias("h"), F.col("head") == F.col("h.id"))
                             .join(parts.alias("t"), F.col("tail") == F.col("t.id")).select(
            "f.id", "head", "tail", "h.lang", F.concat_ws(" ", "h.phrase", "t.last").alias("phrase"), "t.last", "f.a",
            F.array_append("h.heads", F.col("h.a")).alias("heads"), F.array_prepend("t.tails", F.col("t.a")).alias("tails")))
        if candidates:
            whole = longer.select(F.explode(F.array("head", "tail")).alias("id"), "a").distinct()
            candidates[-1] = shorter.join(whole, ["id", "a"], "left_anti")
        candidates.append(longer)
        shorter = longer
        if length < longest:
            relation = materialize(_changed(relation.join(_by_block(pairs, frequent, ["head", "tail"]), "block"), _extend))
    found = candidates[0]
    for more in candidates[1:]:
        found = found.unionByName(more, allowMissingColumns=True)
    best = (found.join(totals, "lang").withColumn("best", _best_cut("a", "total"))
            .select("lang", "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score"))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(_BUCKETS))
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", bucket).orderBy(*order))).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
