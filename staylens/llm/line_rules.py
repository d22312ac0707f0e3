"""Quality rules for text, with lines that recur across a host's documents removed.

A line that many documents of one host share (a banner, a licence, a menu) is
boilerplate.  Lines are hashed after normalising, counted once for each
different document of a host, and removed from the texts above a limit; a document with too
few words left is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staylens.llm.words import Words, cut, hash_bytes, hash_spans, lower_case, windows, words
from staylens.session import materialize

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_IN_WORD = re.compile(r"[^\x20\x09-\x0D]")

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _line_hashes(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines with a word: exact hash, hash of the words alone in lower case, words, text."""
    data, bounds = found.data, found.bounds
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.unique(np.concatenate([bounds[:-1][bounds[:-1] < len(data)], breaks[breaks < len(data)]]))
    if not len(starts) or not len(found.starts):
        empty = np.zeros(0, np.int64)
        return empty.astype(np.uint64), empty.astype(np.uint64), empty, empty
    letters = hash_bytes(data)
    letters[data == 10] = 0  # the line end is not part of the line
    line = np.searchsorted(starts, found.starts, "right") - 1  # of each word
    used, first, n = np.unique(line, return_index=True, return_counts=True)
    exact, plain = hash_spans(letters, starts), hash_spans(cut(0, bounds, lower_case(data)).hashes, first)
    return exact[used], plain, n, np.searchsorted(bounds, starts[used], "right") - 1


def _earlier(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether an equal value came before in the same text."""
    order = np.lexsort((np.arange(len(value)), value, text))
    same = (text[order][1:] == text[order][:-1]) & (value[order][1:] == value[order][:-1])
    out = np.zeros(len(value), bool)
    out[order[1:][same]] = True
    return out


def _repeated_words(found: Words, span: int = 3) -> np.ndarray:
    """For each text, the words covered by a window of ``span`` words that occurs twice or more in it."""
    h, text = windows(found, span)
    covered = np.zeros(len(found.hashes) + 1, np.int64)
    if len(h):
        at_word = np.arange(len(found.hashes) - span + 1)
        at_word = at_word[found.text_of_word[:len(at_word)] == found.text_of_word[span - 1:]]
        order = np.lexsort((h, text))
        same = (text[order][1:] == text[order][:-1]) & (h[order][1:] == h[order][:-1])
        twice = np.zeros(len(h), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        np.add.at(covered, at_word[twice], 1)
        np.add.at(covered, at_word[twice] + span, -1)
    inside = np.cumsum(covered)[:-1] > 0
    return np.bincount(found.text_of_word[inside], minlength=len(found.counts))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in words(batch.column(2)):
            n = len(found.counts)
            letters = np.zeros(len(found.data) + 1, np.int64)
            np.cumsum((found.data & 0xC0) != 0x80, out=letters[1:])
            in_word = letters[found.starts + found.lengths] - letters[found.starts]
            symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[found.data])])
            exact, plain, size, text = _line_hashes(found)
            counts = [found.counts, np.bincount(found.text_of_word, in_word, n).astype(np.int64),
                      np.diff(symbols[found.bounds]),
                      np.bincount(text[_earlier(text, exact)], minlength=n), _repeated_words(found)]
            ends = pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int64)))
                     for x in (plain.view(np.int64), size)]
            part = batch.slice(found.first, n)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), *(pa.array(c, pa.int64()) for c in counts), *lists],
                ["host", "text_hash", *STATISTICS, "lines", "sizes"])


def text_statistics(texts: DataFrame) -> DataFrame:
    """Counts of words, symbols and repetition of every whole text, and its lines as hashes.

    ``texts`` has ``host``, ``text_hash`` and ``text``.  Returns the first two, the columns of
    ``STATISTICS``, and for each line with a word its hash (``lines``, over its words in lower
    case) and its number of words (``sizes``).  A null or empty text has zeros and no lines.
    """
    schema = ("host string, text_hash long, " + ", ".join(f"{c} long" for c in STATISTICS)
              + ", lines array<long>, sizes array<long>")
    return texts.select("host", "text_hash", "text").mapInArrow(_measure, schema)


def frequent_lines(different: DataFrame, limit: int | None = None) -> DataFrame:
    """Lines (``host``, ``line``) that more than ``limit`` of a host's ``different`` documents hold.

    Without a limit it is a tenth of the host's different documents, but at least
    10 and at most 100.  Copies of a document must not make its own lines look like
    boilerplate, so documents of one text come once.  All groupings are partial before their
    shuffle, so no task gathers a host's or a line's rows.
    """
    counts = different.select("host", F.explode(F.array_distinct("lines")).alias("line")).groupBy("host", "line").count()
    if limit is None:
        most = different.groupBy(F.col("host").alias("of_host")).agg(
            F.greatest(F.lit(10), F.least(F.lit(100), F.count("*") / 10)).alias("most"))
        counts = counts.join(most, F.expr("host <=> of_host")).where("count > most")
    else:
        counts = counts.where(F.col("count") > limit)
    return counts.select("host", "line")


def _without(text: str, places: set[int]) -> str:
    """The text without some of its lines, given by their place among the lines with a word."""
    kept, at = [], 0
    for line in text.split("\n"):
        has_word = _IN_WORD.search(line) is not None
        if not has_word or at not in places:
            kept.append(line)
        at += has_word
    return "\n".join(kept)


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, places: pd.Series) -> pd.Series:
    return pd.Series([t if p is None else _without(t, set(p)) for t, p in zip(texts, places)], dtype=object)


def apply_rules(docs: DataFrame, limit: int | None = None, least_left: float = 0.3, id_col: str = "doc_id",
                text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Judge every document, one row for each row of ``docs``.

    Returns the id, the columns of ``STATISTICS``, ``base_failed`` (under 50
    words, or over half of them in repeated three-word windows), ``words_left``
    after removal of the host's frequent lines, ``kept``: the base rules
    hold and at least ``least_left`` of the words are left, and the text without
    those lines.  A null or empty text fails.  Null hosts are one host.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[host_col].cast("string").alias("host"),
                        docs[text_col].alias("text"), F.xxhash64(docs[text_col]).alias("text_hash"))
    # Only figures are stored and grouped; each text is shuffled once, to meet those of its host's equal texts.
    different = materialize(text_statistics(texts).dropDuplicates(["host", "text_hash"]))
    lines = different.select("host", "text_hash", F.posexplode(F.arrays_zip("lines", "sizes")).alias("place", "at"))
    common = frequent_lines(different, limit).withColumnsRenamed({"host": "in_host", "line": "in_line"})
    removed = (lines.join(common, F.expr("host <=> in_host AND at.lines = in_line"))
               .groupBy(F.col("host").alias("of_host"), F.col("text_hash").alias("of_text"))
               .agg(F.sum("at.sizes").alias("removed"), F.collect_list("place").alias("places")))
    figures = different.join(removed, F.expr("host <=> of_host AND text_hash = of_text"), "left").select(
        F.col("host").alias("in_host"), F.col("text_hash").alias("in_text"), *STATISTICS, "removed", "places")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return texts.join(figures, F.expr("host <=> in_host AND text_hash = in_text")).select(
        F.col("id").alias(id_col), *STATISTICS, failed.alias("base_failed"), left.alias("words_left"),
        (~failed & (left >= least_left * F.col("n_words"))).alias("kept"),
        without_lines("text", "places").alias(text_col))
