"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of characters other than the space and U+0009 to U+000D.
Those are single bytes in UTF-8, so whole Arrow string columns are cut and
hashed bytewise without making a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _powers(n: int) -> np.ndarray:
    p = np.full(max(n, 1), _STEP, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def hash_spans(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One hash for each span of ``values``; spans begin at ``firsts`` and follow each other."""
    lengths = np.diff(np.append(firsts, len(values)))
    places = np.arange(len(values)) - np.repeat(firsts, lengths)
    return mix(np.add.reduceat(values * _powers(int(lengths.max()))[places], firsts))


def hash_bytes(data: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte, to be hashed in spans."""
    return _BYTE_KEYS[data]


@dataclass
class Words:
    """Words of the texts ``first`` to ``first + len(counts)`` of a column."""

    first: int
    counts: np.ndarray  # words in each text
    hashes: np.ndarray  # of all words, text after text
    starts: np.ndarray  # first byte of each word within ``data``
    lengths: np.ndarray  # bytes of each word
    data: np.ndarray  # the UTF-8 bytes of these texts
    bounds: np.ndarray  # where each text begins in ``data``, and the end

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and bytes of a string column; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)


def words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[Words]:
    """Cut and hash whole texts, a few at a time so that memory stays bounded.

    ``lower`` turns A-Z into lower case first.  A text longer than a slice
    makes a slice of its own.
    """
    if not len(column):
        return
    offsets, data = utf8(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, "right")) - 1)
        last = min(last, n)
        part = data[offsets[first]:offsets[last]]
        yield cut(first, offsets[first:last + 1] - offsets[first], lower_case(part) if lower else part)
        first = last


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return _LOWER[data]


def cut(first: int, bounds: np.ndarray, data: np.ndarray) -> Words:
    inside = ~_WHITE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = bounds[:-1][bounds[:-1] < len(data)]
    begins[at] = inside[at]  # a text's first word never continues the text before it
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        empty = np.zeros(0, np.uint64)
        return Words(first, counts, empty, starts, starts, data, bounds)
    letters = data[inside]
    packed = np.cumsum(inside) - 1
    firsts = packed[starts]
    lengths = np.diff(np.append(firsts, len(letters)))
    return Words(first, counts, hash_spans(hash_bytes(letters), firsts), starts, lengths, data, bounds)


def windows(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside a text, and the text's index of each."""
    h, text = found.hashes, found.text_of_word
    m = len(h) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(m, np.uint64)
    for k, step in enumerate(_powers(n)):
        total += h[k:m + k] * step
    whole = text[:m] == text[n - 1:]
    return mix(total[whole]), text[:m][whole]
