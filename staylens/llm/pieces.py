"""SentencePiece BPE encoding with a table of last tokens, and decoding.

A BPE encoding has two properties that make a linear scan possible.  Every
prefix of a text has one encoding, so one *last token*; and a sequence of
tokens is an encoding exactly when each neighbouring pair is.  The scan keeps
the last token of every prefix: among the vocabulary entries that end at a
position (found by an Aho-Corasick automaton) it is the one that may follow
the last token of the prefix before it.  The ids are then read backwards from
the end of the text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from staylens.llm.chunks import ChunkCache

SPACE = "▁"
_PAIRS_KEPT = 1_000_000
_ROWS_A_BATCH = 500
_workers: dict[str, PieceCodec] = {}


@dataclass(frozen=True)
class Vocabulary:
    """Pieces of a SentencePiece BPE model with byte fallback, by id."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]  # the id of each of the 256 byte values
    silent: frozenset[int]  # control ids, which stand for no text
    end_id: int

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a model file; raises ValueError for models that the scan can't serve."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = tuple(model.id_to_piece(i) for i in ids)
        byte_ids = tuple(i for i in ids if model.is_byte(i))
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        if any(SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1) for p in pieces):
            raise ValueError("the model has pieces that span words or lines")
        silent = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i))
        return cls(pieces, tuple(model.get_score(i) for i in ids), byte_ids, silent, model.eos_id())

    @cached_property
    def digest(self) -> str:
        return hashlib.sha256(repr((self.pieces, self.scores)).encode()).hexdigest()


class PieceCodec:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        v = self.vocabulary = vocabulary
        special = v.silent | set(v.byte_ids)
        self._ids = {p: i for i, p in enumerate(v.pieces) if i not in special}
        self._packed = {p: np.int32(i).tobytes() for p, i in self._ids.items()}
        self._letters = {p for p in self._ids if len(p) == 1}
        self._inside = {p[i:i + 2] for p in self._ids for i in range(len(p) - 1)}  # elsewhere no piece spans
        self._follows: dict[tuple[str, str], bool] = {}
        self._ends = ahocorasick.Automaton()
        for piece in self._ids:
            if self._merged(piece) == [piece]:  # others never come out of merging
                self._ends.add_word(piece, piece)
        self._ends.make_automaton()
        self._bytes = [b"" if i in v.silent else p.replace(SPACE, " ").encode() for i, p in enumerate(v.pieces)]
        for value, i in enumerate(v.byte_ids):
            self._bytes[i] = bytes([value])
        self._known = ChunkCache(self._chunk_ids)
        self._end = np.int32(v.end_id).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids as 32-bit integers: the text's own, then the end id."""
        if not text:
            return self._end
        # Spaces become visible marks, so a plain space can now part the chunks
        # that no piece spans: words with the mark before them, and line ends.
        marked = SPACE + text.replace(" ", SPACE)
        if SPACE + SPACE in marked:
            first = marked.replace(SPACE, " " + SPACE)
            while f"{SPACE} {SPACE}" in first:
                first = first.replace(f"{SPACE} {SPACE}", SPACE + SPACE)
            marked = first
        else:
            marked = marked.replace(SPACE, " " + SPACE)
        chunks = marked.replace("\n", " \n ").split(" ")
        return b"".join(map(self._known.__getitem__, chunks)) + self._end

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; the mark that encoding puts first is dropped."""
        text = b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")

    def _chunk_ids(self, chunk: str) -> bytes:
        inside = self._inside
        cuts = [i for i in range(1, len(chunk)) if chunk[i - 1:i + 1] not in inside]  # as before a comma after a word
        if cuts:
            return b"".join([self._known[chunk[a:b]] for a, b in zip([0, *cuts], [*cuts, len(chunk)])])
        if self._letters.issuperset(chunk):
            return self._scan(chunk)
        ids, run = b"", 0
        for i, char in enumerate(chunk):
            if char not in self._letters:  # merges never cross it
                spelt = [self.vocabulary.byte_ids[b] for b in char.encode("utf-8", "replace")]
                ids += self._scan(chunk[run:i]) + np.array(spelt, dtype=np.int32).tobytes()
                run = i + 1
        return ids + self._scan(chunk[run:])

    def _scan(self, run: str) -> bytes:
        last, follows = [""] * (len(run) + 1), self._follows
        for at, piece in self._ends.iter(run):
            if not last[at + 1]:
                before = last[at + 1 - len(piece)]
                # Only the empty prefix has no last token.
                if not before or follows.get((before, piece)) or self._may_follow(before, piece):
                    last[at + 1] = piece
        ids, end = [], len(run)
        while end:
            piece = last[end]
            ids.append(self._packed[piece])
            end -= len(piece)
        return b"".join(ids[::-1])

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging the joined text leaves exactly these two tokens."""
        known = self._follows.get((left, right))
        if known is None:
            if len(self._follows) >= _PAIRS_KEPT:
                self._follows.clear()
            known = self._follows[left, right] = self._merged(left + right) == [left, right]
        return known

    def _merged(self, text: str) -> list[str]:
        """BPE by its definition, for texts of a token or two: the best pair first, then the leftmost."""
        ids, scores, parts = self._ids, self.vocabulary.scores, list(text)
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                found = ids.get(parts[i] + parts[i + 1])
                if found is not None and (best is None or scores[found] > best):
                    best, at = scores[found], i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]


def worker_codec(vocabulary: Vocabulary) -> PieceCodec:
    """The worker process's codec, kept from task to task."""
    if vocabulary.digest not in _workers:
        _workers.clear()
        _workers[vocabulary.digest] = PieceCodec(vocabulary)
    return _workers[vocabulary.digest]


def encode_pieces(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that decoding them gives back.

    Returns ``id_col``, ``ids`` (array of int, an end id last) and ``decoded``,
    one row for each row of ``docs``, repeated ids included.  A null or empty
    text has only the end id and decodes to an empty text.  Characters outside
    the vocabulary become byte ids.  Other columns of ``docs`` are not read.
    ``model_file`` defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    vocabulary = Vocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary.digest  # computed once, here
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = docs.select(docs[id_col], docs[text_col])
    schema = T.StructType([kept.schema[0], T.StructField("ids", T.ArrayType(T.IntegerType(), False), False),
                           T.StructField("decoded", T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shared.value)
        for batch in batches:
            for at in range(0, len(batch), _ROWS_A_BATCH):
                part = batch.slice(at, _ROWS_A_BATCH)
                ids = [np.frombuffer(codec.encode(t), dtype=np.int32) for t in part.column(1).to_pylist()]
                ends = np.cumsum([0] + [len(x) for x in ids], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                decoded = pa.array([codec.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, decoded], [id_col, "ids", "decoded"])

    return kept.mapInArrow(run, schema)
