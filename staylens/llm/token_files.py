"""Token ids in Arrow stream files of equal-length sequences.

Documents follow each other in ascending id order and are cut into sequences
of one length, so row ``k`` of a file is found without reading what precedes
it and a memory-mapped reader gets its ids without a copy.  Each row holds

* ``ids``: fixed-size list of unsigned integers, 16 bits wide if they suffice;
* ``mask``: fixed-size list of booleans, false for the padding at a file's end;
* ``ends``: fixed-size list of booleans, true at the last token of a document;
* ``documents``: the ids of the documents that end in this sequence.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm import storage
from staylens.llm.chunks import ChunkCache

_TEXTS_A_CALL = 200
_ROWS_A_BATCH = 256
_MARKS = tuple(".,;:!?")
_workers: dict[str, _Tokenizer] = {}


@dataclass(frozen=True)
class TokenFile:
    path: str
    start: int  # tokens in all files before it
    n_tokens: int


class _Tokenizer:
    """A tokenizer with a memory of chunks, for models that drop white space and mark word ends."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(spec)
        vocabulary = self.model.get_vocab()
        self.kind = np.uint16 if max(vocabulary.values()) < 1 << 16 else np.uint32
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.known = ChunkCache(self._one)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        # Chunks between spaces and line ends don't affect each other.
        parts = [(t or "").replace("\n", " ").split(" ") for t in texts]
        known = self.known
        new = [c for c in set().union(*parts) if c not in known]
        # Most new chunks are a word in another case or before a mark, so words are
        # encoded once and many at a time.
        words = list({w for w in map(_word, new) if w and w not in known})
        known.update(zip(words, self._many(words)))
        for chunk in new:
            word = _word(chunk)
            if word and chunk != word:
                known[chunk] = known[word] + (known[chunk[-1]] if len(chunk) > len(word) else b"")
        found = [np.frombuffer(b"".join(map(known.__getitem__, p)), dtype=self.kind) for p in parts]
        known.trim()
        return found

    def _one(self, chunk: str) -> bytes:
        return np.array(self.model.encode(chunk, add_special_tokens=False).ids, dtype=self.kind).tobytes()

    def _many(self, words: list[str]) -> list[bytes]:
        """Encode words of letters only, a hundred to a call; each has one token that ends a word."""
        groups = [words[i:i + 100] for i in range(0, len(words), 100)]
        out: list[bytes] = []
        for group, e in zip(groups, self.model.encode_batch_fast([" ".join(g) for g in groups],
                                                                  add_special_tokens=False)):
            ids = np.array(e.ids, dtype=self.kind)
            cuts = (np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize
            if len(cuts) == len(group):
                packed = ids.tobytes()
                out += [packed[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]
            else:  # a letter that lower-casing turns into a letter and a mark
                out += map(self._one, group)
        return out


def _word(chunk: str) -> str:
    """The word of a chunk that is letters and perhaps one closing mark, ASCII in lower case; else empty."""
    word = chunk[:-1] if chunk[-1:] in _MARKS else chunk
    if word.isascii():
        return word.lower() if word.isalpha() else ""
    return word if word.isalpha() and word.lower().isalpha() else ""


def _worker_tokenizer(spec: str) -> _Tokenizer:
    """The worker process's tokenizer, kept from task to task."""
    if spec not in _workers:
        _workers.clear()
        _workers[spec] = _Tokenizer(spec)
    return _workers[spec]


class _Writer:
    """Writes one task's documents, keeping at most a batch of sequences in memory."""

    def __init__(self, path: str, kind: type, length: int):
        self.length, self.kind, self.total = length, kind, 0
        lists = [pa.list_(t, length) for t in (pa.from_numpy_dtype(kind), pa.bool_(), pa.bool_())]
        self.schema = pa.schema(list(zip(("ids", "mask", "ends"), lists)) + [("documents", pa.list_(pa.int64()))])
        self.file = storage.create(path)
        self.stream = pa.ipc.new_stream(self.file, self.schema)
        self.ids: list[np.ndarray] = []
        self.waiting = 0
        self.last: list[int] = []  # places of the waiting documents' last tokens
        self.documents: list[int | None] = []

    def add(self, document: int | None, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.waiting += len(ids)
        self.total += len(ids)
        self.last.append(self.waiting - 1)
        self.documents.append(document)
        if self.waiting >= self.length * _ROWS_A_BATCH:
            self.flush(self.waiting // self.length)

    def flush(self, rows: int, pad: int = 0) -> None:
        ids = np.concatenate([*self.ids, np.zeros(pad, self.kind)])
        cut = rows * self.length
        last = np.array(self.last, dtype=np.int64)
        done = int(np.searchsorted(last, cut))
        ends = np.zeros(cut, bool)
        ends[last[:done]] = True
        at = np.searchsorted(last[:done], np.arange(rows + 1) * self.length)
        listed = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(self.documents[:done], pa.int64()))
        columns = [ids[:cut], np.arange(cut) < self.waiting, ends]
        fixed = [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns]
        self.stream.write_batch(pa.record_batch([*fixed, listed], schema=self.schema))
        self.ids, self.waiting = [ids[cut:]], max(0, self.waiting - cut)
        self.last, self.documents = (last[done:] - cut).tolist(), self.documents[done:]

    def close(self) -> None:
        if self.waiting:
            rows = -(-self.waiting // self.length)
            self.flush(rows, rows * self.length - self.waiting)
        self.stream.close()
        self.file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 1,
                      length: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> list[TokenFile]:
    """Tokenize whole texts and write them to ``folder`` in ascending id order.

    Every document ends with ``end_id``; a null or empty text has only that.
    Rows that share an id stay separate documents, in the order of their
    texts' hashes; null ids come first.  An empty table gives no files.  A
    repeated or lost task writes under another name, and only the files of
    finished tasks are listed.  ``tokenizer_file`` defaults to
    ``word_bpe_49k.json`` in ``TOKENIZER_DIR``; its tokenizer must lower-case,
    drop white space and part words from marks.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, writer = f"{folder}/{uuid.uuid4().hex}.arrows", None
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_A_CALL):
                part = batch.slice(at, _TEXTS_A_CALL)
                found = _worker_tokenizer(spec.value).encode(part.column(1).to_pylist())
                writer = writer or _Writer(path, found[0].dtype.type, length)
                end = np.array([end_id], dtype=writer.kind)
                for document, ids in zip(part.column(0).to_pylist(), found):
                    writer.add(document, np.concatenate([ids, end]))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path],
                                              "n_tokens": [writer.total]})

    kept = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    keys = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    # One row for each task.
    done = (kept.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, "part long, path string, n_tokens long").collect())
    files, start = [], 0
    for row in sorted(done):
        files.append(TokenFile(row.path, start, row.n_tokens))
        start += row.n_tokens
    return files


def read_token_files(spark: SparkSession, files: list[TokenFile]) -> DataFrame:
    """The documents of written files, one task for each file.

    Returns ``doc_id``, ``start`` (tokens of all documents before it) and
    ``ids``, the token ids as little-endian unsigned 32-bit integers.
    """
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType(), False),
                           T.StructField("ids", T.BinaryType(), False)])
    if not files:
        return spark.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column(0).to_pylist():
                yield from _documents(files[k])

    return spark.range(0, len(files), 1, len(files)).mapInArrow(run, schema)


def _documents(file: TokenFile) -> Iterator[pa.RecordBatch]:
    start, open_ids = file.start, b""
    for batch in pa.ipc.open_stream(pa.py_buffer(storage.memory_map(file.path))):
        ids, ends = (batch.column(k).flatten().to_numpy(zero_copy_only=False) for k in (0, 2))
        real = int(batch.column(1).flatten().true_count)
        cuts = np.flatnonzero(ends[:real]) + 1
        whole = [x.astype("<u4").tobytes() for x in np.split(ids[:real], cuts)]
        whole[0], open_ids = open_ids + whole[0], b""
        open_ids = whole.pop()
        if whole:
            sizes = np.array([len(x) // 4 for x in whole], dtype=np.int64)
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(3).flatten(), pa.array(starts), pa.array(whole, pa.binary())], ["doc_id", "start", "ids"])
