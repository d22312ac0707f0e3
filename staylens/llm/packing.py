"""Best-fit packing of whole documents into sequences of equal capacity.

Each task packs its documents by best fit, longest first.  Sequences that are
nearly full are finished; the others become items themselves and meet those of
other tasks in a tree of further best-fit rounds.  Between tasks travel only
the number of sequences of each fill, so a round's work does not depend on how
many there are.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.byte_tokens import worker_tokenizer
from staylens.session import materialize

_TEXTS_A_CALL = 200
_PIECES_A_TURN = 200_000
_FAN_IN = 32


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, list[tuple[int, int, int]]]]:
    """Pack ``counts[size]`` items of each size, largest first, each into the fullest sequence with room.

    Equal items and equally filled sequences are handled together.  Returns
    groups of alike sequences: their number, their fill, and for each item
    they hold its size, its number among the items of that size in the first
    sequence (the next sequence has the next item), and its offset.
    """
    open_, rooms = {}, 0  # groups by the room they have left, and a bit for each such room

    def put(room: int, sequences: int, held: list) -> None:
        nonlocal rooms
        if sequences:
            open_.setdefault(room, []).append((sequences, held))
            rooms |= 1 << room

    def after(held: list, skipped: int) -> list:
        return [(size, item + skipped, offset) for size, item, offset in held] if skipped else held

    for size in sorted(counts, reverse=True):
        item, left = 0, counts[size]
        while left:
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                sequences, held = open_[room].pop()
                if not open_[room]:
                    rooms ^= 1 << room
            else:
                room, held = capacity, []
                sequences = -(-left // (capacity // size))
            each = room // size
            whole = min(sequences, left // each)
            rest = left - whole * each if whole < sequences else 0
            offset = capacity - room
            put(room - each * size, whole,
                held + [(size, item + k * whole, offset + k * size) for k in range(each)])
            item += whole * each
            if rest:
                put(room - rest * size, 1, after(held, whole) + [(size, item + k, offset + k * size) for k in range(rest)])
                item += rest
            if whole < sequences:
                put(room, sequences - whole - (rest > 0), after(held, whole + (rest > 0)))
            left -= whole * each + rest
    return [(n, capacity - room, held) for room, groups in open_.items() for n, held in groups]


def _pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each item its sequence, that one's fill and number among equally filled ones, and the item's offset."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths)
    firsts = np.cumsum(counts) - counts
    sequence, fill, number, offset = (np.zeros(len(lengths), np.int64) for _ in range(4))
    made, alike = 0, np.zeros(capacity + 1, np.int64)
    for n, filled, held in best_fit({s: int(counts[s]) for s in np.flatnonzero(counts).tolist()}, capacity):
        for size, item, at in held:
            items = order[firsts[size] + item:firsts[size] + item + n]
            sequence[items] = made + np.arange(n)
            fill[items], number[items], offset[items] = filled, alike[filled] + np.arange(n), at
        made += n
        alike[filled] += n
    return sequence, fill, number, offset


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2, capacity: int = 1024,
                   spare: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole texts into as few sequences of at most ``capacity`` tokens as best fit finds.

    Every document ends with ``end_id``; a null or empty text has only that.  A
    document longer than ``capacity`` is cut into full pieces after a first one
    that may be shorter; no other is cut.  A sequence with at most ``spare``
    tokens of room is finished at once.  Repeated rows and rows without an id
    are documents of their own, other columns are ignored, and an empty table
    gives no rows.

    Returns for each piece ``id_col``, ``piece``, ``start`` (the document's
    tokens before it), ``length``, ``ids_crc32`` of its ids as little-endian
    unsigned 32-bit integers, ``sequence_id`` and its ``offset`` there.
    ``tokenizer_file`` lists the ranks of a byte-level vocabulary and defaults to
    ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = worker_tokenizer(ranks.value), TaskContext.get().partitionId()
        turn, ids, found = 0, [], []
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_A_CALL):
                part = batch.slice(at, _TEXTS_A_CALL)
                rows = []
                for k, tokens in enumerate(map(tokenizer.encode, part.column(1).to_pylist())):
                    tokens += end
                    n = len(tokens) // 4
                    cuts = [0, *range(n % capacity or min(n, capacity), n + 1, capacity)]
                    rows += [(k, i, a, b - a, zlib.crc32(tokens[4 * a:4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                rows = np.array(rows, dtype=np.int64)
                ids.append(part.column(0).take(pa.array(rows[:, 0])))
                found.append(rows[:, 1:])
                if sum(map(len, found)) >= _PIECES_A_TURN:
                    yield packed((task << 20) + turn, ids, found)
                    turn, ids, found = turn + 1, [], []
        if found:
            yield packed((task << 20) + turn, ids, found)

    def packed(node: int, ids: list[pa.Array], found: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(found)
        sequence, *place = _pack(rows[:, 2], capacity)
        # Less than 2^20 sequences a turn, and less than 2^20 turns a task.
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(ids), *map(pa.array, rows.T), pa.array(np.full(len(rows), node)),
             pa.array((node << 20) + sequence), *map(pa.array, place)], columns)

    columns = [id_col, "piece", "start", "length", "ids_crc32", "_node", "_sequence", "_fill", "_number", "_offset"]
    kind = dict(docs.dtypes)[id_col]
    pieces = materialize(docs.select(docs[id_col], docs[text_col]).mapInArrow(
        run, f"`{id_col}` {kind}, piece long, start long, length long, ids_crc32 long, "
             "_node long, _sequence long, _fill long, _number long, _offset long"))
    result = [id_col, F.col("piece").cast("int").alias("piece"), *columns[2:5]]
    joined = _merge_underfull(pieces, capacity, spare)
    if joined is None:
        return pieces.select(*result, F.col("_sequence").alias("sequence_id"), F.col("_offset").alias("offset"))
    finished = F.col("_fill") >= capacity - spare
    moved = pieces.where(~finished).join(joined, "_sequence")
    return (pieces.where(finished).select(*result, F.col("_sequence").alias("sequence_id"), F.col("_offset").alias("offset"))
            .union(moved.select(*result, "_into", F.col("_offset") + F.col("_shift"))))


def _merge_underfull(pieces: DataFrame, capacity: int, spare: int) -> DataFrame | None:
    """Where each underfull ``_sequence`` of ``pieces`` goes: the sequence ``_into`` which it joins, and its ``_shift`` there."""
    place = ["_node", "_fill", "_number"]
    left = (pieces.where((F.col("_fill") < capacity - spare) & (F.col("_offset") == 0))
            .select("_sequence", *place, F.lit(0).cast("long").alias("_shift")))
    nodes, done = left.select("_node").distinct().count(), []
    while nodes > 1:
        nodes = -(-nodes // _FAN_IN)
        runs = (left.where("_shift = 0").groupBy("_node", "_fill").count()
                .withColumn("_parent", F.pmod(F.xxhash64("_node"), F.lit(nodes)))
                .groupBy("_parent").applyInPandas(
                    lambda rows: _merged(rows, capacity),
                    "_node long, _fill long, first long, n long, _parent long, _to_fill long, _to_number long, _at long"))
        one_each = runs.withColumn("_k", F.explode(F.expr("sequence(0L, n - 1)"))).select(
            "_node", "_fill", (F.col("first") + F.col("_k")).alias("_number"), "_parent", "_to_fill",
            (F.col("_to_number") + F.col("_k")).alias("_to_number"), "_at")
        moved = materialize(left.join(one_each, place).select(
            "_sequence", F.col("_parent").alias("_node"), F.col("_to_fill").alias("_fill"),
            F.col("_to_number").alias("_number"), (F.col("_shift") + F.col("_at")).alias("_shift")))
        finished = F.lit(nodes == 1) | (F.col("_fill") >= capacity - spare)
        leads = moved.where(finished & (F.col("_shift") == 0)).select(F.col("_sequence").alias("_into"), *place)
        done.append(moved.where(finished).join(leads, place).select("_sequence", "_into", "_shift"))
        left = moved.where(~finished)
    if not done:
        return None
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return found


def _merged(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """One best-fit round over counts of sequences by node and fill; rows with ``n`` sequences that move alike."""
    rows = rows.sort_values(["_fill", "_node"])
    counts, nodes, out = {}, {}, []
    for fill, of_fill in rows.groupby("_fill"):
        ends = np.cumsum(of_fill["count"].to_numpy())
        counts[int(fill)] = int(ends[-1])
        nodes[int(fill)] = of_fill["_node"].to_numpy(), np.concatenate([[0], ends])
    alike = dict.fromkeys(range(capacity + 1), 0)
    for n, filled, held in best_fit(counts, capacity):
        for size, item, offset in held:
            node, bounds = nodes[size]
            k = int(np.searchsorted(bounds, item, "right")) - 1
            at = item
            while at < item + n:
                upto = min(item + n, int(bounds[k + 1]))
                out.append((int(node[k]), size, at - int(bounds[k]), upto - at, filled, alike[filled] + at - item, offset))
                at, k = upto, k + 1
        alike[filled] += n
    found = pd.DataFrame(out, columns=["_node", "_fill", "first", "n", "_to_fill", "_to_number", "_at"])
    found.insert(4, "_parent", int(rows["_parent"].iloc[0]))
    return found
