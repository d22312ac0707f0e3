"""Joins documents whose five-word sequences overlap, by MinHash banding and exact checks.

1. Equal texts are one node from here on, so copies cost nothing further.
2. Every node gets a MinHash signature, cut into bands.  Nodes that agree in a
   band share a bucket; the number of bands follows from the wanted recall.
3. Within buckets signatures are compared, which drops chance encounters and
   leaves groups of nodes that may be similar.
4. Within groups the full sets of word sequences are compared.

Steps 3 and 4 compare in blocks of bounded size and report for each node its
number of links and one link that leads to its group, never a row for each
pair, so large groups of near copies stay small tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.components import components
from staylens.llm.words import hash_spans, windows, words
from staylens.session import materialize

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
_MOST_HASHES = 144
_BLOCK = 256


def banding(threshold: float = THRESHOLD, recall: float = RECALL, most: int = _MOST_HASHES) -> tuple[int, int]:
    """Bands and rows: the longest bands that still find pairs at ``threshold`` with ``recall``."""
    best = (1, 1)
    for rows in range(1, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-threshold**rows))
        if bands * rows > most:
            return best
        best = bands, rows
    return best


def _sequences(column: pa.Array, n: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashes of the word sequences of whole texts: first text, texts, hashes, text of each.

    A text of fewer than ``n`` words is one sequence.
    """
    for found in words(column, lower=True):
        hashes, text = windows(found, n)
        short = np.flatnonzero((found.counts > 0) & (found.counts < n))
        if len(short):
            inside = np.isin(found.text_of_word, short)
            firsts = np.cumsum(found.counts[short]) - found.counts[short]
            hashes = np.concatenate([hashes, hash_spans(found.hashes[inside], firsts)])
            text = np.concatenate([text, short])
            order = np.argsort(text, kind="stable")
            hashes, text = hashes[order], text[order]
        yield found.first, len(found.counts), hashes, text


def _signatures(n: int, bands: int, rows: int) -> Callable:
    keys = np.random.default_rng(11).integers(1, 2**63, bands * rows, dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count, hashes, text in _sequences(batch.column(2), n):
                used, at = np.unique(text, return_index=True)
                low = np.zeros((count, len(keys)), np.uint32)
                for k, key in enumerate(keys if len(used) else ()):
                    low[used, k] = np.minimum.reduceat(((hashes * key) >> np.uint64(32)).astype(np.uint32), at)
                spans = hash_spans(low.ravel().astype(np.uint64), np.arange(0, low.size, rows)).reshape(count, bands)
                spans += np.arange(bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # no meeting across bands
                ends = np.zeros(count + 1, np.int32)
                ends[1:][used] = bands
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)),
                                                 pa.array(spans[used].view(np.int64).ravel()))
                short = low.astype(np.uint16)
                part = batch.slice(first, count)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists, pa.array(
                    [r.tobytes() for r in short], pa.binary())], ["id", "node", "bands", "signature"])

    return run


def _alike_signatures(least: float) -> Callable:
    def compare(payloads: list[bytes]) -> np.ndarray:
        x = np.stack([np.frombuffer(p, np.uint16) for p in payloads])
        same = np.stack([(x == row).sum(axis=1) for row in x])
        return same >= least * x.shape[1]

    return compare


def _alike_sets(threshold: float) -> Callable:
    def compare(payloads: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(p, np.uint64) for p in payloads]
        sizes = np.array([len(s) for s in sets])
        values, which = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(values, kind="stable")
        new = np.diff(values[order], prepend=values[order][:1]) != 0
        column = np.empty(len(values), np.int64)
        column[order] = np.cumsum(new)
        kept = np.bincount(column)[column] > 1  # the others meet no one
        column, which = np.unique(column[kept], return_inverse=True)[1], which[kept]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        column, which = column[order], which[order]
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [at, at + 4096])
            held = np.zeros((len(sets), 4096), np.float32)
            held[which[a:b], column[a:b] - at] = 1
            shared += held @ held.T
        return shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-4

    return compare


def _compare_blocks(members: DataFrame, compare: Callable) -> DataFrame:
    """Compare all ``members`` (``bucket``, ``node``, ``copies``, ``payload``) of each bucket.

    Returns a row for each node and block that it was compared in: ``node``,
    ``links`` (documents of the nodes it is linked to) and ``root``, a node
    that it is connected to.  A bucket of many blocks becomes a task item for
    each two of them; small items are handled many at a time.
    """
    sizes = materialize(members.groupBy("bucket").count().where("count > 1").withColumn(
        "blocks", F.ceil(F.col("count") / _BLOCK).cast("int")))
    rows = sizes.agg(F.sum(F.expr("count * blocks"))).first()[0] or 0
    lots = max(1, rows // 4000)
    block = F.pmod(F.xxhash64("node", F.lit("block")), F.col("blocks")).cast("int")
    items = (members.join(sizes, "bucket").withColumn("block", block)
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "node", "copies", "payload")
             .withColumn("lot", F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(lots))))

    def run(lot: pd.DataFrame) -> pd.DataFrame:
        nodes, copies, block = (lot[c].to_numpy() for c in ("node", "copies", "block"))
        payloads, out = lot["payload"].to_numpy(), []
        for (_, low, high), at in lot.groupby(["bucket", "low", "high"], sort=False).indices.items():
            if len(at) < 2:
                continue
            linked = compare([bytes(payloads[i]) for i in at])
            if low != high:  # those within a block are compared in its own item
                linked &= block[at][:, None] != block[at][None, :]
            np.fill_diagonal(linked, False)
            some = np.flatnonzero(linked.any(axis=1))
            if len(some):
                root = _roots(linked)
                out.append(pd.DataFrame({"node": nodes[at][some], "links": (linked @ copies[at])[some],
                                         "root": nodes[at][root[some]]}))
        return pd.concat(out) if out else pd.DataFrame({"node": [], "links": [], "root": []})

    return items.groupBy("lot").applyInPandas(run, "node long, links long, root long")


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each one's connected component."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            front = np.zeros(len(linked), bool)
            front[start] = True
            while front.any():
                root[front] = start
                front = linked[front].any(axis=0) & (root < 0)
    return root


def similar_texts(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, n: int = WORDS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class and number of links of every document, one row for each row of ``docs``.

    Two documents are linked if their texts are equal, or if the Jaccard
    similarity of their sets of ``n``-word sequences (A-Z in lower case) is at
    least ``threshold``; a pair at the threshold is found with a probability
    of about ``recall``, a closer one almost surely.  A class is all that links
    connect.  Returns ``id_col``, ``node`` (a hash of the text), ``class_id`` (the
    smallest id of the class; null if it has only null ids), ``n_links`` (other
    documents linked to this one) and ``stays``, true for one row of each class.  Null and empty texts equal each other and no other text.
    """
    bands, rows = banding(threshold, recall)
    node = F.xxhash64(F.coalesce(docs[text_col], F.lit("")))
    texts = docs.select(docs[id_col].alias("id"), node.alias("node"), docs[text_col].alias("text"))
    kind = dict(texts.dtypes)["id"]
    every = materialize(texts.mapInArrow(
        _signatures(n, bands, rows), f"id {kind}, node long, bands array<long>, signature binary")
        .withColumn("row", F.expr("uuid()")))
    nodes = materialize(every.groupBy("node").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"),
        F.first("signature").alias("payload")))

    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    full = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    members = materialize(buckets.join(full, "bucket")).join(nodes.select("node", "copies", "payload"), "node")
    slack = 4 * math.sqrt(threshold * (1 - threshold) / (bands * rows))  # of an estimate from a signature
    near = _compare_blocks(members, _alike_signatures(threshold - slack))
    groups = materialize(components(near.selectExpr("node a", "root b")))

    # One document of each node brings its text.
    wanted = groups.join(nodes.select("node", "id", "copies"), "node").withColumnsRenamed(
        {"id": "its_id", "node": "its_node"})
    sets = texts.join(wanted, F.expr("node = its_node AND id <=> its_id")).select(
        "node", "component", "copies", "text")
    sets = materialize(sets.mapInArrow(_sets(n), "bucket long, node long, copies long, payload binary")
                       .dropDuplicates(["node"]))
    linked = materialize(_compare_blocks(sets, _alike_sets(threshold)))
    classes = components(linked.selectExpr("node a", "root b"))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))

    placed = (nodes.select("node", "id", "copies").join(classes, "node", "left").join(links, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    first = placed.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("first"))
    placed = placed.join(first, "component").select(
        "node", F.col("first.id").alias("class_id"), F.col("first.node").alias("first_node"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    found = every.select("id", "node", "row").join(placed, "node")
    stays = (found.where("node = first_node AND id <=> class_id").groupBy("node").agg(F.min("row").alias("kept")))
    return found.join(stays, "node", "left").select(
        F.col("id").alias(id_col), "node", "class_id", "n_links", F.coalesce(F.col("row") == F.col("kept"), F.lit(False)).alias("stays"))


def _sets(n: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count, hashes, text in _sequences(batch.column(3), n):
                cuts = np.searchsorted(text, np.arange(1, count))
                sets = [np.unique(h).tobytes() for h in np.split(hashes, cuts)]
                part = batch.slice(first, count)
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), part.column(0), part.column(2), pa.array(sets, pa.binary())],
                    ["bucket", "node", "copies", "payload"])

    return run


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class of ``similar_texts``, one row with the smallest id.

    Rows that are equal in id and text count as one; all columns come back as they were.  ``settings`` go to
    ``similar_texts``.
    """
    marked = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"),
                         F.xxhash64(F.coalesce(docs[text_col], F.lit(""))).alias("node"))
    stays = similar_texts(docs, id_col=id_col, text_col=text_col, **settings).where("stays").select(
        F.col(id_col).alias("its_id"), F.col("node").alias("its_node"))
    return marked.join(stays, F.expr("node = its_node AND id <=> its_id")).dropDuplicates(["id", "node"]).select("row.*")
