"""An interpolated modified Kneser-Ney model of three-word runs of a whole corpus.

Runs of three words are counted in Spark, summed in shards and written
as sorted arrays of 64-bit hashes to the shared folder.  Workers map those
files into memory and look up only what a text needs, so the model may be
larger than any worker's memory and no task or driver ever holds it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm import storage
from staylens.llm.words import mix, words
from staylens.session import scratch_path

_START, _END = np.uint64(0x5374617274), np.uint64(0x456E64)  # hashes that no word gets but by chance
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_TOKENS_A_TURN = 2_000_000
_CHARS_A_SHARD = 12_000_000
#: The columns of things seen once: a triple's count; a pair's different words before it and, as a context,
#: all that follows it and what of this came once, twice and more; the same of a word, after its count.
_ONE_TRIPLE, _ONE_PAIR, _ONE_WORD = (1,), (1, 1, 1, 0, 0), (1, 1, 1, 1, 0, 0)
#: Of each word: its count, different words before it, the number of its pairs with a next word (each
#: counted by the different words before it), and how many of those count once, twice and more.
_WORD = np.dtype([("key", "u8"), ("count", "u8"), ("before", "u4"), ("follows", "u8"),
                  ("once", "u4"), ("twice", "u4"), ("more", "u4")])


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First text, tokens of each text, and every token after the two before it; texts begin with two starts."""
    for found in words(column, lower=True):
        ends = np.cumsum(found.counts)
        token = np.insert(found.hashes, ends, _END)
        starts = ends - found.counts + np.arange(len(ends))
        before = np.concatenate([[_START], token[:-1]])
        before[starts] = _START
        older = np.concatenate([[_START], before[:-1]])
        older[starts] = _START
        yield found.first, found.counts + 1, older, before, token


def _word_shard(key: np.ndarray, shards: int) -> np.ndarray:
    return ((key >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _pair_shard(before: np.ndarray, token: np.ndarray, shards: int, hot: np.ndarray) -> np.ndarray:
    """By the first word, so that its pairs compress together; pairs of very common words are spread."""
    key = np.where(np.isin(before, hot), before ^ (token * _PAIR), before)
    return (mix(key) % np.uint64(shards)).astype(np.int64)


def _pair_key(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * _PAIR + token)


def _triple_shard(older: np.ndarray, before: np.ndarray, token: np.ndarray, shards: int, hot: np.ndarray) -> np.ndarray:
    """By the middle word, so that most pairs on either side are summed in one place."""
    return _pair_shard(before, _pair_key(older, token), shards, hot)


def _write(path: str, key: np.ndarray, columns: list[np.ndarray], usual: tuple[int, ...]) -> str:
    """Sorted keys of rows with the ``usual`` values, then those of the others, then the columns of the others.

    Most things are seen once, so most rows are only a key.  A column takes as few bytes as its largest value;
    the name ends with the number of the others and these widths.
    """
    rare = np.any([c != u for c, u in zip(columns, usual)], axis=0)
    order = np.argsort(key)
    plain, other = order[~rare[order]], order[rare[order]]
    kinds = [np.min_scalar_type(c.max(initial=0)) for c in columns]
    path = f"{path}-{uuid.uuid4().hex}.{len(other)}.{''.join(str(k.itemsize) for k in kinds)}"
    with storage.create(path) as out:
        out.write(key[plain].tobytes() + key[other].tobytes())
        for values, kind in zip(columns, kinds):
            out.write(values[other].astype(kind).tobytes())
    return path


def _mapped(path: str) -> list[np.ndarray]:
    """The parts of a file of ``_write``: usual keys, other keys and the columns of these."""
    data, (_, n, widths) = storage.memory_map(path), path.rsplit(".", 2)
    widths = [8, *map(int, widths)]
    ends = len(data) - int(n) * (sum(widths) - np.cumsum(widths))
    return [data[:ends[0] - int(n) * 8].view("u8"), *(data[end - int(n) * w:end].view(f"u{w}") for w, end in zip(widths, ends))]


def _followers(n: np.ndarray, at: np.ndarray, stats: np.ndarray) -> None:
    """Sum up what follows each context; those begin at ``at``."""
    stats["follows"] = np.add.reduceat(n, at)
    for name, is_it in (("once", n == 1), ("twice", n == 2), ("more", n > 2)):
        stats[name] = np.add.reduceat(is_it.astype(np.uint32), at)


def _small(columns: list[np.ndarray]) -> list[bytes]:
    """Compressed columns: their first bytes together, then their second and so on, as the high ones are mostly 0."""
    out, compress = [], zstandard.ZstdCompressor(level=1).compress
    for column in columns:
        kind = np.min_scalar_type(column.max(initial=0))
        planes = column.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T
        out.append(bytes([kind.itemsize]) + compress(planes.tobytes()))
    return out


def _with_words(words: list[np.ndarray], counts: list[np.ndarray]) -> list[bytes]:
    """Columns of hashes and of counts; hashes are sent once, the commonest first, with each row's places among them."""
    known, at, n = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return _small([known[order], *np.split(place[at], len(words)), *counts])


def _read(payloads: Iterable[Iterable[bytes]], words: int = 0) -> list[np.ndarray]:
    """The columns of many payloads joined; with ``words``, the first that many were written as places."""
    parts, expand = [], zstandard.ZstdDecompressor().decompress
    for payload in payloads:
        columns = [np.ascontiguousarray(np.frombuffer(expand(c[1:]), np.uint8).reshape(c[0], -1).T).view(f"u{c[0]}")[:, 0]
                   for c in payload]
        if words:
            known, *columns = columns
            columns[:words] = [known.astype(np.uint64)[c] for c in columns[:words]]
        parts.append(columns)
    return [np.concatenate(c).astype(np.uint64) for c in zip(*parts)]


def _summed(keys: list[np.ndarray], values: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sum the rows of ``values`` over equal keys; the keys come out sorted."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    at = np.flatnonzero(new)
    return [k[at] for k in keys], np.add.reduceat(values[order], at, axis=0) if len(at) else values


def _discounts(kinds: np.ndarray) -> np.ndarray:
    """What counts of 0, 1, 2 and more give up, from how many things were counted 1 to 4 times."""
    n1, n2, n3, n4 = (float(x) for x in kinds)
    if not n1 or not n2 or not n3:
        return np.array([0, 0.5, 0.75, 1.0])
    share = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


@dataclass(frozen=True)
class WordModel:
    """Where a model's arrays are, and its few global figures."""

    shards: int
    hot: np.ndarray
    triples: dict[int, str] = field(default_factory=dict)  # files by shard
    pairs: dict[int, str] = field(default_factory=dict)
    words: dict[int, str] = field(default_factory=dict)
    tokens: int = 0  # all training tokens
    kinds: int = 0  # different ones
    pair_kinds: int = 0
    triple_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    spare: float = 0.0  # what the words give up, for each of them and one unknown word


def train(texts: DataFrame, folder: str) -> WordModel:
    """Count the only column of ``texts`` and write the model's files to ``folder``.

    Nothing is left out, and no count is capped.  Very common words are found in a
    sample, which only decides where their pairs are summed.
    """
    text = texts.columns[0]
    size = texts.agg(F.sum(F.length(text)), F.count("*")).first()
    shards = max(1, -(-(size[0] or 0) // _CHARS_A_SHARD))

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, before, _ in _tokens(batch.column(0)):
                key, n = np.unique(before, return_counts=True)
                often = n * 4 * shards > len(before)
                yield pa.RecordBatch.from_arrays([pa.array(key[often].view(np.int64)), pa.array(n[often]), pa.array(
                    np.full(often.sum(), len(before)))], ["key", "n", "all"])

    seen = (texts.sample(min(1.0, 2000 / max(size[1], 1)), 1).mapInArrow(common, "key long, n long, all long")
            .groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(4 * shards).collect())
    hot = np.array([r.key for r in seen], dtype=np.int64).view(np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for _, _, *run in _tokens(batch.column(0)):
                waiting.append(run)
                held += len(run[0])
                if held >= _TOKENS_A_TURN:
                    yield from flush(waiting)
                    waiting, held = [], 0
        if waiting:
            yield from flush(waiting)

    def flush(waiting: list) -> Iterator[pa.RecordBatch]:
        whole = [np.concatenate(x) for x in zip(*waiting)]
        for first in range(0, len(whole[0]), _TOKENS_A_TURN):
            # Fewer than 2^21 different words occur, so three places among them fit one sortable number.
            run = [x[first:first + _TOKENS_A_TURN] for x in whole]
            known = np.unique(np.append(run[2], [_START, *run[0][:1], *run[1][:1]]))
            older, before, token = (np.searchsorted(known, x) for x in run)
            key, n = np.unique(before << 42 | token << 21 | older, return_counts=True)
            run = [known[key >> shift & (1 << 21) - 1] for shift in (0, 42, 21)]
            shard = _triple_shard(*run, shards, hot)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            for k in np.flatnonzero(np.diff(cuts)):
                at = order[cuts[k]:cuts[k + 1]]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([k], pa.int32()),
                    "columns": pa.array([_with_words([x[at] for x in run], [n[at]])], pa.list_(pa.binary()))})

    def parted(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The shards that get something, each with its rows."""
        order = np.argsort(shard, kind="stable")
        to, first = np.unique(shard[order], return_index=True)
        return zip(to.tolist(), np.split(order, first[1:]))

    def written(table: str, shard: int, path: str, n: np.ndarray, totals: list[int]) -> dict:
        """A row about a file; it travels to group -1, which no data enters."""
        return {"to": -1, "table": table, "shard": shard, "path": path, "totals": totals,
                "kinds": [int((n == x).sum()) for x in (1, 2, 3, 4)], "columns": []}

    def sent(to: int, table: str, columns: list[bytes]) -> dict:
        return {"to": to, "table": table, "shard": -1, "path": "", "totals": [], "kinds": [], "columns": columns}

    def sum_triples(rows: pd.DataFrame) -> pd.DataFrame:
        *run, n = _read(rows["columns"], 3)
        (older, before, token), n = _summed(run, n)
        path = _write(f"{folder}/triples", _pair_key(_pair_key(older, before), token), [n], _ONE_TRIPLE)
        out = [written("triples", int(rows["shard"].iloc[0]), path, n, [])]
        at = np.flatnonzero((np.diff(older, prepend=~older[:1]) != 0) | (np.diff(before, prepend=~before[:1]) != 0))
        stats = np.zeros(len(at), _WORD)
        _followers(n, at, stats)
        # A pair is followed as often as it occurs, so what follows once needs no message. Two starts are no pair.
        tells = (stats["follows"] > 1) | (before[at] == _START)
        at, stats = at[tells], stats[tells]
        pair = [older[at], before[at]]
        out += [sent(k, "contexts", _with_words([x[i] for x in pair], [stats[c][i] for c in _WORD.names[3:]]))
                for k, i in parted(_pair_shard(*pair, shards, hot))]
        pair, both = _summed([before, token], np.column_stack([n, np.ones(len(n), np.uint64)]))
        out += [sent(k, "pairs", _with_words([x[i] for x in pair], list(both[i].T)))
                for k, i in parted(_pair_shard(*pair, shards, hot))]
        return pd.DataFrame(out)

    def sum_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        to = int(rows["to"].iloc[0])
        if to < 0:
            return rows
        keys, values = [], []
        for table, columns in (("pairs", slice(0, 2)), ("contexts", slice(2, 6))):
            payloads = rows.loc[rows["table"] == table, "columns"]
            if len(payloads):
                first, second, *counts = _read(payloads, 2)
                keys.append([first, second])
                values.append(np.zeros((len(first), 6), np.uint64))
                values[-1][:, columns] = np.column_stack(counts)
        (before, token), sums = _summed([np.concatenate(x) for x in zip(*keys)], np.concatenate(values))
        seen = sums[:, 1] > 0  # two starts are only a context
        sums[seen, 3] += sums[seen, 0] - sums[seen, 2]
        sums[seen, 2] = sums[seen, 0]
        path = _write(f"{folder}/pairs", _pair_key(before, token), list(sums.T[1:]), _ONE_PAIR)
        before, token, count, n = before[seen], token[seen], sums[seen, 0], sums[seen, 1]
        at = np.flatnonzero(np.diff(before, prepend=~before[:1]))
        stats = np.zeros(len(at), _WORD)
        stats["key"] = before[at]
        if len(at):
            _followers(n, at, stats)
        (second,), both = _summed([token], np.column_stack([count, np.ones(len(n), np.uint64)]))
        after = np.zeros(len(second), _WORD)
        after["key"], after["count"], after["before"] = second, both[:, 0], both[:, 1]
        return pd.DataFrame([written("pairs", to, path, n, [])] + [
            sent(k, "words", _small([part[c][i] for c in _WORD.names]))
            for part in (stats, after) for k, i in parted(_word_shard(part["key"], shards))])

    def sum_words(rows: pd.DataFrame) -> pd.DataFrame:
        to = int(rows["to"].iloc[0])
        if to < 0:
            return rows[files]
        key, *counts = _read(rows["columns"])
        (key,), sums = _summed([key], np.column_stack(counts))
        path = _write(f"{folder}/words", key, list(sums.T), _ONE_WORD)
        count, before = sums[:, 0], sums[:, 1]
        totals = [int(x) for x in (count.sum(), (count > 0).sum(), before.sum(), (before > 2).sum())]
        return pd.DataFrame([written("words", to, path, before, totals)])[files]

    files = ["table", "shard", "path", "totals", "kinds"]
    about = "table string, shard int, path string, totals array<long>, kinds array<long>"
    sums = f"to int, {about}, columns array<binary>"
    done = (texts.mapInArrow(count, "shard int, columns array<binary>")
            .groupBy("shard").applyInPandas(sum_triples, sums)
            .groupBy("to").applyInPandas(sum_pairs, sums)
            .groupBy("to").applyInPandas(sum_words, about).collect())
    if not done:
        return WordModel(shards, hot)
    paths = {table: {r.shard: r.path for r in done if r.table == table} for table in ("triples", "pairs", "words")}
    kinds = {table: np.sum([r.kinds for r in done if r.table == table], axis=0) for table in paths}
    tokens, known, pair_kinds, above = (int(x) for x in np.sum([r.totals for r in done if r.table == "words"], axis=0))
    discounts = _discounts(kinds["words"])
    given_up = discounts[1:] @ [*kinds["words"][:2], above]
    return WordModel(shards, hot, **paths, tokens=tokens, kinds=known, pair_kinds=pair_kinds,
                     triple_discounts=_discounts(kinds["triples"]), pair_discounts=_discounts(kinds["pairs"]),
                     word_discounts=discounts, spare=float(given_up) / (known + 1))


class Scorer:
    """Log-probabilities of tokens from mapped model files."""

    def __init__(self, model: WordModel):
        self.model = model
        self._words, self._pairs, self._triples = (
            {k: _mapped(p) for k, p in files.items()} for files in (model.words, model.pairs, model.triples))

    def _find(self, tables: dict[int, list[np.ndarray]], usual: tuple[int, ...], keys: np.ndarray,
              shard: np.ndarray) -> list[np.ndarray]:
        """Each column of ``tables`` for ``keys``; unknown ones have zeros."""
        order = np.lexsort([keys, shard])
        cuts = np.searchsorted(shard[order], np.arange(self.model.shards + 1))
        found = [np.zeros(len(keys)) for _ in usual]
        for k, (plain, others, *columns) in tables.items():
            asked = order[cuts[k]:cuts[k + 1]]
            for table, has in ((plain, usual), (others, columns)):
                if len(table) and len(asked):
                    at = np.minimum(np.searchsorted(table, keys[asked]), len(table) - 1)
                    known = table[at] == keys[asked]
                    for values, column in zip(found, has):
                        values[asked[known]] = column[at[known]] if table is others else column
                    asked = asked[~known]
        return found

    def _find_pairs(self, before: np.ndarray, token: np.ndarray) -> list[np.ndarray]:
        return self._find(self._pairs, _ONE_PAIR, _pair_key(before, token),
                          _pair_shard(before, token, self.model.shards, self.model.hot))

    def __call__(self, older: np.ndarray, before: np.ndarray,
                 token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each token is known, and its base-10 log-probability by the single-word and the full model."""
        m = self.model
        different, where = np.unique(np.concatenate([before, token]), return_inverse=True)
        count, seen, *context = self._find(self._words, _ONE_WORD, different, _word_shard(different, m.shards))
        single = np.log10((count + 1.0) / (m.tokens + m.kinds + 1))
        share = (np.maximum(seen - m.word_discounts[np.minimum(seen, 3).astype(int)], 0) + m.spare) / max(m.pair_kinds, 1)
        context, word = [c[where[:len(before)]] for c in context], where[len(before):]
        known, single, share = (count > 0)[word], single[word], share[word]
        if not m.tokens:
            return known, single, single
        share = _interpolated(self._find_pairs(before, token)[0], context, m.pair_discounts, share)
        triples, = self._find(self._triples, _ONE_TRIPLE, _pair_key(_pair_key(older, before), token),
                              _triple_shard(older, before, token, m.shards, m.hot))
        full = _interpolated(triples, self._find_pairs(older, before)[1:], m.triple_discounts, share)
        return known, single, np.log10(full)


def _interpolated(n: np.ndarray, context: list[np.ndarray], d: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Probabilities from counts in a context, which leaves what the discounts ``d`` take to the shorter one's ``share``."""
    follows, once, twice, more = context
    own = np.maximum(n - d[np.minimum(n, 3).astype(int)], 0)
    return np.where(follows > 0, (own + (d[1] * once + d[2] * twice + d[3] * more) * share) / np.maximum(follows, 1), share)


def score_texts(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model learned from the rows where ``trains`` holds.

    Tokens are words with A-Z in lower case, then one end.  Returns ``id_col``,
    ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens``, ``base_score`` and ``score``, the text's base-10 log-probability by
    add-one smoothed single words and by the full model, and ``perplexity``.
    A null counts as an empty text, which is one end.  Without training texts
    every token has probability 1.
    """
    texts = docs.where(F.coalesce(trains, F.lit(False))).select(F.coalesce(docs[text_col], F.lit("")).alias("text"))
    model = train(texts, scratch_path(docs.sparkSession, "words"))
    kept = docs.select(docs[id_col], docs[text_col])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = Scorer(model)
        for batch in batches:
            for first, counts, *run in _tokens(batch.column(1)):
                firsts = np.cumsum(counts) - counts
                known, single, full = (np.add.reduceat(x.astype(float), firsts) for x in score(*run))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts, pa.int64()),
                     pa.array(known.astype(np.int64)), pa.array(np.full(len(counts), model.tokens, np.int64)),
                     pa.array(single), pa.array(full), pa.array(10 ** np.minimum(-full / counts, 300))], names)

    names = [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]
    return kept.mapInArrow(run, f"{id_col} {dict(kept.dtypes)[id_col]}, n_tokens long, n_known long, "
                           "train_tokens long, base_score double, score double, perplexity double")
