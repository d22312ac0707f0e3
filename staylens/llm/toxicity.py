"""Toxicity from two character models, one of toxic and one of ordinary text.

Both are Kneser-Ney models of the characters within words.  They differ only
in what each class has counted at the longest context; shorter contexts are
shared, so an expression that neither class knows well says nothing either way,
while one that only begins like known abuse still tells.  A text is measured
by its most telling words: the mean difference of their two log-likelihoods.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.labelled import add_scores, calibrated, examples

ORDER = 9
TELLING_WORDS = 3
_DISCOUNT = 0.75
_WORDS_KEPT = 300_000


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _grams(word: str) -> list[str]:
    """Each character with those before it; words start and end with a tab."""
    padded = "\t" * (ORDER - 1) + word + "\t"
    return [padded[i:i + ORDER] for i in range(len(word) + 1)]


def _shared(grams: set[str]) -> dict[str, float]:
    """Interpolated probabilities of contexts one shorter, from the number of different characters before them."""
    levels, current = [], grams
    for _ in range(ORDER - 1):
        levels.append(Counter(g[1:] for g in current))
        current = set(levels[-1])
    single = levels.pop()
    total = sum(single.values())
    spare = _DISCOUNT * len(single) / total / (len(single) + 1)
    found = {g: (n - _DISCOUNT) / total + spare for g, n in single.items()}
    for level in reversed(levels):
        totals, kinds = Counter(), Counter()
        for gram, n in level.items():
            totals[gram[:-1]] += n
            kinds[gram[:-1]] += 1
        found = {g: (n - _DISCOUNT + _DISCOUNT * kinds[g[:-1]] * found[g[1:]]) / totals[g[:-1]]
                 for g, n in level.items()}
    return found


class ToxicWords:
    """The difference of a word's two log-likelihoods."""

    def __init__(self, counts: list[tuple[str, int, int]]):
        """``counts``: how often ordinary and toxic text have each character with its context."""
        shared = _shared({c[0] for c in counts})
        totals, kinds = (Counter(), Counter()), (Counter(), Counter())
        for gram, *both in counts:
            for k, n in enumerate(both):
                totals[k][gram[:-1]] += n
                kinds[k][gram[:-1]] += n > 0
        # What a class leaves to shorter contexts; all of it where it has no count.
        spare = [{c: _DISCOUNT * kinds[k][c] / n if n else 1.0 for c, n in totals[k].items()} for k in (0, 1)]
        self._unseen = {c: math.log(spare[1][c] / spare[0][c]) for c in totals[0]}
        self._seen = {}
        for gram, *both in counts:
            context = gram[:-1]
            own = [max(n - _DISCOUNT, 0) / max(totals[k][context], 1) + spare[k][context] * shared[gram[1:]]
                   for k, n in enumerate(both)]
            self._seen[gram] = math.log(own[1] / own[0])

    def word(self, word: str) -> float:
        seen, unseen = self._seen, self._unseen
        # An unseen character has the same shared probability in both classes.
        return sum(seen[g] if g in seen else unseen.get(g[:-1], 0.0) for g in _grams(word))

    def measure(self):
        """A function from a text to the mean difference of its most telling words; it remembers words."""
        known: dict[str, float] = {}

        def most(text: str | None) -> float:
            found = set(_words(text))
            new = [w for w in found if w not in known]
            if len(known) + len(new) > _WORDS_KEPT:
                known.clear()
                new = found
            known.update((w, self.word(w)) for w in new)
            return sum(heapq.nlargest(TELLING_WORDS, map(known.__getitem__, found))) / TELLING_WORDS

        return most


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    both = Counter(), Counter()
    for batch in batches:
        for text, label in zip(*(c.to_pylist() for c in batch.columns)):
            both[label].update(_words(text))
    grams = Counter(), Counter()
    for k, words in enumerate(both):
        for word, n in words.items():
            for gram in _grams(word):
                grams[k][gram] += n
    names = list(grams[0].keys() | grams[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(
        pa.array([g[n] for n in names], pa.int64()) for g in grams)], ["gram", "ordinary", "toxic"])


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, threshold: float = 0.5,
                   max_examples: int = 5_000, label: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Add ``held_out``, ``score`` (0 to 1, high for toxic text) and ``predicted`` to every row of ``docs``.

    Columns of these names are replaced.  The labels of the fold ``held_out``
    are never used.  The models learn from at most about ``max_examples``
    labelled texts, leaving out characters that are seen once with their
    context.  Texts are scored whole; a null counts as empty.  Without
    examples of both labels all texts score 0.
    """
    sample = examples(docs, labels, label, folds, held_out, max_examples, id_col, text_col).select(
        "text", "label", "calibrates")
    counts = (sample.where(~F.col("calibrates")).select("text", "label")
              .mapInArrow(_count, "gram string, ordinary long, toxic long")
              .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
              .where(F.expr("ordinary + toxic > 1")).toArrow())
    model = docs.sparkSession.sparkContext.broadcast(
        ToxicWords(list(zip(*(c.to_pylist() for c in counts.columns)))) if len(counts) else None)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = model.value.measure()
        for batch in batches:
            measures = [[most(t)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(measures, pa.list_(pa.float64())), batch.column("label")],
                                             ["measures", "label"])

    score = calibrated([] if not len(counts) else sample.where("calibrates").select("text", "label").mapInArrow(
        measure, "measures array<double>, label int").collect(), default=0.0, balanced=True)
    return add_scores(docs, lambda: model.value.measure() if model.value else (lambda text: 0.0), score, folds,
                      held_out, threshold, id_col, text_col)
