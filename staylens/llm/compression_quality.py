"""Text quality from how well two compression dictionaries fit a text.

One zstandard dictionary is built from text labelled good and one from text
labelled bad.  A text is compressed in segments with each; the difference of
the two sizes, for each byte of text, tells which kind it resembles.  Together
with the compressed size itself, which exposes empty repetition, it is
calibrated to the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.labelled import add_scores, calibrated, examples

SEGMENT = 1024
_LEVEL = 3


def _dictionary(rows: list) -> bytes:
    """A dictionary of segments; if they are too few to train one, the segments themselves."""
    segments = [r.segment.encode() for r in rows]
    try:
        return zstandard.train_dictionary(65_536, [s for s in segments if len(s) >= 8]).as_bytes()
    except zstandard.ZstdError:
        return b"".join(segments)[-65_536:]


class SizeDifference:
    """Measures texts with the dictionaries of bad and good text."""

    def __init__(self, bad: bytes, good: bytes):
        self._compress = []
        for content in (bad, good):
            kept = zstandard.ZstdCompressionDict(content)
            kept.precompute_compress(level=_LEVEL)
            self._compress.append(zstandard.ZstdCompressor(
                dict_data=kept, level=_LEVEL, write_content_size=False, write_dict_id=False).compress)

    def __call__(self, text: str | None) -> tuple[float, float]:
        """Bytes that the good dictionary saves, and bytes it needs, for each byte of text."""
        data = (text or "").encode()
        if not data:
            return 0.0, 1.0
        bad, good = (sum(len(c(data[i:i + SEGMENT])) for i in range(0, len(data), SEGMENT)) for c in self._compress)
        return (bad - good) / len(data), good / len(data)


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, threshold: float = 0.7,
                  max_examples: int = 20_000, max_segments: int = 6_000, label: str = "quality",
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``held_out``, ``score`` (0 to 1, high for good text) and ``predicted`` to every row of ``docs``.

    Columns of these names are replaced.  The labels of the fold ``held_out``
    are never used.  At most about ``max_examples`` labelled texts are read,
    and ``max_segments`` segments of each label build its dictionary.  Texts
    are scored whole; a null counts as empty.  Without examples of both labels
    nothing speaks against any text, and all score 1.
    """
    sample = examples(docs, labels, label, folds, held_out, max_examples, id_col, text_col)
    training = sample.where(~F.col("calibrates"))
    sizes = dict(training.groupBy("label").agg(F.sum(F.length("text") / SEGMENT + 1)).collect())
    contents = []
    for value in (0, 1):
        share = min(1.0, max_segments / max(sizes.get(value) or 1, 1))
        segments = training.where(F.col("label") == value).select(F.explode(F.regexp_extract_all(
            "text", F.lit(f"(?s).{{1,{SEGMENT}}}"), F.lit(0))).alias("segment"))
        contents.append(_dictionary(segments.where(
            F.pmod(F.xxhash64("segment"), F.lit(1_000_000)) < int(share * 1_000_000)).limit(2 * max_segments).collect()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        difference = SizeDifference(*contents)
        for batch in batches:
            measures = [list(difference(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(measures, pa.list_(pa.float64())), batch.column("label")],
                                             ["measures", "label"])

    score = calibrated([] if not all(contents) else sample.where("calibrates").select("text", "label").mapInArrow(
        measure, "measures array<double>, label int").collect(), default=1.0)
    return add_scores(docs, lambda: SizeDifference(*contents), score, folds, held_out, threshold, id_col, text_col)
