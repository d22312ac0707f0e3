"""Prepares a corpus for training: filters, removes near copies, mixes and tokenizes.

``STAGES`` lists the steps.  Each takes ``(spark, docs, tables_dir)`` and
returns a DataFrame; ``run`` writes every step's rows as Parquet to the shared
folder and gives them to the next, so a lost executor repeats no earlier step.
All steps but the last return the columns they were given, extra ones unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.compression_quality import score_quality
from staylens.llm.jobs import MIX, SCORES, read, with_domain
from staylens.llm.pieces import encode_pieces
from staylens.llm.similar_texts import keep_one
from staylens.llm.source_mixing import mix_sources
from staylens.llm.toxicity import score_toxicity
from staylens.session import materialize


def judged(docs: DataFrame, score: Callable[[DataFrame], DataFrame], rule: str) -> DataFrame:
    """The rows for which ``rule`` holds on what ``score`` adds; a column of ``docs`` with such a name is kept."""
    aside = {c: f"{c} of the document" for c in SCORES[1:] if c in docs.columns}
    found = score(docs.withColumnsRenamed(aside)).where(rule).drop(*aside)
    return found.withColumnsRenamed({new: c for c, new in aside.items()}).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity models do not reject."""
    return judged(docs, lambda d: score_toxicity(d, read(spark, tables_dir, "labels")), "predicted = 0")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that resemble text labelled good."""
    return judged(docs, lambda d: score_quality(d, read(spark, tables_dir, "labels")), "predicted = 1")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of a mix by domain, language and source that takes half of all words."""
    whole = docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("row"))
    return mix_sources(with_domain(whole), MIX, share=0.5).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return encode_pieces(docs).select("doc_id", "ids")


STAGES = [("toxicity", drop_toxic), ("quality classifier", drop_low_quality), ("n-gram Jaccard join", drop_near_copies),
          ("source mixing", mix), ("SentencePiece encoding", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, over the documents of ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
