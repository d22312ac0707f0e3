"""The text operators applied to the tables of a folder, with production settings.

Each job takes ``(spark, tables_dir)``, works on the whole of its table and
returns one row for each result.  ``TOKENIZER_DIR`` names the folder of the
public tokenizer files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import line_rules
from staylens.llm.compression_quality import score_quality
from staylens.llm.labelled import is_held_out
from staylens.llm.language_model import score_texts
from staylens.llm.neighbours import nearest_neighbours
from staylens.llm.packing import pack_documents
from staylens.llm.phrases import mine_phrases
from staylens.llm.pieces import encode_pieces
from staylens.llm.placement import place
from staylens.llm.ranked_search import search
from staylens.llm.similar_texts import similar_texts
from staylens.llm.source_mixing import mix_sources
from staylens.llm.token_files import read_token_files, write_token_files
from staylens.llm.toxicity import score_toxicity
from staylens.session import scratch_path

SCORES = ("doc_id", "held_out", "score", "predicted")
SHARDS = [f"shard-{i:02d}" for i in range(64)]
#: Domains, languages and sources of the training mix; what is not named weighs 1.
MIX = [("domain", {"prose": 9.0, "tables": 1.0}), ("lang", {"en": 4.0, "fr": 1.0, "de": 1.0, "es": 1.0}),
       ("source", {})]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    found = encode_pieces(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document and the number of documents it is linked to."""
    return similar_texts(read(spark, tables_dir, "documents")).select("doc_id", "class_id", "n_links")


def document_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, out of 64."""
    return place(read(spark, tables_dir, "documents"), "doc_id", SHARDS).select("doc_id", "slot", "shard")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every document, by a model of six sevenths of them."""
    held_out = is_held_out(F.col("doc_id"), 7, 2)
    found = score_texts(read(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")).select(*SCORES)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return score_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")).select(*SCORES)


def with_domain(docs: DataFrame) -> DataFrame:
    """Add ``domain``: tables for texts of cells parted by bars, else prose."""
    return docs.withColumn("domain", F.when(F.contains("text", F.lit(" | ")), "tables").otherwise("prose"))


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mix that takes half of all words, and how often each is used."""
    return mix_sources(with_domain(read(spark, tables_dir, "documents")), MIX, share=0.5, max_epochs=4).select(
        "doc_id", "domain", "lang", "source", "times")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files written for all documents and read back: each document's place, length and checksum."""
    files = write_token_files(read(spark, tables_dir, "documents"), scratch_path(spark, "tokens"))
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return line_rules.apply_rules(read(spark, tables_dir, "documents"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id."""
    return nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 1024."""
    return pack_documents(read(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language over all documents."""
    return mine_phrases(read(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
