"""Encoded texts against the tokenizer libraries, and files read back."""

import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from staylens.llm.pieces import PieceCodec, Vocabulary, encode_pieces
from staylens.llm.token_files import read_token_files, write_token_files
from staylens.session import scratch_path

BITS = [" ", "  ", "   ", "a", "E", "the", "\n", "\t", "▁", "é", "日本", "🎉", "1", "23", ".", "'s", "İ", "\0", "</s>",
        "<unk>", "<0x0A>", "́", "======", ",", "in", "<|endoftext|>", "\xa0"]


@pytest.fixture(scope="module")
def docs(spark, sf001):
    rng = random.Random(2)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    rows += [(10_000 + i, "".join(rng.choices(BITS, k=rng.randint(0, 14)))) for i in range(3000)]
    rows += [(None, "no id"), (20_000, None), (20_001, ""), (20_002, "long " * 50_000), (5, "again"), (5, "again")]
    return spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, ids int").repartition(6).cache()


def test_pieces_match_the_library(docs):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append(r.text or "")
    found = encode_pieces(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        want = [model.encode(t, num_threads=1) + [model.eos_id()] for t in texts[r.doc_id]]
        assert r.ids in want and r.decoded == model.decode(r.ids), texts[r.doc_id]
    assert encode_pieces(docs.limit(0)).count() == 0


@pytest.mark.parametrize("run", ["0", "\t", "中文字符很长", "한국어", "🎉", "a0,"])
def test_long_runs_without_spaces(run):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, text = sentencepiece.SentencePieceProcessor(model_file=file), "start " + (run * 5000)[:5000] + " end"
    codec = PieceCodec(Vocabulary.load(file))
    ids = np.frombuffer(codec.encode(text), np.int32)
    assert ids.tolist() == model.encode(text) + [model.eos_id()]
    assert codec.decode(ids) == text


def test_token_files_hold_every_document_in_order(spark, docs):
    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    files = write_token_files(docs, scratch_path(spark, "tokens"), length=64)
    found = sorted(read_token_files(spark, files).collect(), key=lambda r: r.start)
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append(r.text or "")
    assert len(found) == docs.count()
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=lambda i: (i is not None, i))
    start = 0
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start
        assert ids in [model.encode(t, add_special_tokens=False).ids + [1] for t in texts[r.doc_id]], texts[r.doc_id]
        start += len(ids)
    assert write_token_files(docs.limit(0), scratch_path(spark, "tokens")) == []
    assert read_token_files(spark, []).count() == 0
