"""Byte-level token ids of whole texts."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np

#: The vocabulary's end mark; in a text it is a token of its own, after all others.
END_MARK = "<|endoftext|>"
#: How the vocabulary's words are parted: contractions, letters, digits, other characters, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids; ``ranks`` holds a token in base 64 and its id on each line."""

    def __init__(self, ranks: str):
        from tiktoken import Encoding

        tokens = {base64.b64decode(token): int(i) for token, i in map(str.split, ranks.splitlines())}
        self._model = Encoding("bytes", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={END_MARK: len(tokens)})

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        ids = self._model.encode(text, allowed_special="all") if END_MARK in text else self._model.encode_ordinary(text)
        return np.array(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def worker_tokenizer(ranks: str) -> ByteTokenizer:
    """The worker process's tokenizer, kept from task to task."""
    return ByteTokenizer(ranks)
