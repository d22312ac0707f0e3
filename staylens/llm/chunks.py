"""A bounded memory of what a tokenizer makes of each piece of text between spaces."""

from __future__ import annotations

from collections.abc import Callable


class ChunkCache(dict):
    """Maps a chunk of text to the bytes of its token ids.

    Natural text repeats its words, so most lookups never reach the
    tokenizer.  The memory is emptied when it holds ``limit`` chunks, which
    bounds a worker's memory and changes no result.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 1_000_000):
        super().__init__()
        self._encode, self._limit = encode, limit

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self._limit:
            self.clear()
        found = self[chunk] = self._encode(chunk)
        return found

    def trim(self) -> None:
        """Keep within the limit after an ``update``."""
        if len(self) > self._limit:
            self.clear()
