"""Word hashes for steps that run in Python."""

from __future__ import annotations

import numpy as np
import xxhash


class WordHashes(dict):
    """The hash of each word, kept for words that come again."""

    MOST = 1 << 18

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
