"""Words of many texts as numbers, for the models that read words."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import xxhash

#: ASCII punctuation and control characters become spaces, A-Z become a-z.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))
REMEMBERED = 300_000
STEM = 6


class WordNumbers(dict):
    """Number of each word: its place among the sorted hashes ``known``, from 1,
    or 0 for a word that is not there. Without ``known``, the hash itself. Only
    a word's first :data:`STEM` bytes are hashed, so its forms count as one."""

    def __init__(self, known: np.ndarray | None = None) -> None:
        self.known = None if known is None else known.tolist()

    def __missing__(self, word: bytes) -> int:
        number = xxhash.xxh32_intdigest(word[:STEM]) | 1
        if self.known is not None:
            at = bisect_left(self.known, number)
            number = at + 1 if at < len(self.known) and self.known[at] == number else 0
        self[word] = number
        return number

    def read(self, texts: list[bytes], gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of all texts, each text followed by ``gap``
        zeros, and each text's start with the total last."""
        if len(self) > REMEMBERED:
            self.clear()
        numbers: list[int] = []
        starts = [0]
        blank = [0] * gap
        for text in texts:
            numbers.extend(map(self.__getitem__, text.translate(PLAIN).split()))
            numbers.extend(blank)
            starts.append(len(numbers))
        return np.array(numbers, np.int64), np.array(starts)


def frequent_words(texts: list[bytes], least: int) -> np.ndarray:
    """Sorted hashes of the words that at least ``least`` texts hold."""
    hashes, starts = WordNumbers().read(texts, 0)
    own = np.repeat(np.arange(len(texts)), np.diff(starts)) << 32 | hashes
    found, count = np.unique(np.unique(own) & 0xFFFFFFFF, return_counts=True)
    return found[count >= least]
