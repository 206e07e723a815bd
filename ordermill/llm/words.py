"""Words of UTF-8 texts and their 64-bit hashes, in numpy.

Texts are handled as UTF-8 bytes: ``bytes.lower`` changes A-Z only and
``bytes.split`` cuts at space and the five ASCII control characters from tab
to carriage return, which is exactly what the operators mean by a word.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# Distinct words a task remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 100_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """word -> 64-bit hash, remembered per task because words repeat a lot."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words; empty when there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = total * _MULTIPLIER + words[i:i + n]
    return mix(total)
