"""Words and word n-grams as 64-bit numbers."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


class WordNumbers(dict):
    """Word (UTF-8 bytes) to its 64-bit hash, worked out once a word."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = xxh3_64_intdigest(word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def lower_words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; all other characters stay as they are."""
    return text.encode().lower().split()


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * MIX
    return numbers ^ (numbers >> np.uint64(31))


def shingles(numbers: np.ndarray, size: int) -> np.ndarray:
    """Distinct ``size``-word shingles, ascending. Fewer words count as one shingle; none give none."""
    n = len(numbers)
    if not n:
        return numbers
    width = min(n, size)
    out = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        out = mixed(out * STEP + numbers[k : n - width + 1 + k])
    return np.unique(out)
