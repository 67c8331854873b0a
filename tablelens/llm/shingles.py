"""Hashes of words and of word shingles for many texts at once.

Words are lower-cased and parted by white space. All texts lie in one byte array; one running sum of bytes times
powers of an odd number gives the hash of every word as a difference of two sums, so no word becomes an object.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of every text, in order, and the number of words of each text."""
    raw = [(t or "").lower().encode("utf-8") + b" " for t in texts]
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    letter = data > 32
    edges = np.flatnonzero(np.diff(letter, prepend=False))
    first, end = edges[0::2], edges[1::2]
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum((data + np.uint64(1)) * powers(FACTOR, size)[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[first]) * powers(INVERSE, size)[first])
    ends = np.cumsum([len(r) for r in raw])
    return hashes, np.diff(np.searchsorted(first, ends), prepend=0)


def shingle_hashes(texts: list[str | None], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``width`` words of every text, and the number of runs of each text.

    A shorter text with any word is one run; an empty text has none.
    """
    words, counts = word_hashes(texts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words from here to the end of the text
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        ahead = np.zeros(len(words), dtype=np.uint64)
        ahead[: max(0, len(words) - k)] = words[k:]
        ahead[left <= k] = 0
        total = (total + ahead) * np.uint64(FACTOR)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    whole = (left >= width) | (left == np.repeat(counts, counts))
    return mix(total[whole]), n
