"""Words of a text as 64-bit hashes, computed on its UTF-8 bytes.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII letters
count in lower case. Hashes serve to find candidates; operators that need certainty
compare the words themselves.
"""

from __future__ import annotations

import numpy as np

#: Each byte in lower case, or 0 where it separates words.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[65:91] += 32
for _first, _last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
    LETTERS[_first : _last + 1] = 0

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.cumprod(np.full(1024, 0x100000001B3, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte offsets where the words of ``raw`` start and end, and their hashes."""
    letters = LETTERS[np.frombuffer(raw, dtype=np.uint8)]
    inside = np.zeros(len(letters) + 2, dtype=np.int8)
    inside[1:-1] = letters != 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    summed = np.add.reduceat(letters[letters != 0] * _PLACES[place & 1023], first)
    return starts, ends, mix(summed + lengths.astype(np.uint64))


def hash_grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    grams = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        grams = grams * _MULTIPLIER + words[i : i + count]
    return mix(grams)
