"""Document fingerprints from prefix polynomial hashes.

The hash of a text up to each position, modulo a prime, tells by a subtraction whether
any two spans are equal, and by binary search how far two texts go on alike. A
fingerprint keeps these hashes at up to 64 evenly spaced places, so it can still answer
both questions for spans between such places.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRIME = (1 << 31) - 1
BASES = (1_000_003, 1_166_136_091)
PLACES = 64
_powers = {base: np.ones(1, dtype=np.int64) for base in BASES}


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo the prime; the table doubles as needed."""
    table = _powers[base]
    while len(table) < count:
        table = np.concatenate([table, table * pow(base, len(table), PRIME) % PRIME])
    _powers[base] = table
    return table[:count]


def prefix_hashes(raw: bytes, base: int = BASES[0]) -> np.ndarray:
    """The hash of the first i bytes, for every i from 0 to the length."""
    terms = (np.frombuffer(raw, dtype=np.uint8).astype(np.int64) + 1) * powers(base, len(raw)) % PRIME
    return np.concatenate([np.zeros(1, dtype=np.int64), np.cumsum(terms) % PRIME])


@dataclass(frozen=True)
class Prefixes:
    """Prefix hashes of a text at every ``step`` bytes, then at its end."""

    length: int
    step: int
    hashes: np.ndarray

    @classmethod
    def of(cls, raw: bytes, step: int = 1) -> Prefixes:
        hashes = prefix_hashes(raw)
        return cls(len(raw), step, np.append(hashes[: len(raw) : step], hashes[-1]))

    @property
    def whole(self) -> int:
        """Steps that fit into the text."""
        return self.length // self.step

    def every(self, step: int) -> Prefixes:
        """The same at a multiple of the step."""
        return Prefixes(self.length, step, np.append(self.hashes[:-1][:: step // self.step], self.hashes[-1]))

    def span_equals(self, i: int, other: Prefixes, j: int, count: int) -> bool:
        """Whether ``count`` steps from step i equal those of ``other`` from its step j."""
        one = int(self.hashes[i + count] - self.hashes[i]) * pow(BASES[0], j * other.step, PRIME)
        two = int(other.hashes[j + count] - other.hashes[j]) * pow(BASES[0], i * self.step, PRIME)
        return (one - two) % PRIME == 0

    def extension(self, i: int, other: Prefixes, j: int) -> int:
        """Steps for which both go on alike from step i and j."""
        low, high = 0, min(self.whole - i, other.whole - j)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span_equals(i, other, j, middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(raw: bytes) -> str:
    """Length, two hashes of the whole text, step and the prefix hashes, in hex."""
    step = 1
    while step * PLACES < len(raw):
        step *= 2
    kept = Prefixes.of(raw, step)
    second = int(prefix_hashes(raw, BASES[1])[-1])
    places = kept.hashes[1:].astype(">u4").tobytes().hex()
    return f"{len(raw):x}-{int(kept.hashes[-1]):08x}{second:08x}-{step:x}-{places}"


def parse(printed: str) -> Prefixes:
    length, _, step, places = printed.split("-")
    hashes = np.frombuffer(bytes.fromhex(places), dtype=">u4").astype(np.int64)
    return Prefixes(int(length, 16), int(step, 16), np.append(np.zeros(1, dtype=np.int64), hashes))


def likeness(one: str, two: str) -> float:
    """The share of the longer text that both have at the same place, as far as the
    fingerprints' steps tell; 1 for equal texts."""
    if one == two:
        return 1.0
    a, b = parse(one), parse(two)
    step = max(a.step, b.step)
    a, b = a.every(step), b.every(step)
    at = shared = 0
    while at < min(a.whole, b.whole):
        run = a.extension(at, b, at)
        shared += run
        at += run + 1
    return min(shared * step / max(a.length, b.length), 1.0)


@F.arrow_udf(T.StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(raw or b"") for raw in texts.to_pylist()], pa.string())


def text_fingerprint(text: Column) -> Column:
    """Each text's fingerprint; null counts as empty, and equal texts have equal ones."""
    return _fingerprints(text.cast("binary"))


@F.arrow_udf(T.DoubleType())
def fingerprint_likeness(one: pa.Array, two: pa.Array) -> pa.Array:
    """The likeness, from 0 to 1, of the texts behind two columns of fingerprints."""
    return pa.array([likeness(a, b) for a, b in zip(one.to_pylist(), two.to_pylist())], pa.float64())
