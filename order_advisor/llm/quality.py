"""Text quality by a linear-chain conditional random field over the lines.

Each line is good or bad, judged by its own form, that of its neighbours and their
labels. Only whole documents are labelled: fitting begins with every line labelled as its
document is, then relabels the lines of bad documents that look good and fits again. A
document's quality is the mean probability that its lines are good, weighted by their
length, and scaled so that it agrees with the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_advisor.llm.words import hash_words

_KIND = np.full(256, 5)  # other characters
_KIND[[ord(c) for c in " \t\r\n"]] = 0
_KIND[ord("a") : ord("z") + 1] = 1
_KIND[128:] = 1
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("0") : ord("9") + 1] = 3
_KIND[[ord(c) for c in ".,;:'\"()-?"]] = 4
KINDS = 6
#: Features of a line: shares of each kind of character, of words that repeat the one
#: before, of words the line already has, and whether the document has the line already;
#: then the logarithm of its length and 1.
OWN = KINDS + 5
#: A line's own features and those of the lines before and after it.
FEATURES = 3 * OWN
#: Lines of a document that are fitted as one chain.
PIECE = 100


def line_features(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The features and the length in bytes of each line that isn't blank."""
    data = np.frombuffer(raw, dtype=np.uint8)
    kind = _KIND[data]
    line = np.cumsum(data == 10) - (data == 10)
    n = int(line[-1]) + 1 if len(line) else 0
    counts = np.bincount(line * KINDS + kind, minlength=n * KINDS).reshape(n, KINDS)
    size = counts.sum(axis=1)
    starts, _, words = hash_words(raw)
    of = line[starts] if len(starts) else starts
    n_words = np.maximum(np.bincount(of, minlength=n), 1)
    again = np.concatenate([[False], (words[1:] == words[:-1]) & (of[1:] == of[:-1])])[: len(words)]
    mixed = words ^ (of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    new = np.zeros(len(words), dtype=bool)
    new[np.unique(mixed, return_index=True)[1]] = True
    sums = np.zeros(n, dtype=np.uint64)
    np.add.at(sums, of, words)
    known = np.ones(n, dtype=bool)
    known[np.unique(sums, return_index=True)[1]] = False
    own = np.column_stack([
        counts / np.maximum(size, 1)[:, None], np.bincount(of, again, n) / n_words, np.bincount(of, ~new, n) / n_words,
        known, np.log1p(size) / 5, np.ones(n),
    ])[counts[:, 1:].sum(axis=1) > 0]
    edge = np.zeros((1, OWN))
    around = np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]) if len(own) else np.empty((0, FEATURES))
    return around, size[counts[:, 1:].sum(axis=1) > 0]


def marginals(logits: np.ndarray, lengths: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``logits`` is how much each line's features speak for good, for all chains one after
    another; ``stay`` is the score of each (label, next label). Returns each line's
    probability to be good and the expected number of each (label, next label).
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    sorted_lengths = lengths[order]
    longest = int(sorted_lengths[0]) if len(lengths) else 0
    held = [int(np.searchsorted(-sorted_lengths, -t, side="left")) for t in range(longest + 1)]  # chains longer than t
    own = np.column_stack([np.zeros(len(logits)), logits])
    forward, backward = own.copy(), np.zeros_like(own)
    for t in range(1, longest):
        at = first[: held[t]] + t
        forward[at] += np.logaddexp(forward[at - 1, :1] + stay[0], forward[at - 1, 1:] + stay[1])
    for t in range(longest - 1, 0, -1):
        at = first[: held[t]] + t
        onward = own[at] + backward[at]
        backward[at - 1] = np.logaddexp(onward[:, :1] + stay[:, 0], onward[:, 1:] + stay[:, 1])
    both = forward + backward
    total = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.ones(len(logits), dtype=bool)
    inner[first[sorted_lengths > 0]] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1, :, None] + stay + (own[at] + backward[at])[:, None, :] - total[at, None, None]
    return np.exp(both[:, 1] - total), np.exp(pairs).sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    stay: np.ndarray
    scale: float
    shift: float

    def assess(self, text: Column) -> Column:
        """A struct for each text: ``score``, the probability that it is good, and
        ``bad_lines``, the numbers (from 0, without blank lines) of those labelled bad.
        Null, empty and blank texts have no good line and score as low as any."""

        @F.arrow_udf("struct<score:double,bad_lines:array<int>>")
        def assess(texts: pa.Array) -> pa.Array:
            rows = []
            for i in range(0, len(texts), 500):
                found = [line_features(raw or b"") for raw in texts[i : i + 500].to_pylist()]
                good, share = self.judge(found)
                at = 0
                for (_, sizes), mean in zip(found, share):
                    bad = np.flatnonzero(good[at : at + len(sizes)] < 0.5)
                    rows.append({"score": float(1 / (1 + np.exp(-self.scale * mean - self.shift))), "bad_lines": bad.tolist()})
                    at += len(sizes)
            return pa.array(rows, pa.struct([("score", pa.float64()), ("bad_lines", pa.list_(pa.int32()))]))

        return assess(text.cast("binary"))

    def judge(self, found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability to be good, and each document's mean of them."""
        lengths = np.array([len(sizes) for _, sizes in found])
        good = marginals(np.concatenate([f for f, _ in found]) @ self.weights, lengths, self.stay)[0]
        sizes = np.concatenate([s for _, s in found])
        doc = np.repeat(np.arange(len(found)), lengths)
        return good, np.bincount(doc, good * sizes, len(found)) / np.maximum(np.bincount(doc, sizes, len(found)), 1)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_size: int = 10_000) -> QualityModel:
    """Fit on a sample of labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with nulls are ignored and an
    id that is labelled twice counts as bad if either label says so. At most
    ``sample_size`` documents, chosen by a hash of their id, are used, so the lines
    brought to the driver are bounded.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    )

    def features(batches):
        for batch in batches:
            found = [line_features(raw or b"") for raw in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "quality": batch["quality"],
                "features": pa.array([f.astype(np.float32).tobytes() for f, _ in found], pa.binary()),
                "sizes": pa.array([s.astype(np.int64).tobytes() for _, s in found], pa.binary()),
            })

    # The sample is bounded by its parameter, so it can go to every task.
    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
        .select("quality", "text").mapInArrow(features, "quality int, features binary, sizes binary").toArrow().to_pylist()
    )
    found = [(np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES), np.frombuffer(r["sizes"], np.int64)) for r in rows]
    return _fit(found, np.array([r["quality"] for r in rows], dtype=bool))


def _fit(found: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 150) -> QualityModel:
    model = QualityModel(np.zeros(FEATURES), np.zeros((2, 2)), 0.0, 0.0)
    if not len(found) or good.all() or not good.any():
        return model
    lengths = np.array([len(sizes) for _, sizes in found])
    if not lengths.any():
        return model
    features = np.concatenate([f for f, _ in found]).astype(float)
    of_good = np.repeat(good, lengths)
    label = of_good.copy()
    inner = np.ones(len(label), dtype=bool)
    # Long documents are fitted as several chains; steps along a chain can't be batched.
    chains = np.array([min(PIECE, n - i) for n in lengths for i in range(0, n, PIECE)])
    inner[np.cumsum(chains) - chains] = False
    at = np.flatnonzero(inner)
    for _ in range(2):
        seen = np.zeros((2, 2))
        np.add.at(seen, (label[at - 1].astype(int), label[at].astype(int)), 1)
        wanted = features.T @ label
        weights, stay = np.zeros(FEATURES), np.zeros((2, 2))
        square, stay_square = np.full(FEATURES, 1e-6), np.full((2, 2), 1e-6)
        for _ in range(rounds):
            expected, pairs = marginals(features @ weights, chains, stay)
            slope, stay_slope = wanted - features.T @ expected - 0.1 * weights, seen - pairs - 0.1 * stay
            square, stay_square = square + slope**2, stay_square + stay_slope**2
            weights = weights + slope / np.sqrt(square)
            stay = stay + 0.5 * stay_slope / np.sqrt(stay_square)
        model = QualityModel(weights, stay, 0.0, 0.0)
        line_good, share = model.judge(found)
        # A bad document keeps bad lines; only those that clearly look good change sides.
        label = of_good | (line_good > 0.8)
    return QualityModel(weights, stay, *_scaled(share, good))


def _scaled(share: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Scale and shift of the logistic curve from shares of good lines to the labels."""
    inputs, line = np.column_stack([share, np.ones(len(share))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-inputs @ line))
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.05 * np.eye(2)
        line = line + np.linalg.solve(bend, inputs.T @ (good - p) - 0.05 * line)
    return float(line[0]), float(line[1])
