"""Toxicity by multiple-instance learning.

Only whole documents are labelled. Each sentence gets a probability from its words,
a document is toxic if any of its sentences is (noisy-or), and the word weights are
fitted so that the documents' probabilities agree with their labels. The sentence
probabilities then show where the offending sentences are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_advisor.llm.words import hash_words

#: Word weights live in a table of this many entries.
FEATURES = 1 << 18
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


def sentence_words(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word features of a text, where each sentence begins among them, and the byte
    offsets that end the sentences. Sentences without words are left out."""
    starts, _, hashes = hash_words(raw)
    stops = np.flatnonzero(_ENDS[np.frombuffer(raw, dtype=np.uint8)])
    sentence = np.searchsorted(stops, starts)
    first = np.flatnonzero(np.diff(sentence, prepend=-1))
    ends = np.append(stops + 1, len(raw))[sentence[first]]
    return (hashes & np.uint64(FEATURES - 1)).astype(np.int32), first, ends


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights and the bias of every sentence."""

    weights: np.ndarray
    bias: float

    def assess(self, text: Column) -> Column:
        """A struct for each text: ``score``, the probability that it is toxic, and
        ``sentences``, the (start, end, score) of those more likely toxic than not, as
        offsets in UTF-8 bytes. Null and empty texts have no sentence and score 0."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>")
        def assess(texts: pa.Array) -> pa.Array:
            rows = []
            for raw in texts.to_pylist():
                words, first, ends = sentence_words(raw or b"")
                found = []
                score = 0.0
                if len(first):
                    logits = np.add.reduceat(weights[words], first) + bias
                    score = float(-np.expm1(-np.logaddexp(0, logits).sum()))
                    for i in np.flatnonzero(logits > 0):
                        start = int(ends[i - 1]) if i else 0
                        found.append({"start": start, "end": int(ends[i]), "score": float(1 / (1 + np.exp(-logits[i])))})
                rows.append({"score": score, "sentences": found})
            return pa.array(rows, type=_ASSESSED)

        return assess(text.cast("binary"))


_ASSESSED = pa.struct([
    ("score", pa.float64()),
    ("sentences", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))),
])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000, rounds: int = 600, penalty: float = 0.3
) -> ToxicityModel:
    """Fit the word weights on a sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are ignored and
    an id that is labelled twice counts as toxic if either label says so. At most
    ``sample_size`` documents, chosen by a hash of their id, are used, so the words
    brought to the driver are bounded. Without any labelled document every text gets
    a low score. ``penalty`` is the L1 weight that keeps rare words at zero.
    """
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    )

    # The sample is bounded by its parameter, so it can go to every task.
    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = sample.select("toxic", "text")
    telling = _telling_words(sample)

    def words(batches):
        for batch in batches:
            rows = []
            for toxic, raw in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                found, first, _ = sentence_words(raw or b"")
                kept = np.flatnonzero(telling[found])
                sentence = np.searchsorted(first, kept, side="right") - 1
                rows.append({"toxic": toxic, "sentences": len(first), "words": found[kept], "sentence": sentence.astype(np.int32)})
            yield pa.RecordBatch.from_pylist(rows, schema=_SAMPLED)

    rows = sample.mapInArrow(words, "toxic int, sentences int, words array<int>, sentence array<int>").where("sentences > 0").toArrow()
    if not rows.num_rows:
        return ToxicityModel(np.zeros(FEATURES, dtype=np.float32), -10.0)
    return _fit(rows.combine_chunks(), rounds, penalty)


_SAMPLED = pa.schema([
    ("toxic", pa.int32()), ("sentences", pa.int32()), ("words", pa.list_(pa.int32())), ("sentence", pa.list_(pa.int32())),
])


def _telling_words(sample: DataFrame) -> np.ndarray:
    """Whether toxic documents hold a word clearly more often than chance would have it.
    Only such words can get a weight."""

    def count(batches):
        held = np.zeros((2, FEATURES + 1), dtype=np.int64)  # documents with each word, and all
        for batch in batches:
            for toxic, raw in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                held[int(toxic > 0), np.append(np.unique(sentence_words(raw or b"")[0]), FEATURES)] += 1
        for toxic in (0, 1):
            used = np.flatnonzero(held[toxic])
            yield pa.RecordBatch.from_pydict({"toxic": np.full(len(used), toxic), "word": used, "n": held[toxic][used]})

    counted = (
        sample.mapInArrow(count, "toxic bigint, word bigint, n bigint").groupBy("toxic", "word").agg(F.sum("n").alias("n")).toArrow()
    )
    held = np.zeros((2, FEATURES + 1))
    held[counted["toxic"].to_numpy(), counted["word"].to_numpy()] = counted["n"].to_numpy()
    both = held.sum(axis=0)
    expected = both[:-1] * held[1, -1] / max(both[-1], 1)
    return (held[1, :-1] >= 2) & (held[1, :-1] > 1.5 * expected + np.sqrt(expected))


def _fit(rows: pa.Table, rounds: int, penalty: float) -> ToxicityModel:
    """Maximise the likelihood of the labels by AdaGrad steps with soft thresholds.

    ``rows`` has a document's label, its number of sentences and, for each telling word,
    the word and its sentence. Sentences without any all have the bias as their logit, so
    their number will do."""
    toxic, sentences = rows["toxic"].to_numpy() > 0, rows["sentences"].to_numpy()
    names, words = np.unique(pa.compute.list_flatten(rows["words"]).to_numpy(), return_inverse=True)
    before = np.repeat(np.cumsum(sentences) - sentences, pa.compute.list_value_length(rows["words"]).to_numpy())
    own, sentence = np.unique(pa.compute.list_flatten(rows["sentence"]).to_numpy() + before, return_inverse=True)
    doc = np.searchsorted(np.cumsum(sentences), own, side="right")
    plain = sentences - np.bincount(doc, minlength=len(toxic))

    weights, bias = np.zeros(len(names)), float(np.log((toxic.sum() + 0.5) / sentences.sum()))
    square, bias_square = np.full(len(names), 1e-3), 1e-3
    for _ in range(rounds):
        logits = np.bincount(sentence, weights[words], len(own)) + bias
        total = np.bincount(doc, np.logaddexp(0, logits), len(toxic)) + plain * np.logaddexp(0, bias)
        pull = np.where(toxic, 1 / np.expm1(np.clip(total, 1e-6, 50)), -1.0)
        slope = pull[doc] * np.exp(-np.logaddexp(0, -logits))
        gradient = np.bincount(words, slope[sentence], len(names))
        square += gradient**2
        step = 0.5 / np.sqrt(square)
        weights += step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        bias_slope = slope.sum() + (pull * plain).sum() * np.exp(-np.logaddexp(0, -bias))
        bias_square += bias_slope**2
        bias += 0.5 * bias_slope / np.sqrt(bias_square)
    table = np.zeros(FEATURES, dtype=np.float32)
    table[names] = weights
    return ToxicityModel(table, float(bias))
