"""Near-duplicate documents by consistent weighted sampling.

A document is its runs of five words, each weighted by how often it occurs in the
document and how rare it is in the corpus. Improved consistent weighted sampling draws
the same sample from two documents with a probability equal to their weighted Jaccard
similarity. Documents that agree on all samples of a band become candidates, their
similarity is computed in full, and linked documents form groups.

Buckets of a band can hold a large part of the corpus, so only small ones are expanded
into pairs. Crowded ones are sorted by the other samples, and a document is linked to the
most similar of the few rows before it, which brings most near copies together. What that
leaves apart is searched exactly: two documents that are similar enough share one of their
rarest shingles, so those of different groups that meet at such a shingle are compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_advisor.llm.components import connected_components
from order_advisor.llm.slots import SlotFilter
from order_advisor.llm.words import hash_grams, hash_words, mix
from order_advisor.sources.writers import stage_new

SHINGLE = 5
BAND_ROWS, BANDS = 3, 12
SAMPLES = BAND_ROWS * BANDS
#: Shingles are counted in a table of this many entries.
COUNTERS = 1 << 18
#: Rows before each that it is compared with in the sorted bands. Buckets with more texts
#: than these and the row itself are crowded.
LOOK_BACK = 8


def text_key(text: Column) -> Column:
    """What equal texts share; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def shingles(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a text's runs of five words and how often each occurs. A text
    with fewer words is one run; one without words has none."""
    words = hash_words(raw)[2]
    hashes = hash_grams(words, min(SHINGLE, len(words))) if len(words) else words
    return np.unique(hashes & np.uint64(0xFFFFFFFF), return_counts=True)


def _rarity(docs: DataFrame) -> np.ndarray:
    """The weight of each counter's shingles, from the documents that hold them.

    The inverse document frequency is damped to the range from 0.8 to 1. Undamped, a
    large group of near copies would make its common text light and each copy's own
    edits heavy, and so fall apart.
    """

    def count(batches):
        held, rows = np.zeros(COUNTERS, dtype=np.int64), 0
        for batch in batches:
            for raw in batch["text"].to_pylist():
                held += np.bincount(shingles(raw or b"")[0].astype(np.int64) & (COUNTERS - 1), minlength=COUNTERS)
                rows += 1
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"counter": np.append(used, -1), "n": np.append(held[used], rows)})

    counted = (
        docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "counter bigint, n bigint")
        .groupBy("counter").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    )
    held = np.zeros(COUNTERS + 1)  # the last one gets the number of documents, at -1
    held[counted["counter"]] = counted["n"]
    n_docs = max(held[-1], 2)
    # Different shingles share a counter; what each has on average isn't frequency.
    frequency = np.clip(held[:-1] - held[:-1].mean(), 1, n_docs)
    return (0.8 + 0.2 * np.log(n_docs / frequency) / np.log(n_docs)).astype(np.float32)


@dataclass(frozen=True)
class Sampler:
    """Improved consistent weighted sampling with random numbers from a fixed pool."""

    rarity: np.ndarray
    seed: int = 7

    def __post_init__(self):
        random = np.random.default_rng(self.seed)
        pool = 1 << 16
        object.__setattr__(self, "r", random.gamma(2, 1, pool).astype(np.float32))
        object.__setattr__(self, "log_c", np.log(random.gamma(2, 1, pool)).astype(np.float32))
        object.__setattr__(self, "beta", random.random(pool, dtype=np.float32))
        object.__setattr__(self, "lanes", random.integers(1 << 62, size=SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1))

    def weights(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.rarity[hashes & np.uint64(COUNTERS - 1)] * counts

    def sample(self, raw: bytes) -> bytes | None:
        """One 16-bit code for each sample, or None without words."""
        hashes, counts = shingles(raw)
        if not len(hashes):
            return None
        log_weights = np.log(self.weights(hashes, counts)).astype(np.float32)
        spread = mix(hashes)
        best, codes = np.full(SAMPLES, np.inf, dtype=np.float32), np.zeros(SAMPLES, dtype=np.uint64)
        for i in range(0, len(hashes), 4096):  # keeps the memory of long texts small
            lanes = spread[i : i + 4096, None] * self.lanes
            place = lanes >> np.uint64(48)
            r = self.r[place]
            level = np.floor(log_weights[i : i + 4096, None] / r + self.beta[place])
            value = self.log_c[place] - r * (level - self.beta[place] + 1)
            at = value.argmin(axis=0), np.arange(SAMPLES)
            better = value[at] < best
            best = np.where(better, value[at], best)
            codes = np.where(better, mix(lanes[at] + level[at].astype(np.int64).astype(np.uint64)), codes)
        return (codes >> np.uint64(48)).astype(np.uint16).tobytes()

    def similarity(self, a: bytes, b: bytes) -> float:
        """Weighted Jaccard similarity of two packed sets of shingles."""
        (one, n_one), (two, n_two) = unpack(a), unpack(b)
        common, i, j = np.intersect1d(one, two, assume_unique=True, return_indices=True)
        shared = self.weights(common, np.minimum(n_one[i], n_two[j])).sum()
        return float(shared / (self.weights(one, n_one).sum() + self.weights(two, n_two).sum() - shared))


def pack(raw: bytes) -> bytes:
    return np.concatenate(shingles(raw)).astype(np.uint32).tobytes()


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = np.frombuffer(packed, dtype=np.uint32).reshape(2, -1)
    return hashes.astype(np.uint64), counts


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["codes"].to_pylist()), dtype=np.uint16).reshape(-1, SAMPLES)


def _buckets(codes: np.ndarray) -> np.ndarray:
    """A hash of each text's bucket in each band."""
    rows = codes.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    buckets = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(BAND_ROWS):
        buckets = mix((buckets << np.uint64(16)) ^ rows[:, :, i])
    return buckets.view(np.int64)


def _crowded_buckets(texts: DataFrame) -> SlotFilter:
    """Buckets with more texts than are compared with each other, and perhaps a few more."""

    def buckets(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bucket": _buckets(_codes(batch)).ravel()})

    counted = texts.select("codes").mapInArrow(buckets, "bucket bigint").groupBy("bucket").count()
    return SlotFilter(counted.where(F.col("count") > LOOK_BACK + 1).select("bucket"))


def _candidates(texts: DataFrame, crowded: SlotFilter) -> DataFrame:
    """Pairs of texts that share a bucket and half of their samples: all pairs of small
    buckets, and in crowded ones each text with the most similar of those just before it."""

    def band_rows(batches):
        """A row for each text and band: the band, its samples, then all others."""
        for batch in batches:
            codes = _codes(batch)
            full = crowded.may_hold(_buckets(codes))
            for band in range(BANDS):
                turned = np.roll(codes, -band * BAND_ROWS, axis=1)
                yield pa.RecordBatch.from_pydict({
                    "band": pa.array([bytes([band]) + row.tobytes() for row in turned], pa.binary()),
                    "text_key": batch["text_key"], "crowded": pa.array(full[:, band]),
                })

    rows = texts.select("text_key", "codes").mapInArrow(band_rows, "band binary, text_key binary, crowded boolean")
    # A small bucket stays in one partition; a crowded one can take several.
    small = rows.where("not crowded").repartition(F.substring("band", 1, 1 + 2 * BAND_ROWS))
    large = rows.where("crowded").repartitionByRange("band", "text_key")
    found = [
        part.select("band", "text_key").sortWithinPartitions("band", "text_key").mapInArrow(_alike_before(every), "a binary, b binary")
        for part, every in ((small, True), (large, False))
    ]
    return found[0].union(found[1]).distinct()


def _alike_before(every: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each row of the sorted bands those just before it in its bucket with which half
    of the samples agree: every one, or only the most similar."""
    width = 1 + 2 * SAMPLES

    def pairs(batches):
        bands, keys = np.empty((0, width), dtype=np.uint8), []
        for batch in batches:
            n_old = len(keys)
            bands = np.vstack([bands, np.frombuffer(b"".join(batch["band"].to_pylist()), dtype=np.uint8).reshape(-1, width)])
            keys += batch["text_key"].to_pylist()
            codes = np.ascontiguousarray(bands[:, 1:]).view(np.uint16)
            alike = np.zeros((LOOK_BACK + 1, len(keys)))
            for back in range(1, min(LOOK_BACK, len(keys) - 1) + 1):
                same = codes[back:] == codes[:-back]
                bucket = same[:, :BAND_ROWS].all(axis=1) & (bands[back:, 0] == bands[:-back, 0])
                alike[back, back:] = same.mean(axis=1) * bucket
            near = alike >= 0.5
            if not every:
                near &= np.arange(LOOK_BACK + 1)[:, None] == alike.argmax(axis=0)
            yield _pairs([(keys[i], keys[i - back]) for back, i in np.argwhere(near).tolist() if i >= n_old])
            bands, keys = bands[-LOOK_BACK:], keys[-LOOK_BACK:]

    return pairs


def _pairs(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "a": pa.array([min(pair) for pair in found], pa.binary()), "b": pa.array([max(pair) for pair in found], pa.binary()),
    })


def _meeting(sets: DataFrame, sampler: Sampler, threshold: float) -> DataFrame:
    """All pairs of texts with different ``root`` that can be similar enough.

    Shingles have one order for all texts, the rarest first. What two texts share weighs no
    more than either has from their first common shingle on, and a similarity of t takes
    t / (1 + t) of their weights together. So a text is listed under those shingles only
    from which on it has t of its weight, and pairs with too little left are passed over.
    """
    share = threshold / (1 + threshold) * (1 - 1e-5)  # sums of weights are rounded

    def rarest(batches):
        for batch in batches:
            for key, root, packed in zip(*(batch[name].to_pylist() for name in ("text_key", "root", "shingles"))):
                hashes, counts = unpack(packed)
                order = np.lexsort((mix(hashes), -sampler.rarity[hashes & np.uint64(COUNTERS - 1)]))
                weights = sampler.weights(hashes, counts)[order].astype(np.float64)
                left = np.cumsum(weights[::-1])[::-1]
                listed = int((left >= threshold * (1 - 1e-5) * left[0]).sum())
                yield pa.RecordBatch.from_pydict({
                    "shingle": hashes[order[:listed]].astype(np.int64), "text_key": pa.array([key] * listed, pa.binary()),
                    "root": pa.array([root] * listed, pa.binary()), "size": np.full(listed, left[0]), "left": left[:listed],
                })

    def meet(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for _, group in groupby(rows, key=lambda row: row[0]):
            _, keys, roots, size, left = zip(*group)
            numbers = {root: n for n, (root, _) in enumerate(Counter(roots).most_common())}
            if len(numbers) == 1:
                continue
            root, size, left = np.array([numbers[r] for r in roots]), np.array(size), np.array(left)
            if not (left >= 2 * share * size).any():  # the lighter text of a pair has that much
                continue
            # One text of each pair is outside the largest group, number 0.
            for i in np.flatnonzero(root).tolist():
                need = share * (size[i] + size)
                near = (root < root[i]) & (left >= need) & (left[i] >= need)
                found += [(keys[i], keys[j]) for j in np.flatnonzero(near).tolist()]
                if len(found) > 20_000:
                    yield _pairs(found)
                    found = []
        yield _pairs(found)

    return (
        sets.select("text_key", "root", "shingles")
        .mapInArrow(rarest, "shingle bigint, text_key binary, root binary, size double, left double")
        .repartition("shingle").sortWithinPartitions("shingle").mapInArrow(meet, "a binary, b binary").distinct()
    )


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Groups of texts with a weighted Jaccard similarity of ``threshold`` or more, or
    linked by others that have it.

    Takes ``doc_id`` and ``text`` and returns one row per distinct text: ``text_key``,
    ``group_id`` (the least ``doc_id`` of the group), ``kept_key`` (the text with that
    id) and ``n_docs`` (documents in the group). Equal texts are one text; null counts
    as empty, and texts without words have no near duplicates. Null ids come last.
    """
    sampler = Sampler(_rarity(docs))

    def sample(batches):
        for batch in batches:
            codes = pa.array([sampler.sample(raw or b"") for raw in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_pydict({"text_key": batch["text_key"], "doc_id": batch["doc_id"], "codes": codes})

    keyed = docs.select(text_key(F.col("text")).alias("text_key"), "doc_id", F.col("text").cast("binary").alias("text"))
    texts = stage_new(
        keyed.mapInArrow(sample, "text_key binary, doc_id bigint, codes binary")
        .groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_docs"), F.max("codes").alias("codes")),
        "text-samples",
    )
    worded = texts.where("codes is not null")
    crowded = _crowded_buckets(worded)
    pairs = stage_new(_candidates(worded, crowded), "candidates")
    sets = _shingle_sets(keyed, worded, pairs, crowded)
    groups = connected_components(_similar(pairs, sets, sampler, threshold))
    # Texts of crowded buckets may have more in common than the links found so far.
    rooted = sets.where("crowded").join(groups.withColumnRenamed("node", "text_key"), "text_key", "left")
    met = stage_new(_meeting(rooted.withColumn("root", F.coalesce("root", "text_key")), sampler, threshold), "meeting")
    groups = connected_components(groups.union(_similar(met, sets, sampler, threshold)))
    grouped = texts.drop("codes").join(groups.withColumnRenamed("node", "text_key"), "text_key", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "text_key"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    summary = grouped.groupBy("root").agg(
        F.min("doc_id").alias("group_id"), F.min_by("text_key", order).alias("kept_key"), F.sum("n_docs").alias("n_docs")
    )
    return grouped.select("text_key", "root").join(summary, "root").drop("root")


def _shingle_sets(keyed: DataFrame, texts: DataFrame, pairs: DataFrame, crowded: SlotFilter) -> DataFrame:
    """The packed shingles of texts in ``pairs`` or crowded buckets, and whether they are in
    a crowded one (``crowded``)."""

    def in_crowd(batches):
        for batch in batches:
            yield batch.select(["hash"]).filter(pa.array(crowded.may_hold(_buckets(_codes(batch))).any(axis=1)))

    crowd = SlotFilter(texts.select(F.xxhash64("text_key").alias("hash"), "codes").mapInArrow(in_crowd, "hash bigint"))
    ends = pairs.select(F.col("a").alias("text_key")).union(pairs.select("b"))
    paired = SlotFilter(ends.select(F.xxhash64("text_key")))

    def packed(batches):
        for batch in batches:
            hashes = batch["hash"].to_numpy()
            batch = batch.append_column("crowded", pa.array(crowd.may_hold(hashes)))
            batch = batch.filter(pa.array(crowd.may_hold(hashes) | paired.may_hold(hashes)))
            sets = pa.array([pack(raw or b"") for raw in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_pydict({"text_key": batch["text_key"], "shingles": sets, "crowded": batch["crowded"]})

    return stage_new(
        keyed.select("text_key", F.xxhash64("text_key").alias("hash"), "text")
        .mapInArrow(packed, "text_key binary, shingles binary, crowded boolean").dropDuplicates(["text_key"]),
        "shingles",
    )


def _similar(pairs: DataFrame, sets: DataFrame, sampler: Sampler, threshold: float) -> DataFrame:
    """The pairs that are similar enough."""

    @F.arrow_udf("double")
    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([sampler.similarity(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    sets = sets.select("text_key", "shingles")
    return (
        pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
        .where(similarity("a_set", "b_set") >= threshold).select("a", "b")
    )
