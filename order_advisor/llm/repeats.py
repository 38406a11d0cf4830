"""Passages that documents repeat, from the suffixes around chosen anchors.

Of the byte strings of ``ANCHOR`` bytes in every window of ``least`` bytes, each document
keeps the one with the least hash. Equal windows keep the same one, so passages that
repeat meet at a common anchor, wherever they are. Only anchors that several documents have
go on, with the bytes that a window around them can reach.

The suffixes that start there are sorted, and a scan with a stack over the lengths of
their common prefixes gives the tree of repeats. A repeat whose occurrences all follow the
same byte is part of a longer one and left out; the others are reported with every
occurrence.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_advisor.llm.slots import SlotFilter
from order_advisor.llm.words import mix
from order_advisor.sources.writers import stage_new

ANCHOR = 26
#: Stands for the anchor among the bytes around it; no UTF-8 text has this byte.
MARK = b"\xff"
#: The filter of repeated anchors takes 16 MiB.
ANCHOR_SLOTS = 1 << 27
#: Anchors are counted in pieces of this many slots.
PIECE = 1 << 16
#: Anchors that a task gathers before it hands them on.
GATHERED = 1 << 20
#: Tasks that the rows of one text with very many copies are spread over.
SPREAD = 16
_LAST = (1 << 63) - 1


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    return pick(values[: len(values) - (width - size)], values[width - size :])


def least_of_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that have the least hash of some run of ``width``, with all equal ones."""
    least = np.pad(_sliding(hashes, width, np.minimum), width - 1)
    return np.flatnonzero(_sliding(least, width, np.maximum) == hashes)


def anchors(raw: bytes, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchors of a text start, and their hashes."""
    count = len(raw) - ANCHOR + 1
    if len(raw) < least:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    # Double the length of the hashed strings, then overlap two of them.
    hashes, size = np.frombuffer(raw, dtype=np.uint8).astype(np.uint64) + np.uint64(1), 1
    while size * 2 <= ANCHOR:
        hashes = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + (hashes[size:] ^ (hashes[size:] >> np.uint64(29)))
        size *= 2
    hashes = mix(hashes[:count] * np.uint64(0xD6E8FEB86659FD93) + hashes[ANCHOR - size :])
    at = least_of_windows(hashes, least - ANCHOR + 1)
    return at, hashes[at]


def _common(a: bytes, b: bytes, least: int) -> int:
    """The length of the common prefix, or 0 below ``least``."""
    if a[:least] != b[:least]:
        return 0
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(i for i in range(least, n) if a[i] != b[i])


def maximal_repeats(texts: list[bytes], marks: list[int], least: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Repeats of ``least`` bytes or more around the mark that each text has at its place in
    ``marks``: their length and all occurrences as (text, offset). The texts differ.

    Left out from the start are suffixes that can't begin such a repeat: those of texts
    that share neither half of the least length with another, and those that follow bytes
    which all texts share. Two texts share nothing that begins before these bytes.
    """
    half = (least - 1) // 2
    before = [text[max(mark - half, 0) : mark] for text, mark in zip(texts, marks)]
    after = [text[mark + 1 : mark + 1 + half] for text, mark in zip(texts, marks)]
    n_before, n_after = Counter(before), Counter(after)
    shared = [n for n in range(len(texts)) if n_before[before[n]] > 1 or n_after[after[n]] > 1]
    if len(shared) < 2:
        return
    same = len(commonprefix([texts[n][: marks[n]][::-1] for n in shared]))
    suffixes = sorted(
        (texts[n][i:], n, i) for n in shared for i in range(0 if len(shared) > 2 else marks[n] - same, marks[n] - same + 1)
        if len(texts[n]) - i >= least
    )
    stack: list[tuple[int, int]] = []  # common length and first suffix of the open repeats
    for i in range(1, len(suffixes) + 1):
        common = _common(suffixes[i - 1][0], suffixes[i][0], least) if i < len(suffixes) else 0
        first = i - 1
        while stack and stack[-1][0] > common:
            length, first = stack.pop()
            found = [(n, at) for _, n, at in suffixes[first:i]]
            if any(at == 0 for _, at in found) or len({texts[n][at - 1] for n, at in found}) > 1:
                yield length, found
        if common and (not stack or stack[-1][0] < common):
            stack.append((common, first))


def repeated_slots(docs: DataFrame, least: int, searched: Callable[[pa.RecordBatch], pa.RecordBatch]) -> SlotFilter:
    """The anchors that several of the ``searched`` rows have, as a filter.

    Anchors are compared by 43 bits of their hashes. Only those that repeat get a slot, so the
    filter lets few others pass, however many there are.
    """

    def gather(batches):
        held, size = [], 0
        for batch in map(searched, batches):
            for raw in batch["text"]:
                held.append(np.unique(anchors(raw.as_py(), least)[1]))
                size += len(held[-1])
                if size > GATHERED:
                    yield pieces(held)
                    held, size = [], 0
        if size:
            yield pieces(held)

    def pieces(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.sort(np.concatenate(held))
        held.clear()
        # Two rows with an anchor are enough to tell that it repeats.
        hashes = hashes[np.append([True] * min(2, len(hashes)), hashes[2:] != hashes[:-2])]
        slots = (hashes & np.uint64(ANCHOR_SLOTS - 1)).astype(np.uint32)
        more = ((hashes >> np.uint64(27)) & np.uint64(0xFFFF)).astype(np.uint32)
        order = np.argsort(slots, kind="stable")
        slots, more = slots[order], more[order]
        numbers, starts = np.unique(slots // PIECE, return_index=True)
        parts = np.split(slots % PIECE << 16 | more, starts[1:])
        return pa.RecordBatch.from_pydict({
            "piece": pa.array(numbers, pa.int32()), "anchors": pa.array([part.tobytes() for part in parts], pa.binary()),
        })

    def count(batches):
        rows = (row for batch in batches for row in zip(batch["piece"].to_pylist(), batch["anchors"]))
        for piece, parts in groupby(rows, key=lambda row: row[0]):
            found, times = np.unique(np.frombuffer(b"".join(part.as_py() for _, part in parts), dtype=np.uint32), return_counts=True)
            seen = np.zeros(PIECE, dtype=np.uint8)
            seen[found[times > 1] >> 16] = 1
            bits = np.packbits(seen, bitorder="little").tobytes()
            yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "bits": pa.array([bits], pa.binary())})

    gathered = docs.select("row", "text").mapInArrow(gather, "piece int, anchors binary")
    counted = gathered.repartition("piece").sortWithinPartitions("piece").mapInArrow(count, "piece int, bits binary")
    return SlotFilter.of_pieces(counted, ANCHOR_SLOTS)


def later_copies(docs: DataFrame) -> DataFrame:
    """Rows whose whole text a document with a lesser id has: ``doc_id``, ``tag``, ``size`` in
    bytes and the least such id, ``first_id``."""
    rows = docs.select("doc_id", "tag", F.octet_length("text").alias("size"), F.sha2("text", 256).alias("digest"))
    firsts = (
        rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("last_id > first_id").select("digest", "first_id", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    )
    spread = rows.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(SPREAD)))
    return spread.join(firsts, ["digest", "part"]).where("doc_id > first_id").select("doc_id", "tag", "size", "first_id")


def without_copies(docs: DataFrame, copies: DataFrame) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Takes the rows of ``copies`` out of a batch of ``docs``, but for a few that stay when
    there are very many. Rows are told by their hash, ``row``.

    One filter holds the copies, a second one all other rows that the first lets pass.
    So no other row is lost, and the texts needn't be shuffled. Steps that read the texts call
    this themselves, so that a task needs one Python worker and not two.
    """
    first = SlotFilter(copies.select(F.xxhash64("doc_id", "tag")))

    @F.arrow_udf("boolean")
    def held(rows: pa.Array) -> pa.Array:
        return pa.array(first.may_hold(rows.to_numpy(zero_copy_only=False)))

    others = docs.select("doc_id", "tag", "row").where(held("row")).join(copies, ["doc_id", "tag"], "left_anti")
    second = SlotFilter(others.select("row"))

    def searched(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch["row"].to_numpy(zero_copy_only=False)
        return batch.filter(pa.array(~first.may_hold(rows) | second.may_hold(rows)))

    return searched


def repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """Occurrences of repeated passages after the first document that has them.

    Takes ``doc_id``, ``tag`` and ``text`` (UTF-8 as binary, not null) and returns ``doc_id``,
    ``tag``, ``start`` and ``end`` in bytes, ``first_id``, the least id with a part of
    the same passage, for occurrences in documents with a greater one. Every run of ``least`` bytes
    that also starts in a document with a lesser id lies in one of them.

    A text that an earlier document has as a whole is one passage. Others that share some
    of it share it with that earlier document too, so only the first one is searched.
    """
    copies = stage_new(later_copies(docs), "copies")
    docs = docs.select("doc_id", "tag", "text", F.xxhash64("doc_id", "tag").alias("row"))
    searched = without_copies(docs, copies)
    known, reach = repeated_slots(docs, least, searched), least - ANCHOR

    def surroundings(batches):
        for batch in map(searched, batches):
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows, at, hashes, around = [], [], [], []
                for row, raw in enumerate(part["text"].to_pylist()):
                    starts, found = anchors(raw, least)
                    kept = known.may_hold(found)
                    # A line that a document repeats makes one row with all its places.
                    here: dict[bytes, list[int]] = {}
                    for i, anchor in zip(starts[kept].tolist(), found[kept].view(np.int64).tolist()):
                        text = raw[max(i - reach, 0) : i] + MARK + raw[i + ANCHOR : i + ANCHOR + reach]
                        here.setdefault(text, [anchor]).append(i)
                    rows += [row] * len(here)
                    around += here
                    hashes += [places[0] for places in here.values()]
                    at += [array("i", places[1:]).tobytes() for places in here.values()]
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array(hashes, pa.int64()), "around": pa.array(around, pa.binary()),
                    "doc_id": part["doc_id"].take(pa.array(rows, pa.int64())), "tag": part["tag"].take(pa.array(rows, pa.int64())),
                    "at": pa.array(at, pa.binary()),
                })

    def rows_of(batches):
        for batch in batches:
            # Anchors that only one row has, let through by the filter, can't repeat. The
            # first and the last row of a batch may belong to its neighbours.
            anchor = batch["anchor"].to_numpy()
            if not len(anchor):
                continue
            again = anchor[1:] == anchor[:-1]
            batch = batch.filter(pa.array(np.append(True, again) | np.append(again, True)))
            yield from zip(*(batch[name].to_pylist() for name in ("anchor", "around", "doc_id", "tag", "at")))

    def compare(batches):
        out = []
        for _, group in groupby(rows_of(batches), key=lambda row: row[0]):
            texts: dict[bytes, list] = {}
            for _, around, doc_id, tag, packed in group:
                texts.setdefault(around, []).append((doc_id, tag, array("i", packed)))
            keys, places = list(texts), list(texts.values())
            marks = [text.index(MARK) for text in keys]
            repeats = [(len(text), [(n, 0)]) for n, text in enumerate(keys) if len(places[n]) > 1 and len(text) > reach]
            if len(keys) > 1:
                repeats += maximal_repeats(keys, marks, reach + 1)
            spans: dict[int, list[tuple[int, int, int]]] = {}
            for length, found in repeats:
                first = min(places[n][0][0] for n, _ in found)
                for n, offset in found:
                    spans.setdefault(n, []).append((first, offset - marks[n], offset - marks[n] + length - 1 + ANCHOR))
            # All of these hold the anchor, so those of one occurrence make one span.
            for n, repeated in spans.items():
                for doc_id, tag, at in places[n]:
                    if earlier := [span for span in repeated if span[0] < doc_id]:
                        start, end = min(span[1] for span in earlier), max(span[2] for span in earlier)
                        first = min(span[0] for span in earlier)
                        out += [(doc_id, tag, i + start, i + end, first) for i in at]
            if len(out) > 20_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    shared = (
        docs.mapInArrow(surroundings, "anchor bigint, around binary, doc_id bigint, tag bigint, at binary")
        .repartition("anchor").sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(compare, "doc_id bigint, tag bigint, start int, end int, first_id bigint")
    )
    whole = copies.where(F.col("size") >= least).select("doc_id", "tag", F.lit(0).alias("start"), F.col("size").alias("end"), "first_id")
    return shared.unionByName(whole)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    kinds = {"doc_id": pa.int64(), "tag": pa.int64(), "start": pa.int32(), "end": pa.int32(), "first_id": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def cut(raw: bytes, spans: list[tuple[int, int]]) -> tuple[int, bytes]:
    """The number of runs that the spans make together, and the text without them."""
    kept, at, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            kept.append(raw[at:start])
            runs += 1
        at = max(at, end)
    return runs, b"".join([*kept, raw[at:]])


def remove_repeats(docs: DataFrame, least: int = 50) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) without the bytes of passages that an
    earlier document has: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    Null texts are empty. Null ids count as the last, and rows with the same id never
    remove each other's text.
    """
    tagged = docs.select(
        F.coalesce("doc_id", F.lit(_LAST)).alias("doc_id"), F.xxhash64("text").alias("tag"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    spans = stage_new(
        repeated_passages(tagged, least).groupBy("doc_id", "tag").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeats"
    )

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor().compress
        return pa.array([pack(raw) for raw in texts.to_pylist()], pa.binary())

    @F.arrow_udf("struct<n_spans:int,kept:binary>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows, unpack = [], zstandard.ZstdDecompressor().decompress
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            runs, kept = cut(unpack(text), [(s["start"], s["end"]) for s in found or []])
            rows.append({"n_spans": runs, "kept": kept})
        return pa.array(rows, pa.struct([("n_spans", pa.int32()), ("kept", pa.binary())]))

    # The texts are shuffled to their spans in compressed form.
    texts = tagged.select("doc_id", "tag", F.octet_length("text").alias("n_bytes"), packed("text").alias("text"))
    joined = texts.join(spans, ["doc_id", "tag"], "left").select("doc_id", "n_bytes", without("text", "spans").alias("cut"))
    n_kept = F.octet_length("cut.kept")
    return joined.select(
        F.nullif("doc_id", F.lit(_LAST)).alias("doc_id"), F.col("n_bytes").cast("bigint").alias("n_bytes"),
        (F.col("n_bytes") - n_kept).cast("bigint").alias("n_removed"), F.col("cut.n_spans").cast("bigint").alias("n_spans"), F.col("cut.kept").alias("kept"),
    )
