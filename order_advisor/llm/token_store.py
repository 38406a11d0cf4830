"""Token ids in compressed chunks, with byte planes apart.

Texts are encoded in the order of their ids and cut into chunks of whole documents. The
ids of a chunk are split into blocks of fixed size; in each block the first bytes of all
ids come first, then all second bytes, and so on, and each such plane is compressed by
itself. A chunk is a row of a Parquet table, so Spark commits it once however often a
task is tried, and any store that Spark reaches will do. Next to the planes a row holds
the chunk's index: where it starts and the ids and lengths of its documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from order_advisor.llm.words import mix

BLOCK = 1 << 16
#: A chunk ends with the document that brings it to this many ids.
CHUNK = 4 * BLOCK
#: A worker process keeps the ids of half as many words. They take about 100 MB.
SLOTS = 1 << 22
#: Bytes of the longest word that is kept.
LONGEST = 64
#: Bytes of text that are split into words at once.
PIECE = 1 << 18
#: Documents that are taken out of a batch at once.
ROWS = 200


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    For tokenizers that never join text across a space and treat ASCII letters alike in
    either case, a text's ids are those of its words one after another. A text that may
    hold one of the tokenizer's special strings is encoded whole.

    Texts have very many different words, so these are kept as 64-bit hashes in a table that
    is searched for many words at once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(SLOTS, dtype=np.uint64), np.zeros(SLOTS, dtype=np.uint32)
        # Where the ids of each known word begin, and the end of the last one's.
        self.begins, self.n_known = np.zeros(SLOTS // 2 + 1, dtype=np.uint32), 0
        self.ids = np.zeros(SLOTS, dtype=np.uint32)

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def encode_all(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        held, size = [], 0
        for raw in texts:
            if len(raw) > PIECE or any(token in raw for token in self.special):
                yield from self._together(held)
                held, size = [], 0
                yield self._long(raw)
                continue
            held.append(raw)
            size += len(raw)
            if size > PIECE:
                yield from self._together(held)
                held, size = [], 0
        yield from self._together(held)

    def _long(self, raw: bytes) -> np.ndarray:
        if any(token in raw for token in self.special):
            return self.whole(raw.decode())
        found, at = [], 0
        while at < len(raw):
            end = raw.find(b" ", at + PIECE)
            end = len(raw) if end < 0 else end
            found += self._together([raw[at:end]])
            at = end + 1
        return np.concatenate(found)

    def _together(self, texts: list[bytes]) -> list[np.ndarray]:
        if not texts:
            return []
        raw = b"\n".join(texts).lower()
        data = np.frombuffer(raw + b"\n", dtype=np.uint8)
        gap = (data == 32) | (data == 10)
        starts = np.flatnonzero(~gap & np.append(True, gap[:-1]))
        ends = np.flatnonzero(gap & ~np.append(True, gap[:-1]))
        # A full stop or comma after a letter is a token of its own.
        last, before = data[ends - 1], data[ends - 2]
        mark = ends[((last == 46) | (last == 44)) & (before >= 97) & (before <= 122) & (ends - starts > 1)] - 1
        starts, ends = np.sort(np.append(starts, mark)), np.sort(np.append(ends, mark))
        ids, counts = self._words(raw, data, starts, ends)
        # The words of each text follow one another.
        bounds = np.cumsum([len(text) + 1 for text in texts])[:-1]
        return np.split(ids, np.append(0, np.cumsum(counts))[np.searchsorted(starts, bounds)])

    def _words(self, raw: bytes, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words one after another, and how many each has."""
        sizes, hashes = ends - starts, np.full(len(starts), 0xCBF29CE484222325, dtype=np.uint64)
        rest = np.arange(len(starts))
        for k in range(int(min(sizes.max(initial=0), LONGEST))):
            rest = rest[sizes[rest] > k]
            hashes[rest] = (hashes[rest] ^ data[starts[rest] + k]) * np.uint64(0x100000001B3)
        hashes = mix(hashes) | np.uint64(1)
        # Words that are too long for the table are different ones each time.
        long = np.flatnonzero(sizes > LONGEST)
        hashes[long] = 2 * np.arange(len(long), dtype=np.uint64) + np.uint64(2)
        kinds, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        place, new = self._find(kinds)
        if self.n_known + len(new) > SLOTS // 2:
            self._forget()
            place, new = self._find(kinds)
        learnt = [self.whole(raw[starts[i] : ends[i]].decode()) for i in first[new]]
        counts = np.zeros(len(kinds), dtype=np.int64)
        old = np.ones(len(kinds), dtype=bool)
        old[new] = False
        counts[old] = self.begins[place[old] + 1] - self.begins[place[old]]
        counts[new] = [len(ids) for ids in learnt]
        begins = np.append(0, np.cumsum(counts))
        ids = np.zeros(begins[-1], dtype=np.uint32)
        ids[_runs(begins[:-1][old], counts[old])] = self.ids[_runs(self.begins[place[old]], counts[old])]
        if learnt:
            ids[_runs(begins[:-1][new], counts[new])] = np.concatenate(learnt)
            kept = [i for i, kind in enumerate(kinds[new]) if kind & np.uint64(1)]
            self._keep(kinds[new[kept]], [learnt[i] for i in kept])
        return ids[_runs(begins[word], counts[word])], counts[word]

    def _find(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of known words, and which ones are new."""
        place, slot = np.zeros(len(kinds), dtype=np.int64), (kinds >> np.uint64(20)).astype(np.int64) % SLOTS
        rest, new = np.arange(len(kinds)), []
        while len(rest):
            there = self.hashes[slot[rest]]
            hit = there == kinds[rest]
            place[rest[hit]] = self.places[slot[rest[hit]]]
            new.append(rest[there == 0])
            rest = rest[~hit & (there != 0)]
            slot[rest] = (slot[rest] + 1) % SLOTS
        return place, np.sort(np.concatenate(new)) if new else np.empty(0, dtype=np.int64)

    def _keep(self, kinds: np.ndarray, ids: list[np.ndarray]) -> None:
        if self.n_known + len(kinds) > SLOTS // 2:
            return  # a text with more words than the table holds
        ends = self.begins[self.n_known] + np.cumsum([len(x) for x in ids], dtype=np.int64)
        if len(ends) and ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids) // 2, ends[-1] - len(self.ids)), dtype=np.uint32)])
        if len(ends):
            self.ids[self.begins[self.n_known] : ends[-1]] = np.concatenate(ids)
        self.begins[self.n_known + 1 : self.n_known + 1 + len(ends)] = ends
        rest, slot = np.arange(len(kinds)), (kinds >> np.uint64(20)).astype(np.int64) % SLOTS
        while len(rest):
            # Of words that want the same free slot, the first gets it.
            free = rest[self.hashes[slot[rest]] == 0]
            _, taken = np.unique(slot[free], return_index=True)
            taken = free[taken]
            self.hashes[slot[taken]], self.places[slot[taken]] = kinds[taken], self.n_known + taken
            rest = np.setdiff1d(rest, taken, assume_unique=True)
            slot[rest] = np.where(self.hashes[slot[rest]] != 0, (slot[rest] + 1) % SLOTS, slot[rest])
        self.n_known += len(kinds)


def _runs(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of runs one after another, each from its beginning."""
    before = np.cumsum(counts) - counts
    return np.repeat(begins.astype(np.int64) - before, counts) + np.arange(counts.sum())


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a worker process, which keeps its words from task to task."""
    return WordEncoder(path)


def to_planes(ids: np.ndarray) -> list[list[bytes]]:
    """The compressed byte planes of each block of ``ids``."""
    pack = zstandard.ZstdCompressor(level=1).compress
    blocks = (ids[i : i + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4) for i in range(0, len(ids), BLOCK))
    return [[pack(plane.tobytes()) for plane in block.T] for block in blocks]


def from_planes(blocks: list[list[bytes]]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    parts = [np.stack([np.frombuffer(unpack(plane), dtype=np.uint8) for plane in planes], axis=1) for planes in blocks]
    return np.concatenate([np.ascontiguousarray(part).view("<u4").ravel() for part in parts])


_CHUNKS = "part int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<array<binary>>"


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode ``text`` and write it to ``path`` in ascending order of ``doc_id``.

    ``end_id`` ends each document. Null counts as empty; null ids come first, and
    documents with the same id are put in order by a hash of their text. A text and its ids
    have to fit into a task; it is encoded in pieces.
    """

    def chunks(batches):
        encoder, part, start = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids, lengths, held, size = [], [], [], 0

        def chunk():
            ids = np.concatenate(held)
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "n_ids": len(ids), "doc_ids": doc_ids, "lengths": lengths, "blocks": to_planes(ids),
            }], schema=_ARROW_CHUNKS)

        for batch in (batch.slice(i, ROWS) for batch in batches for i in range(0, batch.num_rows, ROWS)):
            texts = [raw or b"" for raw in batch["text"].to_pylist()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(texts)):
                held.append(np.append(ids, np.uint32(end_id)))
                doc_ids.append(doc_id)
                lengths.append(len(held[-1]))
                size += lengths[-1]
                if size >= CHUNK:
                    yield chunk()
                    start += size
                    doc_ids, lengths, held, size = [], [], [], 0
        if held:
            yield chunk()

    tie = F.xxhash64("text")
    (
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).repartitionByRange("doc_id", tie)
        .sortWithinPartitions("doc_id", tie).mapInArrow(chunks, _CHUNKS).write.parquet(path)
    )


_ARROW_CHUNKS = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("blocks", pa.list_(pa.list_(pa.binary()))),
])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers."""

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = from_planes(row["blocks"]), np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": begins + row["start"], "n_tokens": ends - begins,
                    "ids": pa.array([ids[i:j].tobytes() for i, j in zip(begins, ends)], pa.binary()),
                })

    chunks = spark.read.schema(_CHUNKS).parquet(path)
    # One row for each part of the table.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("held"))
    parts = parts.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    placed = chunks.join(parts, "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.select("start", "doc_ids", "lengths", "blocks").mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
