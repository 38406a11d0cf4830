"""Benchmark passages in documents, found by winnowed fingerprints.

A passage counts as leaked when ``window`` consecutive words of a benchmark item occur
in a document; an item with fewer words counts when all of it occurs. Of the word
5-grams in each such window, both sides keep only the one with the least hash. Equal
windows keep equal grams, so joining the kept grams misses no shared window. Each joined
gram is then extended word by word to the windows around it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_advisor.llm.slots import SlotFilter
from order_advisor.llm.words import hash_grams, hash_words
from order_advisor.sources.writers import stage_new

GRAM = 5
_MARKS = "array<struct<window:int,gram:bigint,at:int,around:array<binary>>>"
_ARROW_MARKS = pa.list_(pa.struct([
    ("window", pa.int32()), ("gram", pa.int64()), ("at", pa.int32()), ("around", pa.list_(pa.binary())),
]))


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions of the least hash (the last of equals) in each run of ``width``."""
    count = len(grams) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.int64)
    here = np.arange(count)
    least, at = grams[:count], here
    for i in range(1, width):
        lower = grams[i : i + count] <= least
        least = np.where(lower, grams[i : i + count], least)
        at = np.where(lower, here + i, at)
    return np.unique(at)


def mark(raw: bytes, windows: list[int], known: SlotFilter | None, outside: bytes) -> tuple[int, list[dict]]:
    """The number of words of a text and its kept grams, each with the words that a
    window around it can reach; ``outside`` stands beyond the ends of the text."""
    starts, ends, words = hash_words(raw)
    marks = []
    for window in windows:
        size = min(GRAM, window)
        reach = window - size
        grams = hash_grams(words, size)
        at = winnow(grams, reach + 1)
        if known is not None:
            at = at[known.may_hold(grams[at])]
        for i in at.tolist():
            around = [
                raw[starts[j] : ends[j]].lower() if 0 <= j < len(words) else outside
                for j in range(i - reach, i + size + reach)
            ]
            marks.append({"window": window, "gram": int(grams[i].view(np.int64)), "at": i, "around": around})
    return len(words), marks


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` of any type, ``text``): ``doc_id``,
    ``n_words``, ``n_hit`` (words inside a leaked window), ``items`` (sorted ids of the
    benchmark items they come from, as strings) and ``spans`` (the leaked windows as
    word positions, end exclusive).

    Null and texts without words have no words and no hits; items without words match
    nothing, and neither do items with a null id. Repeated rows are judged alike.
    """
    item_id, doc_type = F.col("item_id").cast("string"), docs.schema["doc_id"].dataType

    def mark_items(batches):
        for batch in batches:
            found = []
            for raw in batch["text"].to_pylist():
                n_words = len(hash_words(raw)[0])
                found.append(mark(raw, [min(window, n_words)], None, b">")[1] if n_words else [])
            yield pa.RecordBatch.from_pydict({"item": batch["item"], "marks": pa.array(found, _ARROW_MARKS)})

    items = stage_new(
        benchmark.select(item_id.alias("item"), F.col("text").cast("binary").alias("text")).dropna()
        .mapInArrow(mark_items, f"item string, marks {_MARKS}").select("item", F.inline("marks")),
        "benchmark-marks",
    )
    windows = sorted(row.window for row in items.select("window").distinct().collect())
    known = SlotFilter(items.select("gram"))

    def mark_docs(batches):
        for batch in batches:
            found = [mark(raw or b"", windows, known, b"<") for raw in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "row": batch["row"], "doc_id": batch["doc_id"],
                "n_words": pa.array([n for n, _ in found], pa.int64()),
                "marks": pa.array([m for _, m in found], _ARROW_MARKS),
            })

    marked = stage_new(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
        .mapInArrow(mark_docs, f"row bigint, doc_id {doc_type.simpleString()}, n_words bigint, marks {_MARKS}"),
        "document-marks",
    )
    # A window around the gram starts up to (window - gram) words before it.
    reach = F.col("window") - F.least(F.col("window"), F.lit(GRAM))
    shared = F.filter(
        F.sequence(F.lit(0), reach),
        lambda i: F.slice("around", i + 1, F.col("window")) == F.slice("item_around", i + 1, F.col("window")),
    )
    leaks = (
        marked.select("row", F.inline("marks"))
        .join(items.select("item", "window", "gram", F.col("around").alias("item_around")), ["window", "gram"])
        .select("row", "item", "window", F.explode(shared).alias("shift"), (F.col("at") - reach).alias("from"))
        .select("row", "item", (F.col("from") + F.col("shift")).alias("start"),
                (F.col("from") + F.col("shift") + F.col("window")).alias("end"))
        .groupBy("row").agg(
            F.array_sort(F.collect_set("item")).alias("items"),
            F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        )
    )
    hit = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1))))
    return marked.select("row", "doc_id", "n_words").join(leaks, "row", "left").select(
        "doc_id", "n_words", F.coalesce(F.size(hit), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
    )
