import random

import numpy as np
from pyspark.sql import functions as F

from order_advisor.llm.toxicity import fit_toxicity

CALM = "the river runs past green fields and small towns every single day".split()


def invented(n, seed):
    """Made-up documents; those labelled toxic hold one sentence with an insult."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        sentences = [" ".join(rng.choices(CALM, k=8)) for _ in range(6)]
        toxic = i % 4 == 0
        if toxic:
            sentences[rng.randrange(6)] += rng.choice([" grumblefool", " nastytoad"])
        rows.append((i, ". ".join(sentences) + ".", int(toxic)))
    return rows


def test_held_out_documents_and_offending_sentences(spark):
    rows = spark.createDataFrame(invented(600, 1), "doc_id long, text string, toxic int")
    model = fit_toxicity(rows, rows.select("doc_id", "toxic"))
    fresh = spark.createDataFrame(invented(200, 2), "doc_id long, text string, toxic int")
    found = fresh.select("text", "toxic", model.assess(F.col("text")).alias("found")).collect()
    assert np.mean([(r.found.score >= 0.7) == r.toxic for r in found]) > 0.97
    for r in found:
        for s in r.found.sentences:
            assert "grumblefool" in r.text[s.start : s.end] or "nastytoad" in r.text[s.start : s.end]


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a"), (2, "!" * 9), (3, "nastytoad " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0), (2, 1)], "doc_id long, toxic int")
    for given in (labels, labels.limit(0)):
        scores = [r[0] for r in docs.select(fit_toxicity(docs, given).assess(F.col("text"))["score"]).collect()]
        assert all(0 <= s <= 1 for s in scores) and scores[:2] == [0, 0]
