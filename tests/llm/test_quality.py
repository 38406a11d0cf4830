import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from order_advisor.llm.quality import fit_quality, marginals


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(5)
    lengths, stay = np.array([3, 0, 1, 5]), rng.normal(size=(2, 2))
    logits = rng.normal(size=lengths.sum())
    good, pairs = marginals(logits, lengths, stay)
    expected, expected_pairs, at = [], np.zeros((2, 2)), 0
    for n in lengths:
        paths = np.array(list(itertools.product((0, 1), repeat=n)), dtype=int).reshape(2**n, n)
        score = np.exp(paths @ logits[at : at + n] + stay[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        score /= score.sum()
        expected += list(score @ paths)
        for a, b in itertools.product((0, 1), repeat=2):
            expected_pairs[a, b] += score @ ((paths[:, :-1] == a) & (paths[:, 1:] == b)).sum(axis=1)
        at += n
    assert np.allclose(good, expected) and np.allclose(pairs, expected_pairs)


def invented(n, seed):
    """Made-up documents; the bad ones have a good first line and then noise."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        line = lambda: " ".join(rng.choices("a quiet river runs past green hills and small towns".split(), k=10)) + "."
        noise = lambda: " ".join(rng.choices(["$$$", "BUY", "NOW!!", "|", "now now now"], k=10))
        bad = i % 3 == 0
        rows.append((i, "\n".join([line()] + [noise() if bad else line() for _ in range(5)]), int(not bad)))
    return rows


def test_held_out_documents_and_lines(spark):
    rows = spark.createDataFrame(invented(300, 1), "doc_id long, text string, quality int")
    model = fit_quality(rows, rows.select("doc_id", "quality"))
    fresh = spark.createDataFrame(invented(100, 2), "doc_id long, text string, quality int")
    found = fresh.select("quality", model.assess(F.col("text")).alias("found")).collect()
    assert np.mean([(r.found.score >= 0.7) == r.quality for r in found]) > 0.97
    assert np.mean([set(r.found.bad_lines) >= {2, 3, 4} for r in found if not r.quality]) > 0.9


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "\n \n"), (None, "a\n\nb"), (3, "x y\n" * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0), (3, 1)], "doc_id long, quality int")
    for given in (labels, labels.limit(0)):
        scores = [r[0] for r in docs.select(fit_quality(docs, given).assess(F.col("text"))["score"]).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
