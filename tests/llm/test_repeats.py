import random

import pytest

from order_advisor.llm.repeats import cut, remove_repeats


def brute_force(docs, least=50):
    first = {}
    for doc_id, text in docs:
        raw = (text or "").encode()
        for i in range(len(raw) - least + 1):
            key = raw[i : i + least]
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in docs:
        raw = (text or "").encode()
        spans = [(i, i + least) for i in range(len(raw) - least + 1) if first[raw[i : i + least]] < doc_id]
        runs, kept = cut(raw, spans)
        out.append((doc_id, len(raw), len(raw) - len(kept), runs, kept))
    return sorted(out)


def invented(alphabet, seed):
    """Made-up documents that share passages of 40 to 120 characters."""
    rng = random.Random(seed)
    shared = ["".join(rng.choices(alphabet, k=rng.randrange(40, 120))) for _ in range(6)]
    docs = []
    for i in range(60):
        parts = [rng.choice(shared)[rng.randrange(8) :] if rng.random() < 0.5 else "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(5)]
        docs.append((i, "".join(parts)))
    return docs + [(60, docs[3][1]), (3, docs[3][1]), (61, None), (62, ""), (63, "é" * 60), (64, "é" * 90), (65, "x" * 50), (66, "x" * 400)]


@pytest.mark.parametrize("alphabet", ["ab", "abcdefghij é"])
def test_equals_brute_force(spark, alphabet):
    docs = invented(alphabet, 6)
    found = remove_repeats(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, tag int")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == brute_force(docs)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c " * 20), (7, "a b c " * 20)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()} == {None: 120, 7: 0}
    assert remove_repeats(docs.limit(0)).count() == 0
