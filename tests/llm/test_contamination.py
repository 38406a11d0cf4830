import re

import pytest

from order_advisor.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        other = words(item)
        size = min(window, len(other))
        if item_id is None or not size:
            continue
        spans = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)}
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in spans:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def rows():
    # Invented passages; the vocabulary is small so that grams repeat.
    long = " ".join(f"w{i * i % 7}{i % 3}" for i in range(60))
    items = [(1, long), (2, "Álpha beta, gamma!"), (10, "one"), (3, None), (4, "?!"), (None, "beta"), (5, long[90:200]), (5, "x y z")]
    texts = [
        None, "", "...", long, long.upper().replace(" ", " - "), "start " + long[60:140] + " end", long[:29],
        "the Álpha BETA gamma one two", "álpha beta delta", "one", "x y z x y z", "beta " * 50, long * 40,
    ]
    docs = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(3, long, "clash", 1), (None, "one", None, None)]
    return docs, items


def test_hits_equal_brute_force(spark, rows):
    docs, items = rows
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string, items string, row int"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    expected = sorted((str(d[0]), *brute_force(d[1], items)) for d in docs)
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in found) == expected


def test_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows[0][:4], "doc_id long, text string, items string, row int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_contamination(docs, none).collect()] == [0] * 4
    assert find_contamination(docs.limit(0), none).count() == 0
