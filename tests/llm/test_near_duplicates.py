import random
import re

from pyspark.sql import functions as F

from order_advisor.llm.components import connected_components
from order_advisor.llm.near_duplicates import near_duplicates, text_key


def invented(seed=8):
    """Made-up documents: originals, exact and edited copies, and ones with a common passage."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    common = " ".join(rng.choices(words, k=60))
    rows = []
    for i in range(60):
        text = rng.choices(words, k=200)
        rows.append(" ".join(text))
        for _ in range(i % 5):
            edited = list(text)
            edited[rng.randrange(200)] = "edit"
            rows.append(rng.choice([" ".join(edited), " ".join(text)]))
        rows.append(common + " " + " ".join(rng.choices(words, k=150)))
    return list(enumerate(rows)) + [(900, None), (901, ""), (902, "one two"), (903, "one two"), (902, "one two"), (None, "one two")]


def groups_by_brute_force(docs):
    sets = {}
    for _, text in docs:
        w = re.findall(r"\w+", text or "")
        sets[text or ""] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else {text or ""}
    root = {t: t for t in sets}

    def find(t):
        while root[t] != t:
            t = root[t]
        return t

    texts = list(sets)
    for i, a in enumerate(texts):
        for b in texts[:i]:
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    return {frozenset(t for t in texts if find(t) == r) for r in map(find, texts)}


def test_groups_equal_brute_force(spark):
    rows = invented()
    docs = spark.createDataFrame([(*r, b"x") for r in rows], "doc_id long, text string, text_key binary")
    found = docs.select("doc_id", "text", text_key(F.col("text")).alias("key")).join(
        near_duplicates(docs).withColumnRenamed("text_key", "key"), "key").collect()
    assert len(found) == len(rows)
    groups = {}
    for r in found:
        groups.setdefault(r.group_id, set()).add(r.text or "")
    assert {frozenset(g) for g in groups.values()} == groups_by_brute_force(rows)
    for group, texts in groups.items():
        assert group == min(i for i, t in rows if i is not None and (t or "") in texts)


def test_pairs_within_a_large_family(spark):
    """Made-up pages of one template are 0.7 alike; a few have a closer twin among them."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(50_000)]
    template, pages = rng.choices(words, k=330), []
    for i in range(1500):
        own = rng.choices(words, k=70)
        pages.append(template + own)
        if i % 10 == 0:
            pages.append(template + own[:35] + rng.choices(words, k=35))
    rng.shuffle(pages)
    rows = list(enumerate(" ".join(page) for page in pages))
    twins = {}
    for i, page in enumerate(pages):
        twins.setdefault(tuple(page[:365]), []).append(i)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("n_docs > 1").collect()
    assert sorted(r.group_id for r in found) == sorted(2 * [ids[0] for ids in twins.values() if len(ids) == 2])


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201), (201, 200)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 150)} | {201: 200}
