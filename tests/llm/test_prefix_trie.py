import hashlib
import random

import pytest

from order_advisor.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(turns, ids=()):
    """Every beginning of every conversation, by its turns."""
    talks = {c: [] for c in ids} | {row[0]: [] for row in turns}
    for c, turn, role, text in sorted(turns, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        talks[c].append((role or "", text or ""))
    members = {}
    for c, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(tuple(talk[:depth]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [b for b in below if not any(o[:-1] == b and o for o in members)]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(1 for o in below if len(o) == len(node) + 1), len(leaves),
            sum((len(members[b]) - 1) * len(b[-1][1]) for b in below if b), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def found(spark, turns, ids=()):
    listed = spark.createDataFrame([(c,) for c in ids], "conv_id long") if ids else None
    return sorted(map(tuple, trie.prefix_trie(spark.createDataFrame(turns, SCHEMA), listed).collect()), key=str)


@pytest.mark.parametrize("block, partitions", [(1, 8), (7, 3), (1 << 15, 1), (1 << 15, 8)])
def test_equals_all_beginnings(spark, monkeypatch, block, partitions):
    monkeypatch.setattr(trie, "BLOCK_TURNS", block)
    monkeypatch.setattr(trie, "ID_RANGE", 3)
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    chance = random.Random(block + partitions)
    # Few different turns, so that conversations share beginnings and some are equal.
    turns = [(c, t, "user" if t % 2 else "", "ab🙂"[: chance.randint(0, 3)]) for c in range(-20, 60) for t in range(chance.randint(0, 5))]
    turns += [(c, t, "user", "hot") for c in range(100, 160) for t in range(3)]
    try:
        assert found(spark, turns, range(-20, 70)) == expected(turns, range(-20, 70))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)


def test_nulls_long_talks_and_none(spark):
    turns = [(1, None, None, "a"), (1, 0, "user", None), (2, 3, "", "a"), (2, 5, "user", "")]
    turns += [(c, t, "user", f"{t}") for c in (3, 4) for t in range(300 + c)]
    assert found(spark, turns) == expected(turns)
    assert found(spark, [(None, 1, "user", "a")]) == []
    assert found(spark, [(None, 1, "user", "a")], [7]) == expected([], [7])


def test_tied_turns_have_one_order(spark):
    turns = [(1, 0, "user", "a"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    assert [r[:4] for r in found(spark, turns)] == [(1, 0, None, 2), (1, 1, 1, 2), (1, 2, 1, 2)]
