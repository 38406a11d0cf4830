import pytest
from pyspark.sql import functions as F

from order_advisor.llm.mixing import plan_copies, word_count
from order_advisor.llm.queries import source_mix


def wanted(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        free = [s for s in order if s not in fixed]
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("hot", [False, True])
def test_sources_come_to_their_targets(spark, hot):
    rows = [(i, f"s{i * i % 7}" if i % 11 else None, (i * 37) % 400) for i in range(3000)]
    rows += [(10_000 + i, "s1", 50) for i in range(4000 if hot else 4)] + [(20_000, "tiny", 3), (20_001, "none", 0)]
    rows = [(*row, row[0] * 7919 % 1009) for row in rows]
    docs = spark.createDataFrame(rows, "row long, source string, size long, key long")
    plan = plan_copies(docs).collect()
    assert sorted(r.row for r in plan) == sorted(r[0] for r in rows) and {r.copies for r in plan} <= {0, 1, 2, 3}
    sizes, taken = {}, {}
    for r in plan:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
    targets = wanted(sizes)
    for r in plan:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] + 2 for s in sizes)
    assert sorted(map(tuple, plan)) == sorted(map(tuple, plan_copies(docs.repartition(5)).collect())) if not hot else True


def test_the_mix_does_not_depend_on_how_documents_are_stored(spark, scratch):
    # Made-up texts of few lengths, so that many documents of a source have the same size; some rows are repeated.
    rows = [(i if i % 50 else None, "word " * (i % 3 + 1) + str(i % 200), f"s{i % 3}") for i in range(1500)] + [(7, "again", "s0")] * 9
    docs, found = spark.createDataFrame(rows, "doc_id long, text string, source string"), []
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for files, size in ((1, split), (5, split), (5, "4k")):
        docs.orderBy(F.rand(files)).coalesce(1).repartition(files).write.parquet(f"{scratch}/{files}-{size}/documents.parquet")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(str, source_mix(spark, f"{scratch}/{files}-{size}").select("doc_id", "size", "taken").collect())))
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert found[0] == found[1] == found[2] and len(found[0]) == len(rows)


def test_empty_and_wordless(spark):
    none = spark.createDataFrame([], "row long, source string, size long, key long")
    assert plan_copies(none).count() == 0
    blank = spark.createDataFrame([(1, None, 0, 1), (2, "a", 0, 1)], none.schema)
    assert [r.copies for r in plan_copies(blank).collect()] == [1, 1]
    texts = spark.createDataFrame([(None,), (" \t\n",), ("a b  c",)], "t string")
    assert [r[0] for r in texts.select(word_count(F.col("t"))).collect()] == [0, 0, 2]
