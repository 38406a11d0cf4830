import random

import corpus_pipeline
from order_advisor.sources.writers import stage_new


def test_each_stage_keeps_what_it_should(spark, scratch):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(5000)]
    text = lambda n=120: " ".join(rng.choices(words, k=n)) + "."
    # Made-up documents: every fifth one has an invented insult and is labelled toxic.
    rows = [(i, text() + (" You nastytoad." if i % 5 == 0 else ""), f"s{i % 3}", b"x") for i in range(300)]
    item = text(30)
    rows += [(1000, rows[1][1], "s1", b"x"), (1001, rows[2][1] + " more", "s1", b"x"), (1002, text() + item, "s1", b"x")]
    rows += [(1003, None, None, None), (1, rows[1][1], "s1", b"x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, text_key binary")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept, ids = [], docs
    for name, stage in corpus_pipeline.STAGES:
        ids = stage_new(stage(spark, ids, scratch), "test")
        kept.append(sorted(r.doc_id for r in ids.select("doc_id").collect()))
        assert name == "token ids" or ids.columns == docs.columns
    clean = [i for i in range(300) if i % 5]
    assert kept[0] == sorted([*clean, 1, 1000, 1001, 1002, 1003])
    assert kept[1] == [*clean, 1002, 1003]
    assert kept[2] == [*clean, 1003]
    assert set(kept[3]) <= set(kept[2]) and kept[4] == kept[3]
