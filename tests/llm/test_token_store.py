import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from order_advisor.llm import token_store
from order_advisor.llm.queries import token_table
from order_advisor.llm.token_store import from_planes, read_tokens, to_planes, write_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(1 << 32, size=token_store.BLOCK + 5, dtype=np.uint32)
    assert (from_planes(to_planes(ids)) == ids).all() and len(to_planes(ids)) == 2


@pytest.mark.parametrize("slots, piece", [(4, 4), (32, 30), (64, 1), (1 << 12, 7), (1 << 12, 1 << 20)])
def test_words_have_the_tokenizers_ids(monkeypatch, slots, piece):
    monkeypatch.setattr(token_store, "SLOTS", slots)
    monkeypatch.setattr(token_store, "PIECE", piece)
    encoder, chance = token_store.WordEncoder(FILE), np.random.default_rng(slots + piece)
    words = ["one", "Two,", "three.", "\n", "", "É", "a.", ".", ",,", "it's.", "漢字漢字", "x" * 70, "y" * 64, "12.", "<|endoftext|>", "é.", "end"]
    texts = ["", " ", "\n"] + [" ".join(chance.choice(words, chance.integers(0, 40))) for _ in range(60)]
    for _ in range(2):
        found = list(encoder.encode_all([text.encode() for text in texts]))
        assert [ids.tolist() for ids in found] == [encoder.whole(text).tolist() for text in texts]


@pytest.mark.parametrize("chunk", [10, token_store.CHUNK])
def test_files_hold_what_the_tokenizer_gives(spark, scratch, monkeypatch, chunk):
    monkeypatch.setattr(token_store, "CHUNK", chunk)
    texts = [
        "Hello, world. It's HERE", "", None, "É È. a... b,, c.\n\nd", "x<|endoftext|>y <|ENDOFTEXT|>", "$$$ a%%%. 12,", "İ Σας Ǆ é", "a b " * 50_000,
    ]
    docs = [(i, t, 0) for i, t in enumerate(texts)] + [(3, "again", 0), (None, "no id", 0)]
    write_tokens(spark.createDataFrame(docs, "doc_id long, text string, start int"), f"{scratch}/tokens", FILE)
    found = sorted(read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(FILE)
    expected = sorted((-1 if i is None else i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in docs)
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert [r.doc_id for r in found] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7]


def test_checksums_need_no_python_workers_besides_the_readers(spark):
    table = token_table(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"))
    assert "EvalPython" not in table._jdf.queryExecution().executedPlan().toString()
    for row in table.collect():
        ids = Tokenizer.from_file(FILE).encode("a b" if row.doc_id == 1 else "", add_special_tokens=False).ids + [2]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_empty_table(spark, scratch):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", FILE)
    assert read_tokens(spark, f"{scratch}/none").count() == 0
