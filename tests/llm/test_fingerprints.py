import os
import random

from pyspark.sql import functions as F

from order_advisor.llm.fingerprints import Prefixes, fingerprint, fingerprint_likeness, likeness, text_fingerprint


def test_spans_and_extensions_equal_brute_force():
    rng = random.Random(3)
    a, b = (bytes(rng.choices(b"ab", k=200)) for _ in range(2))
    one, two = Prefixes.of(a), Prefixes.of(b)
    for _ in range(2000):
        i, j, n = rng.randrange(190), rng.randrange(190), rng.randrange(10)
        assert one.span_equals(i, two, j, n) == (a[i : i + n] == b[j : j + n])
        assert one.extension(i, two, j) == len(os.path.commonprefix([a[i:], b[j:]]))


def test_likeness():
    rng = random.Random(4)
    text, other = (bytes(rng.choices(range(97, 123), k=5000)) for _ in range(2))
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert 0.45 < likeness(fingerprint(text), fingerprint(text[:2500] + other[2500:])) <= 0.5
    assert likeness(fingerprint(text), fingerprint(text[:100] + b"?" + text[101:])) > 0.95
    assert likeness(fingerprint(text), fingerprint(other)) == 0
    assert likeness(fingerprint(b""), fingerprint(b"")) == 1 and likeness(fingerprint(b""), fingerprint(b"a")) == 0
    assert 0.3 < likeness(fingerprint(text), fingerprint(text[:2000])) <= 0.4


def test_odd_rows(spark):
    texts = spark.createDataFrame([(None,), ("",), ("é" * 300_000,), ("é" * 300_000,)], "text string")
    prints = [r[0] for r in texts.select(text_fingerprint(F.col("text"))).collect()]
    assert prints[0] == prints[1] and prints[2] == prints[3] != prints[0]
    fp = text_fingerprint(F.col("text"))
    assert [r[0] for r in texts.select(fingerprint_likeness(fp, fp)).collect()] == [1.0] * 4
