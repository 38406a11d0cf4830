import datetime as dt
import gzip
import hashlib
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from order_advisor.llm import warc

DAY = dt.datetime(2026, 2, 24)


def captures(spark, scratch, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    warc.write_archives(pages, f"{scratch}/archive", DAY, **options)
    return warc.assemble_captures(warc.read_records(spark, f"{scratch}/archive")).withColumn("page_id", warc.metadata_field("page-id")).collect()


# Made-up pages; one of them quotes an archive, and one breaks a header line.
QUOTED = "<p>WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n</p>"
ROWS = [
    (5, "http://a.example/x?y=1", "<p>é 漢 🙂</p>", 0), (3, "http://b.example", "<p>é 漢 🙂</p>", 0), (9, None, "<p>é 漢 🙂</p>", 0),
    (1, "http://c.example/\r\nX: 1", QUOTED, 0), (2, "not an address", None, 0), (7, "", "", 0), (4, "http://d.example/", "long " * 200_000, 0),
]


@pytest.mark.parametrize("file_bytes", [1, warc.FILE_BYTES])
def test_captures_come_back_as_written(spark, scratch, monkeypatch, file_bytes):
    monkeypatch.setattr(warc, "FILE_BYTES", file_bytes)
    found = {int(r.page_id): r for r in captures(spark, scratch, ROWS)}
    assert sorted(found) == [1, 2, 3, 4, 5, 7, 9]
    firsts = {5: "3", 9: "3", 7: "2"}
    for page_id, url, html, _ in ROWS:
        row, raw = found[page_id], (html or "").encode()
        assert row.response.kind == ("revisit" if page_id in firsts else "response")
        assert row.response.payload_bytes == len(raw)
        assert row.response.payload_digest == b32encode(hashlib.sha1(raw).digest()).decode()
        assert row.response.payload == (None if page_id in firsts else raw)
        assert row.url == (url and url.replace("\r", "%0D").replace("\n", "%0A"))
        assert row.written == "2026-02-24T00:00:00Z" and row.request.startswith("GET ")
        assert f"first-page-id: {firsts[page_id]}" in row.metadata[0] if page_id in firsts else "first" not in row.metadata[0]
    assert found[5].request == "GET /x?y=1 HTTP/1.1\r\nHost: a.example\r\n\r\n"


def test_short_repeated_and_missing_ids(spark, scratch):
    rows = [(1, "u", "same", 0), (1, "u", "same", 0), (2, "u", "same", 0), (None, "u", "same", 0), (None, "v", "alone", 0), (3, "u", "ab", 0), (4, "u", "ab", 0)]
    found = sorted((r.page_id or "", r.response.payload_bytes, r.response.kind) for r in captures(spark, scratch, rows, least_revisit=3))
    assert found == [
        ("", 4, "revisit"), ("", 5, "response"), ("1", 4, "response"), ("1", 4, "response"), ("2", 4, "revisit"), ("3", 2, "response"), ("4", 2, "response"),
    ]


def test_empty_table(spark, scratch):
    assert captures(spark, scratch, []) == []


def test_compressed_records_and_captures_in_parts():
    def record(kind, **fields):
        lines = [f"{name.replace('_', '-')}: {value}" for name, value in fields.items()]
        return gzip.compress("\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", *lines, "Content-Length: 2", "", "hi", "", ""]).encode())

    raw = record("warcinfo", WARC_Record_ID="<a>") + record("request", WARC_Record_ID="<b>", WARC_Concurrent_To="<c>")
    assert [(r["kind"], r["concurrent_to"], r["head"]) for r in warc.parse_records(raw)] == [("warcinfo", None, "hi"), ("request", "<c>", "hi")]


def test_capture_without_a_response(spark):
    rows = spark.createDataFrame(
        [("<b>", "<c>", "request", "GET"), ("<d>", "<c>", "metadata", "x: 1"), ("<e>", None, "response", "OK"), ("<f>", None, "warcinfo", "")],
        "record_id string, concurrent_to string, kind string, head string",
    ).select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in
                    (("url", "string"), ("written", "string"), ("payload", "binary"), ("payload_bytes", "long"), ("payload_digest", "string"))))
    found = {r.capture_id: r for r in warc.assemble_captures(rows).collect()}
    assert sorted(found) == ["<c>", "<e>"] and found["<c>"].response is None and found["<c>"].metadata == ["x: 1"]
    assert found["<e>"].request is None and found["<e>"].response.head == "OK"
