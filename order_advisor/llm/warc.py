"""Web archives: writing pages as WARC records and putting captures together again.

A capture is written as three records: the response with the page, the request for it and
metadata. The last two name the response in ``WARC-Concurrent-To``, and reading joins the
records of a capture by that identifier into one row.

A page that another page has byte for byte is written as a revisit: a record with the
headers and the digest of the page, but not the page itself.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from order_advisor.sources.writers import stage_new

LINE = "\r\n"
END = LINE * 2
#: Bytes of pages in a file, about. A file is read in one piece.
FILE_BYTES = 16 << 20
#: Bytes of records that the reader hands on at once, about.
HANDED_ON = 4 << 20
#: Tasks that the rows of one page with very many copies are spread over.
SPREAD = 16
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in base 32, as web archives write it."""
    hexed = F.sha1(data)
    # Fifteen hexadecimal digits are twelve of base 32, and ten are eight.
    parts = [(1, 15, 12), (16, 15, 12), (31, 10, 8)]
    digits = F.concat(*(F.lpad(F.conv(F.substring(hexed, start, size), 16, 32), width, "0") for start, size, width in parts))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, block: Column, content_type: str, fields: dict[str, Column]) -> Column:
    """One record without its end; fields that are null are left out."""
    fields = {"WARC-Type": F.lit(kind), **fields, "Content-Type": F.lit(content_type), "Content-Length": F.octet_length(block).cast("string")}
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *lines), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, written: dt.datetime, least_revisit: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` of each row to WARC files below ``path``.

    Of the rows with the same page of ``least_revisit`` bytes or more, the one with the
    least id is a response and the others are revisits of it. Null pages are empty. Rows
    that share the id too are all responses; null ids come after all others. Line breaks in
    an address are written as ``%0D`` and ``%0A``. ``written`` dates the records.

    The files are plain text to Spark, which commits each once however often a task is
    tried: the end of a record is the separator of their lines. A page has to fit into a
    task.
    """
    html = F.coalesce("html", F.lit(""))
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    sized = pages.select(
        "page_id", address.alias("url"), html.alias("html"), F.octet_length(html).alias("size"), base32_sha1(html.cast("binary")).alias("digest"),
    )
    repeated = (
        sized.where(F.col("size") >= least_revisit).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
        .select("digest", F.struct("first_id").alias("first"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    )
    # Staged, so that a small table of repeated pages is known to be small when it is joined.
    repeated = stage_new(repeated, "repeated-pages")
    spread = sized.withColumn("part", F.pmod(F.hash("page_id", "url"), F.lit(SPREAD)))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.first_id"))
    captures = (
        spread.join(repeated, ["digest", "part"], "left").withColumn("revisit", F.coalesce(revisit, F.lit(False)))
        .withColumn("capture", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))
    )
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    (
        captures.select(_records(written)).write.option("lineSep", END)
        .option("maxRecordsPerFile", max(1, int(FILE_BYTES / (mean + 1000)))).text(path)
    )


def _records(written: dt.datetime) -> Column:
    """The three records of a capture, one after another."""
    url, capture = F.col("url"), F.col("capture")
    common = {"WARC-Date": F.lit(written.strftime("%Y-%m-%dT%H:%M:%SZ")), "WARC-Target-URI": url}
    linked = {"WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")), "WARC-Concurrent-To": capture}
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("size").cast("string"), F.lit(END))
    page = common | {"WARC-Record-ID": capture, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest"))}
    http = "application/http; msgtype="
    host, target = F.try_parse_url(url, F.lit("HOST")), F.try_parse_url(url, F.lit("FILE"))
    asked = F.concat(
        F.lit("GET "), F.coalesce(F.nullif(target, F.lit("")), F.lit("/")), F.lit(f" HTTP/1.1{LINE}Host: "), F.coalesce(host, F.lit("")), F.lit(END),
    )
    fields = F.concat_ws(
        LINE, F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
        F.when(F.col("revisit"), F.concat(F.lit("first-page-id: "), F.col("first.first_id").cast("string"))), F.lit(""),
    )
    return F.concat_ws(
        END,
        F.when(F.col("revisit"), _record("revisit", head, http + "response", page | {"WARC-Profile": F.lit(REVISIT)}))
        .otherwise(_record("response", F.concat(head, F.col("html")), http + "response", page)),
        _record("request", asked, http + "request", common | linked),
        _record("metadata", fields, "application/warc-fields", common | linked),
    )


_PARSED = pa.schema([
    *((name, pa.string()) for name in ("record_id", "concurrent_to", "kind", "url", "written", "head")),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
])


def _fields(raw: bytes) -> dict[str, str]:
    """Header lines by name in lower case."""
    pairs = (line.partition(":") for line in raw.decode("utf-8", "replace").split(LINE))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_records(raw: bytes) -> Iterator[dict]:
    """The records of an archive file, plain or compressed with gzip."""
    if raw[:2] == b"\x1f\x8b":
        raw = gzip.decompress(raw)
    at, end = 0, END.encode()
    while (start := raw.find(b"WARC/", at)) >= 0:
        stop = raw.index(end, start) + len(end)
        named = _fields(raw[start:stop])
        at = stop + int(named["content-length"])
        kind, block = named.get("warc-type"), raw[stop:at]
        head, payload = block, None
        if kind in ("response", "revisit"):
            head, _, payload = block.partition(end)
        size, digest = None, None
        if kind == "response":
            size, digest = len(payload), b32encode(hashlib.sha1(payload).digest()).decode()
        elif kind == "revisit":  # the page itself is in another record
            length, payload = _fields(head).get("content-length"), None
            size, digest = length and int(length), named.get("warc-payload-digest", "").removeprefix("sha1:") or None
        yield {
            "record_id": named.get("warc-record-id"), "concurrent_to": named.get("warc-concurrent-to"), "kind": kind,
            "url": named.get("warc-target-uri"), "written": named.get("warc-date"), "head": head.decode("utf-8", "replace"),
            "payload": payload, "payload_bytes": size, "payload_digest": digest,
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``. A file has to fit into a task.

    Responses come with their payload, its length and its SHA-1 digest, taken from the
    payload itself; revisits with the length and digest that they name.
    """

    def parse(batches):
        for batch in batches:
            for raw in batch["content"]:
                held, size = [], 0
                for record in parse_records(raw.as_py()):
                    held.append(record)
                    size += len(record["payload"] or b"") + len(record["head"])
                    if size > HANDED_ON:
                        yield pa.RecordBatch.from_pylist(held, schema=_PARSED)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=_PARSED)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        parse, "record_id string, concurrent_to string, kind string, url string, written string, head string, "
        "payload binary, payload_bytes bigint, payload_digest string",
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each capture: its address and date, ``request``, ``response`` and
    ``metadata``, a list of field texts.

    Records belong together when they name the same record in ``WARC-Concurrent-To``, or
    are that record. A capture can lack any of the three. Of several requests or responses
    the one with the least identifier counts. Without the column ``payload`` in ``records``
    the pages needn't be shuffled, and the response has none.
    """
    is_page = F.col("kind").isin("response", "revisit")
    of = lambda wanted, value: F.min_by(F.when(wanted, F.col(value)), F.when(wanted, F.col("record_id")))
    parts = [name for name in ("kind", "head", "payload", "payload_bytes", "payload_digest") if name in records.columns]
    joined = (
        records.where(is_page | F.col("kind").isin("request", "metadata"))
        .groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
            F.min("url").alias("url"), F.min("written").alias("written"), of(F.col("kind") == "request", "head").alias("request"),
            *(of(is_page, name).alias(name) for name in parts),
            F.array_sort(F.collect_list(F.when(F.col("kind") == "metadata", F.col("head")))).alias("metadata"),
        )
    )
    return joined.select("capture_id", "url", "written", "request", F.when(F.col("kind").isNotNull(), F.struct(*parts)).alias("response"), "metadata")


def metadata_field(name: str) -> Column:
    """The value of a field in the metadata of a capture; null without one."""
    found = F.regexp_extract(F.array_join("metadata", LINE), rf"(?:^|\n){name}: ([^\r]*)", 1)
    return F.nullif(found, F.lit(""))
