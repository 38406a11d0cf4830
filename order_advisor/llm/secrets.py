r"""Secrets in texts, also behind layers of encoding.

A text is scanned as it is; then each layer of URL, Unicode, base64 or compressed
encoding in it is unwrapped and scanned again, until nothing new comes up. A layer keeps
for each of its characters the part of the original text that it comes from, so every
secret is reported where it stands in the text.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_NAMES = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 over several lines, which may be indented.
_WRAPPED = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)+={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
#: How base64 of compressed data begins.
_PACKED = ("H4sI", "Qlpo", "/Td6WF", "_Td6WF", "KLUv", "eAE", "eF4", "eJw", "eNo")
_COMPRESSED = (
    (b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ", lzma.LZMADecompressor),
    (b"\x28\xb5\x2f\xfd", lambda: zstandard.ZstdDecompressor().decompressobj()), (b"\x78", zlib.decompressobj),
)
_BROKEN = (zlib.error, OSError, EOFError, lzma.LZMAError, zstandard.ZstdError, ValueError)
#: Decompressed layers above this many bytes are scanned in overlapping pieces and reported.
MOST_BYTES = 64 << 20
#: Compressed bytes taken at a time, so that what comes out stays small.
FED = 1 << 10


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand openly in a text: the leftmost
    matches of each kind that don't overlap, without those that are too short."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


@dataclass(frozen=True)
class Layer:
    """Decoded text; character i comes from ``starts[i]`` to ``ends[i]`` of the original."""

    text: str
    starts: list[int] | range
    ends: list[int] | range
    #: Whether this is one piece of a layer that is too large to be scanned at once.
    piece: bool = False

    def replaced(self, parts: list[tuple[int, int, str]]) -> Layer:
        """The layer with each (start, end) replaced by decoded text."""
        text, starts, ends, at = [], [], [], 0
        for start, end, new in [*parts, (len(self.text), len(self.text), "")]:
            text += [self.text[at:start], new]
            starts += [*self.starts[at:start], *[self.starts[min(start, len(self.starts) - 1)]] * len(new)]
            ends += [*self.ends[at:start], *[self.ends[end - 1]] * len(new)]
            at = end
        return Layer("".join(text), starts, ends)

    def inner(self, start: int, end: int, text: str, piece: bool) -> Layer:
        """A layer of its own, all of which comes from one part of this one."""
        return Layer(text, [self.starts[start]] * len(text), [self.ends[end - 1]] * len(text), piece)


def _decoder(data: bytes, at: int = 0):
    return next((opened() for magic, opened in _COMPRESSED if data.startswith(magic, at)), None)


def _decompressed(chunk: bytes, chunks: Iterator[bytes]) -> Iterator[bytes]:
    """What ``chunk`` and the ``chunks`` after it decompress to, stream by stream, and what
    follows the last sound one as it is; nothing if they aren't compressed."""
    decoder, at, begin, ended = _decoder(chunk), 0, 0, False
    while decoder and chunk:
        fed = chunk[at : at + FED]
        try:
            out = decoder.decompress(fed)
        except _BROKEN:
            if ended:
                yield chunk[begin:]
                yield from chunks
            return
        if out:
            yield out
        at += len(fed)
        if decoder.eof:
            at -= len(decoder.unused_data)
            if len(chunk) - at < 6:  # the next stream's first bytes may be in the next chunk
                chunk, at = chunk[at:] + next(chunks, b""), 0
            decoder, begin, ended = _decoder(chunk, at), at, True
            if not decoder and at < len(chunk):
                yield chunk[at:]
                yield from chunks
        elif at >= len(chunk):
            chunk, at, begin = next(chunks, b""), 0, 0


def _pieces(chunks: Iterator[bytes], size: int) -> Iterator[bytes]:
    """The chunks as pieces of ``size`` bytes, each of which begins halfway in the last."""
    held = b""
    for chunk in chunks:
        held += chunk
        at = 0
        while len(held) - at > size:
            yield held[at : at + size]
            at += size // 2
        held = held[at:]
    yield held


def readable(data: bytes) -> Iterator[tuple[str, bool]]:
    """Text behind any layers of compression, with a mark for each byte that isn't text,
    and whether it is only a piece, as it is too large."""
    seen, head, rest = set(), data, iter(())
    while head not in seen:  # data can decompress to itself
        seen.add(head)
        chunks = _decompressed(head, rest)
        inner, size = [], 0
        for chunk in chunks:
            inner.append(chunk)
            size += len(chunk)
            if size > MOST_BYTES:
                break
        if not inner:
            break
        head, rest = b"".join(inner), chunks
    if len(seen) > 1 and len(head) > MOST_BYTES:
        for piece in _pieces(chain([head], rest), MOST_BYTES // 4):
            yield piece.decode(errors="replace"), True
    else:
        yield head.decode(errors="replace"), False


def _decoded(code: str) -> Iterator[tuple[str, bool]]:
    """What base64 without line breaks holds, as ``readable`` gives it."""
    code = code.rstrip("=").replace("-", "+").replace("_", "/")
    code = code[: len(code) - (len(code) % 4 == 1)]
    return readable(base64.b64decode(code + "=" * (-len(code) % 4)))


def _joined(text: str, start: int, end: int) -> Iterator[tuple[int, str]]:
    """Base64 without its line breaks, from each line where it may begin.

    Words in the lines before can look like base64 too. They shift what follows by up to
    three characters, so the first line at each shift will do, and for compressed data,
    which must be read from its first byte, each line that begins like it.
    """
    lines = [(m.start(), m[0]) for m in _LINE.finditer(text, start, end)]
    whole, at, shifts = "".join(line for _, line in lines), 0, set()
    for place, line in lines[:-1]:
        if at % 4 not in shifts or line.startswith(_PACKED):
            shifts.add(at % 4)
            yield place, whole[at:]
        at += len(line)


def _unwrap(layer: Layer) -> Iterator[Layer]:
    """The layers right below ``layer``."""
    text = layer.text
    if "%" in text:
        parts = []
        for m in _PERCENT.finditer(text):
            for inner, piece in readable(binascii.unhexlify(m[0].replace("%", ""))):
                if piece:
                    yield layer.inner(*m.span(), inner, piece)
                else:
                    parts.append((*m.span(), inner))
        if parts:
            yield layer.replaced(parts)
    if "\\" in text:
        parts = [(*m.span(), int(next(filter(None, m.groups())), 16)) for m in _ESCAPE.finditer(text)]
        if parts := [(a, b, chr(c)) for a, b, c in parts if c < 0x110000 and not 0xD800 <= c < 0xE000]:
            yield layer.replaced(parts)
    for m in _BASE64.finditer(text):
        for inner, piece in _decoded(m[0]):
            yield layer.inner(*m.span(), inner, piece)
    for m in _WRAPPED.finditer(text):
        for start, code in _joined(text, *m.span()):
            for inner, piece in _decoded(code):
                yield layer.inner(start, m.end(), inner, piece)


def scan(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]], bool]:
    """The secrets that stand openly in ``text``, all secrets with those in its layers,
    and whether a layer was so large that it was scanned in pieces. Offsets are code points of ``text``."""
    order = lambda span: (span[1], KINDS.index(span[0]), span[2])
    base = sorted(find_secrets(text), key=order)
    found, oversized = set(base), False
    # Each layer is done with before the next is unwrapped, so pieces don't pile up.
    work = [_unwrap(Layer(text, range(len(text)), range(1, len(text) + 1)))] if text else []
    seen = set()
    while work:
        inner = next(work[-1], None)
        if inner is None:
            work.pop()
            continue
        oversized |= inner.piece
        place = (hashlib.sha256(inner.text.encode(errors="surrogatepass")).digest(), inner.starts[0] if inner.text else 0)
        if place not in seen:
            seen.add(place)
            found.update((k, inner.starts[a], inner.ends[b - 1]) for k, a, b in find_secrets(inner.text))
            work.append(_unwrap(inner))
    return base, sorted(found, key=order), oversized


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_FOUND = pa.struct([("base", _SPANS), ("spans", _SPANS), ("oversized", pa.bool_())])


def scan_secrets(text: Column) -> Column:
    """A struct for each text: ``base``, the secrets that stand openly in it, ``spans``,
    these and all found in its layers, both with kind, start and end, and ``oversized``,
    whether a compressed layer was so large that it was scanned in pieces. Null counts as empty."""

    @F.arrow_udf(
        "struct<base:array<struct<kind:string,start:int,end:int>>,spans:array<struct<kind:string,start:int,end:int>>,oversized:boolean>"
    )
    def scanned(texts: pa.Array) -> pa.Array:
        spans = lambda found: [{"kind": k, "start": a, "end": b} for k, a, b in found]
        found = (scan(x or "") for x in texts.to_pylist())
        return pa.array([{"base": spans(b), "spans": spans(s), "oversized": o} for b, s, o in found], _FOUND)

    return scanned(text)
