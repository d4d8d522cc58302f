"""Finds secrets in texts, also inside nested encodings.

Every text is a first layer. A worklist unwraps layers until no new one appears:
percent escapes, Unicode escapes and character references, base64, also as part of
a longer word or path, and base64 that holds a compressed stream. Each new layer is scanned with the same patterns
and its finds are mapped back to the characters of the original text that encode
them. A layer that was seen before in the same place is not entered again, so
streams that unpack to themselves end. Long streams are unpacked and scanned piece by piece, to their end.
"""

from __future__ import annotations

import bisect
import binascii
import bz2
import hashlib
import html
import lzma
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Fewest characters of an assigned value.
VALUE_CHARS = 6

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(
    r"(?:\\u[0-9A-Fa-f]{4})+|(?:\\u\{[0-9A-Fa-f]{1,6}\})+|(?:\\x[0-9A-Fa-f]{2})+|&(?:#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6})|[A-Za-z]{2,9});"
)
#: Also over several lines, of which the last may hold a few characters before its ``=``.
_BASE64 = re.compile(
    r"(?:[A-Za-z0-9+/_-]{60,}(?:\r?\n(?!-----)[A-Za-z0-9+/_-]{4,})*(?:\r?\n[A-Za-z0-9+/_-]{2,3}(?==))?|[A-Za-z0-9+/_-]{12,})={0,2}"
)
#: Every secret and every encoding is ASCII, and the shortest secret has 12 characters.
_STRETCH = re.compile(rb"[\t\n\r -~]{12,}")
#: Fewest base64 characters that can hold a secret.
BASE64_CHARS = 16
_PACKED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\x00")
_CONTROL = bytes(c for c in range(32) if c not in b"\t\n\r")
#: Bytes of a compressed stream that are unpacked and scanned at once, and those scanned again with the next.
UNPACKED_BYTES = 16 << 20
OVERLAP_BYTES = 1 << 16

SPAN = "array<struct<kind:string,start:long,end:long>>"


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of the secrets readable in ``text``, sorted."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= VALUE_CHARS]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


class Layer:
    """A decoded text and where its characters come from in the layer above.

    Each piece is ``(at, start, end, up, down)``: from position ``at`` on, every
    ``down`` characters stand for ``up`` characters above, from ``start`` on. With
    ``up`` 0 the whole piece stands for all of ``start`` to ``end``.
    """

    def __init__(self, text: str, pieces: list[tuple[int, int, int, int, int]], above: Layer | None):
        self.text, self.pieces, self.above = text, pieces, above
        self.at = [p[0] for p in pieces]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text behind ``start`` to ``end`` of this layer."""
        if self.above is None:
            return start, end
        at, low, _, up, down = self.pieces[bisect.bisect_right(self.at, start) - 1]
        first = low + (start - at) * up // down
        at, low, high, up, down = self.pieces[bisect.bisect_right(self.at, end - 1) - 1]
        last = min(high, low - (at - end) * up // down) if up else high
        return self.above.origin(first, last)


def _readable(data: bytes) -> str | None:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    control = len(data) - len(data.translate(None, _CONTROL))
    return text if text and control * 20 <= len(text) else None


def _replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with every match decoded in place."""
    out, pieces, size, done = [], [], 0, 0
    for m in pattern.finditer(layer.text):
        if m.start() > done:
            pieces.append((size, done, m.start(), 1, 1))
            out.append(layer.text[done : m.start()])
            size += m.start() - done
        new, width = decode(m[0])
        if new:
            pieces.append((size, m.start(), m.end(), width, 1))
            out.append(new)
            size += len(new)
        done = m.end()
    if not done:
        return None
    pieces.append((size, done, len(layer.text), 1, 1))
    return Layer("".join(out) + layer.text[done:], pieces, layer)


def _percent(run: str) -> tuple[str, int]:
    data = bytes.fromhex(run.replace("%", ""))
    return data.decode("utf-8", "replace"), 3 if data.isascii() else 0


def _unicode(run: str) -> tuple[str, int]:
    if run[0] == "&":
        return html.unescape(run), 0
    if run[2] == "{":
        points = [int(p, 16) for p in re.findall(r"[0-9A-Fa-f]+(?=\})", run)]
        return "".join(chr(p) if p <= 0x10FFFF and not 0xD800 <= p < 0xE000 else "\ufffd" for p in points), 0
    if run[1] == "x":
        data = bytes.fromhex(run.replace("\\x", ""))
        return data.decode("utf-8", "replace"), 4 if data.isascii() else 0
    new = bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")
    return new, 6 if len(new) * 6 == len(run) else 0


def _unpacked(data: memoryview):
    """``(content, read)``: pieces of what the compressed stream at the start of ``data`` holds, and how far it was read.

    Streams of the same kind that follow at once belong to it, as the members of a gzip file do.
    """
    start = 0
    while start == 0 or data[start : start + 2] == data[:2]:
        kind = data[0]
        stream = zlib.decompressobj(47) if kind in b"\x1fx" else bz2.BZ2Decompressor() if kind == ord("B") else lzma.LZMADecompressor()
        rest, left = data[start:], True
        while left and not stream.eof:
            try:
                content = stream.decompress(rest, UNPACKED_BYTES)
            except (zlib.error, OSError, EOFError, lzma.LZMAError):
                return
            rest = getattr(stream, "unconsumed_tail", b"")
            left = bool(content or rest)
            if content:
                yield content, len(data) - len(stream.unused_data)
        if not stream.eof or not stream.unused_data:
            return
        start = len(data) - len(stream.unused_data)


def _texts(stream):
    """Readable texts of a stream's pieces; each starts with the end of the one before."""
    before = b""
    for content, read in stream:
        content = before + content
        yield _text_of(content), read
        before = content[-OVERLAP_BYTES:]


def _text_of(data: bytes) -> str:
    """``data`` as text, or its readable stretches; every other byte of UTF-16 is left out."""
    if data.count(0) * 3 > len(data):
        data = data.replace(b"\0", b"")
    return _readable(data) or _stretches(data)[0]


def _stretches(data: bytes) -> tuple[str, list[tuple[int, int]]]:
    """The readable stretches of ``data``, two NULs between them, and where each is in the text and in ``data``."""
    found, places, size = [], [], 0
    for m in _STRETCH.finditer(data):
        found.append(m[0].decode("ascii"))
        places.append((size, m.start()))
        size += len(m[0]) + 2
    return "\0\0".join(found), places


def _base64_layers(layer: Layer):
    """A layer for each text in a base64 run.

    Words beside the encoded text, as in a path or on the next line, can belong to the run.
    So it is read from each of its first four characters, and readable stretches count.
    """
    for m in _BASE64.finditer(layer.text):
        run = m[0].rstrip("=")
        place = [m.start() + i for i, c in enumerate(run) if c not in "\r\n"] if "\n" in run else range(m.start(), m.start() + len(run))
        even = "\n" not in run
        run = run.translate({10: None, 13: None, 45: "+", 95: "/"})
        for skip in range(max(1, min(4, len(run) - BASE64_CHARS + 1))):
            chars = run[skip : len(run) - ((len(run) - skip) % 4 == 1)]
            data = binascii.a2b_base64(chars + "=" * (-len(chars) % 4))
            done, streams = 0, []
            for magic in _PACKED.finditer(data):
                if magic.start() < done:
                    continue
                packed = memoryview(data)[magic.start() :]
                # Where the stream ends must be known before its texts can be placed.
                size, readable = 0, False
                for content, size in _unpacked(packed):
                    readable = readable or bool(_text_of(content))
                if readable:
                    done = magic.start() + size
                    streams.append((magic.start(), done))
                    first = place[skip + magic.start() * 4 // 3]
                    last = m.end() if done == len(data) else place[skip - (-done * 4 // 3) - 1] + 1
                    for text, _ in _texts(_unpacked(packed)):
                        if text:
                            yield Layer(text, [(0, first, last, 0, 3)], layer)
            if streams == [(0, len(data))]:
                break
            text = None if skip or streams else _readable(data)
            if text:
                yield Layer(text, [(0, m.start(), m.end(), 4 if even and text.isascii() else 0, 3)], layer)
                break
            if not streams and data.count(0) * 3 > len(data) and (text := _text_of(data)):
                yield Layer(text, [(0, m.start(), m.end(), 0, 3)], layer)
            for start, end in streams:
                data = data[:start] + bytes(end - start) + data[end:]
            text, places = _stretches(data)
            if not text:
                continue
            pieces = []
            for (at, start), (after, _) in zip(places, [*places[1:], (len(text) + 2, 0)]):
                if even:  # from the last byte that starts with a character of the run
                    pieces.append((at - start % 3, place[skip + start // 3 * 4], m.end(), 4, 3))
                else:
                    end = start + after - 2 - at
                    pieces.append((at, place[skip + start * 4 // 3], place[skip - (-end * 4 // 3) - 1] + 1, 0, 3))
            yield Layer(text, pieces, layer)


def _layers(layer: Layer):
    """Texts encoded in a layer, one after the other, so that only one of a long stream is in memory."""
    if "%" in layer.text:
        yield _replaced(layer, _PERCENT, _percent)
    if "\\" in layer.text or "&" in layer.text:
        yield _replaced(layer, _UNICODE, _unicode)
    yield from _base64_layers(layer)


def scan_text(text: str) -> tuple[list, list, int]:
    """Readable secrets, all secrets, and the number of decoded layers."""
    base = find_secrets(text)
    spans, layers = set(base), 0
    mark = lambda t: hashlib.blake2b(t.encode("utf-8", "surrogatepass"), digest_size=16).digest()
    # The same text in another place is another layer; in the same place it is a cycle.
    seen = {(mark(text), 0, len(text))}
    work = [_layers(Layer(text, [], None))]
    while work:
        new = next(work[-1], work)
        if new is work:
            work.pop()
        elif new is not None and new.text:
            place = (mark(new.text), *new.origin(0, len(new.text)))
            if place in seen:
                continue
            seen.add(place)
            layers += 1
            work.append(_layers(new))
            for start, kind, end in find_secrets(new.text):
                first, last = new.origin(start, end)
                spans.add((first, kind, last))
    return base, sorted(spans), layers


def _scan(batches):
    def listed(rows):
        flat = [s for r in rows for s in r]
        offsets = [0]
        for r in rows:
            offsets.append(offsets[-1] + len(r))
        fields = pa.StructArray.from_arrays(
            [
                pa.array([KINDS[k] for _, k, _ in flat], pa.string()), pa.array([s for s, _, _ in flat], pa.int64()),
                pa.array([e for _, _, e in flat], pa.int64()),
            ],
            names=["kind", "start", "end"],
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields)

    for batch in batches:
        found = [scan_text(t or "") for t in batch.column("text").to_pylist()]
        base, spans, layers = zip(*found) if found else ((),) * 3
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), listed(base), listed(spans), pa.array(layers, pa.int64())],
            names=["doc_id", "readable", "spans", "n_layers"],
        )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, readable, spans, n_layers)`` for every row of ``docs``.

    ``readable`` holds the secrets that stand in the text itself, ``spans`` those and
    the ones found in decoded layers. Positions count code points of the original
    text, ends exclusive; within a compressed stream the span is that of the whole
    stream. A NULL text counts as empty and has no secrets. Repeated rows are
    scanned and returned as often as they come; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _scan, f"doc_id long, readable {SPAN}, spans {SPAN}, n_layers long"
    )
