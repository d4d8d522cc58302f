"""Words of a whole Arrow column of texts, as 64-bit hashes.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All texts of a batch are read as
one byte array, in pieces of about a megabyte, so no Python object is made per
word. A word's hash is a polynomial in its bytes (taken from one running sum,
whose powers are invertible modulo 2^64), then mixed; equal words have equal
hashes in every process, and different words differ but for a chance of about
2^-64 per pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, _PIECE), base, np.uint64)
        steps[0] = 1
        _powers[base] = known = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch; those of text ``i`` are at ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray  # byte positions in ``data``
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def text(self, i: int, j: int) -> bytes:
        """Words ``i`` to ``j - 1`` with the white space between them."""
        return self.data[self.starts[i] : self.ends[j - 1]].tobytes()


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each text; NULL is the empty text."""
    filled = column.cast(pa.large_binary())
    if filled.null_count:
        filled = pc.fill_null(filled, b"")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    n = len(filled)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + n + 1]
    body = filled.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _piece_end(data: np.ndarray, offsets: np.ndarray, start: int) -> int:
    """Where a piece from ``start`` can end without cutting a word."""
    size = _PIECE
    while start + size < len(data):
        end = start + size
        cut = int(offsets[np.searchsorted(offsets, end, "right") - 1])
        space = np.flatnonzero(_SPACE[data[end - min(size, 4096) : end]])
        if len(space):
            cut = max(cut, end - min(size, 4096) + int(space[-1]) + 1)
        if cut > start:
            return cut
        size *= 2
    return len(data)


def words_of(column: pa.Array, lower: bool = False) -> Words:
    """The words of each text; with ``lower``, A to Z count as a to z."""
    data, offsets = column_bytes(column)
    table = _BYTE_LOWER if lower else _BYTE
    inverse = pow(_BASE, -1, 2**64)
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        stop = _piece_end(data, offsets, at)
        piece = data[at:stop]
        inside = ~_SPACE[piece]
        new_text = np.zeros(len(piece) + 1, bool)
        new_text[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop, "right")] - at] = True
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | new_text[1:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | new_text[1:-1]
        s, e = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(table[piece] * _power(_BASE, len(piece)), out=total[1:])
        hashes.append(mix((total[e] - total[s]) * _power(inverse, len(piece))[s]))
        starts.append(s + at)
        ends.append(e + at)
        at = stop
    empty = np.zeros(0, np.int64)
    starts = np.concatenate(starts or [empty])
    return Words(
        np.concatenate(hashes or [np.zeros(0, np.uint64)]), starts, np.concatenate(ends or [empty]),
        np.searchsorted(starts, offsets), data,
    )


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; fewer words give none."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[j : j + n]
    return mix(out)


def parts(batch: pa.RecordBatch, column: str = "text", size: int = 2 << 20):
    """Slices of a batch whose texts hold about ``size`` bytes (one row at least), to bound memory."""
    _, offsets = column_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
