"""Packs tokenised documents into rows of equal length, with little padding.

Documents become token ids and end with an end token. Those longer than a row are
cut into row-sized pieces, so no token is lost. Pieces are packed largest first,
each into the open row with the least room that still takes it (best fit
decreasing); a segment tree over room sizes finds that row in a few steps. Every
task packs its own documents, some megabytes of text at a time, so nothing is
shuffled and a lost task is simply run again.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.words import parts

ROW_TOKENS = 2048
#: Bytes of text that are packed together, about.
PACK_BYTES = 16 << 20
#: How the byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACKED = (
    "ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, doc_ids array<long>, first_tokens array<long>"
)


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """A tokenizer from the content of a ``.tiktoken`` rank file; built once per worker."""
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


class OpenRows:
    """Rows with room left, in a segment tree over the room from 0 to ``size``."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        node = self.leaves + room
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes a row with the least room of at least ``need``; its number and room."""
        node, used = self.leaves + need, self.used
        if not used[node]:
            while node > 1 and (node & 1 or not used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not used[2 * node])
        room = node - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            used[node] = 0
            while node > 1 and not used[node ^ 1]:
                node >>= 1
                used[node] = 0
        return row, room


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Groups of piece numbers whose lengths add up to at most ``size``."""
    rows: list[list[int]] = []
    room = OpenRows(size)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fit = room.take(lengths[piece])
        row, left = fit or (len(rows), size)
        if not fit:
            rows.append([])
        rows[row].append(piece)
        if left > lengths[piece]:
            room.add(row, left - lengths[piece])
    return rows


def _pack(ranks: bytes, size: int, end_token: int, kind: str):
    def run(batches):
        tokenizer = encoding(ranks)
        for batch in batches:
            for part in parts(batch, size=PACK_BYTES):
                pieces = []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    if text:
                        ids = np.append(np.asarray(tokenizer.encode_ordinary(text), kind), np.array(end_token, kind))
                        pieces += [(doc, at, ids[at : at + size]) for at in range(0, len(ids), size)]
                rows = best_fit([len(p[2]) for p in pieces], size)
                out: list[list] = [[] for _ in range(6)]
                for row in rows:
                    held = [pieces[i] for i in row]
                    ends = np.cumsum([0] + [len(p[2]) for p in held])
                    ids = np.full(size, end_token, kind)
                    ids[: ends[-1]] = np.concatenate([p[2] for p in held])
                    for column, value in zip(
                        out, (ids.tobytes(), int(ends[-1]), ends, ends[:-1], [p[0] for p in held], [p[1] for p in held])
                    ):
                        column.append(value)
                kinds = (pa.binary(), pa.int32(), *[pa.list_(pa.int32())] * 2, *[pa.list_(pa.int64())] * 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(out, kinds)],
                    names=["ids", "n_tokens", "cu_seqlens", "position_resets", "doc_ids", "first_tokens"],
                )

    return run


def pack_documents(docs: DataFrame, rank_file: str, row_tokens: int = ROW_TOKENS, end_token: int | None = None) -> DataFrame:
    """Rows of ``row_tokens`` token ids that hold all texts of ``docs`` (``doc_id``, ``text``).

    ``ids`` is a row of the id matrix, little-endian and two bytes an id if the vocabulary
    allows, else four; places from ``n_tokens`` on are filled with ``end_token`` (by default
    the first id after the vocabulary). Segment ``i`` of a row lies between ``cu_seqlens[i]``
    and ``cu_seqlens[i + 1]``, belongs to ``doc_ids[i]`` and starts at that document's token
    ``first_tokens[i]``. ``position_resets`` are the places where position ids start again
    from 0. NULL and empty texts have no tokens and appear in no row; repeated rows are packed
    as often as they come; other columns are ignored.
    """
    with open(rank_file, "rb") as f:
        ranks = f.read()
    end_token = encoding(ranks).n_vocab if end_token is None else end_token
    kind = "<u2" if max(end_token, encoding(ranks).n_vocab) < 1 << 16 else "<u4"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _pack(ranks, row_tokens, end_token, kind), PACKED
    )
