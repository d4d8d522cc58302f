"""Removes passages that an earlier document already has: FM-indexes with streamed search.

A window is ``window`` consecutive words of one document. A word goes if it lies
in a window whose words also start somewhere in a document with a smaller id.

Each window has an anchor, the group of words inside it with the smallest hash,
so equal windows have equal anchors wherever they stand, and neighbouring windows
mostly share one. That splits the search without comparing all documents with all
indexes:

1. Documents are dealt into blocks. Each block lists its distinct anchors, and
   hash shards find those that several documents have. Only text around these
   can repeat.
2. The stretch of text of each such anchor goes to the anchor's index, once per
   block. Stretches are gathered into FM-indexes of bounded size (suffix order,
   wavelet matrix), where backward search gives every window's occurrences and so
   the smallest document that has it.
3. Every block reads its answers and drops the covered words.

A copy that fills a third of all documents adds one stretch per block, not per
document. An anchor that most blocks share may stand in very many different
contexts; its windows are dealt one by one instead, by their own hashes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.fm_index import FMIndex
from emporium.llm.words import Words, grams, words_of

WINDOW = 13
ANCHOR_WORDS = 5
#: Bytes of text in one block of documents, about.
BLOCK_BYTES = 8 << 20
#: Words in one index, about.
INDEX_WORDS = 1 << 20
#: An anchor in more blocks than this has its windows dealt one by one.
HOT_BLOCKS = 2000

RESULT = "doc_id long, n_words long, n_removed long, removed array<int>, text string"
STRETCH = "anchor long, block int, print long, words binary, first_doc long, last_doc long"


def _read(table: pa.Table) -> tuple[Words, np.ndarray]:
    """The words and ids of a block, by id, so that every run sees them in the same order."""
    table = table.sort_by("doc_id").combine_chunks()
    words = words_of(table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string()))
    return words, table.column("doc_id").to_numpy()


def _stretches(words: Words, window: int):
    """Runs of windows with one anchor: first window, number of windows, anchor hash, text index."""
    size = min(ANCHOR_WORDS, window)
    n = len(words.hashes) - window + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none
    gram = grams(words.hashes, size)
    around = np.lib.stride_tricks.sliding_window_view(gram, window - size + 1)
    anchor = np.concatenate([around[i : i + 65536].argmin(axis=1) for i in range(0, n, 65536)]) + np.arange(n)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[:n]
    whole = np.flatnonzero(np.arange(n) + window <= words.first[text + 1])
    if not len(whole):
        return whole, whole, whole.astype(np.uint64), whole
    change = np.flatnonzero(np.append(True, anchor[whole[1:]] != anchor[whole[:-1]]))
    first = whole[change]
    return first, np.diff(np.append(change, len(whole))), gram[anchor[first]], text[first]


def _anchors(window: int, shards: int):
    """For every shard, the block's distinct anchors (upper halves) and whether several documents have them."""

    def run(table: pa.Table) -> pa.Table:
        words, _ = _read(table)
        _, _, anchor, text = _stretches(words, window)
        order = np.lexsort((text, anchor))
        anchor, text = anchor[order], text[order]
        new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, np.int64)
        last = np.append(new[1:], len(anchor)) - 1 if len(new) else new
        several = text[new] != text[last]
        anchor = anchor[new]
        shard = (anchor % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        short = (anchor >> np.uint64(32)).astype(np.uint32)[order]
        some = [i for i in range(shards) if cuts[i] < cuts[i + 1]]
        return pa.table({
            "shard": pa.array(some, pa.int32()),
            "block": pa.array([table.column("block")[0].as_py()] * len(some), pa.int32()),
            "anchors": pa.array([short[cuts[i] : cuts[i + 1]].tobytes() for i in some], pa.binary()),
            "several": pa.array([np.packbits(several[order[cuts[i] : cuts[i + 1]]]).tobytes() for i in some], pa.binary()),
        })

    return run


def _shared(hot_blocks: int):
    """For every block, which of its anchors another document has too, and which are hot."""

    def run(table: pa.Table) -> pa.Table:
        each = [np.frombuffer(x, np.uint32) for x in table.column("anchors").to_pylist()]
        several = [
            np.unpackbits(np.frombuffer(x, np.uint8))[: len(a)]
            for x, a in zip(table.column("several").to_pylist(), each)
        ]
        _, inverse, blocks = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
        blocks = blocks[inverse]
        keep, hot = (blocks > 1) | (np.concatenate(several) > 0), blocks > hot_blocks
        ends = np.cumsum([len(a) for a in each])
        parts = [slice(e - len(a), e) for a, e in zip(each, ends)]
        return pa.table({
            "block": table.column("block"),
            "shard": table.column("shard"),
            "anchors": pa.array([a[keep[p]].tobytes() for a, p in zip(each, parts)], pa.binary()),
            "hot": pa.array([a[hot[p]].tobytes() for a, p in zip(each, parts)], pa.binary()),
        })

    return run


def _is_among(anchor: np.ndarray, answers: pa.Table, column: str, shards: int) -> np.ndarray:
    known = [
        np.frombuffer(x, np.uint32).astype(np.uint64) << np.uint64(32) | np.uint64(s)
        for x, s in zip(answers.column(column).to_pylist(), answers.column("shard").to_pylist())
    ]
    mine = anchor >> np.uint64(32) << np.uint64(32) | anchor % np.uint64(shards)
    return np.isin(mine, np.concatenate([np.zeros(0, np.uint64), *known]))


def _prints(words: Words, first: np.ndarray, count: np.ndarray, window: int) -> np.ndarray:
    """A hash of each stretch's words, whatever its length."""
    total, more = np.zeros(len(first), np.uint64), count + window - 1
    for j in range(int(more.max(initial=0))):
        inside = j < more
        total[inside] = total[inside] * np.uint64(0xD6E8FEB86659FD93) + words.hashes[first[inside] + j]
    return total ^ more.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _repeating_stretches(window: int, shards: int):
    """The block's distinct stretches around shared anchors, with the ids that have them."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        words, ids = _read(table)
        first, count, anchor, text = _stretches(words, window)
        keep = _is_among(anchor, answers, "anchors", shards)
        first, count, anchor, text = first[keep], count[keep], anchor[keep], text[keep]
        hot = _is_among(anchor, answers, "hot", shards)
        alone = np.concatenate([np.arange(a, a + n) for a, n in zip(first[hot], count[hot])] or [np.zeros(0, np.int64)])
        text = np.concatenate([text[~hot], np.repeat(text[hot], count[hot])])
        first = np.concatenate([first[~hot], alone])
        count = np.concatenate([count[~hot], np.ones(len(alone), np.int64)])
        found = _prints(words, first, count, window)
        anchor = np.concatenate([anchor[~hot], found[len(found) - len(alone) :]])
        _, one, inverse = np.unique(found, return_index=True, return_inverse=True)
        low, high = np.full(len(one), np.iinfo(np.int64).max), np.full(len(one), np.iinfo(np.int64).min)
        np.minimum.at(low, inverse, ids[text])
        np.maximum.at(high, inverse, ids[text])
        return pa.table({
            "anchor": pa.array(anchor[one].view(np.int64)),
            "block": pa.array(np.full(len(one), table.column("block")[0].as_py() if table.num_rows else 0, np.int32)),
            "print": pa.array(found[one].view(np.int64)),
            "words": pa.array([words.text(a, a + n + window - 1) for a, n in zip(first[one], count[one])], pa.binary()),
            "first_doc": pa.array(low),
            "last_doc": pa.array(high),
        })

    return run


def _earliest(rows: pa.Table, window: int) -> pa.RecordBatch:
    """Indexes the stretches and looks up the smallest document of each of their windows."""
    prints, first_doc, last_doc = (rows.column(c).to_numpy() for c in ("print", "first_doc", "last_doc"))
    _, one, inverse = np.unique(prints, return_index=True, return_inverse=True)
    lowest = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(lowest, inverse, first_doc)
    words = words_of(rows.column("words").take(pa.array(one)).combine_chunks())
    _, symbol = np.unique(words.hashes, return_inverse=True)
    length = np.diff(words.first)
    owner = np.repeat(np.arange(len(one)), length + 1)
    symbols = np.zeros(len(symbol) + len(one), np.int64)
    place = np.arange(len(symbol)) + np.repeat(np.arange(len(one)), length)
    symbols[place] = symbol + 1
    windows = length - window + 1
    starts = np.concatenate([[0], np.cumsum(length + 1)])[:-1]
    until = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(until[-1]) + np.repeat(starts - until[:-1], windows)
    index = FMIndex(symbols, window)
    low, high = index.match(symbols, at, window)
    earliest = lowest[owner[at]]
    many = high - low > 1
    if many.any():
        spans, which = np.unique(low[many], return_inverse=True)
        ends = np.zeros(len(spans), np.int64)
        ends[which] = high[many]
        docs = np.append(lowest[owner[index.order]], 0)
        earliest[many] = np.minimum.reduceat(docs, np.column_stack([spans, ends]).ravel())[::2][which]
    smallest = np.minimum.reduceat(earliest, until[:-1])
    useful = np.flatnonzero(smallest[inverse] < last_doc)
    return pa.RecordBatch.from_arrays(
        [
            rows.column("block").combine_chunks().take(pa.array(useful)),
            pa.array(prints[useful]),
            pa.array([earliest[until[i] : until[i + 1]].tobytes() for i in inverse[useful]], pa.binary()),
        ],
        names=["block", "print", "earliest"],
    )


def _search(window: int, index_words: int):
    """Gathers whole anchors, which arrive in order, into indexes of about ``index_words`` words."""

    def run(batches):
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.num_rows * (window + 4)
            if size < index_words:
                continue
            rows = pa.Table.from_batches(held)
            anchor = rows.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield _earliest(rows.slice(0, cut), window)
            held = rows.slice(cut).to_batches()
            size = (rows.num_rows - cut) * (window + 4)
        if held:
            yield _earliest(pa.Table.from_batches(held), window)

    return run


def _without_repeats(window: int):
    """Each document of a block without the words that its answers cover."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        words, ids = _read(table)
        covered = np.zeros(len(words.hashes) + 1, np.int32)
        if answers.num_rows:
            prints = answers.column("print").to_numpy()
            order = np.argsort(prints)
            prints, earliest = prints[order], answers.column("earliest").take(pa.array(order)).to_pylist()
            first, count, _, text = _stretches(words, window)
            alone = np.arange(len(words.hashes) - window + 1)
            texts = np.repeat(np.arange(len(ids)), np.diff(words.first))[: len(alone)]
            whole = alone + window <= words.first[texts + 1]
            alone, texts = alone[whole], texts[whole]
            for begin, n, owner in ((first, count, text), (alone, np.ones(len(alone), np.int64), texts)):
                found = _prints(words, begin, n, window).view(np.int64)
                spot = np.minimum(np.searchsorted(prints, found), len(prints) - 1)
                hit = np.flatnonzero(prints[spot] == found)
                if len(hit):
                    smallest = np.frombuffer(b"".join(earliest[i] for i in spot[hit]), np.int64)
                    n = n[hit]
                    at = np.arange(n.sum()) + np.repeat(begin[hit] - np.cumsum(n) + n, n)
                    at = at[smallest < np.repeat(ids[owner[hit]], n)]
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + window, -1)
        gone = np.cumsum(covered[:-1]) > 0
        n_removed, removed, texts = [], [], []
        for a, b in zip(words.first[:-1], words.first[1:]):
            mine = gone[a:b]
            each = words.text(a, b).split() if b > a else []
            edges = np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]]).astype(np.int8)))
            n_removed.append(int(mine.sum()))
            removed.append(edges.astype(np.int32))
            texts.append(b" ".join(compress(each, ~mine) if len(edges) else each))
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()),
            "n_words": pa.array(np.diff(words.first), pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
            "removed": pa.array(removed, pa.list_(pa.int32())),
            "text": pa.array(texts, pa.binary()).cast(pa.string()),
        })

    return run


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES, hot_blocks: int = HOT_BLOCKS
) -> DataFrame:
    """``(doc_id, n_words, n_removed, removed, text)`` for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``text`` is
    what is left, words joined by one space; ``removed`` holds the bounds of the
    dropped stretches (first word, word after the last, and so on). A NULL, empty or
    blank text has no words and gives an empty text. Passages within one document
    stay. Rows with a NULL ``doc_id`` are left out; rows that share a ``doc_id`` are
    copies of one document's id and never remove words from one another.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        F.col("doc_id").isNotNull()
    )
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    shards = max(8, blocks // 2)
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    answers = (
        docs.groupBy("block")
        .applyInArrow(_anchors(window, shards), "shard int, block int, anchors binary, several binary")
        .groupBy("shard")
        .applyInArrow(_shared(hot_blocks), "block int, shard int, anchors binary, hot binary")
    )
    earliest = (
        docs.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(_repeating_stretches(window, shards), STRETCH)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_search(window, INDEX_WORDS), "block int, print long, earliest binary")
    )
    return docs.groupBy("block").cogroup(earliest.groupBy("block")).applyInArrow(_without_repeats(window), RESULT)
