"""Finds documents that hold benchmark items, word for word or paraphrased.

Texts are read as overlapping passages with TF-IDF weights over hashed words
(square roots of word counts, times the log of the inverse document frequency).

1. One pass counts document frequencies over the whole corpus.
2. Items much longer than a passage are cut into overlapping pieces, so that a passage
   can resemble one of them; shorter items are one piece. Each piece has key words, its
   rarest ones that make up most of its weight, and only passages with a part of them
   can resemble it. A second pass keeps the few documents that have such passages.
3. A randomised singular value decomposition of these passages and the pieces gives
   a latent space: tasks sum the products of their passages with random directions
   and with the pieces, and an orthogonal basis of the sum spans the space.
4. The text around passages near a piece there is compared with the whole item,
   word by word. It counts if the longest common subsequence with a stretch of about the
   item's length covers ``SURE`` of the item, or ``LIKELY`` of it and the item's answer
   is there too.
5. Weights can miss an item whose heaviest words were changed. A stretch that holds
   ``LIKELY`` of an item lacks few of its words, so it has some of the item's rarest ones.
   Wherever there are enough of them, the stretch is compared too; no item is lost.

Pieces are taken in groups of about ``PIECES_AT_ONCE``, each with its own latent space,
so the size of a space is bounded however large the benchmark is. The corpus itself is
read once for every ``ITEMS_AT_ONCE`` items.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.folding import STATE, fold_states, state_of_task
from emporium.llm.staging import Staging, small_side
from emporium.llm.words import Words, parts, words_of
from emporium.operators.quality import union_all

PASSAGE_WORDS = 32
STEP_WORDS = 16
#: Longest item that is one piece. A passage in the middle of it holds half of it.
WHOLE_WORDS = 64
#: Pieces of longer items start a passage apart and overlap by a step, so some passage lies in each.
PIECE_WORDS = PASSAGE_WORDS + STEP_WORDS
FEATURES = 1 << 18
PIECES_AT_ONCE = 256
#: Items whose key words are looked for in one pass; a task holds about 2 KB for each.
ITEMS_AT_ONCE = 20_000
#: Random directions beside the pieces.
EXTRA_DIRECTIONS = 32
#: Least cosine of a candidate.
SIMILAR = 0.35
#: Or least part of a piece's weight that a candidate shares with it.
CONTAINED = 0.4
#: Part of a piece's weight that may lie outside its key words.
NOT_KEY = 0.15
#: Part of an item's words looked for beyond those that a match may lack. More of them
#: leave fewer stretches to compare, but are more frequent words.
RAREST = 0.15
#: Meetings of a text's words with those of items that are counted at once, to bound memory.
MEETINGS_AT_ONCE = 1 << 20
SURE = 0.8
LIKELY = 0.6


def _total(states: DataFrame, dtype, shape: tuple[int, ...], stage: Staging) -> np.ndarray:
    """Adds up the matrices that tasks found; only the sum reaches the driver."""

    def add(matrices: list[bytes]) -> bytes:
        total = np.frombuffer(matrices[0], dtype).copy()
        for m in matrices[1:]:
            total += np.frombuffer(m, dtype)
        return total.tobytes()

    size = int(np.prod(shape)) * np.dtype(dtype).itemsize
    return np.frombuffer(fold_states(states, add, size, stage) or bytes(size), dtype).reshape(shape)


def _feature(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FEATURES)).astype(np.int64)


def _document_counts(batches):
    counts = np.zeros(FEATURES + 1, np.int64)
    for batch in batches:
        for part in parts(batch):
            words = words_of(part.column("text"), lower=True)
            doc = np.repeat(np.arange(part.num_rows), np.diff(words.first))
            each = np.unique(doc * FEATURES + _feature(words.hashes)) % FEATURES
            counts[:FEATURES] += np.bincount(each, minlength=FEATURES)
            counts[FEATURES] += part.num_rows
    yield state_of_task(counts.tobytes())


def rarity(texts: DataFrame, stage: Staging) -> np.ndarray:
    """Squared inverse document frequency of each hashed word, over all ``texts``."""
    counts = _total(texts.mapInArrow(_document_counts, STATE), np.int64, (FEATURES + 1,), stage)
    return (np.log((counts[FEATURES] + 1) / (counts[:FEATURES] + 1)) ** 2 + 1e-6).astype(np.float32)


@dataclass
class Keys:
    """Key words of pieces, in order of their features."""

    n: int  # pieces
    first: np.ndarray  # for each feature, where its entries start in the next two
    piece: np.ndarray
    part: np.ndarray  # of the piece's weight


@dataclass
class Rarest:
    """The rarest words of items, in order of their features."""

    first: np.ndarray  # for each feature, where its entries start in the next two
    item: np.ndarray
    times: np.ndarray  # that the item has it
    least: np.ndarray  # of each item, how many of them are in any stretch that holds ``LIKELY`` of it
    size: np.ndarray  # of each item, words of a stretch


@dataclass
class Pieces:
    """A group of pieces of benchmark items with their weights over the words they use."""

    ids: list[int | None]  # of each piece's item, as are the next three
    items: list[int]  # numbers of the items, which several may share an id
    words: list[list[int]]
    answers: list[set[int]]
    column: np.ndarray  # of each feature in the group's own matrix, or -1
    weights: np.ndarray  # pieces by columns
    rare: np.ndarray
    keys: Keys


def _weighted(features: np.ndarray, column: np.ndarray, rare: np.ndarray, width: int) -> np.ndarray:
    inside = features[column[features] >= 0]
    counts = np.bincount(column[inside], minlength=width).astype(np.float32)
    weight = np.zeros(width, np.float32)
    weight[column[inside]] = rare[inside]
    return np.sqrt(counts * weight)


def cut(words: np.ndarray) -> list[np.ndarray]:
    """The pieces of an item; the last one ends with it."""
    if len(words) <= WHOLE_WORDS:
        return [words]
    last = len(words) - PIECE_WORDS
    return [words[at : at + PIECE_WORDS] for at in [*range(0, last, PASSAGE_WORDS), last]]


def _pieces(rows: list, rare: np.ndarray) -> list[tuple]:
    """``(id, item number, words, answer, features)`` of all pieces of the items in ``rows``."""
    texts = words_of(pa.array([r["text"] for r in rows], pa.string()), lower=True)
    answers = words_of(pa.array([r["answer"] for r in rows], pa.string()), lower=True)
    pieces = []
    for i, row in enumerate(rows):
        own = texts.hashes[texts.first[i] : texts.first[i + 1]]
        if not len(own):
            continue
        answer = answers.hashes[answers.first[i] : answers.first[i + 1]]
        if not len(answer):  # without a stated answer, the rarest quarter of the words stands for it
            answer = own[np.argsort(-rare[_feature(own)], kind="stable")[: -(-len(own) // 4)]]
        item = (row["item_id"], i, own.tolist(), set(answer.tolist()))
        pieces += [(*item, _feature(piece)) for piece in cut(own)]
    return pieces


def _keys(features: list[np.ndarray], rare: np.ndarray) -> Keys:
    found = []
    for i, own in enumerate(features):
        word, count = np.unique(own, return_counts=True)
        part = count * rare[word]
        part = part / part.sum()
        order = np.argsort(-part, kind="stable")
        order = order[: int(np.searchsorted(np.cumsum(part[order]), 1 - NOT_KEY)) + 1]
        found.append(np.column_stack([word[order], np.full(len(order), i), part[order]]))
    keys = np.concatenate(found)
    keys = keys[np.argsort(keys[:, 0], kind="stable")]
    first = np.searchsorted(keys[:, 0], np.arange(FEATURES + 1))
    return Keys(len(features), first, keys[:, 1].astype(np.int64), keys[:, 2])


def _rarest(items: list[list[int]], rare: np.ndarray) -> Rarest:
    found, least = [], []
    for i, words in enumerate(items):
        word, times = np.unique(_feature(np.array(words, np.uint64)), return_counts=True)
        order = np.argsort(-rare[word], kind="stable")
        word, times = word[order], times[order]
        may_lack = len(words) - int(np.ceil(LIKELY * len(words) - 1e-9))
        wanted = min(len(words), may_lack + max(1, round(RAREST * len(words))))
        n = int(np.searchsorted(np.cumsum(times), wanted)) + 1
        found.append(np.column_stack([word[:n], np.full(n, i), times[:n]]))
        least.append(times[:n].sum() - may_lack)
    entries = np.concatenate(found)
    entries = entries[np.argsort(entries[:, 0], kind="stable")]
    first = np.searchsorted(entries[:, 0], np.arange(FEATURES + 1))
    return Rarest(first, entries[:, 1], entries[:, 2], np.array(least), np.array([stretch_words(words) for words in items]))


def _weigh(pieces: list[tuple], rare: np.ndarray) -> Pieces:
    ids, items, words, answers, features = map(list, zip(*pieces))
    used = np.unique(np.concatenate(features))
    column = np.full(FEATURES, -1, np.int32)
    column[used] = np.arange(len(used))
    weights = [_weighted(f, column, rare, len(used)) for f in features]
    return Pieces(ids, items, words, answers, column, np.stack(weights), rare, _keys(features, rare))


def _promising(words: Words, keys: Keys) -> tuple[np.ndarray, np.ndarray]:
    """First words of the passages that have enough of some piece's key words, and that piece; a row for each pair."""
    feature = _feature(words.hashes)
    entries = keys.first[feature + 1] - keys.first[feature]
    at = np.flatnonzero(entries)
    entries = entries[at]
    entry = np.arange(entries.sum()) + np.repeat(keys.first[feature[at]] - np.cumsum(entries) + entries, entries)
    text = np.searchsorted(words.first, at, "right") - 1
    steps = -(-np.diff(words.first) // STEP_WORDS) + 1  # one more, so that no passage reaches into the next text
    first_step = np.concatenate([[0], np.cumsum(steps)])
    step = np.repeat(first_step[text] + (at - words.first[text]) // STEP_WORDS, entries)
    # A word counts for the passage that starts in its step and for the one before.
    cell, inverse = np.unique(
        np.concatenate([step, step - 1]) * keys.n + np.tile(keys.piece[entry], 2), return_inverse=True
    )
    cell = cell[np.bincount(inverse, np.tile(keys.part[entry], 2)) >= CONTAINED - NOT_KEY]
    found, piece = cell[cell >= 0] // keys.n, cell[cell >= 0] % keys.n
    text = np.searchsorted(first_step, found, "right") - 1
    start = words.first[text] + (found - first_step[text]) * STEP_WORDS
    inside = start < words.first[text + 1]
    return start[inside], piece[inside]


def _possible(words: Words, rarest: Rarest):
    """``(texts, items, words)``: items can only be in the two stretches of their texts that start at these words."""
    feature = _feature(words.hashes)
    entries = rarest.first[feature + 1] - rarest.first[feature]
    before = np.concatenate([[0], np.cumsum(entries)])[words.first]
    low = 0
    while low < len(before) - 1:
        high = max(low + 1, int(np.searchsorted(before, before[low] + MEETINGS_AT_ONCE, "right")) - 1)
        at = np.flatnonzero(entries[words.first[low] : words.first[high]]) + words.first[low]
        low, n = high, entries[at]
        entry = np.arange(n.sum()) + np.repeat(rarest.first[feature[at]] - np.cumsum(n) + n, n)
        text = np.repeat(np.searchsorted(words.first, at, "right") - 1, n)
        item = rarest.item[entry]
        # A word counts for the two stretches from its own stretch on and for those from the one before.
        stretch = (np.repeat(at, n) - words.first[text]) // rarest.size[item]
        text, item, word, times = (np.tile(c, 2) for c in (text, item, np.repeat(feature[at], n), rarest.times[entry]))
        stretch = np.concatenate([stretch, stretch - 1])
        order = np.lexsort((word, stretch, item, text))
        text, item, stretch, word, times = (c[order] for c in (text, item, stretch, word, times))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(stretch) != 0)
        again = np.zeros(len(order), bool)
        again[1:] = ~new[1:] & (np.diff(word) == 0)
        held = np.bincount(np.cumsum(new) - 1, np.where(again, 0, times))
        text, item, stretch = text[new], item[new], stretch[new]
        enough = (held >= rarest.least[item]) & (stretch >= 0)
        yield text[enough], item[enough], (stretch * rarest.size[item])[enough]


def _documents_for(keys: Keys, group_of: np.ndarray, rarest: Rarest, group_of_item: np.ndarray):
    """The documents with a promising passage or a possible item, once for each group that it may belong to."""

    def run(batches):
        for batch in batches:
            for part in parts(batch):
                words = words_of(part.column("text"), lower=True)
                start, piece = _promising(words, keys)
                pairs = [np.column_stack([np.searchsorted(words.first, start, "right") - 1, group_of[piece]])]
                pairs += [np.column_stack([text, group_of_item[item]]) for text, item, _ in _possible(words, rarest)]
                pairs = np.unique(np.concatenate(pairs), axis=0)
                for at in range(0, len(pairs), 256):
                    text, group = pairs[at : at + 256].T
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(group, pa.int32()), *[part.column(c).take(pa.array(text)) for c in ("doc_id", "text")]],
                        names=["group", "doc_id", "text"],
                    )

    return run


def _passages(words: Words, pieces: Pieces, starts: np.ndarray | None = None):
    """First words of passages, their weights over the pieces' words, and the lengths of their whole vectors.

    Without ``starts``, these are the passages that may resemble a piece.
    """
    if starts is None:
        starts = np.unique(_promising(words, pieces.keys)[0])
    for at in range(0, len(starts), 1024):
        start = starts[at : at + 1024]
        end = np.minimum(start + PASSAGE_WORDS, words.first[np.searchsorted(words.first, start, "right")])
        weights = np.zeros((len(start), pieces.weights.shape[1]), np.float32)
        length = np.ones((len(start), 1), np.float32)
        for i, (a, b) in enumerate(zip(start, end)):
            feature = _feature(words.hashes[a:b])
            weights[i] = _weighted(feature, pieces.column, pieces.rare, weights.shape[1])
            length[i] = np.sqrt(pieces.rare[feature].sum())
        yield start, weights, length


def _latent_space(docs: DataFrame, pieces: Pieces, stage: Staging) -> np.ndarray:
    """An orthonormal basis, over the pieces' words, of the main directions of passages and pieces."""
    extra = np.random.default_rng(5).standard_normal((pieces.weights.shape[1], EXTRA_DIRECTIONS)).astype(np.float32)
    own = pieces.weights / np.linalg.norm(pieces.weights, axis=1, keepdims=True)
    directions = np.concatenate([own.T, extra / np.sqrt(len(extra))], axis=1)

    def multiply(batches):
        total = np.zeros(directions.shape, np.float32)
        for batch in batches:
            for part in parts(batch):
                for _, x, length in _passages(words_of(part.column("text"), lower=True), pieces):
                    x /= length
                    total += x.T @ (x @ directions)
        yield state_of_task(total.astype(np.float32).tobytes())

    product = _total(docs.mapInArrow(multiply, STATE), np.float32, directions.shape, stage)
    left, size, _ = np.linalg.svd(product + own.T @ (own @ directions), full_matrices=False)
    return left[:, size > size[0] * 1e-6]


def common_subsequence(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, 64 and more words of ``item`` at a time as bits."""
    place: dict[int, int] = {}
    for i, w in enumerate(item):
        place[w] = place.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in text:
        hit = row & place.get(w, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def stretch_words(item: list[int]) -> int:
    return len(item) + len(item) // 4


def overlap(item: list[int], answer: set[int], text: list[int]) -> float:
    """Largest share of the item found in a stretch of about its length that counts as holding it; 0 if none does."""
    size, best = stretch_words(item), 0.0
    for at in range(0, max(1, len(text) - size + 1 + len(item) // 4), max(1, len(item) // 4)):
        part = text[at : at + size]
        share = common_subsequence(item, part) / len(item)
        if share > best and (share >= SURE or share >= LIKELY and 2 * len(answer.intersection(part)) >= len(answer)):
            best = share
    return best


def _matches(pieces: Pieces, basis: np.ndarray):
    known = pieces.weights @ basis
    length = np.maximum(np.linalg.norm(known, axis=1), 1e-9)
    first_piece = np.unique(pieces.items, return_index=True)[1]
    rarest = _rarest([pieces.words[j] for j in first_piece], pieces.rare)

    def missed(words: Words, seen: set[tuple[int, int]]):
        """As ``found``, for the items that are in a text but not among ``seen``."""
        for texts, items, lows in _possible(words, rarest):
            for text, j, low in zip(texts.tolist(), first_piece[items].tolist(), lows.tolist()):
                item = pieces.words[j]
                if (text, pieces.items[j]) in seen:
                    continue
                # Stretches start at the same words as if the whole text were compared.
                start = low + -low % max(1, len(item) // 4)
                first, last = words.first[text], words.first[text + 1]
                around = words.hashes[first + start : min(first + low + 2 * stretch_words(item), last)].tolist()
                present = set(around)
                if sum(w in present for w in item) / len(item) < LIKELY:
                    continue
                share = overlap(item, pieces.answers[j], around)
                if share:
                    starts = np.arange(first + start, first + start + len(around), STEP_WORDS)
                    own = np.flatnonzero(np.array(pieces.items) == pieces.items[j])
                    near = [(x @ basis @ known[own].T / whole / length[own]).max(axis=1) for _, x, whole in _passages(words, pieces, starts)]
                    near = np.concatenate(near)
                    best = int(np.argmax(near))
                    yield text, pieces.ids[j], float(near[best]), share, int(starts[best] - first)

    def found(words: Words):
        """``(text, item, cosine, overlap, word)`` of each passage that is part of an item."""
        compared, seen = {}, set()
        for start, x, own in _passages(words, pieces):
            product = x @ basis @ known.T
            cosine = product / own / length
            text = np.searchsorted(words.first, start, "right") - 1
            for i, j in zip(*np.nonzero((cosine >= SIMILAR) | (product >= CONTAINED * length**2))):
                item = pieces.words[j]
                n = len(item)
                first, last = words.first[text[i]], words.first[text[i] + 1]
                word = int(start[i] - first)
                # Passages of a long item lie close together; those of one stretch are compared with it once.
                stretch = STEP_WORDS if n <= WHOLE_WORDS else n - n % STEP_WORDS
                low = word - word % stretch
                key = (text[i], pieces.items[j], low)
                if key not in compared:
                    high = low + stretch - STEP_WORDS + PASSAGE_WORDS + n
                    around = words.hashes[first + max(0, low - n) : min(first + high, last)]
                    compared[key] = overlap(item, pieces.answers[j], around.tolist())
                share = compared[key]
                if share:
                    seen.add((int(text[i]), pieces.items[j]))
                    yield text[i], pieces.ids[j], float(cosine[i, j]), share, word
        yield from missed(words, seen)

    def run(batches):
        for batch in batches:
            for part in parts(batch):
                columns = list(zip(*found(words_of(part.column("text"), lower=True)))) or [()] * 5
                kinds = (pa.int64(), pa.float64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(columns[0], pa.int64()))]
                    + [pa.array(c, k) for c, k in zip(columns[1:], kinds)],
                    names=["doc_id", "item_id", "cosine", "overlap", "word"],
                )

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, cosine, overlap, word)``: a row for each item that a document holds.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text`` and
    may have ``answer``. ``overlap`` is the share of the item's words found in order, ``word``
    where the passage starts. Letters A to Z match in either case. NULL, empty and blank
    texts match nothing; documents without an id are left out; repeated rows count once. Different
    texts under one ``item_id``, or without one, are items of their own. An empty
    table on either side gives no rows.
    """
    stage = Staging(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        F.col("doc_id").isNotNull()
    )
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = (
        benchmark.where("text IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
        .agg(F.min(answer).alias("answer"))
    )
    schema = "doc_id long, item_id long, cosine double, overlap double, word long"
    found = docs.sparkSession.createDataFrame([], schema)
    passes = -(-items.count() // ITEMS_AT_ONCE)
    rare = rarity(docs, stage) if passes else None
    for p in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == p).orderBy("item_id", "text").collect()
        pieces = _pieces(rows, rare)
        if not pieces:
            continue
        groups = max(1, round(len(pieces) / PIECES_AT_ONCE))
        group_of = np.arange(len(pieces)) * groups // len(pieces)
        first_piece = np.unique([item for _, item, *_ in pieces], return_index=True)[1]
        rarest = _rarest([pieces[j][2] for j in first_piece], rare)
        pick = _documents_for(_keys([f for *_, f in pieces], rare), group_of, rarest, group_of[first_piece])
        near = stage.table(docs.mapInArrow(pick, "group int, doc_id long, text string"), "near-benchmark")
        matches = []
        for g in range(groups):
            own, weighed = near.where(F.col("group") == g), _weigh([pieces[i] for i in np.flatnonzero(group_of == g)], rare)
            matches.append(own.select("doc_id", "text").mapInArrow(_matches(weighed, _latent_space(own, weighed, stage)), schema))
        found = found.unionByName(stage.table(union_all(matches), "benchmark-matches"))
    best = F.max(F.struct("overlap", "cosine", (-F.col("word")).alias("before"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.cosine", "best.overlap", (-F.col("best.before")).alias("word")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""
    stage = Staging(docs.sparkSession)
    held = stage.table(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(small_side(held), "doc_id", "left_anti").select(docs.columns)
