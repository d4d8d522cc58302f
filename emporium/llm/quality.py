"""Quality scores for documents: gradient-boosted trees over text statistics.

The trees are trained on histograms of at most ``MAX_TRAINING_ROWS`` labelled
documents (those with the smallest hash of their id), which is all that reaches
the driver. A trained model is a few flat arrays: every tree is a complete binary
tree whose node ``i`` has the children ``2i + 1`` and ``2i + 2``, so a batch of
documents walks down a level with one numpy expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.words import column_bytes, grams, parts, words_of

MAX_TRAINING_ROWS = 50_000
TREES = 80
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.15
#: Added to each leaf's curvature, so that leaves of few rows stay near zero.
SHRINKAGE = 5.0
#: Score from which a document counts as good.
GOOD = 0.7

#: Groups of bytes whose share of a text is a statistic.
BYTE_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "sentence_mark": b".,;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+=<>@^_~\\/",
    "bar": b"|",
    "bracket": b"(){}[]\"'`",
    "blank": b" \t",
    "line_end": b"\n\r",
}
STATISTICS = [
    *BYTE_GROUPS, "beyond_ascii", "log_bytes", "log_words", "word_bytes", "word_bytes_spread", "distinct_words",
    "distinct_pairs", "most_frequent_word", "repeats_previous", "words_a_line", "distinct_lines",
]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty text has only zeros."""
    data, offsets = column_bytes(column)
    n = len(column)
    out = np.zeros((n, len(STATISTICS)), np.float64)
    group = np.full(256, len(BYTE_GROUPS) + 1, np.uint8)
    group[128:] = len(BYTE_GROUPS)
    for i, members in enumerate(BYTE_GROUPS.values()):
        group[list(members)] = i
    words = words_of(column)
    pairs = grams(words.hashes, 2)
    sizes = words.ends - words.starts
    for i in range(n):
        text = data[offsets[i] : offsets[i + 1]]
        a, b = words.first[i], words.first[i + 1]
        if a == b:
            continue
        out[i, : len(BYTE_GROUPS) + 1] = np.bincount(group[text], minlength=len(BYTE_GROUPS) + 2)[:-1] / len(text)
        w, own = words.hashes[a:b], sizes[a:b]
        ordered = np.sort(w)
        change = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
        lines = text.tobytes().split(b"\n")
        out[i, len(BYTE_GROUPS) + 1 :] = (
            np.log1p(len(text)), np.log1p(b - a), own.mean(), own.std(), (len(change) - 1) / (b - a),
            len(np.unique(pairs[a : b - 1])) / (b - a - 1) if b - a > 1 else 1.0,
            np.diff(change).max() / (b - a), (w[1:] == w[:-1]).mean() if b - a > 1 else 0.0,
            (b - a) / len(lines), len(set(lines)) / len(lines),
        )
    return out


@dataclass
class Trees:
    """``feature`` and ``limit`` per tree and inner node; ``value`` per tree and leaf."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for every row of statistics."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for labels 0 and 1, from histograms of gradients."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    inner = 2**DEPTH - 1
    feature, limit = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    value = np.zeros((TREES, inner + 1))
    total = np.full(len(y), start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            width, base = 2**level, 2**level - 1
            best = np.zeros(width)
            split = np.full(width, BINS)
            for f, e in enumerate(edges):
                cell = (node - base) * BINS + binned[:, f]
                g, h = (
                    np.bincount(cell, v, width * BINS).reshape(width, BINS).cumsum(axis=1) for v in (gradient, curvature)
                )
                gain = (
                    g**2 / (h + SHRINKAGE)
                    + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + SHRINKAGE)
                    - g[:, -1:] ** 2 / (h[:, -1:] + SHRINKAGE)
                )[:, : len(e)]
                if not len(e):
                    continue
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best + 1e-9
                best[better], split[better] = gain[better, at[better]], at[better]
                nodes = base + np.flatnonzero(better)
                feature[t, nodes], limit[t, nodes] = f, e[at[better]]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[t, node]] > split[node - base])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (gradient, curvature))
        value[t] = LEARNING_RATE * g / (h + SHRINKAGE)
        total += value[t][node - inner]
    return Trees(start, feature, limit, value)


def _with_statistics(batches):
    for batch in batches:
        for part in parts(batch):
            x = text_statistics(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("label").cast(pa.int32()), pa.array(list(x), pa.list_(pa.float64()))], names=["label", "x"]
            )


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Trees learned from ``labels`` (``doc_id``, ``label`` 0 or 1) and those documents' texts.

    Uses all labelled documents, or the ``max_rows`` with the smallest hash of their
    id. NULL labels are ignored. Without any labelled text every score is 0.5.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = (
        texts.join(F.broadcast(chosen), "doc_id").select("label", "text")
        .mapInArrow(_with_statistics, "label int, x array<double>").toPandas()
    )
    if rows.empty:
        return Trees(0.0, np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)))
    return train(np.stack(rows["x"].to_numpy()), rows["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1, higher for better texts.

    Only ``text`` is looked at; all other columns pass through. NULL, empty and
    blank texts get the score of a text without words. An existing column called
    ``score`` is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        found = [trees.score(text_statistics(p.column("text"))) for p in parts(batch)]
        return pa.array(np.concatenate(found or [np.zeros(0)]))

    return docs.withColumn("score", score(F.col("text").cast("string")))
