"""Groups of near-duplicate documents: banded MinHash with Bayesian pruning.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; a group is a connected component of the links.

1. Each whole text becomes a shingle set, of which one pass keeps the size, a
   128-bit fingerprint, band keys for candidate search and one byte of each
   MinHash. Documents with equal sets are one class from then on, so a text
   copied a million times costs one row.
2. Classes that share a band key are candidates. In each key's bucket all
   members are first compared with one leader, and each class verifies only its
   most similar leader. That joins nearly all of a large group without a pair
   for every two members.
3. Buckets that still hold more than one group are searched in full, in blocks
   of bounded size: signatures are compared some bytes at a time, and a pair is
   dropped once the posterior chance that it reaches the threshold falls under
   ``miss``. Pairs inside one group are skipped. The texts of all others meet in
   the same blocks, which return links but no pairs that fail.
4. Every link is confirmed on the full shingle sets.

With 32 bands of 4 hashes a pair at similarity 0.75 shares no band with a
chance of 5 in a million; more similar pairs are safer still.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.staging import Staging, small_side
from emporium.llm.words import grams, mix, parts, words_of
from emporium.operators.components import connected_components

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
BANDS = 32
BAND_HASHES = 4
#: Chance that a pair at the threshold is dropped by its signature alone.
MISS = 1e-6
#: Signature bytes compared before each decision.
BATCH = 32
#: Most members of a bucket that meet in one comparison block, from each side.
BLOCK = 256

_RNG = np.random.default_rng(11)
_FACTORS = _RNG.integers(0, 2**31, BANDS * BAND_HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, BANDS * BAND_HASHES, dtype=np.uint32)

SKETCH = "doc_id long, n_shingles long, f1 long, f2 long, keys array<long>, sig binary"


def shingle_set(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of one text; a shorter text is one shingle."""
    if not len(hashes):
        return hashes
    return np.unique(grams(hashes, size if len(hashes) >= size else len(hashes)) + np.uint64(min(len(hashes), size)))


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for i in range(0, len(x), 2048):
        np.minimum(low, (x[i : i + 2048, None] * _FACTORS + _SHIFTS).min(axis=0), out=low)
    return low


def _sketches(batches):
    for batch in (p for b in batches for p in parts(b)):
        words = words_of(batch.column("text"), lower=True)
        rows = []
        for i in range(batch.num_rows):
            s = shingle_set(words.hashes[words.first[i] : words.first[i + 1]])
            if not len(s):
                rows.append((0, 0, 0, None, None))
                continue
            low = _min_hashes(s)
            bands = low.reshape(BANDS, BAND_HASHES).astype(np.uint64)
            key = np.arange(1, BANDS + 1, dtype=np.uint64)
            for j in range(BAND_HASHES):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, j])
            rows.append((
                len(s), int(s.sum().astype(np.int64)), int(mix(s).sum().astype(np.int64)),
                key.astype(np.int64), (low & np.uint32(255)).astype(np.uint8).tobytes(),
            ))
        n, f1, f2, keys, sig = zip(*rows) if rows else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(f1, pa.int64()),
                pa.array(f2, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(sig, pa.binary()),
            ],
            names=["doc_id", "n_shingles", "f1", "f2", "keys", "sig"],
        )


@lru_cache
def least_matches(compared: int, threshold: float, miss: float) -> int:
    """Fewest equal signature bytes, of ``compared``, that keep a pair alive.

    From a uniform prior over the similarity, the posterior given ``m`` matches
    is proportional to the binomial likelihood; bytes of different MinHashes are
    equal with chance 1/256.
    """
    s = (np.arange(2000) + 0.5) / 2000
    p = s + (1 - s) / 256
    above = s >= threshold
    for m in range(compared + 1):
        log = m * np.log(p) + (compared - m) * np.log1p(-p)
        weight = np.exp(log - log.max())
        if weight[above].sum() >= miss * weight.sum():
            return m
    return compared + 1


def surviving_pairs(left: np.ndarray, right: np.ndarray, maybe: np.ndarray, threshold: float, miss: float):
    """Index pairs that outlast every batch of signature bytes, with their matches.

    ``left`` and ``right`` hold one signature per row; ``maybe`` marks the pairs to compare.
    """
    i, j = np.nonzero(maybe)
    matches = np.zeros(len(i), np.int32)
    for at in range(0, left.shape[1], BATCH):
        a, b = left[:, at : at + BATCH], right[:, at : at + BATCH]
        step = 1 << 16
        for k in range(0, len(i), step):
            matches[k : k + step] += (a[i[k : k + step]] == b[j[k : k + step]]).sum(axis=1, dtype=np.int32)
        alive = matches >= least_matches(at + a.shape[1], threshold, miss)
        i, j, matches = i[alive], j[alive], matches[alive]
    return i, j, matches


def _signature_matches(threshold: float, miss: float):
    @F.pandas_udf("int")
    def matches(a: pd.Series, b: pd.Series) -> pd.Series:
        out = np.full(len(a), -1, np.int32)
        if len(a):
            left = np.frombuffer(b"".join(a), np.uint8).reshape(len(a), -1)
            right = np.frombuffer(b"".join(b), np.uint8).reshape(len(b), -1)
            total, alive = np.zeros(len(a), np.int32), np.arange(len(a))
            for at in range(0, left.shape[1], BATCH):
                total[alive] += (left[alive, at : at + BATCH] == right[alive, at : at + BATCH]).sum(axis=1, dtype=np.int32)
                alive = alive[total[alive] >= least_matches(min(at + BATCH, left.shape[1]), threshold, miss)]
            out[alive] = total[alive]
        return pd.Series(out)

    return matches


def _by_block(compare):
    """Feeds ``compare`` all rows of one (key, lo, hi) block at a time; they arrive sorted by block."""

    def run(batches):
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if rest.empty:
                continue
            same = rest[["key", "lo", "hi"]].to_numpy()
            cuts = np.flatnonzero((same[1:] != same[:-1]).any(axis=1)) + 1
            for s, e in zip([0, *cuts[:-1]], cuts):
                yield compare(rest.iloc[s:e])
            rest = rest.iloc[cuts[-1] if len(cuts) else 0 :]
        if rest is not None and not rest.empty:
            yield compare(rest)

    return run


def _suspects(threshold: float, miss: float):
    """The rows of a block that still may have a link to another group there.

    A pair that shares several keys counts only in the first of them.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sig = np.frombuffer(b"".join(rows["sig"]), np.uint8).reshape(len(rows), -1)
        block, group, n = (rows[c].to_numpy() for c in ("block", "component", "n_shingles"))
        a, b = np.flatnonzero(block == rows["lo"].iloc[0]), np.flatnonzero(block == rows["hi"].iloc[0])
        maybe = group[a, None] != group[None, b]
        maybe &= np.minimum(n[a, None], n[None, b]) >= threshold * np.maximum(n[a, None], n[None, b]) - 1e-9
        if len(a) == len(rows):
            maybe &= a[:, None] < b
        i, j, _ = surviving_pairs(sig[a], sig[b], maybe, threshold, miss)
        i, j = a[i], b[j]
        if len(i):
            keys, key = np.stack(rows["keys"].to_numpy()), rows["key"].iloc[0]
            here = np.concatenate([
                keys[x, (keys[x] == keys[y]).argmax(axis=1)] == key
                for x, y in zip(np.array_split(i, 1 + len(i) // 50_000), np.array_split(j, 1 + len(i) // 50_000))
            ])
            i, j = i[here], j[here]
        return rows.iloc[np.union1d(i, j)][["key", "lo", "hi", "node", "component"]]

    return _by_block(compare)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two of the sets have in common."""
    both = np.zeros((len(sets), len(sets)), np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times >= 2
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column)
    column, owner = column[order], owner[order]
    for at in range(0, int(shared.sum()), 4096):
        s, e = np.searchsorted(column, [at, at + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[s:e], column[s:e] - at] = 1
        both += has @ has.T
    return both


def _exact_links(percent: int):
    """Links among a block's texts, as pairs of the groups that they join."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        words = words_of(pa.array(rows["text"], pa.string()), lower=True)
        sets = [shingle_set(words.hashes[words.first[i] : words.first[i + 1]]) for i in range(len(rows))]
        both, n = shared_counts(sets), np.array([len(x) for x in sets])
        linked = 100 * both >= percent * (n[:, None] + n - both)
        root = np.arange(len(rows))
        while True:
            nearest = np.where(linked, root, len(root)).min(axis=1)
            if (nearest >= root).all():
                break
            root = np.minimum(root, nearest)
        group = rows["component"].to_numpy()
        joined = group != group[root]
        return pd.DataFrame({"a": group[joined], "b": group[root[joined]]}).drop_duplicates()

    return _by_block(compare)


def _confirm(percent: int):
    """True where two texts' full shingle sets reach the threshold."""

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            words = words_of(pa.array([x, y], pa.string()), lower=True)
            x, y = (shingle_set(h) for h in np.split(words.hashes, words.first[1:2]))
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both) > 0)
        return pd.Series(out, dtype=bool)

    return linked


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs whose texts are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    needed = texts.join(small_side(ids), "node", "left_semi")
    return (
        pairs.select("a", "b")
        .join(needed.select(F.col("node").alias("a"), F.col("text").alias("ta")), "a")
        .join(needed.select(F.col("node").alias("b"), F.col("text").alias("tb")), "b")
        .where(_confirm(percent)("ta", "tb"))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, percent: int = THRESHOLD_PERCENT, miss: float = MISS) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are
    lower-cased (A to Z). ``component_id`` is the smallest ``doc_id`` reachable over
    links; ``kept`` marks that document. A NULL, empty or blank text has no shingles
    and is its own component. Rows with a NULL ``doc_id`` are left out; rows that
    repeat a ``doc_id`` are returned as often as they come.
    """
    spark: SparkSession = docs.sparkSession
    stage = Staging(spark)
    threshold = percent / 100
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        F.col("doc_id").isNotNull()
    )
    sketch = stage.table(docs.mapInArrow(_sketches, SKETCH), "sketches")
    with_words = sketch.where("n_shingles > 0")
    classes = stage.table(with_words.groupBy("f1", "f2").agg(F.min("doc_id").alias("node")), "classes")
    # A doc_id that comes with several texts stands for the first of its classes here.
    nodes = (
        with_words.join(classes, ["f1", "f2"])
        .where("doc_id = node")
        .dropDuplicates(["f1", "f2"])
        .select("node", "n_shingles", "keys", "sig", F.struct("f1", "f2").alias("print"))
    )
    nodes = stage.table(nodes, "nodes")
    texts = docs.withColumnRenamed("doc_id", "node")

    banded = nodes.select("node", F.explode("keys").alias("key"))
    # The smallest node ^ key is another member for every key, and gives the node back.
    leaders = (
        banded.groupBy("key")
        .agg(F.count(F.lit(1)).alias("size"), F.min(F.col("node").bitwiseXOR(F.col("key"))).alias("x"))
        .where("size > 1")
        .select("key", "size", F.col("x").bitwiseXOR(F.col("key")).alias("leader"))
    )
    members = stage.table(banded.join(leaders, "key"), "buckets")

    sigs = nodes.select("node", "sig", "n_shingles")
    led = members.where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    best = (
        led.join(sigs.toDF("a", "sa", "na"), "a")
        .join(sigs.toDF("b", "sb", "nb"), "b")
        .where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
        .withColumn("matches", _signature_matches(threshold, miss)("sa", "sb"))
        .where("matches >= 0")
        .groupBy("a")
        .agg(F.max(F.struct("matches", "b")).alias("best"))
        .select("a", "best.b")
    )
    best = stage.table(best, "leader-pairs")
    links = stage.table(_links(best, texts, percent), "links")
    groups = connected_components(links, "a", "b")
    rest = stage.table(_links_between_groups(members, nodes, groups, texts, percent, miss), "links")
    joined = connected_components(rest, "a", "b").select(F.col("node").alias("component"), F.col("component").alias("joined"))
    stage.drop(nodes, members, best, links, rest)

    class_of = (
        classes.join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .join(joined, "component", "left")
        .select("f1", "f2", F.coalesce("joined", "component").alias("component_id"))
    )
    return (
        sketch.select("doc_id", "n_shingles", "f1", "f2")
        .join(class_of, ["f1", "f2"], "left")
        .select(
            "doc_id", "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _links_between_groups(members, nodes, groups, texts, percent: int, miss: float) -> DataFrame:
    """Pairs of groups with a link between them in some bucket, after a full search of it."""
    labelled = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (
        labelled.groupBy("key")
        .agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
        .where("lo != hi")
        .select("key")
    )
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    spread = (
        labelled.join(mixed, "key")
        .join(nodes.select("node", "n_shingles", "keys", "sig"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "key", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"),
            "node", "component", "n_shingles", "block", "keys", "sig",
        )
    )
    by_block = ["key", "lo", "hi"]
    # A fixed number: these rows are small but take long, and Spark merges partitions by their bytes.
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suspects = (
        spread.repartition(tasks, *by_block)
        .sortWithinPartitions(*by_block)
        .mapInPandas(_suspects(percent / 100, miss), "key long, lo int, hi int, node long, component long")
    )
    return (
        suspects.join(texts, "node")
        .repartition(tasks, *by_block)
        .sortWithinPartitions(*by_block)
        .mapInPandas(_exact_links(percent), "a long, b long")
        .distinct()
    )
