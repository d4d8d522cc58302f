"""Near-duplicate groups and repeated passages against plain recomputation on small tables."""

import random

import pytest

from emporium.llm.fm_index import FMIndex
from emporium.llm.near_duplicates import near_duplicates
from emporium.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, node string, block string, key long"


def _documents(seed: int) -> list[tuple]:
    """Invented texts with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    passage, texts = prose(20), []
    for _ in range(25):
        base = prose(rng.randint(30, 80))
        texts.append(base)
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(copy)
        if rng.random() < 0.4:
            at = rng.randrange(len(base))
            texts.append(prose(at) + passage + prose(30))
    rows = [" ".join(t) for t in texts] + [None, "", " \n\t", "One", "one", "a b c", "A  B\nC", " ".join(prose(20_000))]
    rng.shuffle(rows)
    return [(i * 3 - 20, t, "x", None, 5) for i, t in enumerate(rows)]


def _shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_equal_all_pairs(spark, seed):
    rows = _documents(seed)
    sets = {r[0]: _shingles(r[1]) for r in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(s), find(i), find(i) == i) for i, s in sets.items())
    assert any(not r.kept for r in got)


@pytest.mark.parametrize("limits", [{}, {"block_bytes": 2000, "hot_blocks": 1}])
def test_repeated_passages_equal_a_plain_scan(spark, limits):
    rows = sorted(_documents(3))
    seen, want = {}, []
    for i, text, *_ in rows:
        w = (text or "").split()
        gone = [False] * len(w)
        for j in range(len(w) - 12):
            if seen.setdefault(tuple(w[j : j + 13]), i) < i:
                gone[j : j + 13] = [True] * 13
        want.append((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), **limits)
    assert sorted(map(tuple, got.drop("removed").collect())) == want
    assert sum(r[2] for r in want) > 0


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).collect() == [] == remove_repeated_passages(none).collect()


def test_backward_search_counts_occurrences():
    import numpy as np

    symbols = np.append(np.random.default_rng(1).integers(1, 4, 400), 0)
    index, starts = FMIndex(symbols, 4), np.arange(397)
    low, high = index.match(symbols, starts, 4)
    each = [tuple(symbols[i : i + 4]) for i in starts]
    assert [h - a for a, h in zip(low, high)] == [each.count(x) for x in each]
