"""An FM-index over a sequence of symbols: backward search on a wavelet matrix.

The bit rows are packed to one bit per symbol and level, with a count per 64
bits, so an index takes about 1.5 bits per symbol and level. All searches of a
batch advance together, one numpy step per symbol and level.
"""

from __future__ import annotations

import numpy as np


def _ranked(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return np.unique(high * (int(low.max()) + 1) + low, return_inverse=True)[1]


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` symbols from there on, by doubling ranks.

    Searches for up to ``depth`` symbols need no deeper order.
    """
    rank, known = symbols.astype(np.int64), 1
    while known < depth:
        step = min(known, depth - known)
        rank = _ranked(rank + 1, np.concatenate([rank[step:] + 1, np.zeros(step, np.int64)])[: len(rank)])
        known += step
    return np.argsort(rank, kind="stable")


class FMIndex:
    """``symbols`` end with a 0, which stands in no pattern; patterns have up to ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.order = suffix_order(symbols, depth)
        n = len(symbols)
        row = symbols[self.order - 1].astype(np.int64)  # the symbol before each suffix
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        places = np.zeros(len(self.before) - 1, np.int64)  # where each symbol's run starts, level by level
        for level in range(int(symbols.max()).bit_length() - 1, -1, -1):
            bit = (row >> level & 1).astype(bool)
            packed = np.packbits(np.concatenate([bit, np.zeros(64 - n % 64, bool)]), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            zeros = n - int(bit.sum())
            self.levels.append((level, packed, counts, zeros))
            places = self._step(self.levels[-1], places, np.arange(len(places)))
            row = np.concatenate([row[~bit], row[bit]])
        self.places = places

    @staticmethod
    def _step(level, at: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        shift, packed, counts, zeros = level
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        ones = counts[word] + np.bitwise_count(packed[word] & mask)
        return np.where(symbol >> shift & 1, zeros + ones, at - ones)

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals of the patterns after putting ``symbol`` before each of them."""
        at, both = np.concatenate([low, high]), np.concatenate([symbol, symbol])
        for level in self.levels:
            at = self._step(level, at, both)
        at += self.before[both] - self.places[both]
        return at[: len(low)], at[len(low) :]

    def match(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of ``symbols[i : i + length]`` for every start ``i``.

        Each pattern must occur in the index, as it does when it comes from an
        indexed text. A search ends as soon as one occurrence is left: longer
        matches can only be the same one.
        """
        last = symbols[starts + length - 1]
        low, high = self.before[last], self.before[last + 1]
        active = np.flatnonzero(high - low > 1)
        for k in range(length - 2, -1, -1):
            if not len(active):
                break
            low[active], high[active] = self.extend(symbols[starts[active] + k], low[active], high[active])
            active = active[high[active] - low[active] > 1]
        return low, high
