"""Seeded Bernoulli sampling that does not depend on partitioning.

``F.rand(seed)`` draws per partition, so the same seed picks different rows
when the input is split differently. Here the draw is a hash of the row's key
and the seed, so a row's fate depends only on itself: the same seed gives the
same rows on any cluster, each row is kept independently with probability
``fraction``, and therefore every stratum (state, month, ...) is sampled at
the same rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 53


def uniform_draw(key: Sequence[str], seed: int):
    """A number in [0, 1) fixed by the key columns and the seed."""
    h = F.xxhash64(F.lit(seed), *key)
    return F.shiftrightunsigned(h, 64 - _BITS).cast("double") / float(1 << _BITS)


def bernoulli_sample(df: DataFrame, key: Sequence[str], fraction: float, seed: int) -> DataFrame:
    return df.where(uniform_draw(key, seed) < fraction)
