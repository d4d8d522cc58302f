"""Keeping one row per key by arrival order.

``groupBy(key).agg(min_by(row, order))`` is an aggregate with a map-side
partial step: a key repeated millions of times is folded inside each task
before the shuffle, so a hot key never lands whole in one task, unlike a
``row_number()`` window partitioned by the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: Sequence[str], order: Column, pick) -> DataFrame:
    cols = df.columns
    return (
        df.groupBy(*key)
        .agg(pick(F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
        .select([F.col(f"_row.{c}").alias(c) for c in cols])
    )


def keep_first(df: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the one with the smallest ``order``."""
    return _pick(df, key, order, F.min_by)


def keep_last(df: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the one with the largest ``order``."""
    return _pick(df, key, order, F.max_by)
