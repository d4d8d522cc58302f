"""Top-k rows per group that stays parallel when one group is huge.

A ``row_number()`` window partitioned by the group sorts each whole group in
one task. Here each group is first cut into ``salt_buckets`` slices by a hash
of a row identity; the top k of every slice are kept (an ordinary window over
a slice), and only those ``k * salt_buckets`` candidates per group meet in
the final window. The result is exact: a row in the group's top k is always
in its slice's top k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    identity: Sequence[str] | None = None,
    salt_buckets: int = 32,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), with their rank."""
    identity = list(identity or df.columns)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*identity), F.lit(salt_buckets)))
    w_slice = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(w_slice)).where(F.col("_r") <= k)
    w_group = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.drop("_r", "_salt")
        .withColumn(rank_col, F.row_number().over(w_group))
        .where(F.col(rank_col) <= k)
    )
