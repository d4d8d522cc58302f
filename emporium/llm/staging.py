"""Intermediate tables in the cluster's shared folder.

A staged table is written once and read by several later jobs, so the work
behind it runs once and a lost executor costs only the jobs that were running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import remove_folder, scratch_folder


class Staging:
    """Writes tables under ``spark.checkpoint.dir`` and removes those it wrote."""

    def __init__(self, spark):
        self.spark = spark
        self.folders: dict[int, str] = {}

    def table(self, df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_folder(self.spark, purpose)
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.folders[id(stored)] = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Removes the folders of tables that nothing reads any more."""
        for t in tables:
            remove_folder(self.spark, self.folders.pop(id(t)))


#: Most rows of (id) pairs that are sent to every task instead of shuffling the other side.
BROADCAST_ROWS = 500_000


def small_side(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``limit`` rows, else as it is.

    For narrow rows (a few numbers or a short text). Beyond the limit Spark
    joins by shuffling both sides, with the same result.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= limit else df
