"""A table kept as one Parquet folder per write batch, for exactly-once sinks.

Each micro-batch (or merge run) writes only its own folder ``batch=<id>`` and
replaces it when rerun, so replaying a batch after a failure or restart never
doubles rows. Readers see the union of all batch folders; ``before`` limits a
read to earlier batches, which is what a batch compares itself against.

With a ``key`` each batch is split into ``PARTS`` by the key's hash, and ``near``
limits a read to the parts that hold the keys of some rows. So a small batch reads
little, however much is stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.session import list_folder

BATCH_COL = "batch"
PART_COL = "part"
#: Fixed for a stored table: rows are found again by the same count.
PARTS = 64


class BatchStore:
    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = (), schema: T.StructType | None = None):
        """``schema`` is needed with a ``key``, as a split batch without rows has no file to read it from."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(PARTS)).cast("int")

    def batches(self) -> list[int]:
        out = []
        for name in list_folder(self.spark, self.path):
            if name.startswith(f"{BATCH_COL}="):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.path}/{BATCH_COL}={batch_id}"
        if self.key:
            # Few files for small parts, several tasks for large ones.
            split = df.withColumn(PART_COL, self._part()).hint("rebalance", PART_COL)
            split.write.mode("overwrite").partitionBy(PART_COL).parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch, with their ``batch`` column."""
        return self._rows([batch_id]).drop(PART_COL)

    def read(self, before: int | None = None, upto: int | None = None, near: DataFrame | None = None) -> DataFrame | None:
        """All stored rows with their ``batch`` column; None when nothing is stored."""
        ids = self.batches()
        if before is not None:
            ids = [b for b in ids if b < before]
        if upto is not None:
            ids = [b for b in ids if b <= upto]
        if not ids:
            return None
        rows = self._rows(ids)
        if near is not None:  # at most PARTS numbers
            parts = [r[0] for r in near.select(self._part()).distinct().collect()]
            rows = rows.where(F.col(PART_COL).isin(parts))
        return rows.drop(PART_COL)

    def _rows(self, ids: list[int]) -> DataFrame:
        paths = [f"{self.path}/{BATCH_COL}={b}" for b in ids]
        reader = self.spark.read.option("basePath", self.path)
        if self.key:
            partitions = [T.StructField(BATCH_COL, T.LongType()), T.StructField(PART_COL, T.IntegerType())]
            return reader.schema(T.StructType([*self.schema.fields, *partitions])).parquet(*paths)
        return reader.parquet(*paths).withColumn(BATCH_COL, F.col(BATCH_COL).cast("long"))
