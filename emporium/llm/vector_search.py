"""Exact top-k vectors by inner product, through a vector-approximation file.

Vectors are compared as integers, ``floor(scale * x)`` of each component.

1. Vectors are dealt into blocks. A block keeps one byte per component: its cell
   among 256 between the smallest and largest value of that component.
2. Blocks of queries scan the cells of all blocks. A cell bounds its component
   from both sides and so the score; vectors whose upper bound is under the k-th
   best lower bound are out.
3. Exact vectors are read in the order of their bounds: first the ``READ_FIRST``
   times k most promising of each query, then only those whose upper bound still
   reaches the k-th exact score. What is left unread cannot be in the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.staging import Staging
from emporium.operators.topk import top_k_per_group

SCALE = 1024
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 256
READ_FIRST = 2

PAIRS = "query_id long, vec_id long, lower double, upper double"


def _integers(scale: int):
    """Keeps vectors without NULL or non-finite components, as packed integers."""

    def run(batches):
        for batch in batches:
            ids, packed, sizes = [], [], []
            for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                if i is None or not v.is_valid or v.values.null_count:
                    continue
                x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(x).all():
                    ids.append(i)
                    packed.append(np.floor(x * scale).astype(np.int64).tobytes())
                    sizes.append(len(x))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())],
                names=["vec_id", "size", "vector"],
            )

    return run


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), size)


def _cells(table: pa.Table) -> pa.Table:
    """A block of vectors as one row: ids, and a byte per component with the cells' edges."""
    size = table.column("size")[0].as_py()
    x = _matrix(table.column("vector"), size).astype(np.float64)
    low = x.min(axis=0)
    width = np.maximum((x.max(axis=0) - low) / 255.5, 1e-9)
    return pa.table({
        "size": pa.array([size], pa.int32()),
        "part": pa.array([table.column("part")[0].as_py()], pa.int32()),
        "ids": pa.array([table.column("vec_id").to_numpy().tobytes()], pa.binary()),
        "edges": pa.array([np.stack([low, width]).tobytes()], pa.binary()),
        "cells": pa.array([((x - low) / width).astype(np.uint8).tobytes()], pa.binary()),
    })


def _packed_queries(table: pa.Table) -> pa.Table:
    return pa.table({
        "size": pa.array([table.column("size")[0].as_py()], pa.int32()),
        "query_ids": pa.array([table.column("vec_id").to_numpy().tobytes()], pa.binary()),
        "queries": pa.array([b"".join(table.column("vector").to_pylist())], pa.binary()),
    })


def _scan(k: int):
    """Per query of a block pair, the vectors whose upper bound reaches the k-th lower bound."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, wanted = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                low, width = np.frombuffer(row["edges"]).reshape(2, -1)
                cells = np.frombuffer(row["cells"], np.uint8).reshape(len(ids), -1)
                q = np.frombuffer(row["queries"], np.int64).reshape(len(wanted), -1).astype(np.float64)
                middle = q @ (low + (cells + 0.5) * width).T
                slack = (np.abs(q) @ width / 2 * (1 + 1e-9) + np.abs(q) @ np.abs(low) * 1e-12 + 1e-3)[:, None]
                middle[wanted[:, None] == ids] = -np.inf
                others = min(k, len(ids))
                least = np.partition(middle, len(ids) - others, axis=1)[:, len(ids) - others, None] - slack
                i, j = np.nonzero((middle + slack >= least) & (middle > -np.inf))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(wanted[i]), pa.array(ids[j]), pa.array(middle[i, j] - slack[i, 0]),
                        pa.array(middle[i, j] + slack[i, 0]),
                    ],
                    names=["query_id", "vec_id", "lower", "upper"],
                )

    return run


@F.pandas_udf(T.LongType())
def _inner_product(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([int(np.frombuffer(x, np.int64) @ np.frombuffer(y, np.int64)) for x, y in zip(a, b)], dtype="int64")


def _kth(scored: DataFrame, by: str, k: int) -> DataFrame:
    """``(query_id, least)``: each query's k-th largest value; queries with fewer rows have none."""
    top = top_k_per_group(scored, ["query_id"], [F.desc(by), F.asc("vec_id")], k)
    return top.where(F.col("rank") == k).select("query_id", F.col(by).alias("least"))


def top_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best vectors, all if there are fewer.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. Equal
    scores go to the smaller ``vec_id``; a query's own id is no candidate. Vectors that
    are NULL or hold a NULL, NaN or infinite component take no part, nor do rows without
    an id. Only vectors of the query's length are candidates. An id that comes more than
    once counts once, with its smallest vector in byte order.
    """
    stage = Staging(vectors.sparkSession)

    def integers(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
            _integers(scale), "vec_id long, size int, vector binary"
        )
        return rows.groupBy("vec_id").agg(F.min(F.struct("vector", "size")).alias("v")).select("vec_id", "v.size", "v.vector")

    exact = stage.table(integers(vectors), "vectors")
    asked = stage.table(integers(queries), "queries")
    parts = max(1, -(-exact.count() // BLOCK_VECTORS))
    groups = max(1, -(-asked.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, n: int) -> DataFrame:
        return df.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).groupBy("size", "part")

    file = dealt(exact, parts).applyInArrow(_cells, "size int, part int, ids binary, edges binary, cells binary")
    packs = dealt(asked, groups).applyInArrow(_packed_queries, "size int, query_ids binary, queries binary")
    packs = packs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    bounded = stage.table(file.join(packs, ["size", "part"]).mapInArrow(_scan(k), PAIRS), "bounds")

    hopeful = bounded.join(_kth(bounded, "lower", k), "query_id", "left").where("least IS NULL OR upper >= least").drop("least")

    def scored(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(exact.select("vec_id", "vector"), "vec_id")
            .join(asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id")
            .select("query_id", "vec_id", _inner_product("query", "vector").alias("score"))
        )

    first = Window.partitionBy("query_id").orderBy(F.desc("upper"), F.asc("vec_id"))
    ordered = stage.table(hopeful.withColumn("place", F.row_number().over(first)), "order")
    read = stage.table(scored(ordered.where(F.col("place") <= READ_FIRST * k)), "scores")
    rest = (
        ordered.where(F.col("place") > READ_FIRST * k)
        .join(_kth(read, "score", k), "query_id")
        .where("upper >= least")
    )
    best = top_k_per_group(read.unionByName(scored(rest)), ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
