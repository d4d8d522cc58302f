"""Whitens vectors: centred, turned to their principal components, each with variance 1.

1. Every task grows the spectrum of its vectors' scatter matrix by rank-one updates.
2. Spectra meet in groups of bounded size, round by round, and join by further updates.
3. The last spectrum's eigenvectors are a basis in which the covariance of all vectors
   is summed up once more (a Rayleigh-Ritz step). It is nearly diagonal there, so its own
   eigenvectors correct the basis to full precision.

Only such matrices, whose size depends on the vectors' length alone, leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.folding import STATE, fold_states, state_of_task
from emporium.llm.spectrum import Spectrum
from emporium.llm.staging import Staging

SCALE, SHIFT = 64, 1_000_000
#: Entries that are larger after scaling are no longer whole numbers in double precision.
LARGEST = 2.0**52
#: Variance under this part of the largest one is rounding noise.
NO_VARIANCE = 1e-13


def whole_vectors(vectors: DataFrame, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """``(vec_id, x)`` with ``floor(scale * c) + shift`` of each entry, of the vectors that can take part."""
    fits = lambda c: c.isNotNull() & (F.abs(c.cast("double") * scale) < LARGEST)
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda c: F.coalesce(fits(c), F.lit(False)))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long") + shift).alias("x")
    )


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


class _Mean:
    """The mean of all vectors, kept as a whole part and a rest so that centring loses no digits."""

    def __init__(self, n: int, sums: np.ndarray):
        self.base = sums // n
        self.rest = (sums - self.base * n) / n

    def taken_from(self, x: np.ndarray) -> np.ndarray:
        return (x - self.base) - self.rest


def _per_task(rows: DataFrame, size: int, fold: Callable[[Iterator[np.ndarray]], bytes | None]) -> DataFrame:
    """``(part, state)``: what ``fold`` makes of each task's vectors."""

    def run(batches):
        state = fold(_matrix(b.column("x"), size) for b in batches if b.num_rows)
        if state is not None:
            yield state_of_task(state)

    return rows.select("x").mapInArrow(run, STATE)


def _spectrum(rows: DataFrame, size: int, stage: Staging) -> Spectrum:
    def fold(batches):
        found = Spectrum.empty(size)
        for x in batches:
            found.add_vectors(x)
        return found.pack() if found.n else None

    def join(states):
        first, *others = (Spectrum.unpack(s, size) for s in states)
        for other in others:
            first.merge(other)
        return first.pack()

    return Spectrum.unpack(fold_states(_per_task(rows, size, fold), join, 8 * size * size, stage), size)


def _covariance(rows: DataFrame, size: int, n: int, turned: Callable[[np.ndarray], np.ndarray], stage: Staging) -> np.ndarray:
    """Covariance of ``turned(x)`` over all rows; ``turned`` returns centred values."""

    def fold(batches):
        total = None
        for x in batches:
            y = turned(x)
            total = y.T @ y if total is None else total + y.T @ y
        return None if total is None else total.tobytes()

    add = lambda states: np.sum([np.frombuffer(s) for s in states], axis=0).tobytes()
    total = np.frombuffer(fold_states(_per_task(rows, size, fold), add, 8 * size * size, stage))
    width = int(np.sqrt(len(total)))
    return total.reshape(width, width) / n


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of ``(n * x - sums) ** 2`` per row, exact; None beyond 64 bits."""
    base = sums // n
    rest, near = sums - base * n, x - base
    most = n * (int(np.abs(near).max()) + 1)
    if most * most * x.shape[1] < 2**63:
        return ((near * n - rest) ** 2).sum(axis=1).tolist()
    exact = ((near.astype(object) * n - rest.astype(object)) ** 2).sum(axis=1)
    return [int(v) if v < 2**63 else None for v in exact]


def whiten(vectors: DataFrame, components: int = 32, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """Whitened values of every vector in ``vectors`` (``vec_id``, ``embedding``; other columns are ignored).

    Entries are first made whole numbers, ``floor(scale * c) + shift``. Returns per vector
    ``vec_id``, ``n`` (vectors that take part), ``deviation`` (sum of ``(n * x - total) ** 2``
    over its entries, exact; NULL if it needs more than 64 bits) and the arrays ``whitened``
    and ``explained`` with an element for each of the first ``components`` components, by
    falling variance: its value and its share of the total variance. ``identity_error`` is
    the largest entry by which the covariance of all whitened values differs from the identity.

    Vectors that are NULL, empty, or hold a NULL, non-finite or huge entry take no part, nor
    do those of another length than most (of equally many, the longer). Repeated rows
    and ids all count. A component without any variance has a NULL value. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    stage = Staging(spark)
    schema = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    rows = stage.table(whole_vectors(vectors, scale, shift), "vectors")
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], schema)
    size, n = usual["size"], usual["count"]
    rows = rows.where(F.size("x") == size)

    rough = _spectrum(rows, size, stage)
    mean, basis = _Mean(n, rough.sums), rough.vectors
    inside = _covariance(rows, size, n, lambda x: mean.taken_from(x) @ basis, stage)
    values, turn = np.linalg.eigh(inside)
    order = np.argsort(-values)[:components]
    total = float(np.trace(inside))
    alive = values[order] > NO_VARIANCE * values.max()
    variance = values[order][alive]
    axes = (basis @ turn[:, order][:, alive]) / np.sqrt(variance)

    error = None
    if alive.any():
        spread = _covariance(rows, size, n, lambda x: mean.taken_from(x) @ axes, stage)
        error = float(np.abs(spread - np.eye(len(spread))).max())
    explained = [float(v) / total if total > 0 else None for v in np.maximum(values[order], 0)]

    def run(batches):
        for b in batches:
            x = _matrix(b.column("x"), size)
            if not len(x):
                continue
            white = np.full((len(x), len(order)), np.nan)
            white[:, alive] = mean.taken_from(x) @ axes
            flat = pa.array(white.ravel(), pa.float64(), from_pandas=True)  # NaN becomes NULL
            ends = pa.array(np.arange(len(x) + 1) * len(order), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id"), pa.array(_deviations(x, n, rough.sums), pa.int64()), pa.ListArray.from_arrays(ends, flat)],
                names=["vec_id", "deviation", "whitened"],
            )

    whitened = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(run, "vec_id long, deviation long, whitened array<double>")
    return whitened.select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(v).cast("double") for v in explained]).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
