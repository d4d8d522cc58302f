"""Batch merges into stored tables: insert-if-new and upsert-latest.

Both take a batch of raw rows carrying their arrival order (``_src_file``,
``_src_row``), apply the table's load rules to it, and write the outcome
into a ``BatchStore`` under the batch id. Rerunning a batch id replaces its
own output, so every merge is idempotent. Stored rows are split by their key's
hash, so a batch compares itself only with the parts that its keys fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.staging import Staging, small_side
from emporium.operators.dedup import keep_first, keep_last
from emporium.operators.quality import union_all
from emporium.session import scratch_folder
from emporium.sources import raw as raw_io
from emporium.sources.catalog import TableSpec
from emporium.sources.loads import (
    REJECT_DUPLICATE_KEY,
    REJECT_NULL_REQUIRED,
    by_required_columns,
    load_dataframe,
    reject_rows,
    split_arrivals,
    store_repeats,
)
from emporium.streaming.store import BATCH_COL, BatchStore


def _rows_of(spark: SparkSession, table_path: str, spec: TableSpec) -> BatchStore:
    order = [T.StructField(raw_io.FILE_COL, T.StringType()), T.StructField(raw_io.ROW_COL, T.LongType())]
    return BatchStore(spark, f"{table_path}/rows", spec.key, T.StructType([*spec.schema().fields, *order]))


def _repeats(batch: DataFrame, earlier: DataFrame | None, key: list[str], store: BatchStore, batch_id: int, pick) -> DataFrame:
    """Keys that several rows of ``batch`` share or that are in ``earlier`` too.

    Each comes with the place that ``pick`` (``F.min`` or ``F.max``) takes of its rows in the batch
    (``_in_batch``) and in ``earlier`` (``_stored``, NULL if it is not there).

    All rows meet by a hash of their key alone, which is much shorter than a row. What repeats is usually
    little; it is kept in ``store``, so that the batch's rows need no shuffle to find it.
    """
    place = raw_io.arrival_order()
    nowhere = F.lit(None).cast(T.StructType([T.StructField(raw_io.FILE_COL, T.StringType()), T.StructField(raw_io.ROW_COL, T.LongType())]))
    rows = batch.select(*key, place.alias("_in_batch"), nowhere.alias("_stored"))
    if earlier is not None:
        rows = rows.unionByName(earlier.select(*key, nowhere.alias("_in_batch"), place.alias("_stored")))
    rows = rows.withColumn("_hash", F.xxhash64(*key))
    counts = rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows"), F.count("_in_batch").alias("_new"))
    stage = Staging(store.spark)
    hashes = stage.table(counts.where("_rows > 1 AND _new > 0").select("_hash"), "repeated-keys")
    places = rows.join(small_side(hashes), "_hash", "left_semi").groupBy(*key)
    store.write(places.agg(*[pick(c).alias(c) for c in ("_in_batch", "_stored")]).where("_in_batch IS NOT NULL"), batch_id)
    stage.drop(hashes)
    return small_side(store.read_batch(batch_id).drop(BATCH_COL))


def insert_new(spark: SparkSession, batch: DataFrame, spec: TableSpec, table_path: str, batch_id: int) -> None:
    """Stores the first arrival of each key, whichever batch brings it.

    Arrival order is that of source files and rows, not of batches: a row that
    arrived before the stored one of its key replaces it on the next read. Rows
    with a NULL required column and all later arrivals are quarantined with
    their reason; a row that is stored already changes nothing.

    Batches are compared by key alone; whole rows are looked up only for keys that come again.
    """
    table = _rows_of(spark, table_path, spec)
    key, place, here = list(spec.key), [raw_io.FILE_COL, raw_io.ROW_COL], raw_io.arrival_order()
    complete, incomplete = by_required_columns(batch, spec)
    earlier = table.read(before=batch_id, near=complete)
    repeats = _repeats(complete, earlier, key, BatchStore(spark, f"{table_path}/repeats"), batch_id, F.min)
    before_stored = F.col("_stored").isNull() | (here < F.col("_stored"))
    kept = load_dataframe(batch, spec, repeats.withColumnRenamed("_in_batch", "_first")).kept_with_order
    if earlier is not None:
        kept = kept.join(repeats, key, "left").where(before_stored).select(kept.columns)
    table.write(kept, batch_id)

    # What is not stored by now came too late.
    late = complete.join(repeats, key).where((here != F.col("_in_batch")) | ~before_stored).select(batch.columns)
    rejects = [reject_rows(incomplete, spec, REJECT_NULL_REQUIRED)]
    if earlier is not None:
        again = earlier.join(repeats, key)
        # Not an anti join: Spark would run that before the join above, on all rows of the batch.
        known = again.select(*place, F.lit(True).alias("_known"))
        late = late.join(known, place, "left").where("_known IS NULL").select(batch.columns)
        replaced = again.where((here == F.col("_stored")) & (F.col("_in_batch") < F.col("_stored")))
        rejects.append(reject_rows(keep_first(replaced.select(kept.columns), key, here), spec, REJECT_DUPLICATE_KEY))
    rejects.append(reject_rows(late, spec, REJECT_DUPLICATE_KEY))
    BatchStore(spark, f"{table_path}/rejects").write(union_all(rejects), batch_id)


def stored_rows(spark: SparkSession, table_path: str, spec: TableSpec) -> DataFrame | None:
    """The stored table of an insert-only store, in the table's own columns."""
    table = _rows_of(spark, table_path, spec)
    rows = table.read()
    if rows is not None and len(table.batches()) > 1:  # one batch has each key once
        order = F.struct(raw_io.FILE_COL, raw_io.ROW_COL, BATCH_COL)
        repeats = store_repeats(rows, spec, scratch_folder(spark, "stored-keys"), order)
        rows = split_arrivals(rows, spec.key, repeats, order)[0]
    return None if rows is None else rows.select(spec.column_names)


def latest_arrival(df: DataFrame, key: list[str]) -> DataFrame:
    """The last arrival per key, by source file and row, whichever batch brought it."""
    return keep_last(df, key, raw_io.arrival_order())


def upsert_latest(spark: SparkSession, batch: DataFrame, spec: TableSpec, table_path: str, batch_id: int) -> tuple[DataFrame, DataFrame | None]:
    """Stores the latest arrival of each key in the batch; the latest of all batches is current.

    Returns (rows of this batch that became current, the rows they replaced or
    None), so callers can turn the change into deltas. Every column, NULLs
    included, comes from the latest row.
    """
    table = _rows_of(spark, table_path, spec)
    rejects = BatchStore(spark, f"{table_path}/rejects")
    has_null = F.lit(False)
    for c in spec.required_columns:
        has_null = has_null | F.col(c).isNull()
    cleaned = batch.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in spec.blank_to_null})
    rejects.write(
        reject_rows(batch.where(has_null), spec, "null_required"), batch_id
    )
    complete, key, here = cleaned.where(~has_null), list(spec.key), raw_io.arrival_order()
    earlier = table.read(before=batch_id, near=complete)
    repeats = _repeats(complete, earlier, key, BatchStore(spark, f"{table_path}/repeats"), batch_id, F.max)
    latest = complete.join(repeats, key, "left").where(F.col("_in_batch").isNull() | (here == F.col("_in_batch")))
    table.write(latest.select(complete.columns), batch_id)
    written = table.read_batch(batch_id)
    if earlier is None:
        return written, None
    current = written.join(repeats, key, "left").where(F.col("_stored").isNull() | (here > F.col("_stored")))
    replaced = earlier.join(repeats, key).where((here == F.col("_stored")) & (F.col("_in_batch") > F.col("_stored")))
    # A batch that came twice is stored twice.
    return current.select(written.columns), latest_arrival(replaced.select(earlier.columns), key)


def current_rows(spark: SparkSession, table_path: str, spec: TableSpec) -> DataFrame | None:
    """The stored table of an upsert store: the latest arrival per key."""
    rows = _rows_of(spark, table_path, spec).read()
    if rows is None:
        return None
    return latest_arrival(rows, list(spec.key)).select(spec.column_names)
