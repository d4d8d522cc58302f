"""The nine load jobs: raw extract in, typed warehouse table and rejects out.

A load, for every table, does the same four things:

1. empty text becomes NULL in the table's chosen text columns;
2. rows with a NULL required column are rejected (``null_required``);
3. of the rows left, the first arrival of each key is kept and later ones are
   rejected (``duplicate_key``), as a bulk load that ignores duplicate keys does;
4. reviews only: dates are converted, and pairs whose creation date is not a
   real ``YYYY-MM-DD HH:MM:SS`` are purged (``invalid_date``), after step 3.

Rejected rows are never lost: each carries its table, arrival place, key text,
reason and full raw content as JSON.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.expressions import (
    blank_to_null,
    key_text,
    parse_datetime_text,
    strip_carriage_returns,
)
from emporium.llm.staging import small_side
from emporium.operators.dedup import keep_first
from emporium.session import run_concurrently
from emporium.sources import raw as raw_io
from emporium.sources.catalog import REVIEWS, TABLES, TableSpec
from emporium.sources.versions import find_version

#: Values without a parent key on each link, kept beside the tables of a warehouse.
ORPHANS_TABLE = "_orphans"

REJECT_NULL_REQUIRED = "null_required"
REJECT_DUPLICATE_KEY = "duplicate_key"
REJECT_INVALID_DATE = "invalid_date"


@dataclass
class LoadResult:
    """Kept rows (with arrival-order columns) and rejected rows of one load."""

    spec: TableSpec
    raw: DataFrame
    kept_with_order: DataFrame
    rejects: DataFrame

    @property
    def kept(self) -> DataFrame:
        """The typed warehouse table."""
        return self.kept_with_order.select(self.spec.column_names)


def reject_rows(df: DataFrame, spec: TableSpec, reason: str) -> DataFrame:
    raw_cols = [c for c in df.columns if not c.startswith("_src_")]
    key = key_text(*spec.key) if spec.key else F.lit(None).cast("string")
    return df.select(
        F.lit(spec.name).alias("table_name"),
        F.col(raw_io.FILE_COL),
        F.col(raw_io.ROW_COL),
        key.alias("key_value"),
        F.lit(reason).alias("reason"),
        F.to_json(F.struct(*raw_cols), {"ignoreNullFields": "false"}).alias("raw_row"),
    )


def _clean_text(df: DataFrame, spec: TableSpec) -> DataFrame:
    if not spec.blank_to_null:
        return df
    return df.withColumns({c: blank_to_null(c) for c in spec.blank_to_null})


def by_required_columns(raw: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Splits a raw table into rows with every required column and the rest, contents unchanged."""
    has_null = F.lit(False)
    for c in spec.required_columns:
        has_null = has_null | F.col(c).isNull()
    return raw.where(~has_null), raw.where(has_null)


def first_arrivals(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """The valid rows of a raw table, contents unchanged, with later copies of a key removed; shuffles whole rows."""
    valid = by_required_columns(raw, spec)[0]
    return keep_first(valid, spec.key, raw_io.arrival_order()) if spec.key else valid


def store_repeats(raw: DataFrame, spec: TableSpec, folder: str, order: Column | None = None) -> DataFrame | None:
    """Stores the keys that several valid rows share, each with the place of its first row (``_first``), under ``folder``.

    Only hashes of the keys are shuffled for it, and repeated keys are usually few. A load that is given
    them finds first and later arrivals without shuffling its rows. ``order`` is the arrival order unless stated.
    """
    if not spec.key:
        return None
    key = list(spec.key)
    order = raw_io.arrival_order() if order is None else order
    valid = by_required_columns(raw, spec)[0].withColumn("_hash", F.xxhash64(*key))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return small_side(raw.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}"))

    repeated = stored(valid.groupBy("_hash").count().where("count > 1").select("_hash"), "repeated")
    # Two keys may share a hash, so rows are counted by key again.
    places = valid.join(repeated, "_hash", "left_semi").groupBy(*key).agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    return stored(places.where("_rows > 1").drop("_rows"), "first")


def split_arrivals(valid: DataFrame, key: Sequence[str], repeats: DataFrame, order: Column) -> tuple[DataFrame, DataFrame]:
    """The first row of each key and all later ones, given the ``_first`` place of every key that repeats."""
    is_later = F.col("_first").isNotNull() & (order != F.col("_first"))
    placed = valid.join(repeats, list(key), "left")
    return placed.where(~is_later).select(valid.columns), placed.where(is_later).select(valid.columns)


def load_dataframe(raw: DataFrame, spec: TableSpec, repeats: DataFrame | None = None) -> LoadResult:
    """Applies ``spec``'s load rules to a raw DataFrame read by ``raw.read_raw``.

    ``repeats`` may carry the result of ``store_repeats(raw, spec, ...)``. It pays
    where rows are wide or used more than once.
    """
    complete, null_rows = by_required_columns(raw, spec)
    rejects = [reject_rows(null_rows, spec, REJECT_NULL_REQUIRED)]
    if repeats is None:
        firsts = first_arrivals(raw, spec)
        later = complete.join(firsts.select(raw_io.FILE_COL, raw_io.ROW_COL), [raw_io.FILE_COL, raw_io.ROW_COL], "left_anti")
    else:
        firsts, later = split_arrivals(complete, spec.key, repeats, raw_io.arrival_order())
    if spec.key:
        rejects.append(reject_rows(later, spec, REJECT_DUPLICATE_KEY))
    kept = _clean_text(firsts, spec)

    if spec.name == REVIEWS.name:
        dates = {"review_creation_date": parse_datetime_text("review_creation_date")}
        if "review_answer_timestamp" in spec.column_names:
            dates["review_answer_timestamp"] = parse_datetime_text(
                blank_to_null(strip_carriage_returns("review_answer_timestamp"))
            )
        # As it arrived, so that a reject keeps exactly that.
        purged = firsts.where(dates["review_creation_date"].isNull())
        rejects.append(reject_rows(purged.select(raw.columns), spec, REJECT_INVALID_DATE))
        kept = kept.withColumns(dates)
        kept = kept.where(F.col("review_creation_date").isNotNull())

    out_cols = spec.column_names + [raw_io.FILE_COL, raw_io.ROW_COL]
    all_rejects = rejects[0]
    for r in rejects[1:]:
        all_rejects = all_rejects.unionByName(r)
    return LoadResult(spec, raw, kept.select(out_cols), all_rejects)


def load_table(spark: SparkSession, folder: str, name: str) -> LoadResult:
    """Reads raw table ``name`` from ``folder`` and loads it."""
    return load_dataframe(raw_io.read_raw(spark, folder, name), TABLES[name])


def rejects_with_positions(result: LoadResult) -> DataFrame:
    """Rejects of one load with ``row_position``, their zero-based place in the raw table."""
    offsets = raw_io.file_offsets(result.raw)
    return raw_io.attach_positions(result.rejects, offsets).withColumnRenamed(
        raw_io.POS_COL, "row_position"
    )


class LoadedTables:
    """The loaded tables of one folder: of raw extracts, or of a warehouse built from them.

    A warehouse holds its tables as they are, and all reads see the version that is
    the latest when this is made, or the one whose manifest ``folder`` names. Raw tables are loaded
    lazily. Each table's load is defined once per instance, so a job that reads a table
    twice shares one plan (and Spark reuses its exchanges).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._results: dict[str, LoadResult] = {}
        self.version = find_version(spark, folder)
        self.is_warehouse = self.version is not None

    def result(self, name: str) -> LoadResult:
        if name not in self._results:
            self._results[name] = load_table(self.spark, self.folder, name)
        return self._results[name]

    def __getitem__(self, name: str) -> DataFrame:
        if self.is_warehouse:
            return self.version.table(self.spark, name)
        return self.result(name).kept

    def columns(self, name: str, wanted: list[str]) -> DataFrame:
        """Only the ``wanted`` columns of a loaded table.

        The other columns are left out before keys are made unique, so they are
        neither read nor shuffled. For tables with long texts that a job ignores.
        """
        if self.is_warehouse or name in self._results:
            return self[name].select(wanted)
        spec = TABLES[name].narrowed(wanted)
        raw = raw_io.read_raw(self.spark, self.folder, name).select(*spec.column_names, raw_io.FILE_COL, raw_io.ROW_COL)
        return load_dataframe(raw, spec).kept.select(wanted)

    def raw(self, name: str, with_order: bool = False) -> DataFrame:
        return raw_io.read_raw(self.spark, self.folder, name, with_order=with_order)

    def stage(self, folder: str, names=None) -> None:
        """Stores each table's repeated keys under ``folder``; from then on no load of this instance shuffles rows."""
        names = list(names or TABLES)
        raws = {n: raw_io.read_raw(self.spark, self.folder, n) for n in names}
        repeats = run_concurrently([lambda n=n: store_repeats(raws[n], TABLES[n], f"{folder.rstrip('/')}/{n}") for n in names])
        for n, found in zip(names, repeats):
            self._results[n] = load_dataframe(raws[n], TABLES[n], found)
