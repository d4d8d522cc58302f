"""Later deliveries and CSV extracts into the warehouse.

``append_delivery`` adds a new set of the nine raw extracts to a built warehouse
without building again what is stored, and publishes the result as its next version. ``build_from_csv`` builds a warehouse from
the CSV files of the source system, and ``control_totals`` sums up what a
warehouse holds, column by column, to compare two copies.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.staging import small_side
from emporium.operators import quality
from emporium.plans.warehouse import REJECTS_TABLE, build_warehouse, write_new
from emporium.session import remove_folder, run_concurrently, scratch_folder
from emporium.sources import raw as raw_io
from emporium.sources.catalog import REVIEWS, TABLES, TableSpec
from emporium.sources.csv_extracts import convert_csv_extracts
from emporium.sources.loads import (
    ORPHANS_TABLE,
    REJECT_DUPLICATE_KEY,
    REJECT_INVALID_DATE,
    LoadedTables,
    load_dataframe,
    reject_rows,
    store_repeats,
)
from emporium.sources.versions import publish

_LOOKUP = "category_translation"


def _known_keys(t: LoadedTables, spec: TableSpec) -> DataFrame:
    """Keys that no later row may take: those stored, and those of purged reviews. Each occurs once."""
    known = t[spec.name].select(*spec.key)
    if spec.name == REVIEWS.name:
        key_schema = T.StructType([f for f in spec.raw_schema().fields if f.name in spec.key])
        purged = t[REJECTS_TABLE].where(
            (F.col("table_name") == spec.name) & (F.col("reason") == REJECT_INVALID_DATE)
        )
        known = known.unionByName(purged.select(F.from_json("raw_row", key_schema).alias("r")).select("r.*"))
    return known


def _mark_known(raw: DataFrame, spec: TableSpec, known: DataFrame) -> DataFrame:
    """The raw rows with ``_src_known``: complete rows whose key is taken already."""
    complete = F.lit(True)
    for c in spec.required_columns:
        complete = complete & F.col(c).isNotNull()
    marked = raw.join(known.withColumn("_taken", F.lit(True)), list(spec.key), "left")
    return marked.select(*raw.columns, (complete & F.col("_taken").isNotNull()).alias("_src_known"))


def _new_rows(t: LoadedTables, raw_folder: str, spec: TableSpec, scratch: str) -> tuple[DataFrame, DataFrame]:
    """(rows to add, rejected rows) of one table of a delivery to the warehouse ``t``."""
    raw = raw_io.read_raw(t.spark, raw_folder, spec.name)
    if spec.key:
        # Keys alone are compared with the stored ones; the rows then only meet those taken.
        taken = raw.select(*spec.key).join(_known_keys(t, spec), list(spec.key), "left_semi").distinct()
        taken.write.parquet(f"{scratch}/taken")
        marked = _mark_known(raw, spec, small_side(t.spark.read.schema(taken.schema).parquet(f"{scratch}/taken")))
        new = marked.where("NOT _src_known").drop("_src_known")
        result = load_dataframe(new, spec, store_repeats(new, spec, scratch))
        repeats = marked.where("_src_known").drop("_src_known")
        rejects = result.rejects.unionByName(reject_rows(repeats, spec, REJECT_DUPLICATE_KEY))
    else:
        result = load_dataframe(raw, spec)
        rejects = result.rejects
    placed = raw_io.attach_positions(rejects, raw_io.file_offsets(raw))
    return result.kept, placed.withColumnRenamed(raw_io.POS_COL, "row_position")


def _write_delivery(t: LoadedTables, raw_folder: str, scratch: str) -> dict[str, list[str]]:
    """Writes what a delivery adds to each table, and the list of orphans after it, to new folders."""
    spark, version = t.spark, t.version
    found = dict(zip(TABLES, run_concurrently([
        lambda s=s: _new_rows(t, raw_folder, s, f"{scratch}/{s.name}") for s in TABLES.values()
    ])))
    rows = {n: kept for n, (kept, _) in found.items() if n != _LOOKUP}
    written = write_new(version, rows | {REJECTS_TABLE: quality.union_all([rejects for _, rejects in found.values()])})
    added = {n: spark.read.parquet(f"{version.warehouse}/{written[n][0]}") for n in rows}

    completed = quality.dimension_backfill(added["products"], t[_LOOKUP].unionByName(found[_LOOKUP][0]))
    written |= write_new(version, {_LOOKUP: completed.join(t[_LOOKUP], "product_category_name", "left_anti")})
    added[_LOOKUP] = spark.read.parquet(f"{version.warehouse}/{written[_LOOKUP][0]}")
    tables = {n: t[n].unionByName(added[n]) for n in TABLES}
    return written | write_new(version, {ORPHANS_TABLE: quality.updated_orphans(t[ORPHANS_TABLE], added, tables)})


def append_delivery(spark: SparkSession, raw_folder: str, warehouse: str, delivery: str) -> DataFrame:
    """Adds the nine raw extracts of ``raw_folder`` to a built warehouse under the name ``delivery``.

    The tables then hold what one build over all deliveries would: a stored key is
    never replaced, a repeat of a purged review stays out, and categories that the
    lookup lacks are added. Left-out rows join the stored rejects, with their place
    in their own delivery. Orphans do not stop it; the list of them is brought up to date.

    The delivery becomes the warehouse's next version, all tables at once, and the
    version before stays readable. Stopped earlier, it changes nothing for readers and
    can simply be run again. A name is loaded once: the same name again changes
    nothing. Of two deliveries at the same time the slower fails with
    ``PublishedMeanwhile``. Returns ``rows_added`` and ``rows_rejected`` per table.
    """
    t = LoadedTables(spark, warehouse)
    if not t.is_warehouse:
        raise ValueError(f"{warehouse} holds no warehouse")
    version = t.version
    if delivery not in version.deliveries:
        scratch = scratch_folder(spark, "delivery")
        try:
            written = _write_delivery(t, raw_folder, scratch)
        finally:
            remove_folder(spark, scratch)
        read = lambda name: spark.read.parquet(f"{version.warehouse}/{written[name][0]}")
        added = [read(n).select(F.lit(n).alias("table_name"), F.lit(1).alias("added")) for n in TABLES]
        counts = quality.union_all([*added, read(REJECTS_TABLE).select("table_name", F.lit(0).alias("added"))])
        found = {(r.table_name, r.added): r["count"] for r in counts.groupBy("table_name", "added").count().collect()}
        summary = [{"table_name": n, "rows_added": found.get((n, 1), 0), "rows_rejected": found.get((n, 0), 0)} for n in TABLES]
        # Orphans are stored anew each time; all other tables grow by a folder.
        tables = {n: folders if n == ORPHANS_TABLE else version.tables[n] + folders for n, folders in written.items()}
        version = publish(spark, version, tables, version.deliveries | {delivery: summary})
    return spark.createDataFrame(version.deliveries[delivery], "table_name string, rows_added long, rows_rejected long")


def build_from_csv(spark: SparkSession, csv_folder: str, warehouse: str, report_only: bool = False) -> DataFrame:
    """Builds a warehouse from ``<table>.csv`` extracts; returns the summary of the build.

    The Parquet copy that the build reads is removed afterwards.
    """
    converted = scratch_folder(spark, "converted")
    try:
        convert_csv_extracts(spark, csv_folder, converted)
        return build_warehouse(spark, converted, warehouse, report_only)
    finally:
        remove_folder(spark, converted)


def _amount(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return F.length(c).cast("decimal(28,10)")
    if isinstance(field.dataType, T.TimestampNTZType):
        micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), c)
        return (micros.cast("decimal(20,0)") * F.lit(Decimal("0.000001"))).cast("decimal(28,10)")
    return c.cast("decimal(28,10)")


def control_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows, NULLs and a control total of every column of a warehouse's nine tables.

    The total adds up code points of texts, values of numbers and seconds since
    1970 of times; it is 0 for a column without values. Two copies of a
    warehouse with the same rows have the same totals.
    """
    totals = []
    tables = LoadedTables(spark, warehouse)
    for name in TABLES:
        table = tables[name]
        columns = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col(f.name).isNull()).alias("n_null"),
                F.coalesce(F.sum(_amount(f)), F.lit(0)).cast("decimal(38,10)").alias("total"),
            )
            for f in table.schema.fields
        ]
        totals.append(table.agg(F.array(*columns).alias("c")).select(F.lit(name).alias("table_name"), F.inline("c")))
    return quality.union_all(totals)
