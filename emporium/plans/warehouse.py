"""The warehouse build and the report export.

``build_warehouse`` loads all nine raw tables, completes the category lookup,
validates the seven links and publishes every table, the rejects and the
orphans as a new version of one warehouse folder. Until then readers see the
version before, so a build that stops halfway changes nothing for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.expressions import month_label
from emporium.operators import quality
from emporium.plans import audits, cohorts, delivery, rfm
from emporium.session import remove_folder, run_concurrently, scratch_folder
from emporium.sources.catalog import TABLES
from emporium.sources.load_sql import with_loaded
from emporium.sources.loads import ORPHANS_TABLE, LoadedTables, rejects_with_positions
from emporium.sources.raw import COMPRESSION, read_raw
from emporium.sources.versions import Version, find_version, new_folder, publish

REJECTS_TABLE = "_rejects"
REPORTS_FOLDER = "_reports"

SUMMARY_SCHEMA = (
    "table_name string, rows_read long, rows_written long, rows_rejected long, "
    "rows_backfilled long, orphans long"
)


class LinkCheckFailed(RuntimeError):
    """Some link between loaded tables has orphans and the build is not report-only."""


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)


def write_table(df: DataFrame, warehouse: str, name: str) -> str:
    path = f"{warehouse.rstrip('/')}/{name}"
    _write(df, path)
    return path


def write_load(t: LoadedTables, name: str, warehouse: str) -> DataFrame:
    """Writes one load's typed table and its quarantined rows; returns the stored table."""
    result = t.result(name)
    path = write_table(result.kept, warehouse, name)
    write_table(rejects_with_positions(result), warehouse, f"{REJECTS_TABLE}_{name}")
    return t.spark.read.parquet(path)


def write_new(version: Version, outputs: dict[str, DataFrame]) -> dict[str, list[str]]:
    """Writes each table's rows to a folder of its own in the warehouse; nothing reads it until it is published."""
    folders = {n: new_folder(n) for n in outputs}
    run_concurrently([lambda n=n, df=df: _write(df, f"{version.warehouse}/{folders[n]}") for n, df in outputs.items()])
    return {n: [folder] for n, folder in folders.items()}


def register_tables(spark: SparkSession, warehouse: str, database: str) -> None:
    """Makes the nine tables of a warehouse's latest version readable by name, as views of ``database``.

    The views stay with that version; register again to move on to a later one.
    """
    version = find_version(spark, warehouse)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, spec in TABLES.items():
        parts = [f"SELECT {', '.join(spec.column_names)} FROM parquet.`{version.warehouse}/{f}`" for f in version.tables[name]]
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {' UNION ALL '.join(parts)}")


def build_warehouse(spark: SparkSession, raw_folder: str, warehouse: str, report_only: bool = False, database: str | None = None) -> DataFrame:
    """Runs the whole build and returns one summary row per warehouse table.

    The link audit runs before anything is written: unless ``report_only``, a
    link with orphans stops the build with ``LinkCheckFailed`` and the
    warehouse is left as it was. The tables of a warehouse that exists are not
    changed: the build becomes its next version, without the deliveries that were
    added to the one before. With ``database`` the new version's tables are also
    registered in the session catalog (``register_tables``).
    """
    before = find_version(spark, warehouse) or Version(warehouse.rstrip("/"))
    t = LoadedTables(spark, raw_folder)
    # Repeated keys are found once, into a staging folder this run makes; the link
    # audit, the tables and the rejects then read the raw rows without a shuffle.
    staging = scratch_folder(spark, "build-staging")
    try:
        return _build_from_stage(spark, t, staging, raw_folder, before, report_only, database)
    finally:
        remove_folder(spark, staging)


def _build_from_stage(spark, t, staging, raw_folder, before, report_only, database):
    t.stage(staging)
    lookup = audits.completed_lookup(t)
    orphan_rows = quality.orphans(audits.loaded_tables_for_links(t))
    _write(orphan_rows, f"{staging}/{ORPHANS_TABLE}")
    orphan_rows = spark.read.parquet(f"{staging}/{ORPHANS_TABLE}")
    link_audit = quality.link_audit(orphan_rows).collect()
    failed = [r for r in link_audit if not r.passed]
    if failed and not report_only:
        names = ", ".join(f"{r.child_table}.{r.child_column} ({r.n_orphans})" for r in failed)
        raise LinkCheckFailed(f"orphans on: {names}")

    outputs = {n: (lookup if n == "category_translation" else t[n]).select(TABLES[n].column_names) for n in TABLES}
    outputs |= {REJECTS_TABLE: audits.all_rejects(t), ORPHANS_TABLE: orphan_rows}
    version = publish(spark, before, write_new(before, outputs), {})
    if database:
        register_tables(spark, version.path, database)

    # All counts in one job: raw rows read, rows stored, rows rejected, per table.
    counted = quality.union_all(
        [
            read_raw(spark, raw_folder, name, with_order=False).select(
                F.lit(name).alias("table_name"), F.lit("read").alias("what")
            )
            for name in TABLES
        ]
        + [
            version.table(spark, name).select(
                F.lit(name).alias("table_name"), F.lit("written").alias("what")
            )
            for name in TABLES
        ]
        + [
            version.table(spark, REJECTS_TABLE).select(
                "table_name", F.lit("rejected").alias("what")
            ),
            t["category_translation"].select(
                F.lit("category_translation").alias("table_name"), F.lit("loaded").alias("what")
            ),
        ]
    )
    counts = {
        (r.table_name, r.what): r.n
        for r in counted.groupBy("table_name", "what").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    orphans_of: dict[str, int] = {}
    for r in link_audit:
        orphans_of[r.child_table] = orphans_of.get(r.child_table, 0) + r.n_orphans
    rows = []
    for name in TABLES:
        written = counts.get((name, "written"), 0)
        rows.append(
            Row(
                table_name=name,
                rows_read=counts.get((name, "read"), 0),
                rows_written=written,
                rows_rejected=counts.get((name, "rejected"), 0),
                rows_backfilled=(written - counts.get((name, "loaded"), 0)) if name == "category_translation" else 0,
                orphans=orphans_of.get(name, 0),
            )
        )
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def build_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Builds a fresh warehouse from ``folder`` in report-only mode."""
    return build_warehouse(spark, folder, scratch_folder(spark, "warehouse"), report_only=True)


REPORTS = {
    "rfm_segments": rfm.rfm_segments_job,
    "rfm_segment_distribution": rfm.rfm_segment_distribution_job,
    "cohort_retention_matrix": cohorts.cohort_retention_matrix_job,
    "logistics_performance": delivery.logistics_performance_job,
}


#: The column that names a row of each report.
REPORT_KEYS = {
    "rfm_segments": "customer_unique_id",
    "rfm_segment_distribution": "customer_segment",
    "cohort_retention_matrix": "cohort_month",
    "logistics_performance": "customer_state",
}


def _numbers(report: DataFrame) -> list[str]:
    return [f.name for f in report.schema.fields if isinstance(f.dataType, T.NumericType)]


def _figures(name: str, report: DataFrame) -> DataFrame:
    key, numbers = REPORT_KEYS[name], _numbers(report)
    long = report.select(key, *[F.col(c).cast("double").alias(c) for c in numbers]).unpivot(key, numbers, "measure", "value")
    return long.select(F.lit(name).alias("report_name"), F.col(key).alias("row_key"), "measure", "value")


def _write_reports(spark: SparkSession, folder: str, root: str) -> dict[str, DataFrame]:
    """Computes the four reports and returns them as stored under ``root``."""

    def write(name: str, report: DataFrame) -> DataFrame:
        return spark.read.parquet(write_table(report, root, name))

    def write_segments() -> None:
        # Persons are scored once; their distribution is counted from the stored report.
        segments = write("rfm_segments", REPORTS["rfm_segments"](spark, folder))
        write("rfm_segment_distribution", rfm.rfm_segment_distribution(segments))

    others = [n for n in REPORTS if not n.startswith("rfm_")]
    run_concurrently([write_segments, *[lambda n=n: write(n, REPORTS[n](spark, folder)) for n in others]])
    return {n: spark.read.parquet(f"{root}/{n}") for n in REPORTS}


def store_reports(spark: SparkSession, warehouse: str) -> DataFrame:
    """Computes the four reports from a built warehouse and stores them beside its tables.

    A rerun replaces them. Returns their figures in long form: report, row key,
    name of the numeric column and its value.
    """
    stored = _write_reports(spark, warehouse, f"{warehouse.rstrip('/')}/{REPORTS_FOLDER}")
    return quality.union_all([_figures(n, report) for n, report in stored.items()])


def report_changes(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Figures of the four reports that differ between two versions of a warehouse.

    ``before`` and ``after`` are manifest paths (``Version.path``) or any folders that the
    reports can be run on. A figure that one of them lacks is NULL there; a NULL row key
    only meets a NULL one.
    """
    old, new = [_write_reports(spark, folder, scratch_folder(spark, "reports")) for folder in (before, after)]
    changes = []
    for name, key in REPORT_KEYS.items():
        # Whole report rows meet, each once, and are then taken apart into figures.
        both = old[name].alias("old").join(new[name].alias("new"), F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")), "full_outer")
        value = lambda side, c: F.col(f"{side}.{c}").cast("double").alias(f"value_{'before' if side == 'old' else 'after'}")
        figures = F.array(*[F.struct(F.lit(c).alias("measure"), value("old", c), value("new", c)) for c in _numbers(old[name])])
        changed = F.filter(figures, lambda f: ~f["value_before"].eqNullSafe(f["value_after"]))
        row_key = F.coalesce(f"old.{key}", f"new.{key}").alias("row_key")
        changes.append(both.select(F.lit(name).alias("report_name"), row_key, F.inline(changed)))
    return quality.union_all(changes)


def warehouse_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Builds a fresh warehouse from ``folder`` and runs the reports from it."""
    warehouse = scratch_folder(spark, "warehouse")
    build_warehouse(spark, folder, warehouse, report_only=True)
    return store_reports(spark, warehouse)


def order_mart(t: LoadedTables) -> DataFrame:
    """One row per order of any status with its buyer, lines, payments, delivery and reviews.

    Each many-to-one table is folded per order before it is joined, so no join
    repeats an order.
    """
    lines = t["purchase_lines"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("seller_id").alias("n_sellers"),
        F.sum("price").cast("decimal(20,2)").alias("items_total"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight_total"),
    )
    payments = t["payments"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("payment_value").cast("decimal(20,2)").alias("paid_total")
    )
    reviews = t.columns("reviews", ["order_id", "review_score"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("avg_review_score")
    )
    metrics = delivery.delivery_metrics(t["purchase_orders"], t["shoppers"]).select("order_id", "total_delivery_days", "is_late")
    buyers = t["shoppers"].select("customer_id", "customer_unique_id", "customer_state")
    joined = t["purchase_orders"].join(buyers, "customer_id", "left")
    for part in (lines, payments, metrics, reviews):
        joined = joined.join(part, "order_id", "left")
    counted = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return joined.select(
        "order_id", "customer_unique_id", "customer_state", "order_status",
        month_label("order_purchase_timestamp").alias("order_month"), counted("n_lines"), counted("n_sellers"),
        "items_total", "freight_total", counted("n_payments"), "paid_total", "total_delivery_days", "is_late",
        counted("n_reviews"), "avg_review_score",
    )


def order_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the order mart in a fresh folder and returns the stored table."""
    path = scratch_folder(spark, "order-mart")
    _write(order_mart(LoadedTables(spark, folder)), path)
    return spark.read.parquet(path)


def export_report_csv(spark: SparkSession, raw_folder: str, out_folder: str) -> DataFrame:
    """Writes the four reports as CSV folders (header line, quotes doubled).

    Each report replaces its folder; the returned rows count what was written,
    read back from the folder.
    """
    root = out_folder.rstrip("/")

    def write(name, job):
        (
            job(spark, raw_folder)
            .write.mode("overwrite")
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("dateFormat", "yyyy-MM-dd")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{root}/{name}")
        )

    # The four reports are independent jobs; they run side by side.
    run_concurrently([lambda n=n, j=j: write(n, j) for n, j in REPORTS.items()])
    rows = [
        Row(report_name=name, rows_written=spark.read.option("header", True).csv(f"{root}/{name}").count())
        for name in REPORTS
    ]
    return spark.createDataFrame(rows, "report_name string, rows_written long")


def export_report_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_report_csv(spark, folder, scratch_folder(spark, "reports"))


def _load_job(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return write_load(LoadedTables(spark, folder), name, scratch_folder(spark, f"load-{name}"))

    job.__name__ = f"load_{name}_job"
    job.__doc__ = f"Loads raw ``{name}`` into a fresh warehouse folder and returns the stored table."
    return job


load_shoppers_job = _load_job("shoppers")
load_merchants_job = _load_job("merchants")
load_geo_points_job = _load_job("geo_points")
load_category_translation_job = _load_job("category_translation")
load_products_job = _load_job("products")
load_purchase_orders_job = _load_job("purchase_orders")
load_purchase_lines_job = _load_job("purchase_lines")
load_payments_job = _load_job("payments")
load_reviews_job = _load_job("reviews")


# Reference SQL (DuckDB) of each load: the loaded table over the raw view.
LOAD_TABLE_SQL = {name: with_loaded([name], f"SELECT * FROM l_{name}") for name in TABLES}

ORDER_MART_SQL = with_loaded(
    ["purchase_orders", "shoppers", "purchase_lines", "payments", "reviews"],
    """SELECT o.order_id, s.customer_unique_id, s.customer_state, o.order_status,
  strftime(o.order_purchase_timestamp, '%Y-%m-01') AS order_month, coalesce(l.n, 0) AS n_lines, coalesce(l.sellers, 0) AS n_sellers,
  l.items AS items_total, l.freight AS freight_total, coalesce(p.n, 0) AS n_payments, p.paid AS paid_total,
  dm.total_delivery_days, dm.is_late, coalesce(r.n, 0) AS n_reviews, r.score AS avg_review_score
FROM l_purchase_orders o LEFT JOIN l_shoppers s ON s.customer_id = o.customer_id
LEFT JOIN (SELECT order_id, count(*) AS n, count(DISTINCT seller_id) AS sellers, CAST(sum(price) AS DECIMAL(20,2)) AS items,
  CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight FROM l_purchase_lines GROUP BY 1) l ON l.order_id = o.order_id
LEFT JOIN (SELECT order_id, count(*) AS n, CAST(sum(payment_value) AS DECIMAL(20,2)) AS paid FROM l_payments GROUP BY 1) p
  ON p.order_id = o.order_id
LEFT JOIN (SELECT order_id, count(*) AS n, avg(review_score) AS score FROM l_reviews GROUP BY 1) r ON r.order_id = o.order_id
LEFT JOIN dm ON dm.order_id = o.order_id""",
    f"dm AS ({delivery.DELIVERY_METRICS_SELECT})",
)
