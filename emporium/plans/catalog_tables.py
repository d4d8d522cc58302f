"""The nine tables as typed, bucketed tables of a database in the session catalog.

For analysts who write SQL. Tables that share an order are clustered by ``order_id``
into the same number of buckets when rows are inserted, so that later joins and
groupings by order read matching buckets side by side and shuffle nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.quality import union_all
from emporium.plans.warehouse import ORDER_MART_SQL, order_mart
from emporium.session import run_concurrently, scratch_folder
from emporium.sources.catalog import TABLES, TableSpec
from emporium.sources.load_sql import with_loaded
from emporium.sources.loads import LoadedTables

#: The column whose values decide a row's bucket.
CLUSTERED_BY = {
    "shoppers": "customer_id", "products": "product_id", "merchants": "seller_id",
    "purchase_orders": "order_id", "purchase_lines": "order_id", "payments": "order_id", "reviews": "order_id",
}


class CatalogTables:
    """The tables of one database, for jobs that take the loaded tables of a folder."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def columns(self, name: str, wanted: list[str]) -> DataFrame:
        return self[name].select(wanted)


def create_tables(spark: SparkSession, database: str, location: str, buckets: int) -> CatalogTables:
    """Creates the database in folder ``location`` and its nine empty tables; those that exist stay as they are."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, spec in TABLES.items():
        columns = ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in spec.columns)
        by = CLUSTERED_BY.get(name)
        clustered = f" CLUSTERED BY ({by}) INTO {buckets} BUCKETS" if by else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet{clustered}")
    return CatalogTables(spark, database)


def _insert_new(rows: DataFrame, tables: CatalogTables, spec: TableSpec, buckets: int) -> None:
    """Adds the rows whose key the table lacks; of a table without a key, those that it has fewer copies of."""
    stored = tables[spec.name]
    new = rows.join(stored.select(*spec.key), list(spec.key), "left_anti") if spec.key else rows.exceptAll(stored)
    if spec.name in CLUSTERED_BY:  # one file per bucket
        new = new.repartition(buckets, CLUSTERED_BY[spec.name])
    new.select(spec.column_names).write.insertInto(f"{tables.database}.{spec.name}")


#: Completes the lookup with every product category it lacks; the name is its own translation.
BACKFILL_SQL = """
INSERT INTO {database}.category_translation
SELECT DISTINCT product_category_name, product_category_name FROM {database}.products p
WHERE product_category_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM {database}.category_translation t WHERE t.product_category_name = p.product_category_name)
"""


def load_catalog(spark: SparkSession, folder: str, database: str, location: str, buckets: int = 200) -> CatalogTables:
    """Loads raw extracts, or a built warehouse, into the tables of ``database``; a repeated load adds nothing.

    ``buckets`` should leave each bucket of the largest table small enough for one task.
    It is fixed when the tables are created.
    """
    tables, loaded = create_tables(spark, database, location, buckets), LoadedTables(spark, folder)
    run_concurrently([lambda s=s: _insert_new(loaded[s.name], tables, s, buckets) for s in TABLES.values()])
    spark.sql(BACKFILL_SQL.format(database=database))
    return tables


def _fresh_catalog(spark: SparkSession, folder: str) -> CatalogTables:
    location = scratch_folder(spark, "catalog")
    name = location.rsplit("/", 1)[-1].replace("-", "_")
    return load_catalog(spark, folder, name, location, int(spark.conf.get("spark.sql.shuffle.partitions")))


def catalog_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of a freshly loaded database with its type, the table's rows and the column's values."""
    tables = _fresh_catalog(spark, folder)
    found = []
    for name, spec in TABLES.items():
        columns = [
            F.struct(
                F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.count(F.lit(1)).alias("n_rows"), F.count(c).alias("n_values")
            )
            for c, t in tables[name].dtypes
        ]
        found.append(tables[name].agg(F.array(*columns).alias("c")).select(F.lit(name).alias("table_name"), F.inline("c")))
    return union_all(found)


def catalog_order_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """The order mart from a freshly loaded database, whose buckets spare the shuffles by order."""
    return order_mart(_fresh_catalog(spark, folder))


CATALOG_ORDER_MART_SQL = ORDER_MART_SQL

_TYPE_NAMES = {n: {c.name: c.dtype.simpleString() for c in s.columns} for n, s in TABLES.items()}

CATALOG_TABLES_SQL = with_loaded(
    list(TABLES),
    "\nUNION ALL ".join(
        f"SELECT '{n}' AS table_name, '{c}' AS column_name, '{t}' AS data_type, count(*) AS n_rows, count({c}) AS n_values "
        f"FROM {'lookup' if n == 'category_translation' else 'l_' + n}"
        for n, types in _TYPE_NAMES.items() for c, t in types.items()
    ),
    """lookup AS (SELECT * FROM l_category_translation UNION ALL
  SELECT DISTINCT product_category_name, product_category_name FROM l_products WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM l_category_translation))""",
)
