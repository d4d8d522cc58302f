"""Data-quality audits and the category backfill, as jobs over tables.

A relational database checks keys and links on every write; here the same
rules run as a few aggregates over whole tables, reporting every fault
instead of stopping at the first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.expressions import key_text
from emporium.sources.catalog import LINKS, Link, TableSpec


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_audit(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values held by two or more raw rows; rows with a NULL key part are skipped."""
    no_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.key])
    return (
        raw.where(no_null)
        .groupBy(*spec.key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(
            F.lit(spec.name).alias("table_name"),
            key_text(*spec.key).alias("key_value"),
            "n_rows",
        )
    )


def not_null_audit(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """NULL count of every required column, in one aggregate over the table."""
    cols = spec.required_columns
    row = raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("n_null"))
                for i, c in enumerate(cols)
            ]
        )
    ).alias("_c")
    return row.select(F.lit(spec.name).alias("table_name"), "n_rows", cells).select(
        "table_name", "_c.column_name", "n_rows", "_c.n_null"
    )


def domain_audit(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Values longer than a declared text length, or too wide for a declared decimal.

    Text length is counted in Unicode code points. For a decimal column the
    reported limit is its declared precision; a value fails when its integer
    part has more digits than the precision leaves room for.
    """
    checks = []
    for c in spec.columns:
        if c.max_length is not None:
            bad = F.count_if(F.length(F.col(c.name)) > c.max_length)
            checks.append((c.name, c.max_length, bad))
        elif isinstance(c.dtype, T.DecimalType):
            p, s = c.dtype.precision, c.dtype.scale
            value = F.col(c.name).cast("decimal(38,10)")
            bad = F.count_if(F.abs(value) >= F.lit(10 ** (p - s)))
            checks.append((c.name, p, bad))
    if not checks:
        return None
    row = raw.agg(*[b.alias(f"_bad_{i}") for i, (_, _, b) in enumerate(checks)])
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.lit(limit).cast("int").alias("max_length"),
                    F.col(f"_bad_{i}").alias("n_invalid"),
                )
                for i, (name, limit, _) in enumerate(checks)
            ]
        )
    ).alias("_c")
    return row.select(F.lit(spec.name).alias("table_name"), cells).select(
        "table_name", "_c.column_name", "_c.max_length", "_c.n_invalid"
    )


def orphan_values(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """``value`` and ``n_rows`` of each non-NULL value in ``child`` that has no parent key.

    The child side is first folded to one row per distinct value with its row
    count, so a value held by a large share of the rows (a busy seller) costs
    one row in the anti join.
    """
    values = (
        child.where(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return values.join(parent.select(F.col(parent_column).alias("value")).distinct(), "value", "left_anti")


def _of_link(df: DataFrame, link: Link) -> DataFrame:
    return df.select(F.lit(link.child_table).alias("child_table"), F.lit(link.child_column).alias("child_column"), "value", "n_rows")


def orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphans on each of the seven links, one row per link and value; ``tables`` maps table name to loaded rows.

    ``tables['category_translation']`` should be the completed lookup.
    """
    return union_all([
        _of_link(orphan_values(tables[k.child_table], k.child_column, tables[k.parent_table], k.parent_column), k) for k in LINKS
    ])


def updated_orphans(stored: DataFrame, added: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    """``orphans(tables)``, from those ``stored`` before the rows ``added`` joined the tables.

    Added parents take their children off the list, and only added children are looked
    up among all parents. So the work depends on the delivery and the orphans so far,
    but for the parents' key columns.
    """
    parts = []
    for k in LINKS:
        own = stored.where((F.col("child_table") == k.child_table) & (F.col("child_column") == k.child_column))
        arrived = added[k.parent_table].select(F.col(k.parent_column).alias("value"))
        parts.append(own.join(arrived, "value", "left_anti").select(stored.columns))
        parts.append(_of_link(orphan_values(added[k.child_table], k.child_column, tables[k.parent_table], k.parent_column), k))
    return union_all(parts).groupBy("child_table", "child_column", "value").agg(F.sum("n_rows").alias("n_rows"))


def every_link(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(k.child_table, k.child_column, k.parent_table, k.parent_column) for k in LINKS],
        "child_table string, child_column string, parent_table string, parent_column string",
    )


def link_audit(found: DataFrame) -> DataFrame:
    """One row per link with its number of orphans, from the result of ``orphans``."""
    counts = found.groupBy("child_table", "child_column").agg(
        F.sum("n_rows").alias("n_orphans"), F.count(F.lit(1)).alias("n_distinct_orphans")
    )
    audit = every_link(found.sparkSession).join(F.broadcast(counts), ["child_table", "child_column"], "left").fillna(0)
    return audit.select(
        "child_table", "child_column", "parent_table", "parent_column", "n_orphans", "n_distinct_orphans",
        (F.col("n_orphans") == 0).alias("passed"),
    )


def link_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a delivery did to each link, from the orphans before and after it.

    ``resolved`` orphans found their parent; ``orphans_added`` came with the delivery.
    """
    key = ["child_table", "child_column", "value"]
    both = before.withColumnRenamed("n_rows", "n_before").join(after.withColumnRenamed("n_rows", "n_after"), key, "full_outer")
    n_before, n_after = F.coalesce("n_before", F.lit(0)), F.coalesce("n_after", F.lit(0))
    counts = both.groupBy(*key[:2]).agg(
        F.sum(n_before).alias("orphans_first"), F.sum(F.when(n_after == 0, n_before)).alias("resolved"),
        F.sum(F.when(n_after > 0, n_after - n_before)).alias("orphans_added"), F.sum(n_after).alias("orphans_now"),
    )
    links = every_link(before.sparkSession).select(key[:2])
    return links.join(F.broadcast(counts), key[:2], "left").fillna(0)


def dimension_backfill(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """The category lookup plus one row per product category it lacks.

    A missing name is its own translation. Matching is exact text, so the
    result is idempotent: a second run finds nothing to add.
    """
    used = (
        products.where(F.col("product_category_name").isNotNull())
        .select("product_category_name")
        .distinct()
    )
    missing = used.join(lookup.select("product_category_name"), "product_category_name", "left_anti")
    added = missing.select(
        "product_category_name", F.col("product_category_name").alias("product_category_name_english")
    )
    return lookup.select("product_category_name", "product_category_name_english").unionByName(added)


def distinct_with_copies(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns, with the number of copies.

    Grouping treats NULLs as equal, and the count folds map-side.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))
