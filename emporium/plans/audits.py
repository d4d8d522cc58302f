"""Audit jobs over a raw folder: keys, NULLs, lengths, links, rejects, contradictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators import quality
from emporium.session import scratch_folder
from emporium.sources.catalog import KEYED_TABLES, TABLES
from emporium.sources.load_sql import datetime_sql, with_loaded
from emporium.sources.loads import ORPHANS_TABLE, LoadedTables, rejects_with_positions

DELIVERED = "delivered"

# Brazil's 27 federative units, the valid two-letter state codes.
STATE_CODES = (
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO".split()
)


def primary_key_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    return quality.union_all(
        [quality.primary_key_audit(t.raw(spec.name), spec) for spec in KEYED_TABLES]
    )


def not_null_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    return quality.union_all([quality.not_null_audit(t.raw(s.name), s) for s in TABLES.values()])


def domain_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    parts = [quality.domain_audit(t.raw(s.name), s) for s in TABLES.values()]
    return quality.union_all([p for p in parts if p is not None])


def _stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def completed_lookup(t: LoadedTables, products: DataFrame | None = None) -> DataFrame:
    return quality.dimension_backfill(products or t["products"], t["category_translation"])


def dimension_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the completed lookup to a fresh folder and returns the stored table."""
    return _stored(spark, completed_lookup(LoadedTables(spark, folder)), "category-lookup")


def loaded_tables_for_links(t: LoadedTables) -> dict[str, DataFrame]:
    """The tables that links join, with the columns that links need."""
    needed: dict[str, set[str]] = {}
    for k in quality.LINKS:
        needed.setdefault(k.child_table, set()).add(k.child_column)
        needed.setdefault(k.parent_table, set()).add(k.parent_column)
    tables = {n: t.columns(n, sorted(columns)) for n, columns in needed.items() if n != "category_translation"}
    tables["category_translation"] = completed_lookup(t, tables["products"])
    return tables


def foreign_key_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orphans on each link. A warehouse keeps them up to date, so there they are only summed up."""
    t = LoadedTables(spark, folder)
    return quality.link_audit(t[ORPHANS_TABLE] if t.is_warehouse else quality.orphans(loaded_tables_for_links(t)))


def all_rejects(t: LoadedTables) -> DataFrame:
    """Every raw row the nine loads leave out, with reason, position and raw content."""
    return quality.union_all([rejects_with_positions(t.result(n)) for n in TABLES])


def load_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all rejects with their full content to a fresh folder and returns their places and reasons."""
    return _stored(spark, all_rejects(LoadedTables(spark, folder)), "rejects").select(
        "table_name", "row_position", "key_value", "reason"
    )


def geo_points_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_with_copies(LoadedTables(spark, folder)["geo_points"])


def milestone_order_audit(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders whose milestones contradict their sequence in time or their status.

    ``gap_seconds`` is the exact difference truncated toward zero to whole
    seconds, as SQL's ``TIMESTAMPDIFF(SECOND, ...)`` gives it; approval and
    carrier times may carry fractions of a second.
    """
    p, a, c, d = (
        F.col("order_purchase_timestamp"),
        F.col("order_approved_at"),
        F.col("order_delivered_carrier_date"),
        F.col("order_delivered_customer_date"),
    )

    def gap(later, earlier):
        return F.timestamp_diff("SECOND", earlier, later)

    is_delivered = F.col("order_status") == status
    checks = [
        ("approved_before_purchase", a < p, gap(a, p)),
        ("carrier_before_approval", c < a, gap(c, a)),
        ("delivered_before_carrier", d < c, gap(d, c)),
        ("delivered_without_date", is_delivered & d.isNull(), None),
        ("date_without_delivery", (~is_delivered | F.col("order_status").isNull()) & d.isNotNull(), None),
        ("no_estimate", F.col("order_estimated_delivery_date").isNull(), None),
    ]
    faults = F.filter(
        F.array(
            *[
                F.when(
                    F.coalesce(cond, F.lit(False)),
                    F.struct(
                        F.lit(name).alias("fault"),
                        (g if g is not None else F.lit(None)).cast("long").alias("gap_seconds"),
                    ),
                )
                for name, cond, g in checks
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        orders.select("order_id", "order_status", F.explode(faults).alias("_f"))
        .select("order_id", "_f.fault", "order_status", "_f.gap_seconds")
    )


def milestone_order_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return milestone_order_audit(LoadedTables(spark, folder)["purchase_orders"])


def order_value_reconciliation(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose line totals (price plus freight) differ from their payments."""
    items = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.coalesce(F.sum("price"), F.lit(0)) + F.coalesce(F.sum("freight_value"), F.lit(0)))
        .cast("decimal(21,2)")
        .alias("items_total"),
    )
    paid = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("payment_value").cast("decimal(20,2)").alias("paid_total"),
    )
    joined = (
        orders.select("order_id", "order_status")
        .join(items, "order_id", "left")
        .join(paid, "order_id", "left")
    )
    return joined.where(
        F.col("items_total").isNull()
        | F.col("paid_total").isNull()
        | (F.col("items_total") != F.col("paid_total"))
    ).select(
        "order_id",
        "order_status",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_payments", F.lit(0)).cast("long").alias("n_payments"),
        "items_total",
        "paid_total",
        (F.col("paid_total") - F.col("items_total")).cast("decimal(22,2)").alias("difference"),
    )


def order_value_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    return order_value_reconciliation(t["purchase_orders"], t["purchase_lines"], t["payments"])


def buyer_record_consolidation(shoppers: DataFrame) -> DataFrame:
    """Per person: buyer records, and distinct zips, cities and states among them."""
    return shoppers.groupBy("customer_unique_id").agg(
        F.count("customer_id").alias("n_records"),
        F.count_distinct("customer_zip_code_prefix").alias("n_zips"),
        F.count_distinct("customer_city").alias("n_cities"),
        F.count_distinct("customer_state").alias("n_states"),
    )


def buyer_record_consolidation_job(spark: SparkSession, folder: str) -> DataFrame:
    return buyer_record_consolidation(LoadedTables(spark, folder)["shoppers"])


def normalize_zip_prefix(raw):
    """Blanks removed; 1-5 digits left-padded to 5; ``ddddd-ddd`` cut to 5; else NULL."""
    z = F.regexp_replace(raw, r"\s", "")
    return (
        F.when(z.rlike(r"^[0-9]{1,5}$"), F.lpad(z, 5, "0"))
        .when(z.rlike(r"^[0-9]{5}-[0-9]+$"), F.substring(z, 1, 5))
    )


def normalize_state(raw):
    """Trimmed and upper-cased; kept only if it is one of the 27 state codes."""
    s = F.upper(F.regexp_replace(raw, r"^\s+|\s+$", ""))
    return F.when(s.isin(*STATE_CODES), s)


def normalize_customer_locations(shoppers: DataFrame) -> DataFrame:
    zip_prefix = normalize_zip_prefix(F.col("customer_zip_code_prefix"))
    state = normalize_state(F.col("customer_state"))
    return shoppers.select(
        "customer_id",
        zip_prefix.alias("zip_prefix"),
        state.alias("state"),
        (~zip_prefix.eqNullSafe(F.col("customer_zip_code_prefix"))).alias("zip_changed"),
        (~state.eqNullSafe(F.col("customer_state"))).alias("state_changed"),
    )


def normalize_customer_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_customer_locations(LoadedTables(spark, folder)["shoppers"])



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views of the same names).


def _key_sql(key: tuple[str, ...]) -> str:
    return "concat_ws('|', " + ", ".join(f"CAST({k} AS VARCHAR)" for k in key) + ")"


PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, {_key_sql(s.key)} AS key_value, count(*) AS n_rows FROM {s.name} "
    f"WHERE {' AND '.join(f'{k} IS NOT NULL' for k in s.key)} GROUP BY {', '.join(s.key)} HAVING count(*) > 1"
    for s in KEYED_TABLES
)

NOT_NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {s.name}"
    for s in TABLES.values()
    for c in s.required_columns
)

_LINK_NAMES = sorted({lk.child_table for lk in quality.LINKS} | {lk.parent_table for lk in quality.LINKS})
FOREIGN_KEY_AUDIT_SQL = with_loaded(
    _LINK_NAMES,
    "\nUNION ALL\n".join(
        f"SELECT '{lk.child_table}' AS child_table, '{lk.child_column}' AS child_column, "
        f"'{lk.parent_table}' AS parent_table, '{lk.parent_column}' AS parent_column, "
        f"count(*) AS n_orphans, count(DISTINCT c.{lk.child_column}) AS n_distinct_orphans, count(*) = 0 AS passed "
        f"FROM l_{lk.child_table} c WHERE c.{lk.child_column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {'lk' if lk.parent_table == 'category_translation' else 'l_' + lk.parent_table} p "
        f"WHERE p.{lk.parent_column} = c.{lk.child_column})"
        for lk in quality.LINKS
    ),
    """lk AS (SELECT product_category_name FROM l_category_translation
  UNION SELECT product_category_name FROM l_products WHERE product_category_name IS NOT NULL)""",
)

ORDER_VALUE_RECONCILIATION_SQL = with_loaded(
    ["purchase_orders", "purchase_lines", "payments"],
    """SELECT o.order_id, o.order_status, coalesce(i.n_lines, 0) AS n_lines, coalesce(p.n_payments, 0) AS n_payments,
  i.items_total, p.paid_total, CAST(p.paid_total - i.items_total AS DECIMAL(22,2)) AS difference
FROM l_purchase_orders o
LEFT JOIN (SELECT order_id, count(*) AS n_lines,
  CAST(coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS DECIMAL(21,2)) AS items_total
  FROM l_purchase_lines GROUP BY 1) i ON i.order_id = o.order_id
LEFT JOIN (SELECT order_id, count(*) AS n_payments, CAST(sum(payment_value) AS DECIMAL(20,2)) AS paid_total
  FROM l_payments GROUP BY 1) p ON p.order_id = o.order_id
WHERE i.items_total IS NULL OR p.paid_total IS NULL OR i.items_total <> p.paid_total""",
)

BUYER_RECORD_CONSOLIDATION_SQL = with_loaded(
    ["shoppers"],
    """SELECT customer_unique_id, count(customer_id) AS n_records,
  count(DISTINCT customer_zip_code_prefix) AS n_zips, count(DISTINCT customer_city) AS n_cities,
  count(DISTINCT customer_state) AS n_states
FROM l_shoppers GROUP BY 1""",
)

# Gaps are whole seconds of the exact difference, truncated toward zero
# (milestones may carry fractions of a second).
_FAULTS_SQL = [
    ("approved_before_purchase", "order_approved_at < order_purchase_timestamp",
     "trunc((epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 1000000.0)"),
    ("carrier_before_approval", "order_delivered_carrier_date < order_approved_at",
     "trunc((epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 1000000.0)"),
    ("delivered_before_carrier", "order_delivered_customer_date < order_delivered_carrier_date",
     "trunc((epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 1000000.0)"),
    ("delivered_without_date", "order_status = 'delivered' AND order_delivered_customer_date IS NULL", "NULL"),
    ("date_without_delivery", "order_status <> 'delivered' AND order_delivered_customer_date IS NOT NULL", "NULL"),
    ("no_estimate", "order_estimated_delivery_date IS NULL", "NULL"),
]

MILESTONE_ORDER_AUDIT_SQL = with_loaded(
    ["purchase_orders"],
    "\nUNION ALL\n".join(
        f"SELECT order_id, '{name}' AS fault, order_status, CAST({gap} AS BIGINT) AS gap_seconds "
        f"FROM l_purchase_orders WHERE {cond}"
        for name, cond, gap in _FAULTS_SQL
    ),
)

_ZIP_SQL = "regexp_replace(customer_zip_code_prefix, '\\s', '', 'g')"
_STATE_SQL = "upper(regexp_replace(customer_state, '^\\s+|\\s+$', '', 'g'))"
_STATE_LIST_SQL = ", ".join(f"'{s}'" for s in STATE_CODES)

NORMALIZE_CUSTOMER_LOCATIONS_SQL = with_loaded(
    ["shoppers"],
    f"""SELECT customer_id, zip_prefix, state,
  zip_prefix IS DISTINCT FROM customer_zip_code_prefix AS zip_changed,
  state IS DISTINCT FROM customer_state AS state_changed
FROM (SELECT customer_id, customer_zip_code_prefix, customer_state,
  CASE WHEN regexp_full_match({_ZIP_SQL}, '[0-9]{{1,5}}') THEN lpad({_ZIP_SQL}, 5, '0')
       WHEN regexp_full_match({_ZIP_SQL}, '[0-9]{{5}}-[0-9]+') THEN substr({_ZIP_SQL}, 1, 5) END AS zip_prefix,
  CASE WHEN {_STATE_SQL} IN ({_STATE_LIST_SQL}) THEN {_STATE_SQL} END AS state
  FROM l_shoppers)""",
)

GEO_POINTS_DISTINCT_SQL = with_loaded(
    ["geo_points"],
    """SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
  geolocation_state, count(*) AS n_copies FROM l_geo_points GROUP BY ALL""",
)

DIMENSION_BACKFILL_SQL = with_loaded(
    ["products", "category_translation"],
    """SELECT product_category_name, product_category_name_english FROM l_category_translation
UNION ALL
SELECT DISTINCT product_category_name, product_category_name FROM l_products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM l_category_translation)""",
)


def _domain_sql(spec) -> list[str]:
    out = []
    for c in spec.columns:
        if c.max_length is not None:
            limit, bad = c.max_length, f"length({c.name}) > {c.max_length}"
        elif isinstance(c.dtype, T.DecimalType):
            p, s = c.dtype.precision, c.dtype.scale
            limit, bad = p, f"abs(CAST({c.name} AS DECIMAL(38,10))) >= {10 ** (p - s)}"
        else:
            continue
        out.append(
            f"SELECT '{spec.name}' AS table_name, '{c.name}' AS column_name, CAST({limit} AS INTEGER) AS max_length, "
            f"count(*) FILTER (WHERE {bad}) AS n_invalid FROM {spec.name}"
        )
    return out


DOMAIN_AUDIT_SQL = "\nUNION ALL\n".join(q for spec in TABLES.values() for q in _domain_sql(spec))


def _rejects_sql(spec) -> str:
    raw = f"(SELECT *, row_number() OVER () - 1 AS _pos FROM {spec.name})"
    has_null = " OR ".join(f"{c} IS NULL" for c in spec.required_columns) or "FALSE"
    if spec.key:
        any_key_null = " OR ".join(f"{k} IS NULL" for k in spec.key)
        key = f"CASE WHEN {any_key_null} THEN NULL ELSE {_key_sql(spec.key)} END"
    else:
        key = "CAST(NULL AS VARCHAR)"
    head = f"SELECT '{spec.name}' AS table_name, CAST(_pos AS BIGINT) AS row_position, {key} AS key_value"
    parts = [f"{head}, 'null_required' AS reason FROM {raw} WHERE {has_null}"]
    if spec.key:
        ranked = (
            f"(SELECT *, row_number() OVER (PARTITION BY {', '.join(spec.key)} ORDER BY _pos) AS _rn "
            f"FROM {raw} WHERE NOT ({has_null}))"
        )
        parts.append(f"{head}, 'duplicate_key' AS reason FROM {ranked} WHERE _rn > 1")
        if spec.name == "reviews":
            bad_date = datetime_sql("NULLIF(review_creation_date, '')") + " IS NULL"
            parts.append(f"{head}, 'invalid_date' AS reason FROM {ranked} WHERE _rn = 1 AND {bad_date}")
    return "\nUNION ALL\n".join(parts)


LOAD_REJECTS_SQL = "\nUNION ALL\n".join(_rejects_sql(spec) for spec in TABLES.values())
