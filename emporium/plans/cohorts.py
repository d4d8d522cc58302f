"""Cohort retention: first-purchase month per person and activity after it.

A person is ``customer_unique_id``; one person may own several buyer records
(``customer_id``), so orders are joined to their buyer record first and then
grouped by person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.expressions import month_label, months_between_calendar, rounded_share
from emporium.operators.ranking import previous_in_order
from emporium.sources.load_sql import round_ratio_sql, with_loaded
from emporium.sources.loads import LoadedTables

DELIVERED = "delivered"
LAST_MONTH_INDEX = 5


def delivered_orders_with_person(orders: DataFrame, shoppers: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered orders joined to their buyer record; orders without one drop out."""
    return (
        orders.where(F.col("order_status") == status)
        .select("order_id", "customer_id", "order_purchase_timestamp")
        .join(shoppers.select("customer_id", "customer_unique_id"), "customer_id")
    )


def customer_cohorts(person_orders: DataFrame) -> DataFrame:
    """Month of each person's first delivered order (text ``YYYY-MM-01``)."""
    return person_orders.groupBy("customer_unique_id").agg(
        month_label(F.min("order_purchase_timestamp")).alias("cohort_month")
    )


def order_months(person_orders: DataFrame) -> DataFrame:
    """Purchase month of every delivered order with its person."""
    return person_orders.select(
        "customer_unique_id", "order_id", month_label("order_purchase_timestamp").alias("order_month")
    )


def cohort_month_index(person_orders: DataFrame) -> DataFrame:
    """Each delivered order with its person's cohort month and calendar months since.

    The first purchase per person is a partial/final aggregate (a person with
    millions of orders is folded map-side), joined back on the person.
    """
    first = person_orders.groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("_first_ts")
    )
    return person_orders.join(first, "customer_unique_id").select(
        "customer_unique_id",
        "order_id",
        month_label("_first_ts").alias("cohort_month"),
        month_label("order_purchase_timestamp").alias("order_month"),
        months_between_calendar("order_purchase_timestamp", "_first_ts").alias("month_index"),
    )


def _person_activity(indexed: DataFrame, last_index: int) -> DataFrame:
    """One row per cohort and person with a 0/1 flag per month index 0..last."""
    return indexed.groupBy("cohort_month", "customer_unique_id").agg(
        *[
            F.max(F.when(F.col("month_index") == k, 1).otherwise(0)).alias(f"_m{k}")
            for k in range(last_index + 1)
        ]
    )


def cohort_retention_matrix(indexed: DataFrame, last_index: int = LAST_MONTH_INDEX) -> DataFrame:
    """Report 3: distinct active persons per cohort in months 0 to ``last_index``.

    Distinct counting is done by grouping on (cohort, person) once and then
    summing 0/1 flags, instead of one distinct aggregate per column (which
    Spark would plan as an ``Expand`` copying every row per column).
    """
    activity = _person_activity(indexed, last_index)
    cells = [F.sum("_m0").cast("long").alias("Month_0_Total_Customers")] + [
        F.sum(f"_m{k}").cast("long").alias(f"Month_{k}") for k in range(1, last_index + 1)
    ]
    return (
        activity.where(F.col("cohort_month").isNotNull())
        .groupBy("cohort_month")
        .agg(*cells)
        .orderBy("cohort_month")
    )


def cohort_retention_rates(matrix: DataFrame, last_index: int = LAST_MONTH_INDEX) -> DataFrame:
    """The retention matrix in long form with each cell as a share of the cohort."""
    cells = ["Month_0_Total_Customers"] + [f"Month_{k}" for k in range(1, last_index + 1)]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(k).alias("month_index"), F.col(c).alias("active_customers"))
                for k, c in enumerate(cells)
            ]
        )
    ).alias("_cell")
    long = matrix.select("cohort_month", F.col("Month_0_Total_Customers").alias("cohort_size"), stacked)
    return long.select(
        "cohort_month",
        F.col("_cell.month_index").cast("int").alias("month_index"),
        "cohort_size",
        F.col("_cell.active_customers").alias("active_customers"),
        rounded_share("_cell.active_customers", "cohort_size").cast("double").alias("retention_pct"),
    )


def cohort_revenue_matrix(indexed: DataFrame, payments: DataFrame, last_index: int = LAST_MONTH_INDEX) -> DataFrame:
    """Paid amount and order count per cohort and month index 0 to ``last_index``.

    Payments are summed per order before joining, so an order's row count never
    multiplies. Every cohort gets all indexes, 0 and 0.00 when empty.
    """
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    in_range = indexed.where(F.col("month_index").between(0, last_index)).join(paid, "order_id", "left")
    cells = in_range.groupBy("cohort_month", "month_index").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("_paid").alias("revenue"),
    )
    cohorts = indexed.select("cohort_month").distinct()
    grid = cohorts.select(
        "cohort_month", F.explode(F.sequence(F.lit(0), F.lit(last_index))).alias("month_index")
    )
    return grid.join(cells, ["cohort_month", "month_index"], "left").select(
        "cohort_month",
        F.col("month_index").cast("int").alias("month_index"),
        F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


def repeat_purchase_rate(indexed: DataFrame) -> DataFrame:
    """Share of each cohort's persons with two or more distinct delivered orders."""
    per_person = indexed.groupBy("cohort_month", "customer_unique_id").agg(
        F.count_distinct("order_id").alias("_n")
    )
    return (
        per_person.groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.count_if(F.col("_n") >= 2).alias("repeat_customers"),
        )
        .withColumn(
            "repeat_rate_pct", rounded_share("repeat_customers", "cohort_size").cast("double")
        )
    )


def customer_reorder_interval(person_orders: DataFrame) -> DataFrame:
    """Calendar days between each person's consecutive delivered orders.

    The predecessor comes from ``previous_in_order`` rather than a per-person
    ``lag`` window, so one person holding a large share of all orders does
    not end up in a single task.
    """
    linked = previous_in_order(
        person_orders,
        "customer_unique_id",
        [F.col("order_purchase_timestamp").asc_nulls_first(), F.col("order_id").asc_nulls_first()],
        ["order_id", "order_purchase_timestamp"],
    )
    return linked.where(F.col("previous_order_id").isNotNull()).select(
        "customer_unique_id",
        "order_id",
        "previous_order_id",
        F.datediff(
            F.to_date("order_purchase_timestamp"), F.to_date("previous_order_purchase_timestamp")
        ).alias("days_since_previous"),
    )


# ---------------------------------------------------------------------------
# Jobs over a raw folder.


def _person_orders(spark: SparkSession, folder: str) -> tuple[LoadedTables, DataFrame]:
    t = LoadedTables(spark, folder)
    return t, delivered_orders_with_person(t["purchase_orders"], t["shoppers"])


def customer_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_cohorts(_person_orders(spark, folder)[1])


def order_months_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_months(_person_orders(spark, folder)[1])


def cohort_month_index_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_month_index(_person_orders(spark, folder)[1])


def cohort_retention_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention_matrix(cohort_month_index_job(spark, folder))


def cohort_retention_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention_rates(cohort_retention_matrix_job(spark, folder))


def cohort_revenue_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    t, person_orders = _person_orders(spark, folder)
    return cohort_revenue_matrix(cohort_month_index(person_orders), t["payments"])


def repeat_purchase_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_purchase_rate(cohort_month_index_job(spark, folder))


def customer_reorder_interval_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_reorder_interval(_person_orders(spark, folder)[1])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views of the same names).

_PO = ["purchase_orders", "shoppers"]
_PO_CTE = """po AS (SELECT o.order_id, s.customer_unique_id, o.order_purchase_timestamp
  FROM l_purchase_orders o JOIN l_shoppers s ON o.customer_id = s.customer_id
  WHERE o.order_status = 'delivered')"""
_IDX_CTE = _PO_CTE + """,
firsts AS (SELECT customer_unique_id, min(order_purchase_timestamp) AS f FROM po GROUP BY 1),
idx AS (SELECT po.customer_unique_id, po.order_id, strftime(f, '%Y-%m-01') AS cohort_month,
  strftime(po.order_purchase_timestamp, '%Y-%m-01') AS order_month,
  CAST((year(po.order_purchase_timestamp) - year(f)) * 12 + month(po.order_purchase_timestamp) - month(f) AS INTEGER) AS month_index
  FROM po JOIN firsts ON po.customer_unique_id = firsts.customer_unique_id)"""

CUSTOMER_COHORTS_SQL = with_loaded(
    _PO,
    "SELECT customer_unique_id, strftime(min(order_purchase_timestamp), '%Y-%m-01') AS cohort_month FROM po GROUP BY 1",
    _PO_CTE,
)

ORDER_MONTHS_SQL = with_loaded(
    _PO,
    "SELECT customer_unique_id, order_id, strftime(order_purchase_timestamp, '%Y-%m-01') AS order_month FROM po",
    _PO_CTE,
)

COHORT_MONTH_INDEX_SQL = with_loaded(_PO, "SELECT * FROM idx", _IDX_CTE)

COHORT_RETENTION_MATRIX_SQL = with_loaded(
    _PO,
    "SELECT cohort_month, "
    + ", ".join(
        f"count(DISTINCT CASE WHEN month_index = {k} THEN customer_unique_id END) AS "
        + ("Month_0_Total_Customers" if k == 0 else f"Month_{k}")
        for k in range(LAST_MONTH_INDEX + 1)
    )
    + " FROM idx WHERE cohort_month IS NOT NULL GROUP BY 1 ORDER BY 1",
    _IDX_CTE,
)

REPEAT_PURCHASE_RATE_SQL = with_loaded(
    _PO,
    f"""SELECT cohort_month, count(*) AS cohort_size, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
  {round_ratio_sql('count(*) FILTER (WHERE n >= 2) * 100', 'count(*)', 2)} AS repeat_rate_pct
FROM (SELECT cohort_month, customer_unique_id, count(DISTINCT order_id) AS n FROM idx GROUP BY 1, 2) GROUP BY 1""",
    _IDX_CTE,
)

CUSTOMER_REORDER_INTERVAL_SQL = with_loaded(
    _PO,
    """SELECT * FROM (SELECT customer_unique_id, order_id,
  lag(order_id) OVER w AS previous_order_id,
  CAST(date_diff('day', CAST(lag(order_purchase_timestamp) OVER w AS DATE), CAST(order_purchase_timestamp AS DATE)) AS INTEGER) AS days_since_previous
  FROM po WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id))
WHERE previous_order_id IS NOT NULL""",
    _PO_CTE,
)

_MATRIX_CTE = (
    _IDX_CTE
    + ",\nm AS (SELECT cohort_month, "
    + ", ".join(
        f"count(DISTINCT CASE WHEN month_index = {k} THEN customer_unique_id END) AS c{k}"
        for k in range(LAST_MONTH_INDEX + 1)
    )
    + " FROM idx WHERE cohort_month IS NOT NULL GROUP BY 1)"
)

COHORT_RETENTION_RATES_SQL = with_loaded(
    _PO,
    "\nUNION ALL\n".join(
        f"SELECT cohort_month, CAST({k} AS INTEGER) AS month_index, c0 AS cohort_size, c{k} AS active_customers, "
        f"{round_ratio_sql(f'c{k} * 100', 'c0', 2)} AS retention_pct FROM m"
        for k in range(LAST_MONTH_INDEX + 1)
    ),
    _MATRIX_CTE,
)

COHORT_REVENUE_MATRIX_SQL = with_loaded(
    _PO + ["payments"],
    f"""SELECT g.cohort_month, g.month_index, coalesce(c.n, 0) AS n_orders,
  CAST(coalesce(c.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT cohort_month, CAST(k AS INTEGER) AS month_index FROM idx, range(0, {LAST_MONTH_INDEX + 1}) t(k)) g
LEFT JOIN (SELECT cohort_month, month_index, count(*) AS n, sum(p.paid) AS revenue
  FROM idx LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM l_payments GROUP BY 1) p
    ON p.order_id = idx.order_id
  WHERE month_index BETWEEN 0 AND {LAST_MONTH_INDEX} GROUP BY 1, 2) c
  ON c.cohort_month = g.cohort_month AND c.month_index = g.month_index""",
    _IDX_CTE,
)
