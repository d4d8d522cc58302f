"""Buyers who slip away and buyers who return: movements between segments, time to
the second order, and the list of persons to win back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.staging import Staging
from emporium.operators.quality import dimension_backfill
from emporium.plans import rfm
from emporium.plans.delivery import DELIVERY_METRICS_SELECT, delivery_metrics
from emporium.plans.sales import DELIVERED, lines_with_category
from emporium.session import scratch_folder
from emporium.sources.load_sql import with_loaded
from emporium.sources.loads import LoadedTables

AT_RISK = "At Risk (Big Spenders)"


def segment_movements(snapshots: DataFrame) -> DataFrame:
    """Persons per month, segment a month earlier (NULL for new ones) and segment now, from ``rfm_monthly_snapshots``."""
    return snapshots.groupBy(
        F.date_format(F.trunc("snapshot_date", "month"), "yyyy-MM-dd").alias("month"),
        F.col("previous_segment").alias("from_segment"), F.col("customer_segment").alias("to_segment"),
    ).agg(F.count(F.lit(1)).alias("n_persons"))


def second_order_curve(orders: DataFrame, shoppers: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Share of buyers who have ordered again, per number of days since their first order.

    The share is the Kaplan-Meier estimate: a person without a second order counts as
    waiting only until today, the latest purchase of all orders. The second order is the
    earliest of those after the first one, found by two aggregates, so a person with
    very many orders is folded like all others.
    """
    place = F.struct("order_purchase_timestamp", "order_id")
    bought = (
        orders.where(F.col("order_status") == status).join(shoppers.select("customer_id", "customer_unique_id"), "customer_id")
        .select("customer_unique_id", place.alias("place"))
    )
    first = bought.groupBy("customer_unique_id").agg(F.min("place").alias("first"))
    second = bought.join(first, "customer_unique_id").where("place > first").groupBy("customer_unique_id").agg(F.min("place").alias("second"))
    today = orders.agg(F.max("order_purchase_timestamp")).scalar()
    until = F.coalesce("second.order_purchase_timestamp", today)
    waits = first.join(second, "customer_unique_id", "left").select(
        F.datediff(F.to_date(until), F.to_date("first.order_purchase_timestamp")).alias("days"), F.col("second").isNotNull().alias("returned")
    )
    # One row per number of days from here on.
    per_day = waits.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("n_returned"))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_day.withColumn("n_waiting", F.sum("n").over(longer)).where("n_returned > 0")
        .select("days", "n_waiting", "n_returned", (100 * (1 - F.product(1 - F.col("n_returned") / F.col("n_waiting")).over(shorter))).alias("returned_pct"))
    )


def at_risk_buyers(
    segments: DataFrame, paid_orders: DataFrame, metrics: DataFrame, cat_lines: DataFrame, reviews: DataFrame, segment: str = AT_RISK
) -> DataFrame:
    """Every person of ``segment`` with their favourite category and how their last order went.

    Lines and reviews are folded per order or person before they are joined, so none
    repeats a person or raises a sum.
    """
    persons = segments.where(F.col("customer_segment") == segment).select("customer_unique_id", "recency_days", "monetary_value")
    orders = paid_orders.join(persons.select("customer_unique_id"), "customer_unique_id")
    last = orders.groupBy("customer_unique_id").agg(
        F.max(F.struct("order_purchase_timestamp", "order_id", "customer_state")).alias("last")
    ).select("customer_unique_id", F.col("last.order_id").alias("last_order_id"), "last.customer_state")
    spent = (
        cat_lines.where("product_category_name_english IS NOT NULL").join(orders.select("order_id", "customer_unique_id"), "order_id")
        .groupBy("customer_unique_id", F.col("product_category_name_english").alias("name"))
        .agg(F.sum(F.coalesce("price", F.lit(0))).alias("spent"))
    )
    top = spent.groupBy("customer_unique_id").agg(F.max("spent").alias("most"), F.collect_list(F.struct("spent", "name")).alias("all")).select(
        "customer_unique_id", F.array_min(F.transform(F.filter("all", lambda c: c["spent"] == F.col("most")), lambda c: c["name"])).alias("top_category")
    )
    scores = reviews.groupBy(F.col("order_id").alias("last_order_id")).agg(F.min("review_score").alias("last_review_score"))
    late = metrics.select(F.col("order_id").alias("last_order_id"), F.col("is_late").alias("last_is_late"))
    return (
        persons.join(last, "customer_unique_id").join(top, "customer_unique_id", "left").join(late, "last_order_id", "left")
        .join(scores, "last_order_id", "left")
        .select("customer_unique_id", "customer_state", "recency_days", "monetary_value", "top_category", "last_order_id", "last_is_late", "last_review_score")
    )


def rfm_segment_movements_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_movements(rfm.rfm_monthly_snapshots_job(spark, folder))


def second_order_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    return second_order_curve(t["purchase_orders"], t["shoppers"])


def at_risk_buyers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    if not t.is_warehouse:
        t.stage(scratch_folder(spark, "repeats"), ["purchase_orders", "shoppers", "payments", "purchase_lines", "reviews"])
    # Stored once: the segments, the last orders and the favourite categories all come from them.
    paid = Staging(spark).table(rfm.paid_delivered_orders(t["purchase_orders"], t["shoppers"], t["payments"]), "paid-orders")
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_base(paid), t["purchase_orders"]))
    lookup = dimension_backfill(t["products"], t["category_translation"])
    return at_risk_buyers(
        segments, paid, delivery_metrics(t["purchase_orders"], t["shoppers"]),
        lines_with_category(t.columns("purchase_lines", ["order_id", "product_id", "price"]), t["products"], lookup), t.columns("reviews", ["order_id", "review_score"]),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views of the same names).

RFM_SEGMENT_MOVEMENTS_SQL = with_loaded(
    ["purchase_orders", "shoppers", "payments"],
    """SELECT strftime(month, '%Y-%m-01') AS month, from_segment, customer_segment AS to_segment, count(*) AS n_persons FROM (
  SELECT *, lag(customer_segment) OVER (PARTITION BY customer_unique_id ORDER BY month) AS from_segment FROM segments)
GROUP BY ALL""",
    f"""months AS (SELECT unnest(generate_series(date_trunc('month', min(order_purchase_timestamp)),
  date_trunc('month', max(order_purchase_timestamp)), INTERVAL 1 MONTH)) AS month FROM l_purchase_orders),
base AS (SELECT month, s.customer_unique_id, CAST(max(o.order_purchase_timestamp) AS DATE) AS last, count(DISTINCT o.order_id) AS frequency,
  sum(p.payment_value) AS spent FROM months JOIN l_purchase_orders o ON o.order_purchase_timestamp < month + INTERVAL 1 MONTH
  JOIN l_shoppers s ON s.customer_id = o.customer_id JOIN l_payments p ON p.order_id = o.order_id WHERE o.order_status = 'delivered' GROUP BY 1, 2),
scores AS (SELECT month, customer_unique_id, ntile(5) OVER (PARTITION BY month ORDER BY last, customer_unique_id) AS R_Score,
  ntile(5) OVER (PARTITION BY month ORDER BY frequency, customer_unique_id) AS F_Score,
  ntile(5) OVER (PARTITION BY month ORDER BY spent NULLS FIRST, customer_unique_id) AS M_Score FROM base),
segments AS (SELECT *, {rfm.SEGMENT_SQL} AS customer_segment FROM scores)""",
)

SECOND_ORDER_CURVE_SQL = with_loaded(
    ["purchase_orders", "shoppers"],
    """SELECT days, n_waiting, n_returned, 100 * (1 - product(1 - n_returned / n_waiting) OVER (ORDER BY days)) AS returned_pct FROM (
  SELECT days, CAST(sum(count(*)) OVER (ORDER BY days DESC) AS BIGINT) AS n_waiting, count(*) FILTER (second IS NOT NULL) AS n_returned
  FROM (SELECT *, CAST(date_diff('day', CAST(first AS DATE), CAST(coalesce(second, (SELECT max(order_purchase_timestamp) FROM l_purchase_orders)) AS DATE)) AS INTEGER) AS days
    FROM persons) GROUP BY days) WHERE n_returned > 0""",
    """ranked AS (SELECT s.customer_unique_id, o.order_purchase_timestamp AS ts,
  row_number() OVER (PARTITION BY s.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS n
  FROM l_purchase_orders o JOIN l_shoppers s ON s.customer_id = o.customer_id WHERE o.order_status = 'delivered'),
persons AS (SELECT customer_unique_id, max(ts) FILTER (n = 1) AS first, max(ts) FILTER (n = 2) AS second FROM ranked GROUP BY 1)""",
)

AT_RISK_BUYERS_SQL = with_loaded(
    ["purchase_orders", "shoppers", "payments", "purchase_lines", "products", "category_translation", "reviews"],
    f"""SELECT g.customer_unique_id, l.customer_state, g.recency_days, g.monetary_value, c.name AS top_category, l.order_id AS last_order_id,
  dm.is_late AS last_is_late, (SELECT min(review_score) FROM l_reviews r WHERE r.order_id = l.order_id) AS last_review_score
FROM segments g JOIN mine l ON l.customer_unique_id = g.customer_unique_id AND l.n = 1
LEFT JOIN (SELECT customer_unique_id, name FROM (SELECT m.customer_unique_id, k.product_category_name_english AS name,
    row_number() OVER (PARTITION BY m.customer_unique_id ORDER BY sum(coalesce(i.price, 0)) DESC, k.product_category_name_english) AS n
    FROM mine m JOIN l_purchase_lines i ON i.order_id = m.order_id JOIN l_products p ON p.product_id = i.product_id
    JOIN lk k ON k.product_category_name = p.product_category_name WHERE k.product_category_name_english IS NOT NULL GROUP BY 1, 2) WHERE n = 1) c
  ON c.customer_unique_id = g.customer_unique_id
LEFT JOIN dm ON dm.order_id = l.order_id WHERE g.customer_segment = '{AT_RISK}'""",
    rfm._SCORES_CTE + f""",
mine AS (SELECT s.customer_unique_id, s.customer_state, o.order_id,
  row_number() OVER (PARTITION BY s.customer_unique_id ORDER BY o.order_purchase_timestamp DESC, o.order_id DESC) AS n
  FROM l_purchase_orders o JOIN l_shoppers s ON s.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_id IN (SELECT order_id FROM l_payments)),
lk AS (SELECT product_category_name, product_category_name_english FROM l_category_translation
  UNION ALL SELECT DISTINCT product_category_name, product_category_name FROM l_products WHERE product_category_name IS NOT NULL
    AND product_category_name NOT IN (SELECT product_category_name FROM l_category_translation)),
dm AS ({DELIVERY_METRICS_SELECT})""",
)
