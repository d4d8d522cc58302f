"""Seller views: per-seller scorecard and seller-to-customer state flows.

One seller may hold a tenth of all order lines. Everything here is grouped by
seller only after a map-side partial aggregate, and joins are on order ids,
which are spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.expressions import round_half_up_ratio, rounded_share
from emporium.operators.sampling import bernoulli_sample
from emporium.plans.delivery import DELIVERY_METRICS_SELECT, DELIVERY_METRICS_COLUMNS, delivery_metrics
from emporium.sources.load_sql import round_ratio_sql, with_loaded
from emporium.sources.loads import LoadedTables


def seller_performance(lines: DataFrame, metrics: DataFrame, reviews: DataFrame) -> DataFrame:
    per_seller = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("sales"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight"),
    )
    seller_orders = lines.select("seller_id", "order_id").distinct()
    delivered = seller_orders.join(metrics.select("order_id", "is_late"), "order_id", "left")
    order_stats = delivered.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("is_late").alias("n_delivered"),
        F.count_if(F.col("is_late") == 1).alias("n_late"),
    )
    scored = seller_orders.join(
        reviews.select("order_id", "review_id", "review_score"), "order_id"
    ).groupBy("seller_id").agg(
        F.sum("review_score").alias("_score_sum"), F.count("review_score").alias("_score_n")
    )
    return (
        per_seller.join(order_stats, "seller_id")
        .join(scored, "seller_id", "left")
        .select(
            "seller_id",
            "n_orders",
            "n_lines",
            "sales",
            "freight",
            "n_delivered",
            "n_late",
            rounded_share("n_late", "n_delivered").cast("double").alias("late_rate_pct"),
            round_half_up_ratio("_score_sum", "_score_n", 2).cast("double").alias("avg_review_score"),
        )
    )


def seller_customer_state_flows(metrics: DataFrame, lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Delivered orders between each seller state and customer state."""
    order_states = (
        lines.select("order_id", "seller_id")
        .join(merchants.select("seller_id", "seller_state"), "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    flows = order_states.join(
        metrics.select("order_id", "customer_state", "total_delivery_days", "is_late"), "order_id"
    )
    grouped = flows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("is_late") == 1).alias("late_orders"),
        F.sum("total_delivery_days").alias("_days"),
        F.count("total_delivery_days").alias("_n_days"),
    )
    return grouped.select(
        "seller_state",
        "customer_state",
        "n_orders",
        "late_orders",
        round_half_up_ratio("_days", "_n_days", 1).cast("double").alias("avg_delivery_days"),
    )


def seller_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    metrics = delivery_metrics(t["purchase_orders"], t["shoppers"])
    return seller_performance(t["purchase_lines"], metrics, t.columns("reviews", ["review_id", "order_id", "review_score"]))


def seller_customer_state_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    metrics = delivery_metrics(t["purchase_orders"], t["shoppers"])
    return seller_customer_state_flows(metrics, t["purchase_lines"], t["merchants"])


def sample_orders_by_state_job(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of the delivered orders of every customer state."""
    t = LoadedTables(spark, folder)
    metrics = delivery_metrics(t["purchase_orders"], t["shoppers"])
    return bernoulli_sample(metrics, ["order_id"], fraction, seed).select(DELIVERY_METRICS_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views of the same names).

_DM_TABLES = ["purchase_orders", "shoppers", "purchase_lines"]

SELLER_PERFORMANCE_SQL = with_loaded(
    _DM_TABLES + ["reviews"],
    f"""SELECT l.seller_id, o.n_orders, l.n_lines, l.sales, l.freight, o.n_delivered, o.n_late,
  {round_ratio_sql('o.n_late * 100', 'o.n_delivered', 2)} AS late_rate_pct,
  {round_ratio_sql('r.s', 'r.n', 2)} AS avg_review_score
FROM (SELECT seller_id, count(*) AS n_lines, CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS sales,
        CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight FROM l_purchase_lines GROUP BY 1) l
JOIN (SELECT so.seller_id, count(*) AS n_orders, count(dm.order_id) AS n_delivered,
        count(*) FILTER (WHERE dm.is_late = 1) AS n_late
      FROM so LEFT JOIN dm ON dm.order_id = so.order_id GROUP BY 1) o ON o.seller_id = l.seller_id
LEFT JOIN (SELECT so.seller_id, sum(rv.review_score) AS s, count(rv.review_score) AS n
      FROM so JOIN l_reviews rv ON rv.order_id = so.order_id GROUP BY 1) r ON r.seller_id = l.seller_id""",
    f"dm AS ({DELIVERY_METRICS_SELECT}),\nso AS (SELECT DISTINCT seller_id, order_id FROM l_purchase_lines)",
)

SELLER_CUSTOMER_STATE_FLOWS_SQL = with_loaded(
    _DM_TABLES + ["merchants"],
    f"""SELECT os.seller_state, dm.customer_state, count(*) AS n_orders,
  count(*) FILTER (WHERE dm.is_late = 1) AS late_orders,
  {round_ratio_sql('sum(dm.total_delivery_days)', 'count(dm.total_delivery_days)', 1)} AS avg_delivery_days
FROM (SELECT DISTINCT l.order_id, m.seller_state FROM l_purchase_lines l
      JOIN l_merchants m ON m.seller_id = l.seller_id) os
JOIN dm ON dm.order_id = os.order_id GROUP BY 1, 2""",
    f"dm AS ({DELIVERY_METRICS_SELECT})",
)
