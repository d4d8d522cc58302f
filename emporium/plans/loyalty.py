"""What brings buyers back or drives them away: late deliveries and their causes,
complaints per category, repeat buyers per seller, and the price of freight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.expressions import round_half_up_ratio, rounded_share
from emporium.operators.quality import dimension_backfill
from emporium.plans.delivery import DELIVERY_METRICS_SELECT, delivery_metrics
from emporium.plans.sales import DELIVERED, delivered_lines, lines_with_category
from emporium.sources.load_sql import round_ratio_sql, with_loaded
from emporium.sources.loads import LoadedTables


def late_first_delivery_churn(metrics: DataFrame) -> DataFrame:
    """Share of persons who bought again after their first delivery, by whether that came late.

    ``metrics`` is ``delivery_metrics`` with ``customer_unique_id``. The first order is the
    earliest purchase, then the smallest id. One aggregate per person finds it together with
    the latest purchase, so no order is joined with another.
    """
    first = F.min(
        F.struct("order_purchase_timestamp", "order_id", "order_delivered_customer_date", "customer_state", "is_late")
    )
    persons = metrics.groupBy("customer_unique_id").agg(
        first.alias("first"), F.max("order_purchase_timestamp").alias("last"), F.count(F.lit(1)).alias("n")
    )
    returned = (F.col("n") > 1) & (F.col("last") > F.col("first.order_delivered_customer_date"))
    return (
        persons.groupBy("first.customer_state", "first.is_late")
        .agg(F.count(F.lit(1)).alias("n_persons"), F.count_if(returned).alias("n_returned"))
        .withColumn("return_rate_pct", rounded_share("n_returned", "n_persons").cast("double"))
    )


def late_delivery_causes(metrics: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Late orders per customer state, by who caused it: the seller handed over after the
    latest shipping limit of the order's lines, or else the carrier was slow."""
    limits = lines.groupBy("order_id").agg(F.max("shipping_limit_date").alias("limit"))
    late = (
        metrics.where("is_late = 1").select("order_id", "customer_state")
        .join(orders.select("order_id", F.col("order_delivered_carrier_date").alias("handed")), "order_id")
        .join(limits, "order_id", "left")
    )
    return (
        late.groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("late_orders"),
            F.count_if(F.col("handed") > F.col("limit")).alias("seller_late"),
            F.count_if(F.col("handed") <= F.col("limit")).alias("carrier_late"),
            F.count_if(F.col("handed").isNull() | F.col("limit").isNull()).alias("unknown"),
        )
        .withColumn(
            "carrier_share_pct", rounded_share("carrier_late", F.col("seller_late") + F.col("carrier_late")).cast("double")
        )
    )


def order_review_sentiment_by_category(reviews: DataFrame, cat_lines: DataFrame) -> DataFrame:
    """Mean score and share of scores up to 2 per category; a review counts once in each category of its order."""
    categories = cat_lines.select("order_id", "product_category_name_english").distinct()
    return (
        reviews.where("review_score IS NOT NULL").select("order_id", "review_score")
        .join(categories, "order_id")
        .groupBy("product_category_name_english")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"), F.sum("review_score").alias("total"),
            F.count_if(F.col("review_score") <= 2).alias("n_low"),
        )
        .select(
            "product_category_name_english", "n_reviews",
            round_half_up_ratio("total", "n_reviews", 2).cast("double").alias("avg_score"), "n_low",
            rounded_share("n_low", "n_reviews").cast("double").alias("low_share_pct"),
        )
    )


def seller_repeat_buyer_share(lines: DataFrame, orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per seller, how many persons bought from them, and how many in two or more orders."""
    buyers = (
        orders.where(F.col("order_status") == DELIVERED).select("order_id", "customer_id")
        .join(shoppers.select("customer_id", "customer_unique_id"), "customer_id")
    )
    return (
        lines.select("seller_id", "order_id").distinct()
        .join(buyers, "order_id")
        .groupBy("seller_id", "customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("n_buyers"), F.count_if(F.col("n") > 1).alias("n_repeat_buyers"))
        .withColumn("repeat_share_pct", rounded_share("n_repeat_buyers", "n_buyers").cast("double"))
    )


def state_freight_per_kg(
    lines: DataFrame, orders: DataFrame, shoppers: DataFrame, merchants: DataFrame, products: DataFrame
) -> DataFrame:
    """Freight over product weight between seller and customer states, from both sums; weightless lines drop out."""
    buyers = (
        orders.where(F.col("order_status") == DELIVERED).select("order_id", "customer_id")
        .join(shoppers.select("customer_id", "customer_state"), "customer_id")
    )
    return (
        lines.select("order_id", "product_id", "seller_id", "freight_value")
        .join(products.where("product_weight_g > 0").select("product_id", "product_weight_g"), "product_id")
        .join(merchants.select("seller_id", "seller_state"), "seller_id")
        .join(buyers, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum("freight_value").cast("decimal(20,2)").alias("freight"),
            F.sum("product_weight_g").alias("weight_g"),
        )
        .withColumn("freight_per_kg", F.col("freight").cast("double") * 1000 / F.col("weight_g"))
    )


def late_first_delivery_churn_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    return late_first_delivery_churn(delivery_metrics(t["purchase_orders"], t["shoppers"], extra=("customer_unique_id",)))


def late_delivery_causes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    metrics = delivery_metrics(t["purchase_orders"], t["shoppers"])
    return late_delivery_causes(metrics, t["purchase_orders"], t["purchase_lines"])


def order_review_sentiment_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    lookup = dimension_backfill(t["products"], t["category_translation"])
    lines = lines_with_category(delivered_lines(t["purchase_lines"], t["purchase_orders"]), t["products"], lookup)
    return order_review_sentiment_by_category(t.columns("reviews", ["order_id", "review_score"]), lines)


def seller_repeat_buyer_share_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    return seller_repeat_buyer_share(t["purchase_lines"], t["purchase_orders"], t["shoppers"])


def state_freight_per_kg_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    return state_freight_per_kg(t["purchase_lines"], t["purchase_orders"], t["shoppers"], t["merchants"], t["products"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views of the same names).

LATE_FIRST_DELIVERY_CHURN_SQL = with_loaded(
    ["purchase_orders", "shoppers"],
    f"""SELECT f.customer_state, f.is_late, count(*) AS n_persons, count(*) FILTER (WHERE back) AS n_returned,
  {round_ratio_sql('count(*) FILTER (WHERE back) * 100', 'count(*)', 2)} AS return_rate_pct
FROM (SELECT *, EXISTS (SELECT 1 FROM dm o WHERE o.person = f.person AND o.order_id <> f.order_id
    AND o.order_purchase_timestamp > f.order_delivered_customer_date) AS back
  FROM (SELECT *, row_number() OVER (PARTITION BY person ORDER BY order_purchase_timestamp, order_id) AS rn FROM dm) f
  WHERE rn = 1) f GROUP BY 1, 2""",
    "dm AS (" + DELIVERY_METRICS_SELECT.replace("SELECT o.order_id,", "SELECT s.customer_unique_id AS person, o.order_id,") + ")",
)

LATE_DELIVERY_CAUSES_SQL = with_loaded(
    ["purchase_orders", "shoppers", "purchase_lines"],
    f"""SELECT customer_state, count(*) AS late_orders, count(*) FILTER (WHERE cause = 's') AS seller_late,
  count(*) FILTER (WHERE cause = 'c') AS carrier_late, count(*) FILTER (WHERE cause = 'u') AS "unknown",
  {round_ratio_sql("count(*) FILTER (WHERE cause = 'c') * 100", "count(*) FILTER (WHERE cause <> 'u')", 2)} AS carrier_share_pct
FROM (SELECT dm.customer_state, CASE WHEN o.order_delivered_carrier_date IS NULL OR l.deadline IS NULL THEN 'u'
    WHEN o.order_delivered_carrier_date > l.deadline THEN 's' ELSE 'c' END AS cause
  FROM dm JOIN l_purchase_orders o ON o.order_id = dm.order_id
  LEFT JOIN (SELECT order_id, max(shipping_limit_date) AS deadline FROM l_purchase_lines GROUP BY 1) l ON l.order_id = dm.order_id
  WHERE dm.is_late = 1) GROUP BY 1""",
    f"dm AS ({DELIVERY_METRICS_SELECT})",
)

ORDER_REVIEW_SENTIMENT_BY_CATEGORY_SQL = with_loaded(
    ["purchase_orders", "purchase_lines", "products", "category_translation", "reviews"],
    f"""SELECT category AS product_category_name_english, count(*) AS n_reviews,
  {round_ratio_sql('sum(review_score)', 'count(*)', 2)} AS avg_score, count(*) FILTER (WHERE review_score <= 2) AS n_low,
  {round_ratio_sql('count(*) FILTER (WHERE review_score <= 2) * 100', 'count(*)', 2)} AS low_share_pct
FROM l_reviews r JOIN (SELECT DISTINCT l.order_id,
    coalesce(c.product_category_name_english, p.product_category_name) AS category
  FROM l_purchase_lines l JOIN l_purchase_orders o ON o.order_id = l.order_id AND o.order_status = 'delivered'
  LEFT JOIN l_products p ON p.product_id = l.product_id
  LEFT JOIN l_category_translation c ON c.product_category_name = p.product_category_name) oc ON oc.order_id = r.order_id
WHERE review_score IS NOT NULL GROUP BY 1""",
)

SELLER_REPEAT_BUYER_SHARE_SQL = with_loaded(
    ["purchase_orders", "shoppers", "purchase_lines"],
    f"""SELECT seller_id, count(*) AS n_buyers, count(*) FILTER (WHERE n > 1) AS n_repeat_buyers,
  {round_ratio_sql('count(*) FILTER (WHERE n > 1) * 100', 'count(*)', 2)} AS repeat_share_pct
FROM (SELECT l.seller_id, s.customer_unique_id, count(DISTINCT l.order_id) AS n FROM l_purchase_lines l
  JOIN l_purchase_orders o ON o.order_id = l.order_id AND o.order_status = 'delivered'
  JOIN l_shoppers s ON s.customer_id = o.customer_id GROUP BY 1, 2) GROUP BY 1""",
)

STATE_FREIGHT_PER_KG_SQL = with_loaded(
    ["purchase_orders", "shoppers", "purchase_lines", "merchants", "products"],
    """SELECT m.seller_state, s.customer_state, count(*) AS n_lines, CAST(sum(l.freight_value) AS DECIMAL(20,2)) AS freight,
  CAST(sum(p.product_weight_g) AS BIGINT) AS weight_g,
  CAST(sum(l.freight_value) AS DOUBLE) * 1000 / sum(p.product_weight_g) AS freight_per_kg
FROM l_purchase_lines l JOIN l_purchase_orders o ON o.order_id = l.order_id AND o.order_status = 'delivered'
JOIN l_shoppers s ON s.customer_id = o.customer_id JOIN l_merchants m ON m.seller_id = l.seller_id
JOIN l_products p ON p.product_id = l.product_id AND p.product_weight_g > 0 GROUP BY 1, 2""",
)
