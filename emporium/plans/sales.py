"""Sales views: revenue by month and category, best sellers, payments, baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.expressions import month_label, round_half_up_ratio, rounded_share
from emporium.operators.quality import dimension_backfill
from emporium.operators.topk import top_k_per_group
from emporium.sources.load_sql import round_ratio_sql, with_loaded
from emporium.sources.loads import LoadedTables

DELIVERED = "delivered"


def lines_with_category(lines: DataFrame, products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each line with the English name of its product's category.

    A missing product or a product without category gives NULL. Products and
    the lookup are dimensions; Spark broadcasts them when their measured size
    is under the broadcast threshold and shuffles otherwise.
    """
    named = products.select("product_id", "product_category_name").join(
        lookup.select("product_category_name", "product_category_name_english"),
        "product_category_name",
        "left",
    )
    return lines.join(named.select("product_id", "product_category_name_english"), "product_id", "left")


def delivered_lines(lines: DataFrame, orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    delivered = orders.where(F.col("order_status") == status).select("order_id")
    return lines.join(delivered, "order_id", "left_semi")


def category_revenue(cat_lines: DataFrame) -> DataFrame:
    return cat_lines.groupBy("product_category_name_english").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("product_id").alias("n_products"),
        F.sum("price").cast("decimal(20,2)").alias("sales"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight"),
    )


def top_products_by_category(cat_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products of each category (sales, then product id)."""
    per_product = (
        cat_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_category_name_english", "product_id")
        .agg(
            F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("sales"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )
    ranked = top_k_per_group(
        per_product,
        ["product_category_name_english"],
        [F.col("sales").desc(), F.col("product_id").asc()],
        k,
        rank_col="product_rank",
        identity=["product_id"],
    )
    return ranked.select(
        "product_category_name_english",
        F.col("product_rank").cast("int").alias("product_rank"),
        "product_id",
        "sales",
        "n_lines",
    )


def basket_category_pairs(cat_lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Category pairs bought together, with support and lift.

    Each order becomes its sorted set of distinct categories (bounded by the
    size of the category lookup, and folded map-side even for a huge order).
    Orders with the same set are then counted together, so pairs are
    generated once per distinct set, weighted by its number of orders, with
    array functions inside the JVM and no self-join. Sets are sorted in exact
    text order, so each pair comes out once with ``category_a < category_b``.
    """
    baskets = (
        cat_lines.where(F.col("product_category_name_english").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_category_name_english")).alias("_set"))
    )
    patterns = baskets.groupBy("_set").agg(F.count(F.lit(1)).alias("_n"))
    # A scalar subquery: the number of baskets, never brought to the driver.
    total = patterns.agg(F.sum("_n")).scalar()
    per_category = patterns.select(F.explode("_set").alias("category"), "_n").groupBy("category").agg(
        F.sum("_n").alias("_n_cat")
    )
    last = F.size("_set") - 1
    pair_list = F.flatten(
        F.transform(
            F.sequence(F.lit(0), last - 1),
            lambda i: F.transform(
                F.sequence(i + 1, last),
                lambda j: F.struct(
                    F.element_at("_set", i + 1).alias("category_a"),
                    F.element_at("_set", j + 1).alias("category_b"),
                ),
            ),
        )
    )
    pairs = (
        patterns.where(F.size("_set") >= 2)
        .select(F.explode(pair_list).alias("_p"), "_n")
        .groupBy("_p.category_a", "_p.category_b")
        .agg(F.sum("_n").cast("long").alias("n_orders"))
        .where(F.col("n_orders") >= min_orders)
    )
    share_a = per_category.select(F.col("category").alias("category_a"), F.col("_n_cat").alias("_na"))
    share_b = per_category.select(F.col("category").alias("category_b"), F.col("_n_cat").alias("_nb"))
    joined = pairs.join(share_a, "category_a").join(share_b, "category_b")
    support = F.col("n_orders") / total
    # As doubles: products of counts can pass the range of a long.
    lift = F.col("n_orders").cast("double") * total / (F.col("_na").cast("double") * F.col("_nb"))
    return joined.select(
        "category_a",
        "category_b",
        "n_orders",
        support.cast("double").alias("support"),
        lift.cast("double").alias("lift"),
    )


def freight_share_by_category(cat_lines: DataFrame) -> DataFrame:
    priced = cat_lines.where(F.col("price").isNotNull() & (F.col("price") != 0))
    return priced.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("freight_value").cast("double") / F.sum("price").cast("double")).alias("freight_ratio"),
        F.avg(F.col("freight_value").cast("double") / F.col("price").cast("double")).alias(
            "mean_line_ratio"
        ),
        F.count_if(F.col("freight_value") == 0).alias("zero_freight_lines"),
    )


def payment_type_mix(payments: DataFrame) -> DataFrame:
    grouped = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("payment_value").cast("decimal(20,2)").alias("amount"),
        F.sum("payment_installments").alias("_inst"),
        F.count("payment_installments").alias("_n_inst"),
        F.count_if(F.col("payment_installments") == 0).alias("zero_installments"),
    )
    # One row per payment type: the grand total is a window over a tiny result.
    everything = F.sum("amount").over(Window.partitionBy())
    return grouped.select(
        "payment_type",
        "n_payments",
        "n_orders",
        "amount",
        round_half_up_ratio("_inst", "_n_inst", 2).cast("double").alias("avg_installments"),
        "zero_installments",
        round_half_up_ratio(F.col("amount") * 100, everything, 2, 2, 2)
        .cast("double")
        .alias("share_of_amount_pct"),
    )


def order_status_funnel(orders: DataFrame) -> DataFrame:
    grouped = orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("order_approved_at").alias("with_approval"),
        F.count("order_delivered_carrier_date").alias("with_carrier"),
        F.count("order_delivered_customer_date").alias("with_delivery"),
    )
    everything = F.sum("n_orders").over(Window.partitionBy())
    return grouped.select(
        "*", rounded_share(F.col("n_orders"), everything).cast("double").alias("share_pct")
    )


def monthly_revenue(orders: DataFrame, shoppers: DataFrame, payments: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders, persons, paid amount and mean order value per purchase month."""
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    base = (
        orders.where(F.col("order_status") == status)
        .select("order_id", "customer_id", "order_purchase_timestamp")
        .join(shoppers.select("customer_id", "customer_unique_id"), "customer_id")
        .join(paid.withColumn("_has_payment", F.lit(1)), "order_id", "left")
    )
    grouped = base.groupBy(month_label("order_purchase_timestamp").alias("order_month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("customer_unique_id").alias("n_customers"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.count("_has_payment").alias("_n_paid"),
    )
    return grouped.select(
        "order_month",
        "n_orders",
        "n_customers",
        "revenue",
        round_half_up_ratio("revenue", "_n_paid", 2, numerator_scale=2).cast("double").alias(
            "avg_order_value"
        ),
    )


def approx_distinct_buyers_by_month(orders: DataFrame, shoppers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons per purchase month from a HyperLogLog++ sketch.

    The sketch is mergeable, so it aggregates partially in every task and
    needs no per-person shuffle; ``rsd`` is its relative standard deviation.
    """
    joined = orders.select("customer_id", "order_purchase_timestamp").join(
        shoppers.select("customer_id", "customer_unique_id"), "customer_id"
    )
    return joined.groupBy(month_label("order_purchase_timestamp").alias("order_month")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("long").alias("approx_customers"),
        F.count(F.lit(1)).alias("exact_orders"),
    )


def weekly_order_heatmap(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders per weekday (1 Monday .. 7 Sunday) and hour of purchase."""
    ts = F.col("order_purchase_timestamp")
    return (
        orders.where(ts.isNotNull())
        .groupBy(
            (F.weekday(ts) + 1).cast("int").alias("day_of_week"), F.hour(ts).cast("int").alias("hour")
        )
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if(F.col("order_status") == status).alias("n_delivered"),
        )
    )


def approval_delay_by_payment_type(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Hours from purchase to approval, per type of the order's first payment."""
    first_type = payments.groupBy("order_id").agg(
        F.min_by("payment_type", "payment_sequential").alias("payment_type")
    )
    micros = F.timestamp_diff("MICROSECOND", "order_purchase_timestamp", "order_approved_at")
    approved = (
        orders.where(F.col("order_approved_at").isNotNull())
        .select("order_id", micros.alias("_us"))
        .join(first_type, "order_id", "left")
    )
    grouped = approved.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("_us").alias("_sum_us"),
        F.count("_us").alias("_n_us"),
        F.count_if(F.col("_us") > 24 * 3600 * 1_000_000).alias("over_24h"),
        F.count_if(F.col("_us") < 0).alias("negative"),
    )
    return grouped.select(
        "payment_type",
        "n_orders",
        round_half_up_ratio("_sum_us", F.col("_n_us") * 3_600_000_000, 2).cast("double").alias(
            "avg_hours"
        ),
        "over_24h",
        "negative",
    )


# ---------------------------------------------------------------------------
# Jobs over a raw folder.


def _category_lines(t: LoadedTables, delivered_only: bool = True) -> DataFrame:
    lookup = dimension_backfill(t["products"], t["category_translation"])
    lines = t["purchase_lines"]
    if delivered_only:
        lines = delivered_lines(lines, t["purchase_orders"])
    return lines_with_category(lines, t["products"], lookup)


def category_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_revenue(_category_lines(LoadedTables(spark, folder)))


def top_products_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_by_category(_category_lines(LoadedTables(spark, folder)))


def basket_category_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return basket_category_pairs(_category_lines(LoadedTables(spark, folder)))


def freight_share_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return freight_share_by_category(_category_lines(LoadedTables(spark, folder), delivered_only=False))


def payment_type_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_type_mix(LoadedTables(spark, folder)["payments"])


def order_status_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_funnel(LoadedTables(spark, folder)["purchase_orders"])


def monthly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    return monthly_revenue(t["purchase_orders"], t["shoppers"], t["payments"])


def approx_distinct_buyers_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    return approx_distinct_buyers_by_month(t["purchase_orders"], t["shoppers"])


def weekly_order_heatmap_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_order_heatmap(LoadedTables(spark, folder)["purchase_orders"])


def approval_delay_by_payment_type_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    return approval_delay_by_payment_type(t["purchase_orders"], t["payments"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views of the same names).

_CAT = ["purchase_orders", "purchase_lines", "products", "category_translation"]
_CAT_CTE = """lk AS (SELECT product_category_name, product_category_name_english FROM l_category_translation
  UNION ALL SELECT DISTINCT product_category_name, product_category_name FROM l_products
  WHERE product_category_name IS NOT NULL
    AND product_category_name NOT IN (SELECT product_category_name FROM l_category_translation)),
cl AS (SELECT l.*, lk.product_category_name_english FROM l_purchase_lines l
  JOIN l_purchase_orders o ON o.order_id = l.order_id AND o.order_status = 'delivered'
  LEFT JOIN l_products p ON p.product_id = l.product_id
  LEFT JOIN lk ON lk.product_category_name = p.product_category_name)"""

CATEGORY_REVENUE_SQL = with_loaded(
    _CAT,
    """SELECT product_category_name_english, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
  count(DISTINCT product_id) AS n_products, CAST(sum(price) AS DECIMAL(20,2)) AS sales,
  CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight FROM cl GROUP BY 1""",
    _CAT_CTE,
)

TOP_PRODUCTS_BY_CATEGORY_SQL = with_loaded(
    _CAT,
    """SELECT product_category_name_english, product_rank, product_id, sales, n_lines FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_category_name_english ORDER BY sales DESC, product_id) AS INTEGER) AS product_rank
  FROM (SELECT product_category_name_english, product_id, CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS sales,
    count(*) AS n_lines FROM cl WHERE product_id IS NOT NULL GROUP BY 1, 2))
WHERE product_rank <= 10""",
    _CAT_CTE,
)

_CENTS = "CAST(payment_value * 100 AS HUGEINT)"
PAYMENT_TYPE_MIX_SQL = with_loaded(
    ["payments"],
    f"""SELECT payment_type, count(*) AS n_payments, count(DISTINCT order_id) AS n_orders,
  CAST(sum(payment_value) AS DECIMAL(20,2)) AS amount,
  {round_ratio_sql('sum(payment_installments)', 'count(payment_installments)', 2)} AS avg_installments,
  count(*) FILTER (WHERE payment_installments = 0) AS zero_installments,
  {round_ratio_sql(f'sum({_CENTS}) * 100', f'sum(sum({_CENTS})) OVER ()', 2)} AS share_of_amount_pct
FROM l_payments GROUP BY 1""",
)

ORDER_STATUS_FUNNEL_SQL = with_loaded(
    ["purchase_orders"],
    f"""SELECT order_status, count(*) AS n_orders, count(order_approved_at) AS with_approval,
  count(order_delivered_carrier_date) AS with_carrier, count(order_delivered_customer_date) AS with_delivery,
  {round_ratio_sql('count(*) * 100', 'sum(count(*)) OVER ()', 2)} AS share_pct
FROM l_purchase_orders GROUP BY 1""",
)

MONTHLY_REVENUE_SQL = with_loaded(
    ["purchase_orders", "shoppers", "payments"],
    f"""SELECT strftime(o.order_purchase_timestamp, '%Y-%m-01') AS order_month, count(*) AS n_orders,
  count(DISTINCT s.customer_unique_id) AS n_customers, CAST(coalesce(sum(p.paid), 0) AS DECIMAL(20,2)) AS revenue,
  {round_ratio_sql('coalesce(sum(p.cents), 0)', 'count(p.order_id) * 100', 2)} AS avg_order_value
FROM l_purchase_orders o JOIN l_shoppers s ON o.customer_id = s.customer_id
LEFT JOIN (SELECT order_id, sum(payment_value) AS paid, sum({_CENTS}) AS cents FROM l_payments GROUP BY 1) p
  ON p.order_id = o.order_id
WHERE o.order_status = 'delivered' GROUP BY 1""",
)

WEEKLY_ORDER_HEATMAP_SQL = with_loaded(
    ["purchase_orders"],
    """SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS day_of_week,
  CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour, count(*) AS n_orders,
  count(*) FILTER (WHERE order_status = 'delivered') AS n_delivered
FROM l_purchase_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2""",
)

APPROVAL_DELAY_BY_PAYMENT_TYPE_SQL = with_loaded(
    ["purchase_orders", "payments"],
    f"""SELECT f.payment_type, count(*) AS n_orders,
  {round_ratio_sql('sum(d.secs)', 'count(d.secs) * 3600', 2)} AS avg_hours,
  count(*) FILTER (WHERE d.secs > 24 * 3600) AS over_24h, count(*) FILTER (WHERE d.secs < 0) AS negative
FROM (SELECT order_id, date_diff('second', order_purchase_timestamp, order_approved_at) AS secs
      FROM l_purchase_orders WHERE order_approved_at IS NOT NULL) d
LEFT JOIN (SELECT order_id, arg_min(payment_type, payment_sequential) AS payment_type
           FROM l_payments GROUP BY 1) f ON f.order_id = d.order_id
GROUP BY 1""",
)

_ALL_LINES_CTE = _CAT_CTE.replace(
    "  JOIN l_purchase_orders o ON o.order_id = l.order_id AND o.order_status = 'delivered'\n", ""
)

FREIGHT_SHARE_BY_CATEGORY_SQL = with_loaded(
    _CAT,
    """SELECT product_category_name_english, count(*) AS n_lines,
  CAST(sum(freight_value) AS DOUBLE) / CAST(sum(price) AS DOUBLE) AS freight_ratio,
  avg(CAST(freight_value AS DOUBLE) / CAST(price AS DOUBLE)) AS mean_line_ratio,
  count(*) FILTER (WHERE freight_value = 0) AS zero_freight_lines
FROM cl WHERE price IS NOT NULL AND price <> 0 GROUP BY 1""",
    _ALL_LINES_CTE,
)

BASKET_CATEGORY_PAIRS_SQL = with_loaded(
    _CAT,
    """SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_orders,
  count(*) / (SELECT count(DISTINCT order_id) FROM bk) AS support,
  count(*) * (SELECT count(DISTINCT order_id) FROM bk) / (any_value(na.n) * any_value(nb.n)) AS lift
FROM bk a JOIN bk b ON a.order_id = b.order_id AND a.category < b.category
JOIN (SELECT category, count(*) AS n FROM bk GROUP BY 1) na ON na.category = a.category
JOIN (SELECT category, count(*) AS n FROM bk GROUP BY 1) nb ON nb.category = b.category
GROUP BY 1, 2 HAVING count(*) >= 2""",
    _CAT_CTE
    + """,
bk AS (SELECT DISTINCT order_id, product_category_name_english AS category FROM cl
  WHERE product_category_name_english IS NOT NULL)""",
)
