"""Delivery performance: per-order durations, state scorecard and related views.

``delivery_metrics`` is one row per delivered order with its customer state,
four stage durations and a late flag. Everything else here aggregates it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.expressions import day_diff, month_label, round_half_up_ratio, rounded_share
from emporium.sources.load_sql import latest_orders_cte, round_ratio_sql, with_loaded
from emporium.sources.loads import LoadedTables

DELIVERED = "delivered"
MIN_STATE_ORDERS = 100

DELIVERY_METRICS_COLUMNS = [
    "order_id",
    "customer_state",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "days_to_approve",
    "days_to_carrier",
    "days_in_transit",
    "total_delivery_days",
    "is_late",
]


def delivery_metrics(orders: DataFrame, shoppers: DataFrame, status: str = DELIVERED, extra: tuple[str, ...] = ()) -> DataFrame:
    """Durations in signed calendar days and a late flag per delivered order.

    Only the delivered and estimated dates are required; a missing approval or
    carrier date leaves that duration NULL. Lateness compares full timestamps,
    so a parcel delivered at 09:00 on a day promised as 00:00 is late.
    ``extra`` names more buyer-record columns to carry along.
    """
    eligible = orders.where(
        (F.col("order_status") == status)
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    buyer_cols = ["customer_id", "customer_state", *[c for c in extra if c != "customer_state"]]
    joined = eligible.join(shoppers.select(*buyer_cols), "customer_id")
    return joined.select(
        "order_id",
        "customer_state",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        day_diff("order_approved_at", "order_purchase_timestamp").alias("days_to_approve"),
        day_diff("order_delivered_carrier_date", "order_approved_at").alias("days_to_carrier"),
        day_diff("order_delivered_customer_date", "order_delivered_carrier_date").alias(
            "days_in_transit"
        ),
        day_diff("order_delivered_customer_date", "order_purchase_timestamp").alias(
            "total_delivery_days"
        ),
        F.when(
            F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), 1
        )
        .otherwise(0)
        .alias("is_late"),
        *[c for c in extra if c != "customer_state"],
    )


def _mean_1(c: str):
    return round_half_up_ratio(F.sum(c), F.count(c), 1).cast("double")


DURATIONS = {
    "total_delivery_days": "avg_delivery_days",
    "days_to_approve": "avg_days_to_approve",
    "days_to_carrier": "avg_days_to_carrier",
    "days_in_transit": "avg_days_in_transit",
}


def state_sums(metrics: DataFrame, sign: int = 1) -> DataFrame:
    """Additive per-state totals behind the scorecard: counts and duration sums.

    Sums of these rows (for instance deltas of a stream) give the same
    scorecard as the rows they came from; ``sign=-1`` retracts rows.
    """
    aggs = [
        (F.count(F.lit(1)) * sign).alias("n"),
        (F.sum("is_late") * sign).cast("long").alias("late"),
    ]
    for c in DURATIONS:
        aggs.append((F.coalesce(F.sum(c), F.lit(0)) * sign).cast("long").alias(f"sum_{c}"))
        aggs.append((F.count(c) * sign).alias(f"n_{c}"))
    return metrics.groupBy("customer_state").agg(*aggs)


def scorecard_from_sums(sums: DataFrame, min_orders: int = MIN_STATE_ORDERS) -> DataFrame:
    """Report 4 from per-state totals (several rows per state are added up)."""
    cols = ["n", "late"] + [f"{p}_{c}" for c in DURATIONS for p in ("sum", "n")]
    totals = sums.groupBy("customer_state").agg(*[F.sum(c).alias(c) for c in cols])
    return (
        totals.where(F.col("n") > min_orders)
        .select(
            "customer_state",
            F.col("n").cast("long").alias("total_orders"),
            round_half_up_ratio("sum_total_delivery_days", "n_total_delivery_days", 1)
            .cast("double")
            .alias("avg_delivery_days"),
            F.col("late").cast("long").alias("total_late_deliveries"),
            rounded_share("late", "n").cast("double").alias("late_delivery_rate_pct"),
            *[
                round_half_up_ratio(f"sum_{c}", f"n_{c}", 1).cast("double").alias(out)
                for c, out in DURATIONS.items()
                if c != "total_delivery_days"
            ],
        )
        .orderBy(F.desc("late_delivery_rate_pct"), F.asc_nulls_first("customer_state"))
    )


def logistics_performance(metrics: DataFrame, min_orders: int = MIN_STATE_ORDERS) -> DataFrame:
    """Report 4: delivery scorecard per customer state, worst late rate first.

    States need strictly more than ``min_orders`` orders. Means skip NULLs and
    are rounded once from exact integer sums; the sort uses the rounded rate.
    """
    return scorecard_from_sums(state_sums(metrics), min_orders)


def monthly_late_delivery_trend(metrics: DataFrame) -> DataFrame:
    """Late rate and mean delivery days per purchase month."""
    return (
        metrics.groupBy(month_label("order_purchase_timestamp").alias("purchase_month"))
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("is_late").cast("long").alias("n_late"),
            _mean_1("total_delivery_days").alias("avg_delivery_days"),
        )
        .withColumn("late_rate_pct", rounded_share("n_late", "n_orders").cast("double"))
        .select("purchase_month", "n_orders", "n_late", "late_rate_pct", "avg_delivery_days")
        .orderBy("purchase_month")
    )


def approx_delivery_days_percentiles(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so it
    runs as a partial and final aggregate; its rank error is 1/accuracy.
    """
    return metrics.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx("total_delivery_days", 0.5, accuracy).cast("int").alias("p50_days"),
        F.percentile_approx("total_delivery_days", 0.9, accuracy).cast("int").alias("p90_days"),
    )


def late_delivery_review_scores(metrics: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review score distribution of late against on-time deliveries."""
    pairs = reviews.select("order_id", "review_score").join(
        metrics.select("order_id", "is_late"), "order_id"
    )
    counts = pairs.groupBy("is_late", "review_score").agg(F.count(F.lit(1)).alias("n_reviews"))
    # At most 2 x 6 rows: the per-flag total is a window over that tiny result.
    total = F.sum("n_reviews").over(Window.partitionBy("is_late"))
    return counts.select(
        "is_late",
        "review_score",
        "n_reviews",
        rounded_share(F.col("n_reviews"), total).cast("double").alias("share_pct"),
    )


# ---------------------------------------------------------------------------
# Jobs over a raw folder.


def delivery_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    return delivery_metrics(t["purchase_orders"], t["shoppers"])


def logistics_performance_job(spark: SparkSession, folder: str, min_orders: int = MIN_STATE_ORDERS) -> DataFrame:
    return logistics_performance(delivery_metrics_job(spark, folder), min_orders)


def monthly_late_delivery_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_late_delivery_trend(delivery_metrics_job(spark, folder))


def approx_delivery_days_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_delivery_days_percentiles(delivery_metrics_job(spark, folder))


def late_delivery_review_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    metrics = delivery_metrics(t["purchase_orders"], t["shoppers"])
    return late_delivery_review_scores(metrics, t.columns("reviews", ["review_id", "order_id", "review_score"]))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views of the same names).

DELIVERY_METRICS_SELECT = """SELECT o.order_id, s.customer_state, o.order_purchase_timestamp,
  o.order_delivered_customer_date, o.order_estimated_delivery_date,
  date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_approved_at AS DATE)) AS days_to_approve,
  date_diff('day', CAST(o.order_approved_at AS DATE), CAST(o.order_delivered_carrier_date AS DATE)) AS days_to_carrier,
  date_diff('day', CAST(o.order_delivered_carrier_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS days_in_transit,
  date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS total_delivery_days,
  CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS is_late
FROM l_purchase_orders o JOIN l_shoppers s ON o.customer_id = s.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  AND o.order_estimated_delivery_date IS NOT NULL"""

DELIVERY_METRICS_SQL = with_loaded(["purchase_orders", "shoppers"], DELIVERY_METRICS_SELECT)

_DM = ["purchase_orders", "shoppers"]
_DM_CTE = f"dm AS ({DELIVERY_METRICS_SELECT})"


def _avg1(c: str) -> str:
    return round_ratio_sql(f"sum({c})", f"count({c})", 1)


LOGISTICS_PERFORMANCE_SQL = with_loaded(
    _DM,
    f"""SELECT customer_state, count(*) AS total_orders, {_avg1('total_delivery_days')} AS avg_delivery_days,
  sum(is_late) AS total_late_deliveries, {round_ratio_sql('sum(is_late) * 100', 'count(*)', 2)} AS late_delivery_rate_pct,
  {_avg1('days_to_approve')} AS avg_days_to_approve, {_avg1('days_to_carrier')} AS avg_days_to_carrier,
  {_avg1('days_in_transit')} AS avg_days_in_transit
FROM dm GROUP BY customer_state HAVING count(*) > {MIN_STATE_ORDERS}
ORDER BY late_delivery_rate_pct DESC, customer_state ASC NULLS FIRST""",
    _DM_CTE,
)

MONTHLY_LATE_DELIVERY_TREND_SQL = with_loaded(
    _DM,
    f"""SELECT strftime(order_purchase_timestamp, '%Y-%m-01') AS purchase_month, count(*) AS n_orders,
  sum(is_late) AS n_late, {round_ratio_sql('sum(is_late) * 100', 'count(*)', 2)} AS late_rate_pct,
  {_avg1('total_delivery_days')} AS avg_delivery_days
FROM dm GROUP BY 1 ORDER BY 1""",
    _DM_CTE,
)

LATE_DELIVERY_REVIEW_SCORES_SQL = with_loaded(
    _DM + ["reviews"],
    f"""SELECT is_late, review_score, count(*) AS n_reviews,
  {round_ratio_sql('count(*) * 100', 'sum(count(*)) OVER (PARTITION BY is_late)', 2)} AS share_pct
FROM l_reviews r JOIN dm ON r.order_id = dm.order_id GROUP BY is_late, review_score""",
    _DM_CTE,
)

# The scorecard over orders as their latest arrival leaves them.
_SCORECARD_SELECT = f"""SELECT customer_state, count(*) AS total_orders, {_avg1('total_delivery_days')} AS avg_delivery_days,
  sum(is_late) AS total_late_deliveries, {round_ratio_sql('sum(is_late) * 100', 'count(*)', 2)} AS late_delivery_rate_pct,
  {_avg1('days_to_approve')} AS avg_days_to_approve, {_avg1('days_to_carrier')} AS avg_days_to_carrier,
  {_avg1('days_in_transit')} AS avg_days_in_transit
FROM dm GROUP BY customer_state HAVING count(*) > {MIN_STATE_ORDERS}
ORDER BY late_delivery_rate_pct DESC, customer_state ASC NULLS FIRST"""

STREAM_LOGISTICS_PERFORMANCE_SQL = with_loaded(
    ["shoppers"],
    _SCORECARD_SELECT,
    latest_orders_cte() + ",\n" + _DM_CTE.replace("l_purchase_orders o", "l_latest_orders o"),
)
