"""Review views: answer times, text statistics and review-order components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.expressions import round_half_up_ratio
from emporium.operators.components import connected_components
from emporium.sources.load_sql import round_ratio_sql, with_loaded
from emporium.sources.loads import LoadedTables


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per score: pairs, answered pairs, mean hours to answer and answers before creation."""
    us = F.timestamp_diff("MICROSECOND", "review_creation_date", "review_answer_timestamp")
    grouped = reviews.select("review_score", us.alias("_us")).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("_us").alias("n_answered"),
        F.sum("_us").alias("_sum_us"),
        F.count_if(F.col("_us") < 0).alias("n_negative"),
    )
    return grouped.select(
        "review_score",
        "n_reviews",
        "n_answered",
        round_half_up_ratio("_sum_us", F.col("n_answered") * 3_600_000_000, 2)
        .cast("double")
        .alias("avg_hours_to_answer"),
        "n_negative",
    )


def review_text_stats(reviews: DataFrame) -> DataFrame:
    """Per score: how many pairs carry a title or message, and message lengths."""
    msg = F.col("review_comment_message")
    n_chars = F.length(msg)
    grouped = reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("review_comment_title").alias("with_title"),
        F.count(msg).alias("with_message"),
        F.count_if(msg.contains("\n") | msg.contains("\r")).alias("multi_line"),
        F.sum(n_chars).alias("_chars"),
        F.max(n_chars).cast("int").alias("max_message_chars"),
    )
    return grouped.select(
        "review_score",
        "n_reviews",
        "with_title",
        "with_message",
        "multi_line",
        round_half_up_ratio("_chars", "with_message", 1).cast("double").alias("avg_message_chars"),
        "max_message_chars",
    )


def review_order_components(reviews: DataFrame) -> DataFrame:
    """Orders linked through shared reviews, grouped into connected components.

    The component id is the smallest order id of the component; the counts
    are its distinct orders and reviews.
    """
    edges = reviews.select(
        F.concat(F.lit("o:"), "order_id").alias("src"), F.concat(F.lit("r:"), "review_id").alias("dst")
    ).distinct()
    labels = connected_components(edges, "src", "dst")
    orders_of = labels.where(F.col("node").startswith("o:")).select(
        F.substring("node", 3, 1 << 30).alias("order_id"), "component"
    )
    reviews_of = labels.where(F.col("node").startswith("r:")).select("component")
    order_counts = orders_of.groupBy("component").agg(
        F.min("order_id").alias("component_id"), F.count(F.lit(1)).alias("n_orders")
    )
    review_counts = reviews_of.groupBy("component").agg(F.count(F.lit(1)).alias("n_reviews"))
    return (
        orders_of.join(order_counts, "component")
        .join(review_counts, "component", "left")
        .select(
            "order_id",
            "component_id",
            "n_orders",
            F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews"),
        )
    )


def review_response_time_job(spark: SparkSession, folder: str) -> DataFrame:
    needed = ["review_score", "review_creation_date", "review_answer_timestamp"]
    return review_response_time(LoadedTables(spark, folder).columns("reviews", needed))


def review_text_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_text_stats(LoadedTables(spark, folder)["reviews"])


def review_order_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_order_components(LoadedTables(spark, folder).columns("reviews", ["review_id", "order_id"]))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views of the same names).

_HOURS_SQL = "date_diff('second', review_creation_date, review_answer_timestamp)"

REVIEW_RESPONSE_TIME_SQL = with_loaded(
    ["reviews"],
    f"""SELECT review_score, count(*) AS n_reviews, count(review_answer_timestamp) AS n_answered,
  {round_ratio_sql(f'sum({_HOURS_SQL})', 'count(review_answer_timestamp) * 3600', 2)} AS avg_hours_to_answer,
  count(*) FILTER (WHERE {_HOURS_SQL} < 0) AS n_negative
FROM l_reviews GROUP BY 1""",
)

REVIEW_TEXT_STATS_SQL = with_loaded(
    ["reviews"],
    f"""SELECT review_score, count(*) AS n_reviews, count(review_comment_title) AS with_title,
  count(review_comment_message) AS with_message,
  count(*) FILTER (WHERE contains(review_comment_message, chr(10)) OR contains(review_comment_message, chr(13))) AS multi_line,
  {round_ratio_sql('sum(length(review_comment_message))', 'count(review_comment_message)', 1)} AS avg_message_chars,
  CAST(max(length(review_comment_message)) AS INTEGER) AS max_message_chars
FROM l_reviews GROUP BY 1""",
)
