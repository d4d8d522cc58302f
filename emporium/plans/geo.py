"""Locations: zip-prefix centroids and seller-to-customer distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.expressions import haversine_km
from emporium.plans.delivery import DELIVERY_METRICS_SELECT, delivery_metrics
from emporium.sources.load_sql import with_loaded
from emporium.sources.loads import LoadedTables

# Bounding box of the country in degrees: (lat_min, lat_max, lng_min, lng_max).
COUNTRY_BOX = (-34.0, 6.0, -74.0, -34.0)


def zip_centroids(points: DataFrame, box: tuple[float, float, float, float] = COUNTRY_BOX) -> DataFrame:
    """Mean coordinate per zip prefix over samples inside ``box``.

    Capital prefixes hold many more samples; the means are partial aggregates,
    so a dense prefix is folded inside each task before the shuffle.
    """
    lat_min, lat_max, lng_min, lng_max = box
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    inside = lat.between(lat_min, lat_max) & lng.between(lng_min, lng_max)
    inside = F.coalesce(inside, F.lit(False))
    grouped = points.groupBy("geolocation_zip_code_prefix").agg(
        F.avg(F.when(inside, lat)).cast("double").alias("lat"),
        F.avg(F.when(inside, lng)).cast("double").alias("lng"),
        F.count_if(inside).alias("n_points"),
        F.count_if(~inside).alias("n_outside"),
    )
    return grouped.where(F.col("n_points") > 0)


def delivery_distance(metrics_with_zip: DataFrame, lines: DataFrame, merchants: DataFrame, centroids: DataFrame) -> DataFrame:
    """Distance from each seller of a delivered order to its buyer, beside delivery time."""
    order_sellers = lines.select("order_id", "seller_id").where(F.col("seller_id").isNotNull()).distinct()
    sellers = merchants.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip"))
    c_cust = centroids.select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip"),
        F.col("lat").alias("_clat"),
        F.col("lng").alias("_clng"),
    )
    c_sell = centroids.select(
        F.col("geolocation_zip_code_prefix").alias("seller_zip"),
        F.col("lat").alias("_slat"),
        F.col("lng").alias("_slng"),
    )
    joined = (
        metrics_with_zip.select("order_id", "customer_zip", "total_delivery_days", "is_late")
        .join(order_sellers, "order_id")
        .join(sellers, "seller_id", "left")
        .join(c_cust, "customer_zip", "left")
        .join(c_sell, "seller_zip", "left")
    )
    return joined.select(
        "order_id",
        "seller_id",
        "customer_zip",
        "seller_zip",
        haversine_km("_clat", "_clng", "_slat", "_slng").alias("distance_km"),
        "total_delivery_days",
        "is_late",
    )


def zip_centroids_job(spark: SparkSession, folder: str) -> DataFrame:
    return zip_centroids(LoadedTables(spark, folder)["geo_points"])


def delivery_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    t = LoadedTables(spark, folder)
    metrics = delivery_metrics(
        t["purchase_orders"], t["shoppers"], extra=("customer_zip_code_prefix",)
    ).withColumnRenamed("customer_zip_code_prefix", "customer_zip")
    return delivery_distance(metrics, t["purchase_lines"], t["merchants"], zip_centroids(t["geo_points"]))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views of the same names).

_INSIDE_SQL = (
    f"geolocation_lat BETWEEN {COUNTRY_BOX[0]} AND {COUNTRY_BOX[1]} "
    f"AND geolocation_lng BETWEEN {COUNTRY_BOX[2]} AND {COUNTRY_BOX[3]}"
)

ZIP_CENTROIDS_SQL = with_loaded(
    ["geo_points"],
    f"""SELECT geolocation_zip_code_prefix,
  CAST(avg(geolocation_lat) FILTER (WHERE {_INSIDE_SQL}) AS DOUBLE) AS lat,
  CAST(avg(geolocation_lng) FILTER (WHERE {_INSIDE_SQL}) AS DOUBLE) AS lng,
  count(*) FILTER (WHERE {_INSIDE_SQL}) AS n_points,
  count(*) FILTER (WHERE NOT coalesce({_INSIDE_SQL}, FALSE)) AS n_outside
FROM l_geo_points GROUP BY 1 HAVING count(*) FILTER (WHERE {_INSIDE_SQL}) > 0""",
)

_CENTROIDS_SELECT = f"""SELECT geolocation_zip_code_prefix AS zip,
  CAST(avg(geolocation_lat) FILTER (WHERE {_INSIDE_SQL}) AS DOUBLE) AS lat,
  CAST(avg(geolocation_lng) FILTER (WHERE {_INSIDE_SQL}) AS DOUBLE) AS lng
FROM l_geo_points GROUP BY 1 HAVING count(*) FILTER (WHERE {_INSIDE_SQL}) > 0"""

_HAVERSINE_SQL = """CASE WHEN cs.lat IS NOT NULL AND cc.lat IS NOT NULL THEN 2 * 6371.0 * asin(least(1.0, sqrt(
  pow(sin((radians(cs.lat) - radians(cc.lat)) / 2), 2)
  + cos(radians(cc.lat)) * cos(radians(cs.lat)) * pow(sin((radians(cs.lng) - radians(cc.lng)) / 2), 2)))) END"""

DELIVERY_DISTANCE_SQL = with_loaded(
    ["purchase_orders", "shoppers", "purchase_lines", "merchants", "geo_points"],
    f"""SELECT dm.order_id, os.seller_id, dm.customer_zip, m.seller_zip_code_prefix AS seller_zip,
  {_HAVERSINE_SQL} AS distance_km, dm.total_delivery_days, dm.is_late
FROM dm JOIN (SELECT DISTINCT order_id, seller_id FROM l_purchase_lines WHERE seller_id IS NOT NULL) os
  ON os.order_id = dm.order_id
LEFT JOIN l_merchants m ON m.seller_id = os.seller_id
LEFT JOIN c cc ON cc.zip = dm.customer_zip
LEFT JOIN c cs ON cs.zip = m.seller_zip_code_prefix""",
    "dm AS ("
    + DELIVERY_METRICS_SELECT.replace(
        "SELECT o.order_id, s.customer_state,", "SELECT o.order_id, s.customer_zip_code_prefix AS customer_zip,"
    )
    + f"),\nc AS ({_CENTROIDS_SELECT})",
)
