"""Seller-to-customer distances against DuckDB SQL, with a tolerance for trigonometry."""

import math

import pytest

from compare import duckdb_rows
from emporium.functions.expressions import haversine_km
from emporium.plans import geo


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_distance_matches_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {(r.order_id, r.seller_id): tuple(r) for r in geo.delivery_distance_job(spark, path).collect()}
    cols, rows = duckdb_rows(path, geo.DELIVERY_DISTANCE_SQL)
    want = {(r[0], r[1]): r for r in rows}
    assert set(got) == set(want)
    i = cols.index("distance_km")
    for key, w in want.items():
        g = got[key]
        assert g[:i] == w[:i] and g[i + 1 :] == w[i + 1 :], key
        if w[i] is None:
            assert g[i] is None, key
        else:
            assert math.isclose(g[i], w[i], rel_tol=1e-9, abs_tol=1e-9), key


def test_haversine_known_distances(spark):
    # One degree of longitude on the equator, the same point, and antipodes.
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0), (-23.5, -46.6, -23.5, -46.6), (0.0, 0.0, 0.0, 180.0)],
        "a double, b double, c double, d double",
    )
    got = [r.km for r in df.select(haversine_km("a", "b", "c", "d").alias("km")).collect()]
    assert math.isclose(got[0], 2 * math.pi * 6371.0 / 360, rel_tol=1e-12)
    assert got[1] == 0.0
    assert math.isclose(got[2], math.pi * 6371.0, rel_tol=1e-12)


def test_distance_needs_both_centroids(spark):
    metrics = spark.createDataFrame([("a", "1", 3, 0), ("b", "9", 3, 0), ("c", "1", 3, 0)], "order_id string, customer_zip string, total_delivery_days int, is_late int")
    lines = spark.createDataFrame([("a", "near"), ("b", "near"), ("c", "lost")], "order_id string, seller_id string")
    sellers = spark.createDataFrame([("near", "2"), ("lost", "8")], "seller_id string, seller_zip_code_prefix string")
    centroids = spark.createDataFrame([("1", 0.0, 0.0), ("2", 0.0, 1.0)], "geolocation_zip_code_prefix string, lat double, lng double")
    got = {r.order_id: r.distance_km for r in geo.delivery_distance(metrics, lines, sellers, centroids).collect()}
    assert got["b"] is None and got["c"] is None and 111 < got["a"] < 112
