"""Typed catalog tables: equal to the loads, loaded once, and joined by order without a shuffle."""

import re

import pytest

from compare import assert_same
from emporium.plans import catalog_tables
from emporium.plans.audits import completed_lookup
from emporium.sources.catalog import TABLES
from emporium.sources.loads import LoadedTables


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    return catalog_tables.load_catalog(spark, f"{data_root}/odd", "shop_test", str(tmp_path_factory.mktemp("db")), buckets=4)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_tables_hold_the_loads_once(spark, data_root, tables):
    loaded = LoadedTables(spark, f"{data_root}/odd")
    want = {n: rows(completed_lookup(loaded) if n == "category_translation" else loaded[n]) for n in TABLES}
    assert {n: rows(tables[n]) for n in TABLES} == want
    assert {n: tables[n].schema.simpleString() for n in TABLES} == {n: s.schema().simpleString() for n, s in TABLES.items()}
    location = spark.catalog.getDatabase("shop_test").locationUri
    catalog_tables.load_catalog(spark, f"{data_root}/odd", "shop_test", location, buckets=4)
    assert {n: rows(tables[n]) for n in TABLES} == want


def test_joins_by_order_shuffle_nothing(spark, tables):
    joined = spark.sql("""
        SELECT o.order_id, l.price, p.payment_value, r.review_score FROM shop_test.purchase_orders o
        JOIN shop_test.purchase_lines l ON l.order_id = o.order_id JOIN shop_test.payments p ON p.order_id = o.order_id
        JOIN shop_test.reviews r ON r.order_id = o.order_id""").hint("merge")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Join") >= 3 and not re.search(r"\bExchange\b", plan)


@pytest.mark.parametrize("folder", ["odd"])
def test_jobs_equal_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert assert_same(catalog_tables.catalog_tables_job(spark, path), path, catalog_tables.CATALOG_TABLES_SQL) == sum(len(s.columns) for s in TABLES.values())
    assert assert_same(catalog_tables.catalog_order_mart_job(spark, path), path, catalog_tables.CATALOG_ORDER_MART_SQL) > 0
