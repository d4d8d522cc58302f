"""Approximate and learned queries against exact values and held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from emporium.plans import delivery, sales
from emporium.sources.loads import LoadedTables


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_buyers_within_five_percent(spark, folder):
    t = LoadedTables(spark, folder)
    got = {r.order_month: r for r in sales.approx_distinct_buyers_by_month_job(spark, folder).collect()}
    exact = (
        t["purchase_orders"].join(t["shoppers"], "customer_id")
        .groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM-01").alias("m"))
        .agg(F.count_distinct("customer_unique_id").alias("n"), F.count(F.lit(1)).alias("o"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        assert got[r.m].exact_orders == r.o
        assert abs(got[r.m].approx_customers - r.n) <= 0.05 * r.n


def _rank_ok(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    target, slack = q * n, max(0.01 * n, 1)
    return lo - slack <= target <= hi + slack


def test_approx_delivery_percentiles_rank_error(spark, folder):
    metrics = delivery.delivery_metrics_job(spark, folder)
    per_state = {}
    for r in metrics.select("customer_state", "total_delivery_days").collect():
        per_state.setdefault(r.customer_state, []).append(r.total_delivery_days)
    for r in delivery.approx_delivery_days_percentiles_job(spark, folder).collect():
        vals = per_state[r.customer_state]
        assert r.n_orders == len(vals)
        assert _rank_ok(vals, r.p50_days, 0.5) and _rank_ok(vals, r.p90_days, 0.9)
