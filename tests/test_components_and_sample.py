"""Review-order components against union-find, and the state sample against its bounds."""

import math

import pytest

from emporium.operators.components import connected_components
from emporium.plans import delivery, reviews, sellers
from emporium.sources.loads import LoadedTables


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r, o in pairs:
        a, b = find(("r", r)), find(("o", o))
        if a != b:
            parent[a] = b
    return find


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_order_components_equal_union_find(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    pairs = [(r.review_id, r.order_id) for r in LoadedTables(spark, path)["reviews"].select("review_id", "order_id").collect()]
    find = _union_find(pairs)
    orders, revs = {}, {}
    for r, o in pairs:
        orders.setdefault(find(("o", o)), set()).add(o)
        revs.setdefault(find(("o", o)), set()).add(r)
    want = {}
    for r, o in pairs:
        root = find(("o", o))
        want[o] = (min(orders[root]), len(orders[root]), len(revs[root]))
    got = {
        r.order_id: (r.component_id, r.n_orders, r.n_reviews)
        for r in reviews.review_order_components_job(spark, path).collect()
    }
    assert got == want


def test_sample_by_state_within_bounds_and_unchanged(spark, data_root):
    path = f"{data_root}/sf0.1"
    t = LoadedTables(spark, path)
    metrics = delivery.delivery_metrics(t["purchase_orders"], t["shoppers"])
    sample = sellers.sample_orders_by_state_job(spark, path)
    assert sample.columns == metrics.columns
    assert sample.count() == sample.select("order_id").distinct().count()
    # Every sampled row is its delivery-metrics row, unchanged (NULLs included).
    picked = {r.order_id: tuple(r) for r in sample.collect()}
    source = {
        r.order_id: tuple(r)
        for r in metrics.join(sample.select("order_id"), "order_id", "left_semi").collect()
    }
    assert picked == source
    sizes = {r.customer_state: r["count"] for r in metrics.groupBy("customer_state").count().collect()}
    kept = {r.customer_state: r["count"] for r in sample.groupBy("customer_state").count().collect()}
    for state, n in sizes.items():
        mean = 0.01 * n
        assert abs(kept.get(state, 0) - mean) <= 4 * math.sqrt(mean * 0.99), state
    # Another seed picks other rows.
    other = sellers.sample_orders_by_state_job(spark, path, seed=8)
    assert {r.order_id for r in other.collect()} != set(picked)


def test_components_of_a_long_chain(spark):
    n = 3000
    chain = spark.range(n - 1).selectExpr("pmod(id * 7919, 3001) AS src", "pmod((id + 1) * 7919, 3001) AS dst")
    got = connected_components(chain).collect()
    assert len(got) == n and {r.component for r in got} == {0}
