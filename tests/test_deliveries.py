"""A delivery joins a built warehouse once, also when its load was stopped halfway."""

import pytest
from pyspark.sql import functions as F

from emporium.operators import quality
from emporium.plans import warehouse as warehouse_plan
from emporium.plans.deliveries import append_delivery, control_totals
from emporium.plans.warehouse import build_warehouse
from emporium.sources.catalog import KEYED_TABLES, TABLES
from emporium.sources.loads import LoadedTables
from emporium.sources.versions import PublishedMeanwhile, find_version, publish, version_numbers


def contents(spark, warehouse, name):
    return sorted(map(tuple, LoadedTables(spark, warehouse)[name].collect()), key=repr)


NAMES = [*TABLES, "_rejects", "_orphans"]


class Stopped(Exception):
    pass


def stop_after(monkeypatch, tables):
    """From now on, all writes of a warehouse fail after this many tables."""
    write, done = warehouse_plan._write, []

    def limited(df, path):
        if len(done) >= tables:
            raise Stopped(path)
        done.append(path)
        write(df, path)

    monkeypatch.setattr(warehouse_plan, "_write", limited)


@pytest.mark.parametrize("tables", [4, 10])
def test_a_stopped_delivery_changes_nothing_and_can_be_repeated(spark, data_root, tmp_path, monkeypatch, tables):
    warehouse, first, second = str(tmp_path / "warehouse"), f"{data_root}/odd", f"{data_root}/sf0.001"
    build_warehouse(spark, first, warehouse, report_only=True)
    before = find_version(spark, warehouse)
    old = {n: contents(spark, warehouse, n) for n in NAMES}
    with monkeypatch.context() as m:
        stop_after(m, tables)
        with pytest.raises(Stopped):
            append_delivery(spark, second, warehouse, "may")
    assert find_version(spark, warehouse) == before
    assert {n: contents(spark, warehouse, n) for n in NAMES} == old

    summary = append_delivery(spark, second, warehouse, "may").collect()
    complete = {n: contents(spark, warehouse, n) for n in NAMES}
    for r in summary:
        assert len(complete[r.table_name]) == len(old[r.table_name]) + r.rows_added
    for spec in KEYED_TABLES:
        assert LoadedTables(spark, warehouse)[spec.name].groupBy(*spec.key).count().where("count > 1").count() == 0
    assert append_delivery(spark, second, warehouse, "may").collect() == summary
    assert {n: contents(spark, warehouse, n) for n in NAMES} == complete
    assert {n: contents(spark, before.path, n) for n in NAMES} == old  # the old version stays


def test_a_stopped_build_leaves_the_old_warehouse_and_a_new_one_starts_over(spark, data_root, tmp_path, monkeypatch):
    warehouse = str(tmp_path / "warehouse")
    with monkeypatch.context() as m:
        stop_after(m, 5)
        with pytest.raises(Stopped):
            build_warehouse(spark, f"{data_root}/odd", warehouse, report_only=True)
    assert not LoadedTables(spark, warehouse).is_warehouse
    build_warehouse(spark, f"{data_root}/odd", warehouse, report_only=True)
    old = {n: contents(spark, warehouse, n) for n in NAMES}
    with monkeypatch.context() as m:
        stop_after(m, 6)
        with pytest.raises(Stopped):
            build_warehouse(spark, f"{data_root}/sf0.001", warehouse, report_only=True)
    assert {n: contents(spark, warehouse, n) for n in NAMES} == old
    append_delivery(spark, f"{data_root}/sf0.001", warehouse, "may")
    build_warehouse(spark, f"{data_root}/odd", warehouse, report_only=True)
    assert {n: contents(spark, warehouse, n) for n in NAMES} == old
    assert version_numbers(spark, warehouse) == [1, 2, 3] and not find_version(spark, warehouse).deliveries


def test_of_two_deliveries_at_once_the_slower_fails(spark, data_root, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    build_warehouse(spark, f"{data_root}/odd", warehouse, report_only=True)
    seen = find_version(spark, warehouse)
    append_delivery(spark, f"{data_root}/sf0.001", warehouse, "may")
    with pytest.raises(PublishedMeanwhile):
        publish(spark, seen, seen.tables, {})
    assert list(find_version(spark, warehouse).deliveries) == ["may"]


def test_orphans_stay_right_when_parents_come_later(spark, tmp_path):
    """Made-up keys: each delivery is compared with a full look-up."""
    def tables(orders, lines):
        rows = {n: spark.createDataFrame([], spec.schema()) for n, spec in TABLES.items()}
        rows["purchase_orders"] = spark.createDataFrame(orders, "order_id string, customer_id string")
        rows["purchase_lines"] = spark.createDataFrame(lines, "order_id string, product_id string, seller_id string")
        return rows

    first = tables([("a", "x")], [("a", "p", "s"), ("b", "p", None), ("b", "p", "s"), ("c", "q", "s")])
    second = tables([("b", "x"), ("d", "y")], [("c", "p", "s"), ("d", "p", "s"), ("e", "p", "s")])
    both = {n: first[n].unionByName(second[n]) for n in TABLES}
    before, after = quality.orphans(first), quality.updated_orphans(quality.orphans(first), second, both)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, quality.orphans(both).collect()))
    changes = {tuple(r)[:2]: tuple(r)[2:] for r in quality.link_changes(before, after).collect()}
    assert changes["purchase_lines", "order_id"] == (3, 2, 2, 3)
    assert changes["purchase_orders", "customer_id"] == (1, 0, 2, 3)
    assert changes["reviews", "order_id"] == (0, 0, 0, 0)


def test_control_totals_of_known_rows(spark, data_root, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    build_warehouse(spark, f"{data_root}/odd", warehouse, report_only=True)
    totals = {(r.table_name, r.column_name): r for r in control_totals(spark, warehouse).collect()}
    tables = LoadedTables(spark, warehouse)
    lines = tables["purchase_lines"]
    want = lines.agg(F.sum("price").alias("s"), F.count(F.lit(1)).alias("n"), F.count("price").alias("v")).first()
    got = totals["purchase_lines", "price"]
    assert (got.total, got.n_rows, got.n_null) == (want.s, want.n, want.n - want.v)
    states = [r[0] for r in tables["shoppers"].select("customer_state").collect()]
    assert totals["shoppers", "customer_state"].total == sum(len(s) for s in states if s is not None)
    bought = [r[0] for r in tables["purchase_orders"].select(F.unix_micros(F.col("order_purchase_timestamp").cast("timestamp"))).collect()]
    assert totals["purchase_orders", "order_purchase_timestamp"].total * 1_000_000 == sum(b for b in bought if b is not None)
