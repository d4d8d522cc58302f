"""The warehouse build: stored tables equal the loads, counts add up, reruns and failures."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from emporium.plans import audits, warehouse, winback
from emporium.sources.catalog import TABLES
from emporium.sources.loads import LoadedTables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_build_stores_the_loads_and_counts_them(spark, data_root, folder):
    raw = f"{data_root}/{folder}"
    out = tempfile.mkdtemp(prefix="emporium-test-warehouse-")
    summary = {r.table_name: r for r in warehouse.build_warehouse(spark, raw, out, report_only=True).collect()}
    assert set(summary) == set(TABLES)

    t = LoadedTables(spark, raw)
    rejects = audits.load_rejects_job(spark, raw).groupBy("table_name").count().collect()
    rejected = {r.table_name: r["count"] for r in rejects}
    links = audits.foreign_key_audit_job(spark, raw).collect()
    for name in TABLES:
        stored = LoadedTables(spark, out)[name]
        want = audits.completed_lookup(t) if name == "category_translation" else t[name]
        assert _rows(stored) == _rows(want), name
        row = summary[name]
        assert row.rows_read == spark.read.parquet(f"{raw}/{name}.parquet").count()
        assert row.rows_written == stored.count()
        assert row.rows_rejected == rejected.get(name, 0)
        assert row.orphans == sum(r.n_orphans for r in links if r.child_table == name)
        if name == "category_translation":
            assert row.rows_backfilled == row.rows_written - t[name].count()
        else:
            assert row.rows_backfilled == 0

    # A second build over the same folder replaces, never appends.
    again = {r.table_name: tuple(r) for r in warehouse.build_warehouse(spark, raw, out, report_only=True).collect()}
    assert again == {k: tuple(v) for k, v in summary.items()}
    assert LoadedTables(spark, out)["purchase_orders"].count() == summary["purchase_orders"].rows_written


def test_orphans_stop_the_build_before_any_write(spark, data_root):
    raw = f"{data_root}/odd"
    links = audits.foreign_key_audit_job(spark, raw)
    if links.where(~F.col("passed")).count() == 0:
        pytest.skip("these tables have no orphans")
    out = os.path.join(tempfile.mkdtemp(prefix="emporium-test-warehouse-"), "wh")
    with pytest.raises(warehouse.LinkCheckFailed):
        warehouse.build_warehouse(spark, raw, out)
    assert not os.path.exists(out)


def test_export_writes_each_report_with_a_header(spark, data_root):
    raw = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="emporium-test-reports-")
    summary = {r.report_name: r.rows_written for r in warehouse.export_report_csv(spark, raw, out).collect()}
    assert set(summary) == set(warehouse.REPORTS)
    for name, job in warehouse.REPORTS.items():
        report = job(spark, raw)
        back = spark.read.option("header", True).schema(report.schema).csv(os.path.join(out, name))
        assert back.columns == report.columns
        assert summary[name] == report.count()
        assert _rows(back) == _rows(report), name


def test_reports_from_a_warehouse_equal_those_from_raw_data(spark, data_root, tmp_path):
    folder, built = f"{data_root}/odd", str(tmp_path / "built")
    warehouse.build_warehouse(spark, folder, built, report_only=True)
    figures = sorted(map(tuple, warehouse.store_reports(spark, built).collect()), key=repr)
    for name, job in warehouse.REPORTS.items():
        stored = spark.read.parquet(f"{built}/{warehouse.REPORTS_FOLDER}/{name}").collect()
        assert sorted(map(tuple, stored), key=repr) == sorted(map(tuple, job(spark, folder).collect()), key=repr), name
        assert any(f[0] == name for f in figures) == bool(stored)
    assert sorted(map(tuple, warehouse.store_reports(spark, built).collect()), key=repr) == figures


def test_reports_score_persons_once_a_version(spark, data_root, monkeypatch):
    scored, score = [], warehouse.rfm.rfm_scores_job
    monkeypatch.setattr(warehouse.rfm, "rfm_scores_job", lambda *a: scored.append(a) or score(*a))
    folder = f"{data_root}/sf0.001"
    assert warehouse.report_changes(spark, folder, folder).collect() == []
    assert len(scored) == 2


def test_at_risk_buyers_read_payments_once(spark, data_root):
    buyers = winback.at_risk_buyers_job(spark, f"{data_root}/sf0.001")
    assert buyers.inputFiles() and not any("payments.parquet" in f for f in buyers.inputFiles())


def test_stored_tables_are_compressed_well(spark, tmp_path):
    # Made-up ids: hexadecimal text, half of whose bits carry nothing.
    ids = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("order_id"))
    size = lambda path: sum(f.stat().st_size for f in path.glob("*.parquet"))
    warehouse.write_table(ids, str(tmp_path), "ids")
    assert size(tmp_path / "ids") < 0.7 * 32 * 20_000
