"""Streams and merges: any cut into batches, stop and restart, same final tables.

The raw tables are split here into several files (in arrival order), which
the streams read one file per micro-batch.
"""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import assert_same
from emporium.operators.dedup import keep_last
from emporium.plans import delivery
from emporium.sources import raw as raw_io
from emporium.sources.catalog import PURCHASE_LINES, PURCHASE_ORDERS
from emporium.sources.loads import LoadedTables
from emporium.streaming import append_lines, current_orders, jobs, upsert_orders
from emporium.streaming.store import PARTS, BatchStore


def split_table(spark, src_folder, name, dst_folder, pieces, offset=0, step=10):
    """Writes raw table ``name`` as ``pieces`` files, oldest first, into ``dst_folder``."""
    raw = raw_io.with_positions(raw_io.read_raw(spark, src_folder, name))
    total = raw.count()
    out = f"{dst_folder}/{name}.parquet"
    os.makedirs(out, exist_ok=True)
    for i in range(pieces):
        lo, hi = total * i // pieces, total * (i + 1) // pieces
        part = raw.where((F.col(raw_io.POS_COL) >= lo) & (F.col(raw_io.POS_COL) < hi))
        tmp = f"{dst_folder}/_tmp_{name}_{i}"
        part.orderBy(raw_io.POS_COL).drop(raw_io.FILE_COL, raw_io.ROW_COL, raw_io.POS_COL).coalesce(1).write.parquet(tmp)
        [f] = [p for p in os.listdir(tmp) if p.endswith(".parquet")]
        target = f"{out}/part-{i:03d}.parquet"
        shutil.move(f"{tmp}/{f}", target)
        shutil.rmtree(tmp)
        os.utime(target, (1_600_000_000 + offset + i * step,) * 2)
    return out


@pytest.fixture(scope="module", params=[10, -10], ids=["files in order", "newest file first"])
def split_folder(request, spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("split"))
    src = f"{data_root}/odd"
    for name in ["shoppers"]:
        shutil.copy(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    split_table(spark, src, "purchase_orders", folder, 4, step=request.param)
    split_table(spark, src, "purchase_lines", folder, 3, step=request.param)
    split_table(spark, src, "payments", folder, 3, offset=5, step=request.param)
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _hide_last_file(folder, name):
    path = f"{folder}/{name}.parquet"
    last = sorted(os.listdir(path))[-1]
    os.makedirs(f"{folder}/_held", exist_ok=True)
    shutil.move(f"{path}/{last}", f"{folder}/_held/{last}")
    return lambda: shutil.move(f"{folder}/_held/{last}", f"{path}/{last}")


def test_stream_load_orders_survives_restart(spark, split_folder, tmp_path):
    target = str(tmp_path / "orders")
    restore = _hide_last_file(split_folder, "purchase_orders")
    jobs.load_orders_stream(spark, split_folder, target, files_per_batch=1)
    restore()
    again = jobs.load_orders_stream(spark, split_folder, target, files_per_batch=1)
    assert rows(again) == rows(LoadedTables(spark, split_folder)["purchase_orders"])


@pytest.mark.parametrize("size,batches", [(jobs.BYTES_PER_BATCH, 1), (1, 4)])
def test_small_files_share_a_batch_of_bounded_size(spark, split_folder, tmp_path, monkeypatch, size, batches):
    monkeypatch.setattr(jobs, "BYTES_PER_BATCH", size)
    target = str(tmp_path / "orders")
    got = jobs.load_orders_stream(spark, split_folder, target)
    assert len(BatchStore(spark, f"{target}/purchase_orders/rows").batches()) == batches
    assert rows(got) == rows(LoadedTables(spark, split_folder)["purchase_orders"])
    # Every row is either in the table or quarantined once.
    rejected = spark.read.option("basePath", f"{target}/purchase_orders/rejects").parquet(f"{target}/purchase_orders/rejects/batch=*")
    assert got.count() + rejected.count() == spark.read.parquet(f"{split_folder}/purchase_orders.parquet").count()


def _scorecard(spark, source, target, files_per_batch=1):
    shoppers = LoadedTables(spark, source)["shoppers"]
    return jobs.logistics_stream(spark, source, target, shoppers, min_orders=0, files_per_batch=files_per_batch)


@pytest.mark.parametrize(
    "run,streamed",
    [(_scorecard, "purchase_orders"), (jobs.daily_counts_stream, "payments"), (jobs.seller_sales_stream, "purchase_lines")],
    ids=["scorecard", "daily counts", "seller sales"],
)
def test_restarted_streams_end_like_uninterrupted_ones(spark, split_folder, tmp_path, run, streamed):
    whole = rows(run(spark, split_folder, str(tmp_path / "whole"), files_per_batch=10))
    restore = _hide_last_file(split_folder, streamed)
    partial = rows(run(spark, split_folder, str(tmp_path / "stopped"), files_per_batch=2))
    restore()
    assert partial != whole
    assert rows(run(spark, split_folder, str(tmp_path / "stopped"), files_per_batch=2)) == whole


def test_stream_logistics_matches_latest_orders(spark, split_folder, tmp_path):
    shoppers = LoadedTables(spark, split_folder)["shoppers"]
    got = jobs.logistics_stream(spark, split_folder, str(tmp_path / "log"), shoppers, min_orders=0, files_per_batch=1)
    raw = raw_io.read_raw(spark, split_folder, "purchase_orders").where(
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
    )
    latest = keep_last(raw, ["order_id"], raw_io.arrival_order()).withColumn(
        "order_status", F.when(F.col("order_status") != "", F.col("order_status"))
    )
    want = delivery.logistics_performance(delivery.delivery_metrics(latest, shoppers), 0)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_stream_logistics_equals_reference_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert_same(
        jobs.stream_logistics_performance_job(spark, folder), folder,
        delivery.STREAM_LOGISTICS_PERFORMANCE_SQL, ordered=True,
    )


def test_stream_daily_counts_match_batch(spark, split_folder, tmp_path):
    got = jobs.daily_counts_stream(spark, split_folder, str(tmp_path / "daily"), files_per_batch=1)
    t = LoadedTables(spark, split_folder)
    paid = t["payments"].groupBy("order_id").agg(F.sum("payment_value").alias("p"))
    want = (
        t["purchase_orders"].join(paid, "order_id", "left")
        .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_day"))
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if(F.col("order_status") == "delivered").alias("n_delivered"),
            F.coalesce(F.sum("p"), F.lit(0)).cast("decimal(20,2)").alias("paid"),
        )
    )
    assert rows(got) == rows(want)


def test_stream_seller_sales_match_batch(spark, split_folder, tmp_path):
    got = jobs.seller_sales_stream(spark, split_folder, str(tmp_path / "sellers"), files_per_batch=1)
    lines = LoadedTables(spark, split_folder)["purchase_lines"]
    want = lines.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("sales"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight"),
    )
    assert rows(got) == rows(want)


def test_upsert_is_independent_of_cuts_and_idempotent(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    raw = raw_io.with_positions(raw_io.read_raw(spark, folder, "purchase_orders"))
    n = raw.count()
    one = str(tmp_path / "one")
    upsert_orders(spark, raw.drop(raw_io.POS_COL), one, 0)
    many = str(tmp_path / "many")
    cuts = [0, n // 5, n // 2, n - 3, n]
    for i in range(4):
        piece = raw.where((F.col(raw_io.POS_COL) >= cuts[i]) & (F.col(raw_io.POS_COL) < cuts[i + 1]))
        upsert_orders(spark, piece.drop(raw_io.POS_COL), many, i)
    # Any batch may come again under a new id: here the first and the last.
    upsert_orders(spark, raw.where(F.col(raw_io.POS_COL) < cuts[1]).drop(raw_io.POS_COL), many, 4)
    upsert_orders(spark, raw.where(F.col(raw_io.POS_COL) >= cuts[3]).drop(raw_io.POS_COL), many, 5)
    a, b = rows(current_orders(spark, one)), rows(current_orders(spark, many))
    assert a == b
    sql = "WITH " + jobs_latest_sql() + " SELECT * FROM l_latest_orders"
    assert_same(current_orders(spark, many), folder, sql)


def jobs_latest_sql():
    from emporium.sources.load_sql import latest_orders_cte

    return latest_orders_cte()


def test_incremental_append_equals_full_load(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    raw = raw_io.with_positions(raw_io.read_raw(spark, folder, "purchase_lines"))
    half = raw.count() // 2
    store = str(tmp_path / "lines")
    first = raw.where(F.col(raw_io.POS_COL) < half).drop(raw_io.POS_COL)
    second = raw.where(F.col(raw_io.POS_COL) >= half).drop(raw_io.POS_COL)
    append_lines(spark, first, store, 0)
    append_lines(spark, second, store, 1)
    again = append_lines(spark, second, store, 1)
    assert rows(again) == rows(LoadedTables(spark, folder)["purchase_lines"])
    assert PURCHASE_ORDERS.key == ("order_id",)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_seller_sales_equals_reference_sql(spark, data_root, folder, tmp_path):
    path = f"{data_root}/{folder}"
    got = jobs.seller_sales_stream(spark, path, str(tmp_path / "sellers"))
    assert_same(got, path, jobs.STREAM_SELLER_SALES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_daily_counts_equal_reference_sql(spark, data_root, folder, tmp_path):
    path = f"{data_root}/{folder}"
    got = jobs.daily_counts_stream(spark, path, str(tmp_path / "daily"))
    assert_same(got, path, jobs.STREAM_DAILY_ORDER_COUNTS_SQL)


def test_a_batch_reads_only_the_parts_of_its_keys(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("v", T.IntegerType())])
    store = BatchStore(spark, str(tmp_path / "store"), ["id"], schema)
    store.write(spark.createDataFrame([], schema), 0)
    assert store.read().count() == 0
    stored = [(f"key{i}", i) for i in range(2000)]
    store.write(spark.createDataFrame(stored, schema), 1)
    few = spark.createDataFrame([("key7", 1), ("new", 2)], schema)
    near = store.read(before=2, near=few)
    assert sorted(map(tuple, store.read().drop("batch").collect())) == sorted(stored)
    assert near.where("id = 'key7'").count() == 1 and near.count() < 2000 * 5 / PARTS
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "part#" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_merging_a_batch_shuffles_keys_not_rows(spark, tmp_path, monkeypatch):
    # Made-up lines: one key comes again in its own batch and one in the next, before the stored row's place.
    schema = T.StructType([*PURCHASE_LINES.schema().fields, T.StructField(raw_io.FILE_COL, T.StringType()), T.StructField(raw_io.ROW_COL, T.LongType())])
    line = lambda order, product, file, row: (order, 1, product, "s", None, None, None, file, row)
    batches = [
        [line("a", "kept", "f2", 0), line("a", "late", "f2", 1), line("b", "replaced", "f2", 2), line("c", "kept", "f2", 3)],
        [line("b", "kept", "f1", 0), line("d", "kept", "f1", 1), line("c", "late", "f3", 0), line("c", "kept", "f2", 3)],
    ]
    written = []
    plain = BatchStore.write
    monkeypatch.setattr(BatchStore, "write", lambda store, df, batch_id: (written.append((store.path, df)), plain(store, df, batch_id))[1])
    for i, batch in enumerate(batches):
        got = append_lines(spark, spark.createDataFrame(batch, schema), str(tmp_path), i)
    assert sorted((r.order_id, r.product_id) for r in got.collect()) == [(o, "kept") for o in "abcd"]
    rejected = [r.key_value for path, df in written if path.endswith("/rejects") for r in df.collect()]
    assert sorted(rejected) == ["a|1", "b|1", "c|1"]
    stored = [df._jdf.queryExecution().executedPlan().toString() for path, df in written if path.endswith("/rows")]
    assert len(stored) == 2 and not any("Exchange hashpartitioning" in plan for plan in stored)


def test_arrival_positions_do_not_shuffle_rows(spark, data_root):
    raw = raw_io.with_positions(raw_io.read_raw(spark, f"{data_root}/odd", "purchase_lines"))
    plan = raw._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
