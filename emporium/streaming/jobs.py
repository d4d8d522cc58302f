"""Structured Streaming jobs over the raw extracts.

Each job reads raw Parquet files as a file stream (``readStream``), and a
``foreachBatch`` sink merges every micro-batch into stored tables (and, for the
scorecard, into additive deltas). Progress lives in the query's checkpoint folder, and each batch
only ever replaces its own output folder, so a stop and restart resumes
without losing or doubling rows. Rows count by their place in the source
files, so the order in which batches bring them does not matter. A batch takes
new files up to ``BYTES_PER_BATCH``, so many small files need few batches, each
of a bounded size. With ``files_per_batch`` it takes that many files instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.delivery import delivery_metrics, scorecard_from_sums, state_sums
from emporium.session import scratch_folder
from emporium.sources import raw as raw_io
from emporium.sources.catalog import PAYMENTS, PURCHASE_LINES, PURCHASE_ORDERS, TableSpec
from emporium.sources.load_sql import with_loaded
from emporium.sources.loads import LoadedTables
from emporium.streaming.merge import current_rows, insert_new, stored_rows, upsert_latest
from emporium.streaming.store import BatchStore


#: A batch has a fixed cost of several jobs and a look at the stored keys, which so much input outweighs.
BYTES_PER_BATCH = 256 << 20


def stream_source_path(spark: SparkSession, folder: str, name: str) -> str:
    """A path a file stream accepts for raw table ``name``: its folder, or a glob on its file."""
    path = raw_io.table_path(folder, name)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    # A single file: a one-character class makes it a glob the file source lists.
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw table ``name`` as a stream of files, with arrival-order columns."""
    schema = spark.read.parquet(raw_io.table_path(folder, name)).schema
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    files = spark.readStream.schema(schema).option(*limit).parquet(stream_source_path(spark, folder, name))
    return raw_io.with_order_columns(files)


def _stored_or_empty(spark: SparkSession, table_path: str, spec: TableSpec) -> DataFrame:
    rows = stored_rows(spark, table_path, spec)
    return rows if rows is not None else spark.createDataFrame([], spec.schema())


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Processes everything available now, batch by batch, then stops."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Orders loaded continuously: first arrival wins.


def load_orders_stream(spark: SparkSession, source: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """Streams raw orders from ``source`` into the store at ``target``; returns the stored table."""
    table = f"{target}/purchase_orders"

    def handle(batch: DataFrame, batch_id: int) -> None:
        insert_new(spark, batch, PURCHASE_ORDERS, table, batch_id)

    run_to_end(read_stream(spark, source, "purchase_orders", files_per_batch), handle, f"{target}/_checkpoint")
    return _stored_or_empty(spark, table, PURCHASE_ORDERS)


def stream_load_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_orders_stream(spark, folder, scratch_folder(spark, "stream-orders"))


# ---------------------------------------------------------------------------
# Delivery scorecard kept current while orders and status updates arrive.


def logistics_stream(
    spark: SparkSession, source: str, target: str, shoppers: DataFrame, min_orders: int = 100, files_per_batch: int | None = None
) -> DataFrame:
    """Keeps per-state scorecard totals as deltas: each changed order retracts
    its previous version's contribution and adds its new one. After every
    batch the scorecard folder is rewritten from the deltas (one row per state
    and batch)."""
    table = f"{target}/purchase_orders"
    deltas = BatchStore(spark, f"{target}/state_deltas")

    def handle(batch: DataFrame, batch_id: int) -> None:
        written, previous = upsert_latest(spark, batch, PURCHASE_ORDERS, table, batch_id)
        change = state_sums(delivery_metrics(written, shoppers))
        if previous is not None:
            change = change.unionByName(state_sums(delivery_metrics(previous, shoppers), sign=-1))
        deltas.write(change, batch_id)
        scorecard_from_sums(deltas.read(upto=batch_id).drop("batch"), min_orders).write.mode(
            "overwrite"
        ).parquet(f"{target}/scorecard")

    run_to_end(read_stream(spark, source, "purchase_orders", files_per_batch), handle, f"{target}/_checkpoint")
    sums = deltas.read()
    if sums is None:
        return scorecard_from_sums(state_sums(delivery_metrics(
            spark.createDataFrame([], PURCHASE_ORDERS.schema()), shoppers)), min_orders)
    return scorecard_from_sums(sums.drop("batch"), min_orders)


def stream_logistics_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_folder(spark, "stream-logistics")
    # Loaded once: every batch looks up buyers.
    loaded = LoadedTables(spark, folder)
    loaded.stage(f"{target}/repeats", ["shoppers"])
    loaded.columns("shoppers", ["customer_id", "customer_state"]).write.parquet(f"{target}/shoppers")
    return logistics_stream(spark, folder, target, spark.read.parquet(f"{target}/shoppers"))


# ---------------------------------------------------------------------------
# Daily order counts from two streams.

_EVENT_COLUMNS = (
    "kind string, order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
    "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
    "order_estimated_delivery_date timestamp_ntz, payment_sequential int, payment_type string, "
    "payment_installments int, payment_value decimal(10,2), _src_file string, _src_row long"
)


def _as_events(df: DataFrame, kind: str) -> DataFrame:
    names = [f.split(" ")[0] for f in _EVENT_COLUMNS.split(", ")]
    types = dict(f.split(" ") for f in _EVENT_COLUMNS.split(", "))
    return df.select(
        *[
            F.lit(kind).alias("kind")
            if n == "kind"
            else (F.col(n) if n in df.columns else F.lit(None)).cast(types[n]).alias(n)
            for n in names
        ]
    )


def _from_events(df: DataFrame, spec) -> DataFrame:
    return df.select(*spec.column_names, raw_io.FILE_COL, raw_io.ROW_COL)


def daily_counts_stream(spark: SparkSession, source: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """Orders and payments as one union stream: each batch is merged into the two
    stored tables, and the counts are a query over them, so every pair counts once
    however the two tables interleave and a replaced row leaves no trace."""
    orders_path, payments_path = f"{target}/purchase_orders", f"{target}/payments"

    def handle(batch: DataFrame, batch_id: int) -> None:
        insert_new(spark, _from_events(batch.where(F.col("kind") == "o"), PURCHASE_ORDERS), PURCHASE_ORDERS, orders_path, batch_id)
        insert_new(spark, _from_events(batch.where(F.col("kind") == "p"), PAYMENTS), PAYMENTS, payments_path, batch_id)

    stream = _as_events(read_stream(spark, source, "purchase_orders", files_per_batch), "o").unionByName(
        _as_events(read_stream(spark, source, "payments", files_per_batch), "p")
    )
    run_to_end(stream, handle, f"{target}/_checkpoint")
    orders = _stored_or_empty(spark, orders_path, PURCHASE_ORDERS)
    paid = _stored_or_empty(spark, payments_path, PAYMENTS).groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    return orders.join(paid, "order_id", "left").groupBy(F.to_date("order_purchase_timestamp").alias("purchase_day")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("order_status") == "delivered").alias("n_delivered"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(20,2)").alias("paid"),
    )


def stream_daily_order_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_counts_stream(spark, folder, scratch_folder(spark, "stream-daily"))


# ---------------------------------------------------------------------------
# Running seller sales from a stream of order lines.


def seller_sales_stream(spark: SparkSession, source: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """Merges each batch of lines into the stored table; sales are a query over it."""
    lines_path = f"{target}/purchase_lines"

    def handle(batch: DataFrame, batch_id: int) -> None:
        insert_new(spark, batch, PURCHASE_LINES, lines_path, batch_id)

    run_to_end(read_stream(spark, source, "purchase_lines", files_per_batch), handle, f"{target}/_checkpoint")
    # Per order first: a seller with a tenth of all lines is then counted without a distinct.
    per_order = _stored_or_empty(spark, lines_path, PURCHASE_LINES).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("price").alias("_price"), F.sum("freight_value").alias("_freight")
    )
    return per_order.groupBy("seller_id").agg(
        F.count("order_id").alias("n_orders"),
        F.sum("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.sum("_price"), F.lit(0)).cast("decimal(20,2)").alias("sales"),
        F.sum("_freight").cast("decimal(20,2)").alias("freight"),
    )


def stream_seller_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return seller_sales_stream(spark, folder, scratch_folder(spark, "stream-sellers"))


# ---------------------------------------------------------------------------
# Batch merges: order status upserts and incremental line deliveries.


def upsert_orders(spark: SparkSession, batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Merges one batch of raw orders (with arrival-order columns) into the store."""
    upsert_latest(spark, batch, PURCHASE_ORDERS, table_path, batch_id)


def current_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The orders table after all merged batches: the latest arrival per order."""
    rows = current_rows(spark, table_path, PURCHASE_ORDERS)
    return rows if rows is not None else spark.createDataFrame([], PURCHASE_ORDERS.schema())


def append_lines(spark: SparkSession, delivery: DataFrame, table_path: str, run_id: int) -> DataFrame:
    """Appends a delivery of raw lines, skipping keys already stored by earlier runs."""
    insert_new(spark, delivery, PURCHASE_LINES, table_path, run_id)
    return _stored_or_empty(spark, table_path, PURCHASE_LINES)



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views of the same names): the
# final answers once every streamed row has been processed.

STREAM_SELLER_SALES_SQL = with_loaded(
    ["purchase_lines"],
    """SELECT seller_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
  CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS sales, CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight
FROM l_purchase_lines GROUP BY 1""",
)

STREAM_DAILY_ORDER_COUNTS_SQL = with_loaded(
    ["purchase_orders", "payments"],
    """SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_day, count(*) AS n_orders,
  count(*) FILTER (WHERE o.order_status = 'delivered') AS n_delivered,
  CAST(coalesce(sum(p.paid), 0) AS DECIMAL(20,2)) AS paid
FROM l_purchase_orders o
LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM l_payments GROUP BY 1) p ON p.order_id = o.order_id
GROUP BY 1""",
)
