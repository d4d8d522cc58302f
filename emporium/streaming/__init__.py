"""Streaming and incremental loads: file streams with exactly-once batch sinks."""

from emporium.streaming.jobs import (
    append_lines,
    current_orders,
    stream_daily_order_counts_job,
    stream_load_orders_job,
    stream_logistics_performance_job,
    stream_seller_sales_job,
    upsert_orders,
)

__all__ = [
    "append_lines",
    "current_orders",
    "stream_daily_order_counts_job",
    "stream_load_orders_job",
    "stream_logistics_performance_job",
    "stream_seller_sales_job",
    "upsert_orders",
]
