"""Streaming jobs that run until all available input is processed.

Rerunning a job with the same ``output_dir`` processes only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import read_sources, read_table, stream_table
from tillroll.storage.folders import Location, child
from tillroll.storage.scratch import resolve_output_folder
from tillroll.streaming import files, orders, sales


def stream_file_ingest(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Ingest incoming CSV files into typed tables exactly once, and report the result per file."""
    folder = child(resolve_output_folder(spark, output_dir), "ingested_files")
    return files.ingest_files(
        stream_table(spark, data_dir, "csv_files"), folder
    ).result()


def stream_clean_sales(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Enrich, filter and deduplicate order items as they arrive."""
    folder = child(resolve_output_folder(spark, output_dir), "clean_sales")
    items = stream_table(spark, data_dir, "order_items")
    sources = read_sources(spark, data_dir).replace(order_items=items)
    return sales.clean_sales_stream(sources, folder).result()


def stream_monthly_trend(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Update the shop-wide monthly order counts and revenue as order items arrive."""
    folder = child(resolve_output_folder(spark, output_dir), "shop_monthly_trend")
    items = stream_table(spark, data_dir, "order_items")
    shop_orders = read_table(spark, data_dir, "shop_orders")
    return sales.maintain_monthly_trend(items, shop_orders, folder).result()


def stream_payment_rollup(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Update each order's payment summary as payments arrive."""
    folder = child(resolve_output_folder(spark, output_dir), "payment_rollup")
    return orders.maintain_payment_rollup(
        stream_table(spark, data_dir, "payments"), folder
    ).result()


def stream_order_state(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Track each order's status from the update log, flagging deliveries that were reversed."""
    folder = child(resolve_output_folder(spark, output_dir), "order_states")
    updates = stream_table(spark, data_dir, "order_updates")
    return orders.track_order_states(updates, folder).result()


def stream_update_quality(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Monitor the update log for late-arriving rows and data quality issues, per day."""
    folder = child(resolve_output_folder(spark, output_dir), "update_quality")
    updates = stream_table(spark, data_dir, "order_updates")
    return orders.monitor_update_quality(updates, folder).result()


def stream_order_reviews(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Match reviews to delivered orders with a stream-stream join."""
    folder = child(resolve_output_folder(spark, output_dir), "order_reviews")
    streams = (
        stream_table(spark, data_dir, name) for name in ("shop_orders", "reviews")
    )
    return orders.join_orders_with_reviews(*streams, folder).result()
