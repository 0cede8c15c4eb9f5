"""Jobs that publish tables for downstream tools and keep them up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import publish, spellings, star
from tillroll.jobs.fact_store import FactStore
from tillroll.jobs.order_store import OrderStore, split_by_arrival
from tillroll.plans.fact import load_fact
from tillroll.reports import dashboard, movements
from tillroll.settings import DEFAULT_SETTINGS
from tillroll.sources.csv_exports import write_csv, write_report
from tillroll.sources.schemas import CATEGORY_COL, PURCHASED_AT_COL
from tillroll.sources.tables import (
    read_raw_table,
    read_sources,
    read_table,
    read_tables,
    write_table,
)
from tillroll.storage.folders import Location, child, is_same_path
from tillroll.storage.scratch import ScratchTables, materialize, resolve_output_folder


def export_fact_csv(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write the fact table as CSV for spreadsheet and dashboard tools, and read it back."""
    path = child(resolve_output_folder(spark, output_dir), "sales_fact")
    return write_csv(load_fact(spark, data_dir), path)


def spreadsheet_sample(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write a stratified sample of 200 fact rows per category and price segment to one CSV file."""
    sample = materialize(dashboard.spreadsheet_sample(load_fact(spark, data_dir)))
    path = child(resolve_output_folder(spark, output_dir), "spreadsheet_sample")
    write_report(sample, path, [CATEGORY_COL, "price_segment", PURCHASED_AT_COL])
    return sample


def dashboard_cube(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write the headline metrics for every combination of the dashboard's dimensions."""
    dimension_cols = (CATEGORY_COL, "order_year", "customer_state", "price_segment")
    metric_cols = ("order_id", "customer_id", "revenue", "review_score")
    cube = dashboard.dashboard_cube(
        load_fact(spark, data_dir, *dimension_cols, *metric_cols)
    )
    return write_table(
        cube, child(resolve_output_folder(spark, output_dir), "dashboard_cube")
    )


def dashboard_star_export(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Publish the sales fact as a four-table star schema and validate the stored keys and revenue."""
    folder = child(resolve_output_folder(spark, output_dir), "star")
    return star.validate_star_schema(
        star.publish_star_schema(load_fact(spark, data_dir), folder)
    )


def publish_fact_by_month(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write the fact table in monthly partitions, overwrite the latest, and summarize them all."""
    fact = load_fact(spark, data_dir)
    path = child(resolve_output_folder(spark, output_dir), "fact_by_month")
    publish.publish_fact(fact, path, DEFAULT_SETTINGS)
    published = publish.overwrite_month_partitions(
        publish.filter_latest_month(fact), path, DEFAULT_SETTINGS
    )
    return publish.summarize_month_partitions(published)


def upsert_order_updates(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Write the orders table, then upsert the update log into it batch by batch."""
    orders, updates = read_tables(spark, data_dir, "shop_orders", "order_updates")
    store = OrderStore(spark, child(resolve_output_folder(spark, output_dir), "orders"))
    store.start(orders)
    for batch in split_by_arrival(updates, num_batches):
        store.merge(batch)
    return store.read()


def refresh_fact_from_updates(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write the fact table, then refresh it and its reports from the update log."""
    folder = child(resolve_output_folder(spark, output_dir), "fact_store")
    store = FactStore(folder, read_sources(spark, data_dir))
    store.build()
    store.refresh(read_table(spark, data_dir, "order_updates"))
    return store.read()


def revenue_restatement(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write and refresh the fact table, then log which orders changed monthly revenue and why."""
    folder = resolve_output_folder(spark, output_dir)
    updates = read_table(spark, data_dir, "order_updates")
    store = FactStore(child(folder, "fact_store"), read_sources(spark, data_dir))
    store.build()
    with ScratchTables(spark) as scratch:
        before = scratch.store(movements.monthly_totals(store.read(), "order_id"))
        store.refresh(updates)
        after = movements.monthly_totals(store.read(), "order_id")
        change_log = movements.restatement(before, after, updates)
        return write_table(change_log, child(folder, "revenue_restatement"))


def repair_spellings(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write the sources with normalized status, category, state and city, and log the changes."""
    folder = child(resolve_output_folder(spark, output_dir), "repaired")
    if is_same_path(spark, folder, data_dir):
        raise FileExistsError(f"will not overwrite the sources in {data_dir}")
    tables = {
        name: read_raw_table(spark, data_dir, name)
        for name in spellings.NORMALIZED_COLUMNS
    }
    return spellings.write_normalized_tables(tables, folder)
