"""Approximate queries with known error bounds, for tables where exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.cleaning import eligible_sales, compute_cleaning_stats
from tillroll.plans.fact import load_fact
from tillroll.reports import estimates
from tillroll.settings import SalesSettings
from tillroll.sources.schemas import CATEGORY_COL, ID_COLUMNS
from tillroll.sources.tables import read_sources, read_table, write_table
from tillroll.storage.folders import Location, child
from tillroll.storage.scratch import materialize, resolve_output_folder


def approx_price_bounds(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate the outlier bounds and median of all item prices, within 0.1% rank error."""
    return estimates.price_quantiles(read_table(spark, data_dir, "order_items"))


def approx_trimmed_summary(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Summarize each category after trimming outliers with approximate price bounds."""
    settings = SalesSettings(quantile_error=estimates.RANK_ERROR)
    sources = read_sources(spark, data_dir)
    eligible = materialize(
        eligible_sales(sources, settings, [CATEGORY_COL, "freight_value"])
    )
    return estimates.trimmed_summary(
        eligible, compute_cleaning_stats(eligible, settings).price_bounds
    )


def approx_distinct_counts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate the fact table's distinct orders, customers and products, by category and overall."""
    return estimates.distinct_counts(
        load_fact(spark, data_dir, CATEGORY_COL, *ID_COLUMNS)
    )


def approx_rolling_customers(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write a customer sketch per month, then estimate monthly, yearly and all-time customers."""
    sketches = estimates.monthly_customer_sketches(
        read_table(spark, data_dir, "shop_orders")
    )
    path = child(resolve_output_folder(spark, output_dir), "monthly_customer_sketches")
    return estimates.rolling_customers(write_table(sketches, path))


def approx_best_sellers(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find the products that account for at least 0.5% of all item rows."""
    return estimates.best_sellers(read_table(spark, data_dir, "order_items"))
