"""The sales fact table, its standard reports and its data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import report_files
from tillroll.operators.profiles import describe
from tillroll.plans.audit import LOGGED_COLUMNS, AuditedSales, removed_rows
from tillroll.plans.catalogue import count_selected_items
from tillroll.plans.cleaning import clean_sales, eligible_sales
from tillroll.plans.combine import join_sales
from tillroll.plans.fact import build_fact, fact_columns, load_fact
from tillroll.reports import headline, losses, quality
from tillroll.settings import SalesSettings
from tillroll.sources.schemas import (
    CATEGORY_COL,
    ID_COLUMNS,
    ITEM_COLUMNS,
    PURCHASED_AT_COL,
)
from tillroll.sources.tables import read_sources, write_table
from tillroll.storage.folders import Location, child
from tillroll.storage.scratch import materialize, resolve_output_folder

_REPORT_COLUMNS = ("order_id", "revenue", "review_score")


def sales_joined(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Join the selected items with their products, orders, customers, reviews and payments."""
    return join_sales(read_sources(spark, data_dir))


def sales_cleaned(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return delivered, complete, deduplicated sales without price outliers, with nulls imputed."""
    return clean_sales(read_sources(spark, data_dir))


def sales_fact(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the cleaned sales with revenue, calendar, price, delivery and satisfaction features."""
    return load_fact(spark, data_dir)


def summary_statistics(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write the report of ten formatted headline metrics."""
    sources = read_sources(spark, data_dir)
    fact = build_fact(sources, columns=headline.SUMMARISED_COLUMNS)
    folder = resolve_output_folder(spark, output_dir)
    return report_files.write_summary_statistics(
        fact, count_selected_items(sources), folder
    )


def category_summary(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write the report of revenue and rating per selected category."""
    fact = load_fact(spark, data_dir, CATEGORY_COL, *_REPORT_COLUMNS)
    return report_files.write_category_summary(
        fact, resolve_output_folder(spark, output_dir)
    )


def monthly_trend(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write the report of orders, revenue and rating per purchase month."""
    fact = load_fact(spark, data_dir, "order_year", "order_month", *_REPORT_COLUMNS)
    return report_files.write_monthly_trend(
        fact, resolve_output_folder(spark, output_dir)
    )


def all_categories_summary(
    spark: SparkSession,
    data_dir: Location,
    settings: SalesSettings = SalesSettings(categories=None),
) -> DataFrame:
    """Build the category report for the full catalogue, recomputing the price bounds and median."""
    fact = build_fact(
        read_sources(spark, data_dir), settings, [CATEGORY_COL, *_REPORT_COLUMNS]
    )
    return headline.category_summary(fact)


def cleaning_audit(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count the rows each cleaning rule removed or repaired, with the bounds and median used."""
    return AuditedSales(read_sources(spark, data_dir), columns=LOGGED_COLUMNS).log()


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write every row rejected during cleaning to a quarantine table, partitioned by rule."""
    rejected = removed_rows(read_sources(spark, data_dir))
    path = child(resolve_output_folder(spark, output_dir), "quarantine")
    return write_table(rejected, path, partition_by=["rule"])


def trim_sensitivity(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report the rows and revenue retained under alternative price quantiles."""
    eligible = eligible_sales(
        read_sources(spark, data_dir), columns=["price", "freight_value"]
    )
    return losses.trim_sensitivity(materialize(eligible))


def quality_report(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report the fact table's missing values, value ranges, date coverage and distinct ID counts."""
    fact = load_fact(
        spark, data_dir, *quality.MONITORED_COLUMNS, *ID_COLUMNS, PURCHASED_AT_COL
    )
    return quality.quality_report(fact)


def dataset_summary(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the end-of-run summary: size, time span, row retention rate and revenue."""
    sources = read_sources(spark, data_dir)
    fact = build_fact(sources, columns=[PURCHASED_AT_COL, "revenue"])
    return quality.dataset_summary(
        fact, count_selected_items(sources), len(fact_columns(sources))
    )


def revenue_double_counting(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Measure the revenue double-counted through join fan-out from reviews or duplicate keys."""
    fact = load_fact(spark, data_dir, *ITEM_COLUMNS, CATEGORY_COL, "revenue")
    return quality.audit_revenue_double_counting(fact)


def numeric_column_statistics(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the mean, median, standard deviation and range of each measure in the fact table."""
    return describe(
        load_fact(spark, data_dir, *quality.MEASURE_COLUMNS), quality.MEASURE_COLUMNS
    )
