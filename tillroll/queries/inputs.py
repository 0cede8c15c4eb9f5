"""Lookups, rollups and audits over the raw tables and incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.joins import union_all
from tillroll.plans.catalogue import select_products
from tillroll.plans.payments import rollup_payments
from tillroll.reports import losses, orders, products, source_audits
from tillroll.settings import INSTALLMENT_TERMS, PRODUCT_SIZES, SATISFACTION_LEVELS
from tillroll.sources import deliveries
from tillroll.sources.schemas import ITEM_COLUMNS
from tillroll.sources.tables import read_sources, read_table, read_tables
from tillroll.storage.folders import Location, child
from tillroll.storage.scratch import resolve_output_folder

_CATALOGUE = ("products", "category_translation")


def selected_products(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the products in the selected categories, with translated category names."""
    return select_products(*read_tables(spark, data_dir, *_CATALOGUE))


def translation_coverage(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count the categories and the products that lack an English category name."""
    return products.translation_coverage(*read_tables(spark, data_dir, *_CATALOGUE))


def category_share(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Break down the selected products by category."""
    return products.category_share(*read_tables(spark, data_dir, *_CATALOGUE))


def payment_rollup(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each order's amount paid, installments and most frequent payment type."""
    return rollup_payments(read_table(spark, data_dir, "payments"))


def order_time_features(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return all orders with parsed timestamps, calendar features and delivery features."""
    return orders.order_time_features(read_table(spark, data_dir, "shop_orders"))


def label_by_rules(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the distribution of the standard labels for raw reviews, products and payments."""
    reviews, catalogue, payments = read_tables(
        spark, data_dir, "reviews", "products", "payments"
    )
    return source_audits.compute_label_distribution(
        {
            "satisfaction": (reviews, "review_score", SATISFACTION_LEVELS),
            "product_size": (catalogue, "product_weight_g", PRODUCT_SIZES),
            "installment_category": (
                payments,
                "payment_installments",
                INSTALLMENT_TERMS,
            ),
        }
    )


def source_row_counts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count the rows in each of the seven source tables."""
    return source_audits.count_source_rows(read_sources(spark, data_dir).by_name())


def source_key_audit(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Audit each source for duplicate rows and for null, duplicate and conflicting keys."""
    return source_audits.audit_keys(read_sources(spark, data_dir).by_name())


def source_orphan_audit(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Audit each relationship between the source tables for orphan rows."""
    return source_audits.audit_orphan_keys(read_sources(spark, data_dir).by_name())


def source_value_profile(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Profile the missing values and ranges of the raw measures."""
    names = list(source_audits.RAW_MEASURES)
    return source_audits.profile_measures(
        dict(zip(names, read_tables(spark, data_dir, *names)))
    )


def time_text_faults(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report unparseable timestamp strings, grouped by pattern."""
    names = list(losses.TIME_COLUMNS)
    return losses.time_text_faults(
        dict(zip(names, read_tables(spark, data_dir, *names)))
    )


def respelling_losses(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Report the items and revenue lost to case or whitespace mismatches in category or status."""
    return losses.respelling_losses(read_sources(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Reconcile each order's payments against its item prices plus freight."""
    items, payments = read_tables(spark, data_dir, "order_items", "payments")
    return source_audits.reconcile_payments(items, payments)


def validate_file_headers(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Validate the header of each incoming CSV file against its source's schema."""
    return deliveries.check_headers(read_table(spark, data_dir, "csv_files")).drop(
        "file_text"
    )


def parse_review_files(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Load the incoming review files and return the accepted records."""
    return _load_deliveries(spark, data_dir, "reviews", output_dir)["accepted"].drop(
        "record_no"
    )


def parse_item_files(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Load the incoming item files and return each record with typed values or a reject reason."""
    tables = _load_deliveries(spark, data_dir, "order_items", output_dir)
    records = union_all([tables["accepted"], tables["rejected_records"]])
    return records.select("file_name", "record_no", "reject_reason", *ITEM_COLUMNS)


def _load_deliveries(
    spark: SparkSession, data_dir: Location, source: str, output_dir: Location | None
) -> dict[str, DataFrame]:
    files = read_table(spark, data_dir, "csv_files")
    return deliveries.load(
        files, source, child(resolve_output_folder(spark, output_dir), source)
    )
