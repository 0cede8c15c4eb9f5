"""Individual steps and metrics of the sales job, for debugging unexpected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import revenue
from tillroll.jobs.report_files import write_reports
from tillroll.operators import copies, groups
from tillroll.operators.cleaning import fill_missing
from tillroll.operators.fan_out import attach_many
from tillroll.operators.joins import attach, union_all
from tillroll.operators.profiles import MISSING_METRICS, RANGE_METRICS, profile
from tillroll.plans import catalogue, cleaning
from tillroll.plans.combine import (
    COPY_COUNT_COLUMN,
    REVIEW_COLUMNS,
    DuplicatePolicy,
    join_sales,
    with_parsed_timestamps,
)
from tillroll.plans.fact import build_fact, load_fact
from tillroll.plans.orders import is_sale, parse_order_timestamps
from tillroll.plans.payments import rollup_payments
from tillroll.queries.sales import dataset_summary
from tillroll.reports import headline, measures, quality
from tillroll.settings import DEFAULT_SETTINGS
from tillroll.sources.schemas import (
    CATEGORY_COL,
    ID_COLUMNS,
    PURCHASED_AT_COL,
    SOURCE_CATEGORY_COL,
)
from tillroll.sources.tables import read_sources, read_table, read_tables
from tillroll.storage.folders import Location
from tillroll.storage.scratch import materialize, resolve_output_folder

_CATALOGUE = ("products", "category_translation")
_LINE_ITEM_KEY = ("order_id", "order_item_id")


def join_translation(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Join every product with the English translations of its category."""
    return catalogue.join_translations(*read_tables(spark, data_dir, *_CATALOGUE))


def fill_category_fallback(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return every product with its English category, falling back to the source category."""
    return catalogue.translate_categories(*read_tables(spark, data_dir, *_CATALOGUE))


def semi_join_items(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Filter the order items to the selected products."""
    items, *lookups = read_tables(spark, data_dir, "order_items", *_CATALOGUE)
    return catalogue.select_items(items, catalogue.select_products(*lookups))


def join_products(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Join the selected items with their product's category, weight and size."""
    items, *lookups = read_tables(spark, data_dir, "order_items", *_CATALOGUE)
    products = catalogue.select_products(*lookups).drop(SOURCE_CATEGORY_COL)
    return attach(items, products, "product_id", "inner")


def join_orders(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Join the selected items with their order's customer, status and timestamps."""
    orders = read_table(spark, data_dir, "shop_orders")
    return attach_many(semi_join_items(spark, data_dir), orders, "order_id")


def join_customers(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Join every order with its customer's addresses."""
    orders, customers = read_tables(spark, data_dir, "shop_orders", "shop_customers")
    return attach_many(orders, customers, "customer_id")


def project_columns(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Select the fact table's review columns. Reviews differing only by date become duplicates."""
    return read_table(spark, data_dir, "reviews").select("order_id", *REVIEW_COLUMNS)


def join_reviews(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Join the selected items with their order's reviews, giving one row per item and review."""
    reviews = project_columns(spark, data_dir)
    return attach_many(semi_join_items(spark, data_dir), reviews, "order_id")


def join_payments(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Join the selected items with their order's payment summary."""
    payments = rollup_payments(read_table(spark, data_dir, "payments"))
    return attach(
        semi_join_items(spark, data_dir), payments, "order_id", match_nulls=False
    )


def grouped_mode(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each order's most frequent payment type."""
    aggs = {
        "payment_type": (
            "payment_type",
            groups.Mode(DEFAULT_SETTINGS.default_payment_type),
        )
    }
    return groups.aggregate_by(
        read_table(spark, data_dir, "payments"), ["order_id"], aggs
    )


def parse_timestamps(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return every order with its timestamp strings parsed."""
    return parse_order_timestamps(read_table(spark, data_dir, "shop_orders"))


def filter_delivered(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Filter joined rows to delivered orders. Timestamps are parsed first, as strings are larger."""
    return join_sales(with_parsed_timestamps(read_sources(spark, data_dir))).filter(
        is_sale()
    )


def drop_missing_critical(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the delivered rows that have a customer, a price and a purchase timestamp."""
    return cleaning.build_complete_sales(
        read_sources(spark, data_dir), DEFAULT_SETTINGS, DuplicatePolicy.KEEP
    )


def duplicate_count(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count the duplicates among the complete delivered rows."""
    with_counts = cleaning.build_complete_sales(
        read_sources(spark, data_dir), DEFAULT_SETTINGS, DuplicatePolicy.COUNT
    )
    return copies.summarise_duplicates(with_counts, COPY_COUNT_COLUMN)


def drop_duplicates(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the eligible rows: delivered, complete and deduplicated."""
    return cleaning.eligible_sales(read_sources(spark, data_dir))


def _load_trimmed_with_stats(
    spark: SparkSession, data_dir: Location, *columns: str
) -> tuple[DataFrame, cleaning.CleaningStats]:
    """Return the rows within the price bounds, before imputation, and the cleaning statistics."""
    eligible = materialize(
        cleaning.eligible_sales(read_sources(spark, data_dir), columns=columns)
    )
    stats = cleaning.compute_cleaning_stats(eligible)
    return eligible.filter(stats.price_bounds.contain("price")), stats


def price_quantiles(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the exact price bounds and the number of rows within them."""
    trimmed, stats = _load_trimmed_with_stats(spark, data_dir)
    return trimmed.agg(F.count("*").alias("kept_rows")).withColumns(
        stats.price_bounds.as_columns()
    )


def review_median(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the median review score and the number of scores used to compute it."""
    trimmed, stats = _load_trimmed_with_stats(spark, data_dir, "review_score")
    median = F.lit(stats.median_score).cast("double")
    return trimmed.agg(
        F.count("review_score").alias("scores"), median.alias("median_score")
    )


def impute_review_median(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each retained row's review score before and after median imputation."""
    trimmed, stats = _load_trimmed_with_stats(
        spark, data_dir, *_LINE_ITEM_KEY, "review_score"
    )
    scores = trimmed.selectExpr(
        *_LINE_ITEM_KEY, "review_score AS given_score", "review_score"
    )
    return fill_missing(scores, "review_score", stats.median_score)


def fill_payment_value(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each retained row's payment value before and after imputation from revenue."""
    trimmed, _ = _load_trimmed_with_stats(
        spark, data_dir, *_LINE_ITEM_KEY, "payment_value"
    )
    df = trimmed.withColumn("paid", F.col("payment_value"))
    return fill_missing(df, "payment_value", revenue()).select(
        *_LINE_ITEM_KEY, "paid", "payment_value"
    )


def retention_rate(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the fact table's row count as a percentage of the selected items."""
    summary = dataset_summary(spark, data_dir)
    return summary.selectExpr(
        "initial_rows", "row_count AS final_rows", "retention_pct"
    )


def null_profile(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Profile the missing values in each monitored column of the fact table."""
    columns = quality.MONITORED_COLUMNS
    return profile(load_fact(spark, data_dir, *columns), columns, MISSING_METRICS)


def value_ranges(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the minimum and maximum price and review score in the fact table."""
    columns = ("price", "review_score")
    return profile(load_fact(spark, data_dir, *columns), columns, RANGE_METRICS)


def date_coverage(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the first and last purchase dates and the number of whole days between them."""
    return load_fact(spark, data_dir, PURCHASED_AT_COL).agg(
        *measures.date_range(), measures.span_days()
    )


def distinct_counts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return exact distinct counts of the customers, products and orders in the fact table."""
    return load_fact(spark, data_dir, *ID_COLUMNS).agg(*measures.distinct_counts())


def sales_kpis(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the total revenue, and the mean revenue and review score per row."""
    fact = load_fact(spark, data_dir, "revenue", "review_score")
    return fact.agg(*measures.revenue_metrics(), measures.avg_rating())


def global_modes(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the most frequent category and the most frequent price segment."""
    return headline.compute_modes(
        load_fact(spark, data_dir, CATEGORY_COL, "price_segment")
    )


def format_metrics(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the formatted headline metrics as a single row."""
    sources = read_sources(spark, data_dir)
    fact = build_fact(sources, columns=headline.SUMMARISED_COLUMNS)
    metrics = headline.compute_headline_metrics(
        fact, catalogue.count_selected_items(sources)
    )
    return headline.format_headline_metrics(metrics)


def csv_sink_reports(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write all three reports from one fact table, and count the rows in their files."""
    sources = read_sources(spark, data_dir)
    fact = build_fact(
        sources, columns=[*headline.SUMMARISED_COLUMNS, "order_year", "order_month"]
    )
    initial_rows = catalogue.count_selected_items(sources)
    reports = write_reports(
        fact, initial_rows, resolve_output_folder(spark, output_dir)
    )
    return union_all(
        report.agg(F.lit(name).alias("report"), measures.row_count())
        for name, report in reports.items()
    )
