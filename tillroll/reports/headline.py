"""The three standard reports: headline metrics, category summary and monthly trend.

All weight fact rows equally. An order with two items or two distinct reviews therefore counts
twice in every mean and in a category's ``order_count``; see `reports.orders` for order-level metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import formats
from tillroll.functions.money import percent, total_amount
from tillroll.operators.groups import most_frequent
from tillroll.operators.joins import combine_single_rows
from tillroll.reports import measures
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.schemas import CATEGORY_COL, ID_COLUMNS, PURCHASED_AT_COL

# Summary metrics, in output order.
METRICS = (
    "Total Orders",
    "Unique Customers",
    "Unique Products",
    "Date Range",
    "Total Revenue",
    "Average Order Value",
    "Average Review Score",
    "Most Popular Category",
    "Most Common Price Segment",
    "Data Retention Rate",
)

# The fact columns that the summary reads.
SUMMARISED_COLUMNS = (
    *ID_COLUMNS,
    PURCHASED_AT_COL,
    CATEGORY_COL,
    "price_segment",
    "revenue",
    "review_score",
)


def compute_modes(
    fact: DataFrame, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute ``top_category`` and ``top_price_segment`` by row count.

    Ties resolve to the category that sorts first and to the cheapest segment.
    """
    segment_order = settings.price_segments.position("price_segment")
    pair_counts = fact.groupBy(CATEGORY_COL, "price_segment").count()
    by_dimension = pair_counts.groupingSets(
        [[CATEGORY_COL], ["price_segment"]], CATEGORY_COL, "price_segment"
    )
    return by_dimension.agg(F.sum("count").alias("rows")).agg(
        most_frequent(CATEGORY_COL, "rows").alias("top_category"),
        most_frequent("price_segment", "rows", segment_order).alias(
            "top_price_segment"
        ),
    )


def fact_totals(fact: DataFrame) -> DataFrame:
    """Compute the single row of totals shared by the summary and the quality checks."""
    return fact.agg(
        measures.row_count(),
        *measures.distinct_counts(),
        *measures.date_range(),
        measures.span_days(),
        *measures.revenue_metrics(),
        measures.avg_rating(),
    )


def compute_headline_metrics(
    fact: DataFrame,
    initial_rows: DataFrame,
    settings: SalesSettings = DEFAULT_SETTINGS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Compute the unformatted values for `METRICS` as a single row.

    Args:
        initial_rows: The result of `count_selected_items`.
        totals: The result of `fact_totals`, if already computed.
    """
    totals = fact_totals(fact) if totals is None else totals
    metrics = combine_single_rows(totals, compute_modes(fact, settings), initial_rows)
    return metrics.withColumn("retention_pct", percent("row_count", "initial_rows"))


def format_headline_metrics(metrics: DataFrame) -> DataFrame:
    """Format the result of `compute_headline_metrics` as one string column per `METRICS` entry."""
    formatted_cols = (
        formats.format_count("orders"),
        formats.format_count("customers"),
        formats.format_count("products"),
        formats.format_date_range("first_date", "last_date"),
        formats.as_dollars("total_revenue"),
        formats.as_dollars("avg_order_value", separators=False),
        formats.format_rating("avg_rating"),
        "top_category",
        "top_price_segment",
        formats.as_percentage("retention_pct"),
    )
    return metrics.select(*formatted_cols).toDF(*METRICS)


def summary_statistics(
    fact: DataFrame,
    initial_rows: DataFrame,
    settings: SalesSettings = DEFAULT_SETTINGS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the ten headline metrics as rows of ``Metric`` and ``Value``, formatted for display."""
    formatted = format_headline_metrics(
        compute_headline_metrics(fact, initial_rows, settings, totals)
    )
    return formatted.unpivot([], None, "Metric", "Value")


def category_summary(fact: DataFrame) -> DataFrame:
    """Compute the count of rows with an order ID, revenue and mean rating per category with sales."""
    return fact.groupBy(measures.category()).agg(
        F.count("order_id").alias("order_count"),
        total_amount("revenue").alias("total_revenue"),
        measures.avg_rating(),
    )


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Compute distinct orders, revenue and mean rating per purchase month with sales."""
    by_month = fact.groupBy(
        F.col("order_year").alias("year"), F.col("order_month").alias("month")
    )
    return by_month.agg(measures.orders(), measures.revenue(), measures.avg_rating())


def metric_order() -> list[Column]:
    """Return the display sort order for `summary_statistics`."""
    return [F.array_position(F.lit(list(METRICS)), F.col("Metric"))]


def revenue_order() -> list[Column]:
    """Return the display sort order for `category_summary`."""
    return [F.desc("total_revenue"), F.asc("category")]


def month_order() -> list[Column]:
    """Return the display sort order for `monthly_trend`."""
    return [F.asc("year"), F.asc("month")]
