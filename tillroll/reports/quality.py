"""Data quality checks on the final fact table. They only report, and never modify data or fail a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import percent, total_amount
from tillroll.operators.joins import combine_single_rows
from tillroll.operators.profiles import MISSING_METRICS
from tillroll.reports import measures
from tillroll.sources.schemas import ITEM_COLUMNS, PRODUCT_MEASURES

# Columns where missing values would distort the reports most.
MONITORED_COLUMNS = ("price", "revenue", "review_score", "delivery_days")

# Numeric measures in the fact table, excluding IDs and date parts.
MEASURE_COLUMNS = (
    "price",
    "freight_value",
    *PRODUCT_MEASURES,
    "review_score",
    "payment_value",
    "payment_installments",
    "revenue",
    "price_vnd",
    "revenue_vnd",
    "delivery_days",
)


def quality_report(fact: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Summarise missing values, value ranges, date coverage and distinct ID counts in a single row.

    Args:
        totals: The result of `fact_totals`, if already computed.
    """
    missing_value_exprs = (
        F.expr(f"{sql_template.format(column)} AS {column}_{name}")
        for column in MONITORED_COLUMNS
        for name, sql_template in MISSING_METRICS.items()
    )
    checks = (
        *missing_value_exprs,
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("review_score").alias("min_score"),
        F.max("review_score").alias("max_score"),
    )
    if totals is None:
        return fact.agg(*checks, *measures.date_range(), *measures.distinct_counts())
    coverage = totals.select(
        "first_date", "last_date", "customers", "products", "orders"
    )
    return combine_single_rows(fact.agg(*checks), coverage)


def dataset_summary(
    fact: DataFrame,
    initial_rows: DataFrame,
    column_count: int,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Summarise the fact table's size, time span, retention and revenue in a single row.

    Retention is the ratio of fact rows to selected items, so fan-out from orders with multiple
    reviews can push it above 100%.

    Args:
        initial_rows: The result of `count_selected_items`.
        column_count: The number of columns in the full fact table, as `fact` may be a projection.
        totals: The result of `fact_totals`, if already computed.
    """
    if totals is None:
        totals = fact.agg(
            measures.row_count(), measures.span_days(), *measures.revenue_metrics()
        )
    return combine_single_rows(totals, initial_rows).select(
        "initial_rows",
        "row_count",
        F.lit(column_count).alias("column_count"),
        "span_days",
        percent("row_count", "initial_rows").alias("retention_pct"),
        "total_revenue",
        "avg_order_value",
    )


def audit_revenue_double_counting(fact: DataFrame) -> DataFrame:
    """Compare reported revenue with revenue from deduplicated line items, per category."""
    line_item_counts = fact.groupBy(
        measures.category(), *ITEM_COLUMNS, "revenue"
    ).count()
    return line_item_counts.groupBy("category").agg(
        F.sum("count").alias("fact_rows"),
        F.count("*").alias("item_lines"),
        F.count_if(F.col("count") > 1).alias("multiplied_lines"),
        total_amount(F.col("revenue") * F.col("count")).alias("reported_revenue"),
        total_amount("revenue").alias("line_revenue"),
    )
