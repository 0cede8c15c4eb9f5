"""Shared grouping keys and aggregates over the fact table, so all reports use the same definitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.money import total_amount, sum_money
from tillroll.functions.times import elapsed_days, month_start
from tillroll.sources.schemas import CATEGORY_COL, PURCHASED_AT_COL


def category() -> Column:
    """Return the English category name as a grouping key."""
    return F.col(CATEGORY_COL).alias("category")


def purchase_month() -> Column:
    """Return the first day of the purchase month as a grouping key."""
    return month_start(PURCHASED_AT_COL).alias("month_start")


def row_count() -> Column:
    """Count all rows."""
    return F.count("*").alias("row_count")


def orders() -> Column:
    """Return the exact count of distinct order IDs."""
    return F.count_distinct("order_id").alias("orders")


def customers() -> Column:
    """Return the exact count of distinct customer IDs."""
    return F.count_distinct("customer_id").alias("customers")


def avg_rating() -> Column:
    """Average the review score across rows, including imputed scores."""
    return F.avg("review_score").alias("avg_rating")


def revenue() -> Column:
    """Sum revenue without rounding."""
    return total_amount("revenue").alias("revenue")


def revenue_in_cents() -> Column:
    """Sum revenue as a decimal, rounding each row to cents first."""
    return sum_money("revenue").alias("revenue")


def span_days() -> Column:
    """Return the number of whole days between the earliest and latest purchases."""
    return elapsed_days(F.min(PURCHASED_AT_COL), F.max(PURCHASED_AT_COL)).alias(
        "span_days"
    )


def date_range() -> list[Column]:
    """Return the earliest and latest purchase dates."""
    return [
        F.to_date(F.min(PURCHASED_AT_COL)).alias("first_date"),
        F.to_date(F.max(PURCHASED_AT_COL)).alias("last_date"),
    ]


def distinct_counts() -> list[Column]:
    """Return the exact distinct counts of customers, products and orders."""
    return [customers(), F.count_distinct("product_id").alias("products"), orders()]


def revenue_metrics() -> list[Column]:
    """Return total revenue and mean revenue per row, which the reports call average order value."""
    total_revenue = total_amount("revenue")
    avg_revenue = F.try_divide(total_revenue, F.count("revenue"))
    return [total_revenue.alias("total_revenue"), avg_revenue.alias("avg_order_value")]
