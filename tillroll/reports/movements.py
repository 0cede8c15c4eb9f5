"""Revenue variance analysis, month over month and between versions of the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_TYPE, total, sum_money
from tillroll.operators.calendar import get_date_range, explode_months, fill_gaps
from tillroll.operators.joins import attach, union_all
from tillroll.reports import measures
from tillroll.sources.schemas import PURCHASED_AT_COL

_SIDES = ("before", "after")


def monthly_totals(fact: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute row count and revenue per key and purchase month, rounding each row to cents first."""
    by_month = fact.groupBy(*keys, measures.purchase_month())
    return by_month.agg(F.count("*").alias("rows"), measures.revenue_in_cents())


def _union_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union two `monthly_totals` results, suffixing their metrics with ``_before`` and ``_after``."""
    return union_all(
        table.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("rows", "revenue")}
        )
        for side, table in zip(_SIDES, (before, after))
    )


def _compare_before_after(unioned: DataFrame, *keys: str) -> DataFrame:
    """Aggregate a `_union_before_after` result to one row per key and month, with 0 for a missing side."""
    return unioned.groupBy(*keys, "month_start").agg(
        *(total(f"rows_{side}").alias(f"rows_{side}") for side in _SIDES),
        *(sum_money(f"revenue_{side}").alias(f"revenue_{side}") for side in _SIDES),
    )


def revenue_bridge(fact: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into four additive effects.

    Products sold in only one of the two months contribute to ``started_effect`` or ``stopped_effect``.
    For the others, ``volume_effect`` is the change in units times the previous revenue per unit, and
    ``price_effect`` is the remainder. Every month after the first has a row, even without sales.
    """
    first_date, last_date = get_date_range(fact, PURCHASED_AT_COL)
    sales = monthly_totals(fact, measures.category(), "product_id")
    lagged_sales = sales.withColumn("month_start", F.add_months("month_start", 1))
    comparison = _compare_before_after(
        _union_before_after(lagged_sales, sales), "category", "product_id"
    )

    units_before = F.col("rows_before")
    units_after = F.col("rows_after")
    revenue_before = F.col("revenue_before")
    revenue_after = F.col("revenue_after")
    volume_effect = F.when(
        units_after > 0,
        _prorate_in_cents(revenue_before, units_after - units_before, units_before),
    )
    amounts = {
        "previous_revenue": revenue_before,
        "revenue": revenue_after,
        "started_effect": F.when(units_before == 0, revenue_after),
        "stopped_effect": F.when(units_after == 0, -revenue_before),
        "volume_effect": volume_effect,
        "price_effect": revenue_after - revenue_before - volume_effect,
    }
    monthly_effects = comparison.groupBy("category", "month_start").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    gap_filled = fill_gaps(
        monthly_effects,
        ["category"],
        "month_start",
        explode_months(first_date, last_date),
    )
    return gap_filled.filter(
        F.col("month_start") > F.lit(first_date).cast("date")
    ).select(
        "category",
        "month_start",
        *(F.coalesce(name, F.lit(0)).cast(MONEY_TYPE).alias(name) for name in amounts),
    )


def _prorate_in_cents(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return ``amount * numerator / denominator`` rounded to cents, or null if the denominator is 0.

    Half cents round away from zero. Integer division avoids the double rounding that decimal
    division would introduce.
    """
    scaled = (amount * 100).cast("decimal(18,0)") * numerator.cast("decimal(16,0)")
    rounding_offset = F.when(scaled < 0, -denominator).otherwise(denominator)
    cents = F.call_function(
        "div", 2 * scaled + rounding_offset, F.nullif(2 * denominator, F.lit(0))
    )
    return (cents.cast("decimal(18,0)") / 100).cast(MONEY_TYPE)


def restatement(before: DataFrame, after: DataFrame, updates: DataFrame) -> DataFrame:
    """Diff two `monthly_totals` results by ``order_id`` and month, giving each change a ``reason``.

    Changes to orders absent from the update log are attributed to ``price_bounds``. Any other order
    ``entered`` or ``left`` the fact table, ``moved`` between months, or ``changed`` within a month.
    """
    updated_orders = updates.select(
        "order_id", F.lit(True).alias("is_updated")
    ).distinct()
    # Skew is bounded: an order has at most two rows per month here, regardless of its fact row count.
    comparison = _compare_before_after(
        _union_before_after(before, after).repartition("order_id"), "order_id"
    )
    order_window = Window.partitionBy("order_id")
    order_row_counts = {
        f"all_{side}": F.sum(f"rows_{side}").over(order_window) for side in _SIDES
    }
    has_changed = "rows_before != rows_after OR revenue_before != revenue_after"
    changes = comparison.withColumns(order_row_counts).filter(has_changed)
    reason = (
        F.when(F.isnull("is_updated"), "price_bounds")
        .when(F.col("all_before") == 0, "entered")
        .when(F.col("all_after") == 0, "left")
        .when(F.least("rows_before", "rows_after") == 0, "moved")
        .otherwise("changed")
    )
    classified_changes = attach(
        changes, updated_orders, "order_id", match_nulls=False
    ).withColumn("reason", reason)
    return classified_changes.drop("is_updated", *order_row_counts)
