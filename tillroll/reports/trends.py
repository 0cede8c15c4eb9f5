"""Revenue trend reports. All windows run over daily or monthly aggregates, never raw sales rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_TYPE, percent, total, total_amount
from tillroll.functions.times import month_index, week_start
from tillroll.operators.calendar import (
    get_date_range,
    explode_days,
    explode_months,
    fill_gaps,
)
from tillroll.operators.cleaning import fill_missing
from tillroll.reports import measures
from tillroll.sources.schemas import PURCHASED_AT_COL


def month_over_month(fact: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue change, including months with no sales."""
    totals = fact.groupBy(measures.purchase_month()).agg(measures.revenue_in_cents())
    series = fill_gaps(
        totals,
        [],
        "month_start",
        explode_months(*get_date_range(fact, PURCHASED_AT_COL)),
    )
    revenue = F.col("revenue")
    prev_month, prev_year = (
        F.lag(revenue, n).over(Window.orderBy("month_start")) for n in (1, 12)
    )
    return fill_missing(series, "revenue", 0).withColumns(
        {
            "revenue_change": (revenue - prev_month).cast(MONEY_TYPE),
            "mom_pct": percent(revenue - prev_month, prev_month),
            "yoy_pct": percent(revenue - prev_year, prev_year),
        }
    )


def rank_categories_by_month(fact: DataFrame) -> DataFrame:
    """Compute each category's monthly revenue rank and share, and its prior calendar month's rank."""
    grouped = fact.groupBy(measures.purchase_month(), measures.category())
    month_window = Window.partitionBy("month_start")
    ranked = grouped.agg(measures.revenue_in_cents()).withColumns(
        {
            "revenue_rank": F.dense_rank().over(
                month_window.orderBy(F.desc("revenue"))
            ),
            "share_pct": percent("revenue", F.sum("revenue").over(month_window)),
        }
    )
    category_window = Window.partitionBy("category").orderBy(month_index("month_start"))
    prev_month_window = category_window.rangeBetween(-1, -1)
    return ranked.withColumn(
        "previous_rank", F.max("revenue_rank").over(prev_month_window)
    )


def compute_seasonality_profile(fact: DataFrame) -> DataFrame:
    """Compute mean revenue and a seasonal index per category and calendar month.

    The index is relative to the category's overall monthly mean. The series is not detrended, so
    growth inflates months that fall late in the date range.
    """
    grouped = fact.groupBy(measures.category(), measures.purchase_month())
    totals = grouped.agg(measures.revenue())
    series = fill_gaps(
        totals,
        ["category"],
        "month_start",
        explode_months(*get_date_range(fact, PURCHASED_AT_COL)),
    )
    profile = series.groupBy("category", F.month("month_start").alias("month")).agg(
        F.count("*").cast("int").alias("months_seen"), measures.revenue()
    )
    category_window = Window.partitionBy("category")
    mean = F.col("revenue") / F.col("months_seen")
    baseline = F.sum("revenue").over(category_window) / F.sum("months_seen").over(
        category_window
    )
    index = F.try_divide(mean, baseline)
    return profile.withColumns({"mean_revenue": mean, "seasonal_index": index}).drop(
        "revenue"
    )


def compute_weekly_trend(fact: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, weekend revenue and rating by ISO week, which may span two years."""
    monday = week_start(PURCHASED_AT_COL)
    return fact.groupBy(
        monday.alias("week_start"),
        F.year(F.date_add(monday, 3)).alias("iso_year"),
        F.weekofyear(monday).alias("iso_week"),
    ).agg(
        measures.orders(),
        measures.revenue(),
        total_amount(F.expr("if(is_weekend = 1, revenue, NULL)")).alias(
            "weekend_revenue"
        ),
        measures.avg_rating(),
    )


def daily_rolling_revenue(fact: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day, rolling 28-day and year-to-date revenue per category."""
    grouped = fact.groupBy(
        measures.category(), F.to_date(PURCHASED_AT_COL).alias("order_date")
    )
    totals = grouped.agg(measures.revenue_in_cents())
    series = fill_gaps(
        totals,
        ["category"],
        "order_date",
        explode_days(*get_date_range(fact, PURCHASED_AT_COL)),
    )

    def sum_revenue_over(window: WindowSpec) -> Column:
        return F.sum("revenue").over(window).cast(MONEY_TYPE)

    category_window = Window.partitionBy("category").orderBy("order_date")
    ytd_window = Window.partitionBy("category", F.year("order_date")).orderBy(
        "order_date"
    )
    return fill_missing(series, "revenue", 0).withColumns(
        {
            "revenue_7d": sum_revenue_over(category_window.rowsBetween(-6, 0)),
            "revenue_28d": sum_revenue_over(category_window.rowsBetween(-27, 0)),
            "revenue_ytd": sum_revenue_over(ytd_window),
        }
    )


def compute_retail_season_mix(fact: DataFrame) -> DataFrame:
    """Break down each retail season's VND revenue by price segment, across all years."""
    mix = fact.groupBy("vn_season", "price_segment").agg(
        measures.row_count(),
        measures.orders(),
        total("revenue_vnd").alias("revenue_vnd"),
        F.avg("price_vnd").alias("avg_price_vnd"),
    )
    season_revenue = F.sum("revenue_vnd").over(Window.partitionBy("vn_season"))
    return mix.withColumn("season_share_pct", percent("revenue_vnd", season_revenue))
