"""Daily and monthly date spines for filling gaps in time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import month_index, month_start
from tillroll.operators.joins import attach


def get_date_range(df: DataFrame, column: str) -> tuple[date | None, date | None]:
    """Return the earliest and latest dates in a date or timestamp column."""
    return tuple(df.agg(F.min(column).cast("date"), F.max(column).cast("date")).first())


def explode_days(start_date: date | None, end_date: date | None) -> Column:
    """Generate one row per date in the inclusive range, or no rows if either bound is None."""
    start = F.lit(start_date).cast("date")
    end = F.lit(end_date).cast("date")
    offsets = F.sequence(F.lit(0), F.datediff(end, start))
    return F.explode(F.transform(offsets, lambda offset: F.date_add(start, offset)))


def explode_months(
    start_date: date | None, end_date: date | None, months_after: int = 0
) -> Column:
    """Generate the first day of each month the range touches, plus `months_after` more months."""
    start = month_start(F.lit(start_date).cast("date"))
    end = F.lit(end_date).cast("date")
    offsets = F.sequence(F.lit(0), month_index(end) - month_index(start) + months_after)
    return F.explode(F.transform(offsets, lambda offset: F.add_months(start, offset)))


def fill_gaps(
    df: DataFrame, keys: Sequence[str], period_col: str, periods: Column
) -> DataFrame:
    """Left join each series onto a spine of `periods`, leaving nulls for missing periods."""
    spine_df = df.select(*keys).distinct().withColumn(period_col, periods)
    return attach(spine_df, df, [*keys, period_col])
