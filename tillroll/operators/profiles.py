"""Column profiling: null counts and summary statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import quoted
from tillroll.operators.cleaning import median
from tillroll.session import run_concurrently

# SQL aggregate templates, where {0} is the profiled column.
MISSING_METRICS = {
    "missing": "count_if({0} IS NULL)",
    "missing_pct": "try_divide(100D * count_if({0} IS NULL), count(*))",
}
RANGE_METRICS = {"min_value": "double(min({0}))", "max_value": "double(max({0}))"}
_SUMMARY_METRICS = {
    "value_count": "count({0})",
    "mean_value": "avg({0})",
    "std_value": "stddev_samp({0})",
}


def profile(
    df: DataFrame, columns: Sequence[str], metrics: Mapping[str, str]
) -> DataFrame:
    """Compute the metrics in a single scan, returning one row per ``column_name``."""

    def build_struct(column: str) -> Column:
        exprs = (
            f"{sql.format(quoted(column))} AS {name}" for name, sql in metrics.items()
        )
        return F.struct(F.lit(column).alias("column_name"), *map(F.expr, exprs))

    return df.agg(F.array(*map(build_struct, columns)).alias("rows")).select(
        F.inline("rows")
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's count, mean, exact median, sample stddev, min and max."""
    medians = run_concurrently(
        df.sparkSession, {name: partial(median, df, name) for name in columns}
    )
    median_map = F.create_map(*(F.lit(x) for pair in medians.items() for x in pair))
    return profile(df, columns, _SUMMARY_METRICS | RANGE_METRICS).select(
        "column_name",
        "value_count",
        "mean_value",
        median_map[F.col("column_name")].cast("double").alias("median_value"),
        "std_value",
        *RANGE_METRICS,
    )
