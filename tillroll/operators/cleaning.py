"""Row filters and missing-value imputation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column, quoted
from tillroll.functions.times import parse_time
from tillroll.operators.quantiles import approx_quantiles, exact_quantiles


class Bounds(NamedTuple):
    """An inclusive range. Both bounds are None when computed from a column with no values."""

    lower: float | None
    upper: float | None

    def contain(self, column: str) -> Column:
        """Return a predicate that is true when the column's value is within the bounds."""
        return as_column(column).between(self.lower, self.upper)

    def as_columns(self) -> dict[str, Column]:
        """Return the bounds as the literal columns ``lower_bound`` and ``upper_bound``."""
        bounds = {"lower_bound": self.lower, "upper_bound": self.upper}
        return {name: F.lit(bound).cast("double") for name, bound in bounds.items()}


def parse_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as timezone-naive timestamps. Malformed values become null."""
    return df.withColumns({name: parse_time(name) for name in columns})


def filter_by_values(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Keep rows where the column exactly matches one of `values`. Nulls never match."""
    return df.filter(as_column(column).isin(list(values)))


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate requiring non-null columns. Unlike ``dropna``, it supports pushdown."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(is_complete(columns))


def quantile_bounds(
    df: DataFrame,
    column: str,
    quantiles: tuple[float, float],
    rank_error: float | None = None,
) -> Bounds:
    """Return two quantiles of a column as bounds, computed exactly unless `rank_error` is set."""
    if rank_error is None:
        return Bounds(*exact_quantiles(df, column, quantiles))
    estimates = df.agg(approx_quantiles(column, quantiles, rank_error)).first()[0]
    return Bounds(*(estimates or (None, None)))


def median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of a column's non-null values, or None if there are none."""
    return exact_quantiles(df, column, [0.5])[0]


def fill_missing(
    df: DataFrame, column: str, replacement: Column | float | None
) -> DataFrame:
    """Replace nulls in a column with a constant or an expression."""
    return df.withColumn(column, F.coalesce(as_column(column), F.lit(replacement)))
