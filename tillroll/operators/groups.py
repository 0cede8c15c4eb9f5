"""Grouping utilities: declarative aggregations, modes and splitting by group size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName
from tillroll.functions.money import total
from tillroll.operators.cleaning import drop_nulls
from tillroll.operators.joins import attach
from tillroll.storage.scratch import materialize

# All of these aggregates ignore nulls.
NAMED_AGGREGATES: dict[str, Callable[[str], Column]] = {
    "count": F.count,
    "distinct": F.count_distinct,
    "sum": total,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
}


@dataclass(frozen=True)
class Mode:
    """An `aggregate_by` spec for the most frequent value, or `default` if all values are null."""

    default: object = None


Aggregate = str | Mode | Callable[[str], Column]


def most_frequent(
    value_col: str, count_col: str, tie_breaker: ColumnOrName | None = None
) -> Column:
    """Build an aggregate that selects the most frequent non-null value from value counts.

    Ties go to the smallest `tie_breaker`, which defaults to the value itself.
    """
    sort_key = F.struct(
        F.negative(count_col),
        value_col if tie_breaker is None else tie_breaker,
        F.col(value_col).alias("_value"),
    )
    return F.min(F.when(F.isnotnull(value_col), sort_key))["_value"]


def grouped_mode(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    tie_breaker: ColumnOrName | None = None,
) -> DataFrame:
    """Return each group's most frequent non-null value, or null if it has none.

    Values are counted and compared in separate aggregations, so a high-cardinality group is
    never held in memory, as it would be by Spark's ``mode``.
    """
    counts_df = df.groupBy(*keys, column).agg(F.count("*").alias("_rows"))
    return counts_df.groupBy(*keys).agg(
        most_frequent(column, "_rows", tie_breaker).alias(column)
    )


def aggregate_by(
    df: DataFrame, keys: Sequence[str], spec: Mapping[str, tuple[str, Aggregate]]
) -> DataFrame:
    """Group by `keys` and compute the aggregates in `spec`. Rows with null keys are ignored.

    Args:
        spec: Mapping of output name to (input column, aggregate). An aggregate is a name in
            `NAMED_AGGREGATES`, a `Mode`, or a function from a column name to an aggregate column.
    """
    if not keys:
        raise ValueError("aggregate_by needs at least one key")
    valid_df = drop_nulls(df, keys)
    modes = {name: entry for name, entry in spec.items() if isinstance(entry[1], Mode)}
    aggs = [
        _build_aggregate(*entry).alias(name)
        for name, entry in spec.items()
        if name not in modes
    ]
    result_df = (
        valid_df.groupBy(*keys).agg(*aggs)
        if aggs
        else valid_df.select(*keys).distinct()
    )
    for name, (column, mode) in modes.items():
        mode_expr = F.coalesce(column, F.lit(mode.default)).alias(name)
        result_df = result_df.join(
            grouped_mode(valid_df, keys, column).select(*keys, mode_expr), list(keys)
        )
    return result_df.select(*keys, *spec)


def _build_aggregate(column: str, aggregate: str | Callable[[str], Column]) -> Column:
    if callable(aggregate):
        return aggregate(column)
    if aggregate not in NAMED_AGGREGATES:
        raise ValueError(
            f"unknown aggregate {aggregate!r}; use one of {list(NAMED_AGGREGATES)}"
        )
    return NAMED_AGGREGATES[aggregate](column)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into small groups (at most `max_rows` rows) and large groups.

    The first DataFrame is safe to collect into one array per group. The second includes
    ``group_rows`` and is None if no group exceeds the limit. The input is scanned several times.
    """
    sizes_df = df.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    large_groups_df = sizes_df.filter(F.col("group_rows") > max_rows)
    if large_groups_df.isEmpty():
        return df, None
    large_groups_df = materialize(large_groups_df)
    return attach(df, large_groups_df, keys, "anti"), attach(
        df, large_groups_df, keys, "inner"
    )
