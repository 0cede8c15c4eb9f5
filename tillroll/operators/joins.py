"""Joins that handle null and skewed keys.

No broadcast hints are used, so Spark broadcasts a side only after checking its size.
In a shuffle join, adaptive query execution (AQE) splits skewed partitions across tasks, but only
if the join does not share its partitioning with an adjacent aggregation or join. The two join
conditions in `attach` therefore partition differently from a groupBy on the key and from each
other. Callers must avoid consecutive joins with the same key and null handling when the key may
be skewed, and should use `fan_out` for many-to-many joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import quoted


def attach(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = True,
) -> DataFrame:
    """Join on key columns with matching names, keeping only the left side's join keys.

    Args:
        how: Join type: left, inner, semi or anti.
        match_nulls: Whether to use null-safe equality, so that null keys match each other.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(join_keys)}
    # The hash comparison is logically redundant; it only gives the join its own partitioning.
    template = "{0} <=> {1}" if match_nulls else "{0} = {1} AND hash({0}) = hash({1})"
    condition = " AND ".join(
        template.format(quoted(key), alias) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row, letting Spark compute them concurrently."""
    union_df = union_all(dfs)
    return union_df.selectExpr(
        *(f"max({col}) AS {col}" for col in map(quoted, union_df.columns))
    )
