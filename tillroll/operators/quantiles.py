"""Distributed quantiles that never collect a whole column into one task or the driver.

Spark's exact ``percentile`` merges every distinct value of a group in a single task. The exact
functions here return the same result: quantile q is interpolated linearly at zero-based position
(n - 1) * q of the sorted values. Null and NaN values are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import quoted
from tillroll.operators.ranking import running_totals

# Log-scale bucketing at 16 buckets per unit covers all doubles with fewer than 23,000 buckets.
_MAGNITUDE_BUCKET = "rint(signum(value) * log1p(abs(value)) * 16)"
_SLICES_PER_BUCKET = 4096


class _Bucket(NamedTuple):
    """A histogram bucket with its minimum, maximum, row count and starting rank."""

    low: float
    high: float
    rows: int
    first_rank: int

    def holds(self, rank: int) -> bool:
        return self.first_rank <= rank < self.first_rank + self.rows

    def value_at(self, rank: int) -> float | None:
        """Return the value at `rank`, or None if the bucket's bounds do not determine it."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.rows - 1 else None


def _values(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    value_expr = f"nanvl(CAST({quoted(column)} AS double), NULL) AS value"
    return df.selectExpr(*map(quoted, keys), value_expr).filter("value IS NOT NULL")


class SortedColumn:
    """Look up a numeric column's values by rank without sorting it.

    The first aggregation builds a coarse histogram. Later ones subdivide only the buckets that
    contain a requested rank, until their bounds determine the value: two scans for prices, one for
    scores. Only bucket statistics are collected, so the input should be cheap to rescan.
    """

    def __init__(self, df: DataFrame, column: str):
        self._values = _values(df, column)
        self._buckets = self._ranked(
            self._count(self._values, F.expr(_MAGNITUDE_BUCKET))
        )

    @property
    def size(self) -> int:
        """The number of values, excluding null and NaN."""
        return sum(bucket.rows for bucket in self._buckets)

    def values_at(self, ranks: Sequence[int]) -> list[float]:
        """Return the values at the given zero-based ranks."""
        if not all(0 <= rank < self.size for rank in ranks):
            raise IndexError(f"ranks {ranks} do not all lie within {self.size} values")
        while True:
            buckets = [
                next(b for b in self._buckets if b.holds(rank)) for rank in ranks
            ]
            values = [bucket.value_at(rank) for bucket, rank in zip(buckets, ranks)]
            unresolved = {
                bucket for bucket, value in zip(buckets, values) if value is None
            }
            if not unresolved:
                return values
            self._slice(unresolved)

    def _slice(self, buckets: set[_Bucket]) -> None:
        value = F.col("value")
        cases = []
        for index, (low, high, _, _) in enumerate(sorted(buckets)):
            position = (value - low) / (high - low) + 2 * index
            cases.append(
                F.when(value.between(low, high), F.rint(position * _SLICES_PER_BUCKET))
            )
        sub_bucket_id = F.coalesce(*cases)
        sub_buckets = self._count(
            self._values.filter(sub_bucket_id.isNotNull()), sub_bucket_id
        )
        unchanged = [bucket[:3] for bucket in self._buckets if bucket not in buckets]
        self._buckets = self._ranked(unchanged + sub_buckets)

    @staticmethod
    def _count(df: DataFrame, bucket_id: Column) -> list[tuple[float, float, int]]:
        stats_df = df.groupBy(bucket_id).agg(
            F.min("value"), F.max("value"), F.count("value")
        )
        return [row[1:] for row in stats_df.collect()]

    @staticmethod
    def _ranked(bucket_stats: list[tuple[float, float, int]]) -> list[_Bucket]:
        buckets, rank = [], 0
        for low, high, row_count in sorted(bucket_stats):
            buckets.append(_Bucket(low, high, row_count, rank))
            rank += row_count
        return buckets


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Return exact quantiles of a column, or None for each if the column has no values."""
    sorted_col = SortedColumn(df, column)
    if not sorted_col.size:
        return [None] * len(probabilities)
    positions = [(sorted_col.size - 1) * probability for probability in probabilities]
    ranks = sorted(
        {round_fn(pos) for pos in positions for round_fn in (math.floor, math.ceil)}
    )
    by_rank = dict(zip(ranks, sorted_col.values_at(ranks)))
    return [
        _interpolate(by_rank[math.floor(p)], by_rank[math.ceil(p)], p % 1)
        for p in positions
    ]


def _interpolate(low: float, high: float, fraction: float) -> float:
    return low if low == high or math.isinf(low) else low + (high - low) * fraction


def approx_quantiles(
    column: str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Build a single-pass aggregate for an array of quantiles within `rank_error` * n ranks."""
    return F.percentile_approx(column, list(probabilities), math.ceil(2 / rank_error))


def ranked_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's distinct values with their cumulative counts.

    The columns are the keys, ``value``, ``rows`` (count of that value), ``running_rows`` (count
    at or below that value) and ``total_rows`` (group size).
    """
    counts_df = (
        _values(df, column, keys)
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("rows"))
    )
    return running_totals(counts_df, keys, ["value"], ["rows"])


def quantile_of_ranked(probability: float) -> Column:
    """Build an aggregate that computes a group's exact quantile from `ranked_values` output."""
    position = (F.col("total_rows") - 1) * float(probability)
    low, high = (
        F.min(F.when(F.col("running_rows") > round_fn(position), F.col("value")))
        for round_fn in (F.floor, F.ceil)
    )
    interpolated = low + (high - low) * F.max(position - F.floor(position))
    return F.when((low == high) | (low == -math.inf), low).otherwise(interpolated)
