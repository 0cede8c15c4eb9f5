"""Skew-resistant window operations that distribute a large group across multiple tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName
from tillroll.operators.joins import attach
from tillroll.storage.scratch import materialize

_NUM_SALTS = 256


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>`` (including the current row) and ``total_<column>`` per group.

    Rows are range-partitioned into partitions of similar size. Each partition's cumulative sum is
    computed independently and offset by the totals of the preceding partitions, so only those
    totals are shuffled to a single task. The sort key must be unique within a group and the summed
    columns must not be null. If `keys` is empty, all rows form one group.
    """
    range_partitioned = df.repartitionByRange(*keys, *order_by)
    partitioned_df = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    partition_keys = [*keys, "_slice"]

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = partition_totals.select(
        *partition_keys,
        *(
            F.sum(name).over(preceding_window).alias(f"running_{name}")
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in columns),
    )

    partition_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        f"running_{name}": F.coalesce(f"running_{name}", F.lit(0))
        + F.sum(name).over(running_window)
        for name in columns
    }
    return (
        attach(partitioned_df, offsets, partition_keys, "inner")
        .withColumns(running_sums)
        .drop("_slice")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    *,
    salted: bool = True,
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in ``place``.

    Spark applies the per-group limit within each input partition before the shuffle.

    Args:
        salted: Salt the keys to pre-rank each group across several tasks before the final ranking.
            Not worth the extra shuffle if most groups have barely more than `n` rows.
    """

    def take_top_n(input_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).filter(F.col("place") <= n)

    if salted:
        salted_df = df.withColumn("_salt", F.spark_partition_id() % _NUM_SALTS)
        df = take_top_n(salted_df, [*keys, "_salt"]).drop("_salt")
    return take_top_n(df, keys)
