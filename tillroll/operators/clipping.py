"""Per-group sigma clipping: iteratively remove outliers until convergence.

The values retained by an iteration always form a range, so a group's state is just a few numbers.
Low-cardinality groups run all iterations in a single array expression. High-cardinality groups use
distributed aggregations in each iteration, so no task has to hold a whole group in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.groups import split_by_group_size
from tillroll.operators.joins import attach, union_all
from tillroll.storage.scratch import ScratchTables, materialize

SMALL_GROUP_VALUES = 2048

_RESULT_COLUMNS = ["input_rows", "kept_rows", "rounds", "mean", "low", "high"]


def clip_outliers(
    df: DataFrame,
    key: str,
    column: str,
    num_stddevs: float = 3.0,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return per-group statistics after sigma clipping, ignoring null keys and non-finite values.

    Each iteration removes values more than `num_stddevs` sample standard deviations plus
    `tolerance` from the current mean. The result has the key, ``input_rows``, ``kept_rows``,
    ``rounds`` (iterations that removed rows) and the ``mean``, ``low`` and ``high`` of the inliers.
    """
    if num_stddevs < 1 or tolerance <= 0:
        raise ValueError(
            "deviations under 1 or no tolerance could remove all of a group's values"
        )
    value = F.col(column).cast("double")
    valid_df = df.filter(F.isnotnull(key) & (F.abs(value) < float("inf")))
    counts_df = valid_df.groupBy(key, value.alias("value")).agg(
        F.count("*").alias("rows")
    )
    small_df, large_df = split_by_group_size(
        materialize(counts_df), [key], SMALL_GROUP_VALUES
    )
    small_stats_df = _clip_in_arrays(small_df, key, num_stddevs, tolerance)
    if large_df is None:
        return small_stats_df
    with ScratchTables(df.sparkSession) as scratch:
        large_stats_df = _clip_by_aggregation(
            large_df, key, num_stddevs, tolerance, scratch
        )
        return small_stats_df.unionByName(materialize(large_stats_df))


def _clipping_radius(
    sum_sq: Column, rows: Column, num_stddevs: float, tolerance: float
) -> Column:
    """Return the maximum allowed distance from the mean, given the sum of squared deviations."""
    return F.sqrt(sum_sq / F.greatest(rows - 1, F.lit(1))) * num_stddevs + tolerance


def _clip_in_arrays(
    counts: DataFrame, key: str, num_stddevs: float, tolerance: float
) -> DataFrame:
    def update_moments(moments: Column, entry: Column) -> Column:
        """Update the weighted running mean and sum of squared deviations (West, 1979)."""
        rows = moments["rows"] + entry["rows"]
        delta = entry["value"] - moments["mean"]
        mean_shift = delta * (entry["rows"] / rows)
        return F.struct(
            rows.alias("rows"),
            (moments["mean"] + mean_shift).alias("mean"),
            (moments["squares"] + moments["rows"] * delta * mean_shift).alias(
                "squares"
            ),
        )

    zero_moments = F.expr("struct(0L AS rows, 0D AS mean, 0D AS squares)")

    def clip_once(state: Column, _: Column) -> Column:
        def drop_outliers(moments: Column) -> Column:
            radius = _clipping_radius(
                moments["squares"], moments["rows"], num_stddevs, tolerance
            )
            return F.filter(
                state["kept"], lambda e: F.abs(e["value"] - moments["mean"]) <= radius
            )

        next_state = F.struct(
            F.aggregate(
                state["kept"], zero_moments, update_moments, drop_outliers
            ).alias("kept"),
            F.size(state["kept"]).alias("size_before"),
            (state["rounds"] + 1).alias("rounds"),
        )
        return F.when(F.size(state["kept"]) == state["size_before"], state).otherwise(
            next_state
        )

    grouped_df = counts.groupBy(key).agg(
        F.sum("rows").alias("input_rows"),
        F.sort_array(F.collect_list(F.struct("value", "rows"))).alias("entries"),
    )
    # Every iteration but the last removes an entry, so one iteration per entry is always enough.
    initial_state = F.expr("struct(entries AS kept, 0 AS size_before, -1 AS rounds)")
    converged_df = grouped_df.withColumn(
        "state", F.aggregate("entries", initial_state, clip_once)
    )
    return converged_df.withColumn(
        "moments", F.aggregate("state.kept", zero_moments, update_moments)
    ).select(
        key,
        "input_rows",
        F.col("moments.rows").alias("kept_rows"),
        "state.rounds",
        "moments.mean",
        F.array_min("state.kept.value").alias("low"),
        F.array_max("state.kept.value").alias("high"),
    )


def _clip_by_aggregation(
    counts: DataFrame,
    key: str,
    num_stddevs: float,
    tolerance: float,
    scratch: ScratchTables,
) -> DataFrame:
    counts = scratch.store(counts.select(key, "value", "rows"))
    state_df = counts.groupBy(key).agg(
        F.expr("sum(rows) AS input_rows"),
        F.expr("0L AS rows_before"),
        F.expr("min(value) AS floor"),
        F.expr("max(value) AS ceiling"),
    )
    radius = _clipping_radius(
        F.col("squares"), F.col("kept_rows"), num_stddevs, tolerance
    )
    result_dfs = []
    while not result_dfs or not state_df.isEmpty():
        stats_df = scratch.store(_compute_group_stats(counts, state_df, key))
        converged_df = stats_df.filter("kept_rows = rows_before")
        result_dfs.append(converged_df.withColumn("rounds", F.lit(len(result_dfs) - 1)))
        state_df = stats_df.filter("kept_rows != rows_before").select(
            key,
            "input_rows",
            F.col("kept_rows").alias("rows_before"),
            F.greatest("low", F.col("mean") - radius).alias("floor"),
            F.least("high", F.col("mean") + radius).alias("ceiling"),
        )
    return union_all(result_dfs).select(key, *_RESULT_COLUMNS)


def _compute_group_stats(counts: DataFrame, state: DataFrame, key: str) -> DataFrame:
    """Compute the count, mean, range and sum of squared deviations within each group's bounds."""
    inliers_df = attach(counts, state, key, "inner").filter(
        "value BETWEEN floor AND ceiling"
    )
    stats_df = inliers_df.groupBy(key, "input_rows", "rows_before").agg(
        F.expr("sum(rows) AS kept_rows"),
        F.expr("sum(value * rows) / sum(rows) AS mean"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )
    with_mean_df = attach(inliers_df, stats_df.select(key, "mean"), key, "inner")
    sum_sq_df = with_mean_df.groupBy(key).agg(
        F.expr("sum(rows * pow(value - mean, 2)) AS squares")
    )
    return stats_df.join(sum_sq_df, key)
