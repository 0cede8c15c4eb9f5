"""Exact distinct counts at every level of a cube."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import compress, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import total

# An ID may occur in every finest-grain cell, so skip collecting cells per ID above this limit.
MAX_CELLS = 100_000


def cube_distinct_counts(
    df: DataFrame, dimensions: Sequence[str], counts: Mapping[str, str]
) -> DataFrame:
    """Count distinct non-null IDs for every grouping set of the dimensions.

    A plain cube would replicate every row per grouping set and ID column, then shuffle them all.
    IDs that occur in the same finest-grain cells contribute equally at every level, so only one
    weighted representative is replicated. The number of representatives plateaus as data grows.

    Args:
        counts: Mapping of output name to ID column. All ID columns must have the same type.

    Returns:
        A DataFrame with ``rolled_up`` (Spark's grouping ID), the dimensions and the counts.
    """
    ids = df.unpivot(list(dimensions), list(counts.values()), "_kind", "_id")
    ids = ids.filter("_id IS NOT NULL")
    if df.select(*dimensions).distinct().count() <= MAX_CELLS:
        weighted_df = _select_representative_ids(ids, dimensions)
    else:
        weighted_df = ids.withColumn("_ids", F.lit(1))

    keys = ["_kind", "_id", "_ids"]
    subsets = [
        compress(dimensions, mask)
        for mask in product((True, False), repeat=len(dimensions))
    ]
    grouped = weighted_df.groupingSets(
        [[*keys, *subset] for subset in subsets], *keys, *dimensions
    )
    distinct_ids_df = grouped.agg(F.grouping_id().cast("int").alias("rolled_up"))
    return distinct_ids_df.groupBy("rolled_up", *dimensions).agg(
        *(
            total(F.when(F.col("_kind") == column, F.col("_ids"))).alias(name)
            for name, column in counts.items()
        )
    )


def _select_representative_ids(ids: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the rows of one ID per distinct cell set, weighted by the number of IDs sharing it."""
    cell_set = F.sort_array(F.collect_set(F.struct(*dimensions))).alias("_cells")
    return (
        ids.groupBy("_kind", "_id")
        .agg(cell_set)
        .groupBy("_kind", "_cells")
        .agg(F.min("_id").alias("_id"), F.count("*").alias("_ids"))
        # These few rows fan out downstream, so repartition to preserve parallelism.
        .repartition(ids.sparkSession.sparkContext.defaultParallelism, "_id")
        .select("_kind", "_id", "_ids", F.inline("_cells"))
    )
