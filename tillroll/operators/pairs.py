"""Exact basket co-occurrence counts for item pairs.

Generating all pairs is quadratic in basket size, which is acceptable only for small baskets.
Larger ones use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): two items that share t
baskets still co-occur after excluding each item's t - 1 largest baskets. The excluded baskets are
then checked only for the resulting candidate pairs. A very large basket thus generates pairs only
among items that also appear in t - 1 larger ones, with no false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.groups import split_by_group_size
from tillroll.operators.joins import attach, union_all
from tillroll.operators.ranking import top_per_group
from tillroll.storage.scratch import materialize

SMALL_BASKET_ITEMS = 64
TILE_ITEMS = 1024

_PAIR_COLUMNS = ["item_a", "item_b"]


def frequent_pairs(
    contents: DataFrame, basket_col: str, item_col: str, min_shared: int
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` with a ``shared`` basket count of at least `min_shared`.

    Args:
        contents: Distinct, non-null (basket, item) rows. Scanned several times.
        min_shared: Minimum support count, at least 2; 1 would return every pair in every basket.
    """
    if min_shared < 2:
        raise ValueError(f"min_shared must be at least 2, got {min_shared}")
    contents = contents.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    )
    small_df, large_df = split_by_group_size(contents, ["basket"], SMALL_BASKET_ITEMS)
    pairs_df = _pairs_in_small_baskets(small_df)
    if large_df is not None:
        pairs_df = _with_large_baskets(pairs_df, materialize(large_df), min_shared)
    return _sum_pair_counts(pairs_df).filter(F.col("shared") >= min_shared)


def _sum_pair_counts(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))


def _pairs_in_small_baskets(contents: DataFrame) -> DataFrame:
    baskets_df = contents.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return baskets_df.selectExpr(
        "items", "posexplode(items) AS (position, item_a)"
    ).selectExpr(
        "item_a",
        "explode(slice(items, position + 2, size(items))) AS item_b",
        "1L AS shared",
    )


def _with_large_baskets(
    pairs_df: DataFrame, large_df: DataFrame, min_shared: int
) -> DataFrame:
    largest_first = [F.desc("group_rows"), F.desc("basket")]
    excluded_df = top_per_group(large_df, ["item"], largest_first, min_shared - 1)
    excluded_df = materialize(excluded_df.select("basket", "item"))
    prefix_df = attach(large_df, excluded_df, ["basket", "item"], "anti")
    candidates_df = materialize(
        _sum_pair_counts(pairs_df.unionByName(_pairs_by_tile(prefix_df)))
    )

    lookups_df = union_all(
        attach(
            candidates_df, excluded_df.withColumnRenamed("item", key), key, "inner"
        ).select(*_PAIR_COLUMNS, "basket", F.col(other_key).alias("item"))
        for key, other_key in (_PAIR_COLUMNS, reversed(_PAIR_COLUMNS))
    )
    verified_df = (
        attach(lookups_df, large_df, ["basket", "item"], "semi").drop("item").distinct()
    )
    return candidates_df.unionByName(
        verified_df.selectExpr(*_PAIR_COLUMNS, "1L AS shared")
    )


def _pairs_by_tile(contents: DataFrame) -> DataFrame:
    """Generate pairs with a salted self-join on (basket, tile, tile) to bound the rows per key."""
    num_tiles = F.ceil(F.col("group_rows") / TILE_ITEMS)
    salted_df = contents.select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), num_tiles).alias("own_tile"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), num_tiles - 1)).alias(
            "other_tile"
        ),
    )
    join_keys = ["basket", "tile_a", "tile_b"]
    # The join outputs far more than it reads, so AQE must not coalesce partitions by input size.
    num_partitions = contents.sparkSession.sparkContext.defaultParallelism
    left = salted_df.toDF("basket", "item_a", "tile_a", "tile_b").repartition(
        num_partitions, *join_keys
    )
    right = salted_df.toDF("basket", "item_b", "tile_b", "tile_a").repartition(
        num_partitions, *join_keys
    )
    pairs_df = left.join(right, join_keys).filter("item_a < item_b")
    return pairs_df.selectExpr(*_PAIR_COLUMNS, "1L AS shared")
