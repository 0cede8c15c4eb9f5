"""Many-to-many joins that salt skewed keys based on output size.

Adaptive query execution (AQE) splits a join by input bytes, so a key with a thousand rows on each
side produces a million output rows in one task. Here such keys are salted into tiles on both
sides, and each pair of tiles is joined independently.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.operators.joins import attach, union_all
from tillroll.storage.scratch import ZSTD_WRITE_OPTIONS, materialize

# Target limit on the rows a single task outputs for one key or one tile pair.
TILE_ROWS = 100_000


def count_rows_per_key(dfs: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per key, including null, with one count column named after each input."""
    tagged_dfs = (
        df.select(as_column(key), F.lit(1).alias(name)) for name, df in dfs.items()
    )
    return (
        union_all(tagged_dfs)
        .groupBy(as_column(key))
        .agg(*(F.count(n).alias(n) for n in dfs))
    )


def attach_many(
    left: DataFrame, right: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Left or inner join like `attach`, salting skewed keys to spread them across tasks.

    Both sides are materialised and counted first, so apply any filters before calling this.
    """
    left, right = (
        materialize(
            df.withColumn("_row", F.monotonically_increasing_id()), ZSTD_WRITE_OPTIONS
        )
        for df in (left, right)
    )
    counts_df = count_rows_per_key({"_left": left, "_right": right}, key)
    skewed_keys_df = materialize(
        counts_df.filter(F.expr("double(_left) * _right") > TILE_ROWS).select(
            as_column(key),
            _tile_count("_left", "_right"),
            _tile_count("_right", "_left"),
        )
    )
    num_tile_pairs = skewed_keys_df.agg(F.expr("sum(_left * _right)")).first()[0]
    if not num_tile_pairs:
        return attach(left.drop("_row"), right.drop("_row"), key, how)

    unskewed_dfs = (
        attach(df.drop("_row"), skewed_keys_df, key, "anti") for df in (left, right)
    )
    # The join outputs far more than it reads, so AQE must not coalesce partitions by input size.
    num_partitions = 4 * min(
        num_tile_pairs, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salted_left = _dealt(left, skewed_keys_df, key, "_left", "_right").repartition(
        num_partitions, "_tile"
    )
    salted_right = (
        _dealt(right, skewed_keys_df, key, "_right", "_left")
        .drop(key)
        .repartition(num_partitions, "_tile")
    )
    return attach(*unskewed_dfs, key, how).unionByName(
        salted_left.join(salted_right, "_tile").drop("_tile")
    )


def _tile_count(own: str, other: str) -> Column:
    """Return the number of tiles for one side of the join.

    To minimise replication, tiles are square unless the other side has too few rows.
    """
    rows_per_tile = F.greatest(F.lit(math.isqrt(TILE_ROWS)), TILE_ROWS / F.col(other))
    return F.ceil(F.col(own) / rows_per_tile).alias(own)


def _dealt(
    side: DataFrame, heavy: DataFrame, key: str, own: str, other: str
) -> DataFrame:
    """Salt each skewed-key row into one tile and replicate it for every tile of the other side."""
    salted_df = attach(side, heavy, key, "inner").withColumns(
        {
            own: F.pmod(F.xxhash64("_row"), F.col(own)),
            other: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)),
        }
    )
    key_fields = (as_column(key), "_left", "_right")
    # Field nullability must match on both sides, or the join adds a cast and another shuffle.
    salted_key = F.struct(*key_fields).cast(
        salted_df.select(*key_fields).schema.toNullable()
    )
    return salted_df.withColumn("_tile", salted_key).drop("_row", "_left", "_right")
