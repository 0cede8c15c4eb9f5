"""Exact top-k search by inner product, over a forest of M-trees.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each
(shard, block) pair is one work unit, which yields k matches per query. Nothing is broadcast, so
both sides may be of any size. Vectors that could overflow the trees' 64-bit arithmetic fall back to
brute-force search with arbitrary-precision integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import flatten_lists, list_lengths, lengths_to_run_ids
from tillroll.llm.mtree import MTree
from tillroll.operators.ranking import top_per_group
from tillroll.storage.scratch import materialize

SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384
_QUERY_BATCH_SIZE = 256
# Below this squared norm, no partial sum of two vectors' inner product can overflow a long.
_SQUARED_NORM_LIMIT = 2.0**62
_INT64_INFO = np.iinfo(np.int64)


def quantise(vector: Column, scale: float) -> Column:
    """Cast each component to double, multiply it by `scale` and round down to an integer.

    The integers are stored as doubles, which is exact at any magnitude. Returns null if the vector
    is null or has a null or non-finite component.
    """

    def safe_floor(x: Column) -> Column:
        # Larger doubles are already integers, and may overflow the long that floor returns.
        return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)

    components = vector.cast("array<double>")
    # Null and NaN both fail the comparison.
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(components, lambda x: safe_floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find the top k vectors by inner product for each query, excluding the query's own id.

    Both inputs need an integer id and a vector as produced by `quantise`. Rows where either is null
    are dropped, and the rest are deduplicated. Ties go to the smaller id. Shorter vectors are
    zero-padded. A query with fewer than k candidates returns them all, so an empty input gives an
    empty result. Different queries with the same id share one ranking. Other columns are ignored.
    If a top-k score overflows a long, reading it raises an error.

    Returns:
        ``query_id``, ``rank`` (1-based), the match's id and its ``score``.
    """

    def prepare_input(df: DataFrame, rows_per_bucket: int) -> tuple[DataFrame, int]:
        is_double = df.schema[vector_column].dataType.simpleString() == "array<double>"
        vector_type = "array<double>" if is_double else "array<long>"
        projected = df.select(
            df[id_column].cast("long").alias("id"),
            df[vector_column].cast(vector_type).alias("vector"),
        )
        deduplicated = materialize(projected.dropna().distinct())
        return deduplicated, max(-(-deduplicated.count() // rows_per_bucket), 1)

    def replicate_and_partition(
        df: DataFrame,
        bucket_column: str,
        n_buckets: int,
        replica_column: str,
        n_replicas: int,
    ) -> DataFrame:
        bucket_id = F.pmod(F.xxhash64("id", "vector"), F.lit(n_buckets)).alias(
            bucket_column
        )
        replica_id = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1))
        ).alias(replica_column)
        # Work units are compute-heavy for their size, so assign them to tasks round-robin. Hash
        # partitioning would skew the load, and adaptive execution would coalesce them by size.
        task_id = F.pmod(
            F.col("block") * n_shards + F.col("shard"), F.lit(n_tasks)
        ).cast("int")
        replicated = df.select("*", bucket_id, replica_id).withColumn("task", task_id)
        return replicated.repartitionById(n_tasks, "task")

    vectors, n_shards = prepare_input(vectors, shard_rows)
    queries, n_blocks = prepare_input(queries, block_queries)
    n_tasks = max(
        n_shards, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    group_keys = ["task", "shard", "block"]
    cogrouped = (
        replicate_and_partition(vectors, "shard", n_shards, "block", n_blocks)
        .groupBy(group_keys)
        .cogroup(
            replicate_and_partition(
                queries, "block", n_blocks, "shard", n_shards
            ).groupBy(group_keys)
        )
    )
    matches = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k),
        "query_id long, id long, score long, overflow long",
    )
    sort_order = [F.desc("score"), F.desc("overflow"), "id"]
    top_k = top_per_group(matches, ["query_id"], sort_order, k, salted=False)
    message = F.format_string(
        "the score of ids %d and %d does not fit a long", "query_id", "id"
    )
    score = (
        F.when(top_k.overflow == 0, top_k.score)
        .otherwise(F.raise_error(message))
        .alias("score")
    )
    return top_k.select(
        "query_id", F.col("place").alias("rank"), top_k.id.alias(id_column), score
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Search a shard. Scores are clamped to int64, with ``overflow`` 1 if above or -1 if below."""
    safe_shard, overflow_shard = _split_by_overflow_risk(shard)
    safe_block, overflow_block = _split_by_overflow_risk(block)
    matches = [
        np.empty((4, 0), np.int64),
        *_kd_tree_neighbours(safe_shard, safe_block, k),
        *_brute_force_neighbours(overflow_shard, safe_block, k),
        *_brute_force_neighbours(shard, overflow_block, k),
    ]
    return pa.table(list(np.hstack(matches)), ["query_id", "id", "score", "overflow"])


def _split_by_overflow_risk(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    row_indices = lengths_to_run_ids(list_lengths(table["vector"]))
    squared_norms = np.bincount(
        row_indices, flatten_lists(table["vector"]).astype(float) ** 2, len(table)
    )
    return table.filter(squared_norms < _SQUARED_NORM_LIMIT), table.filter(
        squared_norms >= _SQUARED_NORM_LIMIT
    )


def _kd_tree_neighbours(
    shard: pa.Table, block: pa.Table, k: int
) -> Iterator[np.ndarray]:
    if len(shard) and len(block):
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        n_dims = max(list_lengths(table["vector"]).max() for table in (shard, block))
        tree = MTree(_to_padded_matrix(shard, n_dims).astype(np.int64))
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            queries = block.slice(start, _QUERY_BATCH_SIZE)
            query_ids = queries["id"].to_numpy()
            excluded_ranges = np.column_stack(
                [ids.searchsorted(query_ids, side) for side in ("left", "right")]
            )
            matches = tree.search(
                _to_padded_matrix(queries, n_dims).astype(np.int64), k, excluded_ranges
            )
            valid = np.nonzero(matches.rows >= 0)
            scores = matches.scores[valid]
            yield np.array(
                [
                    query_ids[valid[0]],
                    ids[matches.rows[valid]],
                    scores,
                    np.zeros_like(scores),
                ]
            )


def _brute_force_neighbours(
    shard: pa.Table, block: pa.Table, k: int
) -> Iterator[np.ndarray]:
    if len(shard) and len(block):
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        n_dims = max(list_lengths(table["vector"]).max() for table in (shard, block))
        to_python_int = np.frompyfunc(int, 1, 1)
        vectors = to_python_int(_to_padded_matrix(shard, n_dims))
        for query_id, query in zip(
            block["id"].to_numpy(), _to_padded_matrix(block, n_dims)
        ):
            scores = vectors @ to_python_int(query)
            ranked = np.argsort(-scores, kind="stable")
            top_k = ranked[ids[ranked] != query_id][:k]
            clamped_scores = np.clip(scores[top_k], _INT64_INFO.min, _INT64_INFO.max)
            overflow = np.sign(scores[top_k] - clamped_scores)
            yield np.array(
                [np.full(len(top_k), query_id), ids[top_k], clamped_scores, overflow],
                np.int64,
            )


def _to_padded_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    components = flatten_lists(table["vector"])
    matrix = np.zeros((len(table), n_dims), components.dtype)
    matrix[np.arange(n_dims) < list_lengths(table["vector"])[:, None]] = components
    return matrix
