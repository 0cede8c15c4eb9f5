"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import attach
from tillroll.storage.scratch import ScratchTables, materialize

# Two passes with the same node ordering collapse any star graph; reseeding only halves it.
_PASSES_PER_ORDER = 3


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column, non-null edge list with its ``component``.

    A component's ID is one of its nodes. Each pass merges nodes that select the same representative
    under a random ordering, which removes a constant fraction of them on average. The number of
    passes is therefore logarithmic in component size, even for a long chain, and a high-degree
    node costs no more than an aggregation and a join.
    """
    with ScratchTables(edges_df.sparkSession) as scratch:
        edges_df = scratch.store(edges_df.toDF("one", "other"))
        mapping_dfs = []
        while not mapping_dfs or not edges_df.isEmpty():
            seed = len(mapping_dfs) // _PASSES_PER_ORDER
            mapping_dfs.append(scratch.store(_choose_neighbours(edges_df, seed)))
            edges_df = scratch.replace(
                edges_df, _contract_edges(edges_df, mapping_dfs[-1])
            )

        components_df = mapping_dfs.pop()
        for mapping_df in reversed(mapping_dfs):
            resolved_df = components_df.toDF("component", "merged_into")
            components_df = attach(mapping_df, resolved_df, "component").select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        return materialize(components_df)


def _choose_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    hash_exprs = [
        f"struct(xxhash64({col}, {seed}) AS lot, {col} AS node)"
        for col in edges_df.columns
    ]
    candidates_df = edges_df.selectExpr(
        "explode(array(one, other)) AS node", f"least({', '.join(hash_exprs)}) AS offer"
    )
    return candidates_df.groupBy("node").agg(F.expr("min(offer).node AS component"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    for col in edges_df.columns:
        edges_df = attach(edges_df, mapping_df.toDF(col, f"new_{col}"), col, "inner")
    cross_edges_df = edges_df.filter("new_one != new_other")
    return cross_edges_df.selectExpr(
        "least(new_one, new_other) AS one", "greatest(new_one, new_other) AS other"
    ).distinct()
