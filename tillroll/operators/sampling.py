"""Deterministic random sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import attach
from tillroll.operators.ranking import top_per_group


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per stratum without replacement, keeping smaller strata in full.

    Rows are ranked by a seeded hash of their values, so the sample does not depend on row order,
    partitioning or task retries. ``stratum_rows`` is added for weighting. The table is read twice.
    """
    hashed_df = df.withColumn("_lot", F.expr(f"xxhash64({seed:d}L, *)"))
    sampled_df = top_per_group(hashed_df, strata, ["_lot"], sample_size).drop(
        "_lot", "place"
    )
    stratum_counts = df.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    return attach(sampled_df, stratum_counts, strata, "inner")
