"""Fact table extracts that are small enough for desktop tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cube import cube_distinct_counts
from tillroll.operators.joins import attach
from tillroll.operators.sampling import stratified_sample
from tillroll.reports import measures
from tillroll.sources.schemas import CATEGORY_COL

SLICERS = ("category", "order_year", "customer_state", "price_segment")


def dashboard_cube(fact: DataFrame) -> DataFrame:
    """Build a cube of the headline metrics over the `SLICERS` dimensions.

    ``rolled_up`` is the grouping ID, with one bit set per rolled-up dimension (8, 4, 2 and 1, in
    `SLICERS` order). It distinguishes subtotal nulls from missing values. Distinct order and
    customer counts are exact at every level.
    """
    sales = fact.withColumnRenamed(CATEGORY_COL, "category")
    base_aggregates = sales.groupBy(*SLICERS).agg(
        measures.row_count(),
        measures.revenue(),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scores"),
    )
    cube_totals = base_aggregates.cube(*SLICERS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("row_count").alias("row_count"),
        measures.revenue(),
        F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("avg_rating"),
    )
    id_cols = {"orders": "order_id", "customers": "customer_id"}
    join_keys = ["rolled_up", *SLICERS]
    cube = attach(
        cube_totals, cube_distinct_counts(sales, SLICERS, id_cols), join_keys
    ).fillna(0, list(id_cols))
    return cube.select(*join_keys, "row_count", *id_cols, "revenue", "avg_rating")


def spreadsheet_sample(
    fact: DataFrame, rows_per_stratum: int = 200, seed: int = 0
) -> DataFrame:
    """Sample fact rows, stratified by category and price segment so rare pairs are included."""
    return stratified_sample(
        fact, [CATEGORY_COL, "price_segment"], rows_per_stratum, seed
    )
