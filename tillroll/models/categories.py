"""Predict product categories by approximate nearest-neighbour voting on weight and dimensions.

To avoid pairwise comparisons, log-scaled measures are bucketed on several fixed grids. On each
grid, a product's neighbours are the products in the same cell. The grids differ in resolution and
offset to cover sparse regions and cell boundaries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import drop_nulls
from tillroll.operators.groups import most_frequent
from tillroll.operators.joins import attach
from tillroll.operators.ranking import top_per_group
from tillroll.sources.schemas import PRODUCT_MEASURES, SOURCE_CATEGORY_COL
from tillroll.storage.scratch import materialize

# Cell width of each grid, in natural-log units of length.
_CELL_WIDTHS = (0.3, 0.35, 0.4, 0.45, 0.55, 0.7, 1.0)
# Weight varies more than any one dimension, so its cells are wider. Order matches PRODUCT_MEASURES.
_AXIS_SCALES = (2.5, 1.0, 1.0, 1.0)
# Multiples of the inverse golden ratio spread the grid offsets evenly.
_OFFSET_STEP = (math.sqrt(5) - 1) / 2
# Pseudo-count of disagreeing products, which down-weights votes from sparse cells.
_VOTE_SMOOTHING = 2


def predict_categories(products: DataFrame) -> DataFrame:
    """Return one row per product with its ``known_category`` and ``predicted_category``.

    Voting is leave-one-out and the grids are data-independent, so a product's own category never
    leaks into its prediction. Labelled products can therefore be used to measure accuracy.
    """
    by_product = drop_nulls(products, ["product_id"]).groupBy("product_id")
    measure_aggs = (F.max(measure).alias(measure) for measure in PRODUCT_MEASURES)
    catalogue = materialize(
        by_product.agg(
            F.min(SOURCE_CATEGORY_COL).alias("known_category"), *measure_aggs
        )
    )
    product_cols = ["product_id", "known_category"]
    product_cells = catalogue.select(*product_cols, F.explode(_cells()).alias("cell"))

    votes = _add_cell_votes(
        attach(product_cells, _top_categories_per_cell(product_cells), "cell")
    )
    support = votes.groupBy(*product_cols, "choice").agg(
        F.sum("weight").alias("support")
    )
    prediction = most_frequent("choice", "support").alias("predicted_category")
    return support.groupBy(*product_cols).agg(prediction)


def _cells() -> Column:
    """Return the product's cell key on each grid, plus a fallback cell shared by all products.

    A missing measure is treated as a distinct coordinate value.
    """
    cells = ["'all'"]
    for grid, width in enumerate(_CELL_WIDTHS):
        coordinates = []
        for axis, (measure, scale) in enumerate(zip(PRODUCT_MEASURES, _AXIS_SCALES)):
            offset = (grid * len(PRODUCT_MEASURES) + axis) * _OFFSET_STEP % 1
            coordinates.append(
                f"try_cast(log1p({measure}) / {width * scale} + {offset} AS int)"
            )
        cells.append(f"string(array({grid}, {', '.join(coordinates)}))")
    return F.expr(f"array({', '.join(cells)})")


def _top_categories_per_cell(product_cells: DataFrame) -> DataFrame:
    """Return each cell's top two categories; no other can rank first with one product left out."""
    labelled = drop_nulls(product_cells, ["known_category"]).withColumnRenamed(
        "known_category", "category"
    )
    counts = labelled.groupBy("cell", "category").agg(F.count("*").alias("products"))
    top_two = top_per_group(counts, ["cell"], [F.desc("products"), "category"], 2)
    top_categories = F.collect_list(F.struct("category", "products")).alias("leaders")
    cell_totals = counts.groupBy("cell").agg(F.sum("products").alias("cell_products"))
    return top_two.groupBy("cell").agg(top_categories).join(cell_totals, "cell")


def _add_cell_votes(product_cells: DataFrame) -> DataFrame:
    """Add the cell's leave-one-out vote as ``choice``, and a ``weight`` based on agreement."""

    def exclude_own_vote(candidate: Column) -> Column:
        category = candidate["category"]
        own_vote = category.eqNullSafe(F.col("known_category")).cast("int")
        return F.struct(
            (own_vote - candidate["products"]).alias("minus_votes"),
            category.alias("name"),
        )

    votes = product_cells.withColumn(
        "best", F.array_min(F.transform("leaders", exclude_own_vote))
    )
    neighbour_count = F.col("cell_products") - F.isnotnull("known_category").cast("int")
    agreement = -F.col("best.minus_votes") / (neighbour_count + _VOTE_SMOOTHING)
    choice = F.when(agreement > 0, F.col("best.name"))
    # Integer weights make the sum order-independent, so tie-breaking is deterministic.
    return votes.withColumns(
        {"choice": choice, "weight": F.ceil(agreement * agreement * 1e9)}
    )
