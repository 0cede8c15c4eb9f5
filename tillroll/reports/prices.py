"""Price and freight reports over the full item table, before category filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import percent, total
from tillroll.operators.cleaning import quantile_bounds, drop_nulls
from tillroll.operators.clipping import clip_outliers
from tillroll.operators.groups import Mode, aggregate_by
from tillroll.operators.joins import attach
from tillroll.operators.quantiles import quantile_of_ranked, ranked_values
from tillroll.plans.features import add_features
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.schemas import SOURCE_CATEGORY_COL
from tillroll.storage.scratch import materialize


def _distinct_priced_items(items: DataFrame) -> DataFrame:
    return drop_nulls(items, ["price"]).distinct()


def trim_price_outliers(
    items: DataFrame, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return distinct items within the price quantile bounds, with the bounds added as columns."""
    priced_items = materialize(_distinct_priced_items(items))
    bounds = quantile_bounds(
        priced_items, "price", settings.price_quantiles, settings.quantile_error
    )
    return priced_items.filter(bounds.contain("price")).withColumns(bounds.as_columns())


def category_price_bounds(
    items: DataFrame, products: DataFrame, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact price quantiles per source category and count the distinct items outside them.

    A product with several categories uses the one that sorts first. Unmatched products are grouped
    under a null category.
    """
    categories = products.groupBy("product_id").agg(
        F.min(SOURCE_CATEGORY_COL).alias("category")
    )
    items_with_category = attach(
        _distinct_priced_items(items), categories, "product_id", match_nulls=False
    )
    ranked_prices = ranked_values(items_with_category, ["category"], "price")
    lower_quantile, upper_quantile = settings.price_quantiles
    bounds = ranked_prices.groupBy("category").agg(
        F.sum("rows").alias("item_rows"),
        quantile_of_ranked(lower_quantile).alias("lower_bound"),
        quantile_of_ranked(0.5).alias("median_price"),
        quantile_of_ranked(upper_quantile).alias("upper_bound"),
    )
    prices_with_bounds = attach(
        ranked_prices.select("category", "value", "rows"), bounds, "category", "inner"
    )
    return prices_with_bounds.groupBy(*bounds.columns).agg(
        total(F.expr("if(value < lower_bound, rows, 0)")).alias("rows_below"),
        total(F.expr("if(value > upper_bound, rows, 0)")).alias("rows_above"),
    )


def clipped_price_ranges(items: DataFrame) -> DataFrame:
    """Summarise each product's prices after iterative sigma clipping at three standard deviations."""
    column_renames = {"mean": "mean_price", "low": "min_price", "high": "max_price"}
    return clip_outliers(items, "product_id", "price").withColumnsRenamed(
        column_renames
    )


def freight_by_product_size(
    items: DataFrame, products: DataFrame, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare freight to price by product size and price segment, using each product's maximum weight."""
    max_weight = F.max("product_weight_g").alias("product_weight_g")
    product_weights = products.groupBy("product_id").agg(max_weight)
    valid_items = items.filter("price > 0 AND freight_value IS NOT NULL").distinct()
    items_with_weight = attach(
        valid_items, product_weights, "product_id", match_nulls=False
    )
    group_cols = ["product_size", "price_segment"]
    return (
        add_features(items_with_weight, settings, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("item_rows"),
            F.count_if(F.col("freight_value") == 0).alias("free_rows"),
            F.avg("freight_value").alias("avg_freight"),
            percent(F.sum("freight_value"), F.sum("price")).alias("freight_pct"),
        )
    )


def seller_scorecard(items: DataFrame) -> DataFrame:
    """Summarise each seller's sales volume, prices, freight and best-selling product."""
    aggregations = {
        "item_rows": ("order_id", "count"),
        "orders": ("order_id", "distinct"),
        "total_price": ("price", "sum"),
        "max_price": ("price", "max"),
        "avg_freight": ("freight_value", "mean"),
        "top_product": ("product_id", Mode(default="unknown")),
    }
    return aggregate_by(items, ["seller_id"], aggregations)
