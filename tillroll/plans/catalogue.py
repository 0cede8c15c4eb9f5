"""Translate product categories and filter the catalogue to the configured ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import total
from tillroll.operators.cleaning import fill_missing, filter_by_values, drop_nulls
from tillroll.operators.joins import attach
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.schemas import CATEGORY_COL, PRODUCT_MEASURES, SOURCE_CATEGORY_COL
from tillroll.sources.tables import SalesSources


def join_translations(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Left join each product to every English name of its category, or null if there is none."""
    return attach(products, translations, SOURCE_CATEGORY_COL)


def translate_categories(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Apply `join_translations`, falling back to the source name for untranslated categories."""
    translated = join_translations(products, translations)
    return fill_missing(translated, CATEGORY_COL, F.col(SOURCE_CATEGORY_COL))


def select_products(
    products: DataFrame,
    translations: DataFrame,
    settings: SalesSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the translated products in the selected categories, preserving duplicates."""
    translated = translate_categories(products, translations)
    if settings.categories is None:
        selected = drop_nulls(translated, [CATEGORY_COL])
    else:
        selected = filter_by_values(translated, CATEGORY_COL, settings.categories)
    return selected.selectExpr(
        "product_id", SOURCE_CATEGORY_COL, CATEGORY_COL, *PRODUCT_MEASURES
    )


def select_items(items: DataFrame, selected_products: DataFrame) -> DataFrame:
    """Filter items to the selected products. Duplicate product rows do not duplicate items."""
    return attach(
        items, selected_products.select("product_id").distinct(), "product_id", "semi"
    )


def count_selected_items(
    sources: SalesSources, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with the selected item count as ``initial_rows``, the retention baseline."""
    item_counts = sources.order_items.groupBy("product_id").count()
    products = select_products(sources.products, sources.category_translation, settings)
    return select_items(item_counts, products).agg(total("count").alias("initial_rows"))
