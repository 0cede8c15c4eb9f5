"""Product catalogue reports: translation coverage, category shares and revenue rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_TYPE, percent, revenue, sum_money
from tillroll.operators.cleaning import drop_nulls
from tillroll.operators.ranking import running_totals, top_per_group
from tillroll.plans.catalogue import join_translations, select_products
from tillroll.reports import measures
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.schemas import CATEGORY_COL, SOURCE_CATEGORY_COL


def translation_coverage(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Count product rows, missing English translations and resulting categories in a single row."""
    return join_translations(products, translation).agg(
        F.count("*").alias("product_rows"),
        F.count_if(F.isnull(CATEGORY_COL)).alias("missing_translations"),
        F.count_distinct(F.coalesce(CATEGORY_COL, SOURCE_CATEGORY_COL)).alias(
            "categories"
        ),
    )


def category_share(
    products: DataFrame,
    translation: DataFrame,
    settings: SalesSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the count and share of selected products per category, in `settings.categories` order."""
    counts = (
        select_products(products, translation, settings)
        .groupBy(measures.category())
        .count()
    )
    category_order = F.lit(
        list(settings.categories) if settings.categories else None
    ).cast("array<string>")
    return counts.select(
        "category",
        F.array_position(category_order, F.col("category"))
        .cast("int")
        .alias("list_position"),
        F.col("count").alias("product_rows"),
        percent("count", F.sum("count").over(Window.partitionBy())).alias("share_pct"),
    ).orderBy("list_position", "category")


def top_products_per_category(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue in each category, with order count and mean rating."""
    by_product = drop_nulls(fact, ["product_id"]).groupBy(
        measures.category(), "product_id"
    )
    totals = by_product.agg(
        measures.revenue_in_cents(), measures.orders(), measures.avg_rating()
    )
    top_products = top_per_group(
        totals, ["category"], [F.desc("revenue"), "product_id"], top_n
    )
    return top_products.select(
        "category", "place", "product_id", "revenue", "orders", "avg_rating"
    )


def revenue_concentration(items: DataFrame) -> DataFrame:
    """Rank all products by revenue from deduplicated items, with cumulative revenue and share."""
    by_product = drop_nulls(items, ["product_id"]).distinct().groupBy("product_id")
    totals = by_product.agg(
        F.count("*").alias("item_rows"),
        sum_money(revenue()).alias("revenue"),
        F.lit(1).alias("products"),
    )
    ranked = running_totals(
        totals, [], [F.desc("revenue"), "product_id"], ["products", "revenue"]
    )
    return ranked.select(
        "product_id",
        "item_rows",
        "revenue",
        F.col("running_products").alias("place"),
        F.col("running_revenue").cast(MONEY_TYPE).alias("cumulative_revenue"),
        percent("running_revenue", "total_revenue").alias("cumulative_pct"),
    )
