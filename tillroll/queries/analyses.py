"""Analytical queries for trends, customers, products, prices and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.fact import load_fact
from tillroll.reports import (
    baskets,
    customers,
    delivery,
    movements,
    orders,
    prices,
    products,
    trends,
)
from tillroll.sources.schemas import CATEGORY_COL, ITEM_COLUMNS, PURCHASED_AT_COL
from tillroll.sources.tables import read_table, read_tables
from tillroll.storage.folders import Location


def month_over_month(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare monthly revenue month over month and year over year."""
    return trends.month_over_month(
        load_fact(spark, data_dir, PURCHASED_AT_COL, "revenue")
    )


def revenue_bridge(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Split each category's monthly revenue change into volume, price and new or lost products."""
    columns = (CATEGORY_COL, "product_id", PURCHASED_AT_COL, "revenue")
    return movements.revenue_bridge(load_fact(spark, data_dir, *columns))


def category_ranking(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Rank categories by revenue within each month."""
    return trends.rank_categories_by_month(
        load_fact(spark, data_dir, CATEGORY_COL, PURCHASED_AT_COL, "revenue")
    )


def seasonality_profile(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare each category's revenue per calendar month with its monthly baseline."""
    return trends.compute_seasonality_profile(
        load_fact(spark, data_dir, CATEGORY_COL, PURCHASED_AT_COL, "revenue")
    )


def weekly_trend(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Aggregate orders, revenue and weekend revenue by ISO week."""
    columns = ("order_id", PURCHASED_AT_COL, "is_weekend", "revenue", "review_score")
    return trends.compute_weekly_trend(load_fact(spark, data_dir, *columns))


def daily_rolling_revenue(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute daily, rolling and year-to-date revenue per category."""
    return trends.daily_rolling_revenue(
        load_fact(spark, data_dir, CATEGORY_COL, PURCHASED_AT_COL, "revenue")
    )


def retail_season_mix(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Break down revenue in VND by retail season and price segment."""
    columns = ("order_id", "vn_season", "price_segment", "price_vnd", "revenue_vnd")
    return trends.compute_retail_season_mix(load_fact(spark, data_dir, *columns))


def order_level_sales(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Aggregate the fact table to one row per order."""
    columns = (
        *ITEM_COLUMNS,
        "customer_id",
        CATEGORY_COL,
        PURCHASED_AT_COL,
        "revenue",
        "review_score",
    )
    return orders.order_level_sales(load_fact(spark, data_dir, *columns))


def category_order_value(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the mean and median order value per category."""
    return orders.category_order_value(
        load_fact(spark, data_dir, "order_id", CATEGORY_COL, "revenue")
    )


def payment_mix(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Break down payment value by payment type and instalment term."""
    return orders.payment_mix(read_table(spark, data_dir, "payments"))


def cohort_retention(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first purchase month."""
    fact = load_fact(spark, data_dir, "customer_id", PURCHASED_AT_COL, "revenue")
    return customers.cohort_retention(fact)


def rfm_scores(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    fact = load_fact(
        spark, data_dir, "customer_id", "order_id", PURCHASED_AT_COL, "revenue"
    )
    return customers.rfm_scores(fact)


def top_cities_per_state(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the top five cities by revenue in each state."""
    fact = load_fact(
        spark, data_dir, "customer_id", "customer_state", "customer_city", "revenue"
    )
    return customers.top_cities_per_state(fact)


def top_products_per_category(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    fact = load_fact(
        spark,
        data_dir,
        "order_id",
        "product_id",
        CATEGORY_COL,
        "revenue",
        "review_score",
    )
    return products.top_products_per_category(fact)


def product_revenue_concentration(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Rank all products by revenue and compute their cumulative revenue share."""
    return products.revenue_concentration(read_table(spark, data_dir, "order_items"))


def products_bought_together(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return baskets.products_bought_together(read_table(spark, data_dir, "order_items"))


def product_bundles(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find groups of products connected by co-purchases."""
    return baskets.product_bundles(read_table(spark, data_dir, "order_items"))


def trim_price_outliers(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the distinct items priced between the exact 1st and 99th percentiles."""
    return prices.trim_price_outliers(read_table(spark, data_dir, "order_items"))


def category_price_bounds(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute exact price outlier bounds for each category in the catalogue."""
    return prices.category_price_bounds(
        *read_tables(spark, data_dir, "order_items", "products")
    )


def iterative_price_clipping(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute each product's price range by iteratively removing outliers until none remain."""
    return prices.clipped_price_ranges(read_table(spark, data_dir, "order_items"))


def freight_by_product_size(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute freight cost relative to price, by product size and price segment."""
    return prices.freight_by_product_size(
        *read_tables(spark, data_dir, "order_items", "products")
    )


def aggregate_by_spec(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Build a scorecard per seller, with a different aggregation for each column."""
    return prices.seller_scorecard(read_table(spark, data_dir, "order_items"))


def delivery_performance(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare delivery speed across states."""
    tables = read_tables(spark, data_dir, "shop_orders", "shop_customers")
    return delivery.delivery_performance(*tables)


def delivery_satisfaction(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Break down customer satisfaction by delivery speed."""
    return delivery.delivery_satisfaction(
        *read_tables(spark, data_dir, "shop_orders", "reviews")
    )
