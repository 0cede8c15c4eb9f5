"""Queries that train a model and return its predictions in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.categories import predict_categories
from tillroll.models.delivery_days import predict_delivery_days
from tillroll.models.forecast import forecast_revenue
from tillroll.models.recommendations import recommend_products
from tillroll.models.repeat_purchases import predict_repeat_purchases
from tillroll.models.review_scores import impute_scores
from tillroll.models.review_text import classify_messages
from tillroll.models.segments import segment_customers
from tillroll.plans.fact import load_fact
from tillroll.reports.customers import customer_values
from tillroll.sources.schemas import CATEGORY_COL, PURCHASED_AT_COL
from tillroll.sources.tables import read_table, read_tables
from tillroll.storage.folders import Location


def revenue_forecast(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Forecast revenue per category for the next three months, and backtest on the last three."""
    return forecast_revenue(
        load_fact(spark, data_dir, CATEGORY_COL, PURCHASED_AT_COL, "revenue")
    )


def learned_score_imputation(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Impute missing review scores from delivery and order features."""
    return impute_scores(
        *read_tables(spark, data_dir, "shop_orders", "reviews", "order_items")
    )


def poor_review_from_text(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Predict the probability that each review is negative from its message text."""
    return classify_messages(read_table(spark, data_dir, "reviews"))


def delivery_days_model(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Predict each order's delivery days from features available at purchase time."""
    return predict_delivery_days(
        *read_tables(spark, data_dir, "shop_orders", "shop_customers")
    )


def rfm_clusters(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    fact = load_fact(
        spark, data_dir, "customer_id", "order_id", PURCHASED_AT_COL, "revenue"
    )
    return segment_customers(customer_values(fact))


def missing_category_model(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Predict a category for every product from its weight and size."""
    return predict_categories(read_table(spark, data_dir, "products"))


def product_recommendations(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Recommend to each customer five products they have not bought yet."""
    return recommend_products(
        *read_tables(spark, data_dir, "order_items", "shop_orders")
    )


def repeat_purchase_model(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Predict each customer's 180-day repurchase probability, and backtest on the last 180 days."""
    return predict_repeat_purchases(
        load_fact(spark, data_dir, "customer_id", PURCHASED_AT_COL)
    )
