"""Preview each feature with its inputs over a full raw table, to check it on uncleaned values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.features import add_features, source_columns
from tillroll.plans.orders import parse_order_timestamps
from tillroll.sources.schemas import PURCHASED_AT_COL, SOURCE_KEYS
from tillroll.sources.tables import read_table
from tillroll.storage.folders import Location


def _preview_features(
    spark: SparkSession, data_dir: Location, table: str, *features: str
) -> DataFrame:
    df = read_table(spark, data_dir, table)
    if table == "shop_orders":
        df = parse_order_timestamps(df)
    inputs = df.select(*SOURCE_KEYS[table], *sorted(source_columns(features)))
    return add_features(inputs, names=features)


def revenue(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each item's revenue (price plus freight)."""
    return _preview_features(spark, data_dir, "order_items", "revenue")


def price_segment(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each item's price segment."""
    return _preview_features(spark, data_dir, "order_items", "price_segment")


def currency_convert(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each item's price and revenue in Vietnamese dong (VND)."""
    return _preview_features(spark, data_dir, "order_items", "price_vnd", "revenue_vnd")


def to_date(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each order's purchase date."""
    orders = parse_order_timestamps(read_table(spark, data_dir, "shop_orders"))
    return orders.select(
        "order_id", PURCHASED_AT_COL, F.to_date(PURCHASED_AT_COL).alias("order_date")
    )


def date_parts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each order's year, month and day."""
    return _preview_features(
        spark, data_dir, "shop_orders", "order_year", "order_month", "order_day"
    )


def day_of_week(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each order's day of the week (Monday = 0)."""
    return _preview_features(spark, data_dir, "shop_orders", "order_dayofweek")


def is_weekend(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Flag the orders placed on a Saturday or Sunday."""
    return _preview_features(spark, data_dir, "shop_orders", "is_weekend")


def iso_week(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each order's ISO week."""
    return _preview_features(spark, data_dir, "shop_orders", "order_week")


def month_name(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each order's month name."""
    return _preview_features(spark, data_dir, "shop_orders", "month_name")


def quarter(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each order's calendar quarter."""
    return _preview_features(spark, data_dir, "shop_orders", "quarter")


def season(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each order's southern-hemisphere season."""
    return _preview_features(spark, data_dir, "shop_orders", "season")


def vn_season(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each order's Vietnamese retail season."""
    return _preview_features(spark, data_dir, "shop_orders", "vn_season")


def delivery_days(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each order's time from purchase to delivery, in whole days."""
    return _preview_features(spark, data_dir, "shop_orders", "delivery_days")


def delivery_category(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each order's delivery speed category."""
    return _preview_features(spark, data_dir, "shop_orders", "delivery_category")


def satisfaction(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each review's satisfaction level."""
    return _preview_features(spark, data_dir, "reviews", "satisfaction")


def product_size(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each product's size category."""
    return _preview_features(spark, data_dir, "products", "product_size")


def installment_category(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each payment's installment category."""
    return _preview_features(spark, data_dir, "payments", "installment_category")
