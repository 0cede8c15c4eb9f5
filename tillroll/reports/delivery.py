"""Delivery speed reports over all delivered orders. Each distinct version of an order counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import percent, total
from tillroll.operators.cleaning import drop_nulls
from tillroll.operators.joins import attach
from tillroll.plans.features import add_features
from tillroll.plans.orders import is_sale, parse_order_timestamps, with_customer_state
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings


def _get_delivered_orders(orders: DataFrame, settings: SalesSettings) -> DataFrame:
    distinct_orders = parse_order_timestamps(
        orders.filter(is_sale(settings)).distinct()
    )
    return add_features(distinct_orders, settings, ["delivery_days"])


def delivery_performance(
    orders: DataFrame, customers: DataFrame, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute order counts by speed class and the mean, median and p90 delivery days per state."""
    orders_with_state = with_customer_state(
        _get_delivered_orders(orders, settings), customers
    )
    histogram = orders_with_state.groupBy("customer_state", "delivery_days").count()
    days = F.col("delivery_days")
    frequency = F.col("count")
    speed_class = settings.delivery_speeds.label(days)
    class_counts = (
        total(F.when(speed_class == label, frequency)).alias(
            f"{label.lower().replace(' ', '_')}_rows"
        )
        for label in settings.delivery_speeds.labels
    )
    # The date range bounds the cardinality of delivery_days, so a state's histogram fits in one task.
    return histogram.groupBy("customer_state").agg(
        F.sum(frequency).alias("order_rows"),
        *class_counts,
        F.try_divide(
            F.sum(days * frequency), F.sum(F.when(days.isNotNull(), frequency))
        ).alias("mean_days"),
        F.percentile(days, 0.5, frequency).alias("median_days"),
        F.percentile(days, 0.9, frequency).alias("p90_days"),
    )


def delivery_satisfaction(
    orders: DataFrame, reviews: DataFrame, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the satisfaction distribution within each delivery speed class.

    Satisfaction is based on the mean of an order's distinct review scores, without imputation.
    """
    scores = reviews.groupBy("order_id").agg(
        F.expr("avg(DISTINCT review_score) AS review_score")
    )
    scored_orders = attach(
        _get_delivered_orders(drop_nulls(orders, ["order_id"]), settings),
        scores,
        "order_id",
    )
    counts = scored_orders.groupBy(
        settings.delivery_speeds.label("delivery_days").alias("delivery_category"),
        settings.satisfaction_levels.label("review_score").alias("satisfaction"),
    ).agg(F.count("*").alias("order_rows"))
    class_total = F.sum("order_rows").over(Window.partitionBy("delivery_category"))
    return counts.withColumn("share_pct", percent("order_rows", class_total))
