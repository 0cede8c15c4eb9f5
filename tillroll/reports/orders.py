"""Reports at order grain, as opposed to the fact row grain of the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import percent, total_amount
from tillroll.operators import fan_out
from tillroll.operators.cleaning import drop_nulls
from tillroll.operators.groups import most_frequent
from tillroll.operators.quantiles import quantile_of_ranked, ranked_values
from tillroll.plans.features import add_features
from tillroll.plans.orders import parse_order_timestamps
from tillroll.plans.payments import rollup_payments
from tillroll.reports import measures
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.schemas import DELIVERED_AT_COL, ITEM_COLUMNS, PURCHASED_AT_COL
from tillroll.storage.scratch import materialize

_TIME_FEATURES = (
    "order_year",
    "quarter",
    "month_name",
    "order_week",
    "order_dayofweek",
    "is_weekend",
    "season",
    "delivery_days",
    "delivery_category",
)


def order_time_features(
    orders: DataFrame, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse timestamps and derive calendar and delivery features for every raw order row."""
    return add_features(
        parse_order_timestamps(orders), settings, _TIME_FEATURES
    ).select(
        "order_id",
        F.col(PURCHASED_AT_COL).alias("purchased_at"),
        F.col(DELIVERED_AT_COL).alias("delivered_at"),
        F.to_date(PURCHASED_AT_COL).alias("order_date"),
        *_TIME_FEATURES,
    )


def order_level_sales(fact: DataFrame) -> DataFrame:
    """Aggregate to one row per order. Quantity and revenue count each item once despite review fan-out.

    Non-skewed orders are repartitioned once for all aggregations. Only skewed orders, which could
    overload a task, are reshuffled for each aggregation.
    """
    sales = drop_nulls(fact, ["order_id"]).withColumn("_hash", F.hash("order_id"))
    skewed_hashes = materialize(
        sales.groupBy("_hash").count().filter(F.col("count") > fan_out.TILE_ROWS)
    )
    non_skewed = sales.join(skewed_hashes, "_hash", "anti").repartition("order_id")
    return _aggregate_orders(non_skewed).unionByName(
        _aggregate_orders(sales.join(skewed_hashes, "_hash", "semi"))
    )


def _aggregate_orders(sales: DataFrame) -> DataFrame:
    line_items = sales.select(*ITEM_COLUMNS, "revenue").distinct()
    item_totals = line_items.groupBy("order_id").agg(
        F.count("*").alias("quantity"),
        F.count_distinct("product_id").alias("products"),
        measures.revenue(),
    )
    category_aggregates = sales.groupBy("order_id", measures.category()).agg(
        measures.row_count(),
        F.min("customer_id").alias("customer_id"),
        F.min(PURCHASED_AT_COL).alias("purchased_at"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scores"),
    )
    order_headers = category_aggregates.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("purchased_at").alias("purchased_at"),
        most_frequent("category", "row_count").alias("main_category"),
        F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("avg_rating"),
    )
    dimension_cols = ["order_id", "customer_id", "purchased_at", "main_category"]
    measure_cols = ["quantity", "products", "revenue", "avg_rating"]
    return order_headers.join(item_totals, "order_id").select(
        *dimension_cols, *measure_cols
    )


def category_order_value(fact: DataFrame) -> DataFrame:
    """Compute mean and exact median order value per category. An order counts in each of its categories."""
    by_category_order = drop_nulls(fact, ["order_id"]).groupBy(
        measures.category(), "order_id"
    )
    ranked = ranked_values(
        by_category_order.agg(measures.revenue()), ["category"], "revenue"
    )
    order_count = F.sum("rows")
    revenue = total_amount(F.col("value") * F.col("rows"))
    return ranked.groupBy("category").agg(
        order_count.alias("orders"),
        revenue.alias("total_revenue"),
        (revenue / order_count).alias("avg_order_value"),
        quantile_of_ranked(0.5).alias("median_order_value"),
    )


def payment_mix(
    payments: DataFrame, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate payments by each order's most frequent payment type and its instalment category."""
    order_payments = add_features(
        rollup_payments(payments, settings), settings, ["installment_category"]
    )
    payment_totals = order_payments.groupBy("payment_type", "installment_category").agg(
        F.count("*").alias("orders"),
        total_amount("payment_value").alias("total_paid"),
        F.avg("payment_value").alias("avg_paid"),
    )
    grand_total = F.sum("total_paid").over(Window.partitionBy())
    return payment_totals.withColumn(
        "paid_share_pct", percent("total_paid", grand_total)
    )
