"""Order and customer transformations shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import parse_timestamps, drop_nulls
from tillroll.operators.joins import attach
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.schemas import DELIVERED_AT_COL, PURCHASED_AT_COL


def is_sale(settings: SalesSettings = DEFAULT_SETTINGS) -> Column:
    """Return whether the order status exactly matches the configured sale status; never null."""
    return F.col("order_status").eqNullSafe(settings.status)


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """Parse the purchase and delivery timestamps. Unparseable values become null."""
    return parse_timestamps(orders, [PURCHASED_AT_COL, DELIVERED_AT_COL])


def filter_dated_sales(
    orders: DataFrame, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse timestamps and return the orders with sale status and a valid purchase timestamp."""
    return drop_nulls(
        parse_order_timestamps(orders.filter(is_sale(settings))), [PURCHASED_AT_COL]
    )


def with_customer_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_state``, taking the minimum per customer to avoid duplicating orders."""
    states = customers.groupBy("customer_id").agg(
        F.min("customer_state").alias("customer_state")
    )
    return attach(orders, states, "customer_id", match_nulls=False)
