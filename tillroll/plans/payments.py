"""Aggregate payments to one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import total_amount
from tillroll.operators.cleaning import drop_nulls
from tillroll.operators.groups import most_frequent
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings

PAYMENT_COLUMNS = ("payment_value", "payment_installments", "payment_type")


def rollup_payments(
    payments: DataFrame, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each order's total paid, maximum instalment count and most frequent payment type.

    Payments with a null order ID are dropped; duplicates are counted. An order with payment rows
    never has a null total or type, which distinguishes it from an order with no payments.
    """
    totals_by_type = (
        drop_nulls(payments, ["order_id"])
        .groupBy("order_id", "payment_type")
        .agg(
            F.expr("count(*) AS payments"),
            total_amount("payment_value").alias("payment_value"),
            F.expr("max(payment_installments) AS payment_installments"),
        )
    )
    most_frequent_type = most_frequent("payment_type", "payments")
    return totals_by_type.groupBy("order_id").agg(
        total_amount("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("payment_installments"),
        F.coalesce(most_frequent_type, F.lit(settings.default_payment_type)).alias(
            "payment_type"
        ),
    )
