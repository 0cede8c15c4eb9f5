"""Predict delivery time from the customer's state and the purchase month.

Distance and seasonal demand have multiplicative effects, so the model is additive on a log scale.
The log-scale mean is close to the median, making it robust to outliers such as lost parcels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import elapsed_days
from tillroll.models.holdout import mark_holdout
from tillroll.operators.cleaning import drop_nulls
from tillroll.operators.joins import attach
from tillroll.plans.orders import parse_order_timestamps, with_customer_state
from tillroll.sources.schemas import DELIVERED_AT_COL, PURCHASED_AT_COL
from tillroll.storage.scratch import materialize

_FACTORS = ("state", "month")
# Pseudo-count of zero-effect orders, which shrinks each effect towards zero.
_PRIOR_ORDERS = 2


def predict_delivery_days(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return actual ``delivery_days`` and ``predicted_days`` for each order with a purchase time.

    The model is trained on the known, non-negative delivery times before the holdout period.
    """
    enriched = with_customer_state(_get_delivery_days(orders), customers).withColumns(
        {"state": F.upper(F.trim("customer_state")), "month": F.month("purchased_at")}
    )
    order_cols = ["order_id", "purchased_at", "delivery_days"]
    deliveries = mark_holdout(
        materialize(enriched.select(*order_cols, *_FACTORS)), "purchased_at"
    )
    predictions = attach(deliveries, _predict_by_factors(deliveries), _FACTORS, "inner")
    return predictions.select(*order_cols, "is_holdout", "predicted_days")


def _get_delivery_days(orders: DataFrame) -> DataFrame:
    by_order = parse_order_timestamps(drop_nulls(orders, ["order_id"])).groupBy(
        "order_id"
    )
    days = elapsed_days(F.min(PURCHASED_AT_COL), F.min(DELIVERED_AT_COL))
    deliveries = by_order.agg(
        F.min("customer_id").alias("customer_id"),
        F.min(PURCHASED_AT_COL).alias("purchased_at"),
        F.when(days >= 0, days).alias("delivery_days"),
    )
    return drop_nulls(deliveries, ["purchased_at"])


def _predict_by_factors(deliveries: DataFrame) -> DataFrame:
    """Predict delivery days for each factor combination present, even if unseen in training."""
    target = F.when(~F.col("is_holdout"), F.log1p("delivery_days"))
    target_aggs = (F.count(target).alias("orders"), F.sum(target).alias("log_sum"))
    groups = materialize(deliveries.groupBy(*_FACTORS).agg(*target_aggs))
    global_mean = groups.agg(F.try_divide(F.sum("log_sum"), F.sum("orders"))).first()[0]
    groups = groups.withColumn("log_days", F.lit(global_mean or 0.0))

    residual_sum = F.sum(F.col("log_sum") - F.col("orders") * F.col("log_days"))
    effect = F.coalesce(residual_sum / (F.sum("orders") + _PRIOR_ORDERS), F.lit(0.0))
    for factor in _FACTORS:
        joined = attach(
            groups, groups.groupBy(factor).agg(effect.alias("effect")), factor, "inner"
        )
        groups = joined.withColumn(
            "log_days", F.col("log_days") + F.col("effect")
        ).drop("effect")
    days = F.greatest(F.expm1("log_days"), F.lit(0.0))
    return groups.select(*_FACTORS, days.alias("predicted_days"))
