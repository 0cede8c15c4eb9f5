"""Impute missing review scores from each order's delivery time and item totals."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import elapsed_days
from tillroll.models.holdout import mark_holdout
from tillroll.operators.cleaning import drop_nulls
from tillroll.plans.orders import filter_dated_sales
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.schemas import DELIVERED_AT_COL, PURCHASED_AT_COL
from tillroll.storage.scratch import materialize

LOWEST_SCORE = 1.0
HIGHEST_SCORE = 5.0

# Knots of the piecewise-linear delivery time effect, which is constant after the last knot.
_DELIVERY_DAY_KNOTS = (4, 7, 14, 21, 28, 35, 60)
_MAX_AMOUNT = 1e9
_RIDGE_PENALTY = 0.001


def impute_scores(
    orders: DataFrame,
    reviews: DataFrame,
    items: DataFrame,
    settings: SalesSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return a ``predicted_score`` and a non-null ``filled_score`` for every delivered order.

    A linear model is trained on the ``known_score`` of orders before the holdout period. Reviews
    supply only the target, never a feature.
    """
    facts = materialize(_build_order_facts(orders, reviews, items, settings))
    features = _build_features()
    facts = mark_holdout(facts, "purchased_at").withColumns(features)
    training = facts.filter("known_score IS NOT NULL AND NOT is_holdout")
    prediction = _clamp(_fit(training, list(features)), LOWEST_SCORE, HIGHEST_SCORE)
    return facts.select(
        "order_id", "known_score", "is_holdout", prediction.alias("predicted_score")
    ).withColumn("filled_score", F.coalesce("known_score", "predicted_score"))


def _build_order_facts(
    orders: DataFrame, reviews: DataFrame, items: DataFrame, settings: SalesSettings
) -> DataFrame:
    """Build one row per order. Grouping each input by the join key avoids extra join shuffles."""
    by_order = drop_nulls(filter_dated_sales(orders, settings), ["order_id"]).groupBy(
        "order_id"
    )
    deliveries = by_order.agg(
        F.min(PURCHASED_AT_COL).alias("purchased_at"),
        elapsed_days(F.min(PURCHASED_AT_COL), F.min(DELIVERED_AT_COL)).alias(
            "delivery_days"
        ),
    )
    valid_reviews = reviews.filter(
        F.col("review_score").between(LOWEST_SCORE, HIGHEST_SCORE)
    )
    scores = valid_reviews.groupBy("order_id").agg(
        F.expr("avg(DISTINCT review_score) AS known_score")
    )
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("units"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
    )
    return deliveries.join(scores, "order_id", "left").join(
        item_totals, "order_id", "left"
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [low, high], mapping null to `low`."""
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))


def _build_features() -> dict[str, Column]:
    days = F.col("delivery_days")
    return {
        "wait_unknown": (days.isNull() | (days < 0)).cast("double"),
        **{f"wait_up_to_{knot}": _clamp(days, 0, knot) for knot in _DELIVERY_DAY_KNOTS},
        **{
            f"log_{name}": F.log1p(_clamp(F.col(name), 0, _MAX_AMOUNT))
            for name in ("units", "price", "freight")
        },
    }


def _fit(training: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a ridge regression in one pass and return it as an expression over `feature_cols`."""
    min_score, max_score = training.agg(
        F.min("known_score"), F.max("known_score")
    ).first()
    if min_score == max_score:
        return F.lit(
            (LOWEST_SCORE + HIGHEST_SCORE) / 2 if min_score is None else min_score
        )
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        training
    )
    model = LinearRegression(
        labelCol="known_score", regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(vectors)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
