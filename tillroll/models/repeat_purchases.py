"""Predict repeat-purchase probability with logistic regression on customers' purchase dates.

The model for a given cutoff date is trained on features as of one horizon earlier, labelled by
whether the customer purchased in between. No data from after the cutoff leaks into the model.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.calendar import get_date_range
from tillroll.session import run_concurrently
from tillroll.sources.schemas import PURCHASED_AT_COL
from tillroll.storage.scratch import materialize

_RECENT_DAYS = (90, 180, 365)
# Smooths rates for short histories, so two purchases in one week do not imply weekly purchases.
_SMOOTHING_DAYS = 30
_REG_PARAM = 0.001


def predict_repeat_purchases(fact: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Return a forecast and a backtest per ``customer_id``, treating null as one customer.

    ``next_probability`` covers the horizon after the latest purchase date and is never null. The
    backtest cutoff is one horizon before that date: ``backtest_probability`` is the prediction as
    of the cutoff and ``bought_again`` is the actual outcome. Both are null for customers whose
    first purchase came after the cutoff.
    """
    histories = materialize(
        _build_customer_histories(
            fact, get_date_range(fact, PURCHASED_AT_COL)[1], horizon_days
        )
    )
    training_jobs = {
        step: partial(_estimate_probability, histories, step) for step in (0, 1)
    }
    probabilities = run_concurrently(fact.sparkSession, training_jobs)
    return histories.select(
        "customer_id",
        F.col("outcome_1").alias("bought_again"),
        probabilities[1].alias("backtest_probability"),
        probabilities[0].alias("next_probability"),
    )


def _build_customer_histories(
    fact: DataFrame, latest_date: date | None, horizon_days: int
) -> DataFrame:
    """Build customer features and next-horizon purchase labels as of 0, 1 and 2 horizons ago."""
    days_ago = F.datediff(
        F.lit(latest_date).cast("date"), F.col(PURCHASED_AT_COL).cast("date")
    )
    purchases = fact.select("customer_id", days_ago.alias("days_ago")).distinct()
    aggs = []
    for step in range(3):
        age_days = F.col("days_ago") - step * horizon_days
        is_customer = F.max(age_days) >= 0
        label = F.bool_or(age_days.between(-horizon_days, -1))
        aggs += [
            F.when(
                is_customer, _aggregate_features(F.when(age_days >= 0, age_days))
            ).alias(f"features_{step}"),
            F.when(is_customer, label).alias(f"outcome_{step}"),
        ]
    return purchases.groupBy("customer_id").agg(*aggs)


def _aggregate_features(age_days: Column) -> Column:
    """Aggregate the days since each of a customer's purchase dates into a feature array."""
    recency = F.min(age_days)
    tenure = F.max(age_days)
    repeat_count = F.count(age_days) - 1
    yearly_rate = 365 * repeat_count / (tenure + _SMOOTHING_DAYS)
    overdue_ratio = recency * repeat_count / (tenure - recency + _SMOOTHING_DAYS)
    recent_counts = (F.count_if(age_days < days) for days in _RECENT_DAYS)
    raw_features = (
        recency,
        tenure,
        repeat_count,
        yearly_rate,
        overdue_ratio,
        *recent_counts,
    )
    return F.array(recency / 365, *map(F.log1p, raw_features))


def _estimate_probability(histories: DataFrame, step: int) -> Column:
    """Estimate the repeat-purchase probability as of `step` horizons ago.

    Falls back to the Laplace-smoothed base rate unless the training data contains both classes.
    """
    training = histories.dropna(subset=f"outcome_{step + 1}").select(
        array_to_vector(F.col(f"features_{step + 1}")).alias("features"),
        F.col(f"outcome_{step + 1}").cast("double").alias("label"),
    )
    features = F.col(f"features_{step}")
    num_rows, num_positives = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_rows):
        return F.when(features.isNotNull(), (num_positives + 1) / (num_rows + 2))
    model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(training)
    weights = model.coefficients.toArray().tolist()
    terms = (features[i] * weight for i, weight in enumerate(weights))
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
