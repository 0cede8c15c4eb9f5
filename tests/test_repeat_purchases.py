from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df
from tillroll.models.repeat_purchases import predict_repeat_purchases
from tillroll.queries.predictions import repeat_purchase_model
from tillroll.sources.schemas import PURCHASED_AT_COL


def predict(spark, purchases):
    rows = [
        (customer_id, datetime(2024, 3, 1) - timedelta(days=days_ago))
        for customer_id, days_ago in purchases
    ]
    fact_df = create_df(
        spark, f"customer_id string, {PURCHASED_AT_COL} timestamp_ntz", rows
    )
    return predict_repeat_purchases(fact_df)


def test_scores_all_customers_without_training_data(spark):
    purchases = [(None, 180), (None, 179), ("lapsed", 200), ("new", 0)]
    result = predict(spark, purchases).collect()
    expected = [(None, True, 0.5), ("lapsed", False, 0.5), ("new", None, None)]
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 <= row.next_probability <= 1 for row in result)
    assert predict(spark, []).isEmpty()


def test_backtest_does_not_leak_data_after_cutoff(spark):
    rng = Random(4)
    past_purchases = [
        (str(rng.randrange(80)), rng.randrange(180, 900)) for _ in range(200)
    ]

    def run_backtest(holdout_purchases):
        rows = (
            predict(spark, past_purchases + holdout_purchases)
            .dropna()
            .orderBy("customer_id")
            .collect()
        )
        return [row.backtest_probability for row in rows]

    assert run_backtest([("new", 0)]) == pytest.approx(
        run_backtest([(str(n), n) for n in range(40)])
    )


def test_backtest_beats_best_constant_baseline(spark, sample_data):
    predictions = (
        repeat_purchase_model(spark, sample_data / "sf0.1").dropna().toPandas()
    )
    labels = predictions.bought_again.to_numpy(bool)
    probabilities = predictions.backtest_probability
    auc = (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    relative_brier_score = np.mean((probabilities - labels) ** 2) / labels.var()
    assert auc >= 0.8 and relative_brier_score <= 0.95, (auc, relative_brier_score)
