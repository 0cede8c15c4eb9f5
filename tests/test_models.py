"""Test that each model beats a simple baseline on held-out data and handles dirty input."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    row,
    collect_rows,
    run_sql,
    table,
    collect_column,
)
from tillroll.models.categories import predict_categories
from tillroll.models.delivery_days import predict_delivery_days
from tillroll.models.forecast import forecast_revenue
from tillroll.models.recommendations import recommend_products
from tillroll.models.review_scores import impute_scores
from tillroll.models.review_text import classify_messages
from tillroll.models.segments import segment_customers
from tillroll.queries import predictions
from tillroll.queries.definitions import load_sql_definition
from tillroll.sources.schemas import CATEGORY_COL, PURCHASED_AT_COL
from tillroll.sources.tables import read_tables

RFM_SCHEMA = (
    "customer_id int, recency_days int, frequency bigint, monetary decimal(18,2)"
)


@pytest.fixture
def sample(sample_data):
    return sample_data / "sf0.01"


def monthly_fact(spark, revenues):
    rows = [
        ("a", datetime(2020 + n // 12, n % 12 + 1, 9), revenue)
        for n, revenue in enumerate(revenues)
    ]
    return create_df(
        spark,
        f"{CATEGORY_COL} string, {PURCHASED_AT_COL} timestamp_ntz, revenue double",
        rows,
    )


def test_forecast_beats_historical_mean_baseline(spark, sample):
    forecast = predictions.revenue_forecast(spark, sample).toPandas()
    assert (forecast.groupby(["category", "is_future"]).size() == 3).all()
    assert forecast.actual_revenue.isna().equals(forecast.is_future)
    backtest = forecast[~forecast.is_future]
    baseline_sql = f"""
        SELECT category, sum(revenue) / date_diff('month', min(min(month_start)) OVER (), cut)
        FROM (SELECT *, DATE '{backtest.month_start.min()}' AS cut
              FROM ({load_sql_definition("shared/reported_fact")}))
        WHERE month_start < cut GROUP BY category, cut
    """
    baseline = backtest.category.map(dict(run_sql(sample, baseline_sql)[1]))
    error = (backtest.forecast_revenue - backtest.actual_revenue).abs().sum()
    assert error <= 0.75 * (baseline - backtest.actual_revenue).abs().sum()


def test_forecast_backtest_excludes_holdout_months_from_training(spark):
    fact_df = monthly_fact(spark, [100.0, 200.0, 300.0, 400.0, 500.0, 1.0, None, 1.0])
    backtest = (
        forecast_revenue(fact_df)
        .where("NOT is_future")
        .orderBy("month_start")
        .collect()
    )
    assert [record.actual_revenue for record in backtest] == [1, 0, 1]
    assert [record.forecast_revenue for record in backtest] == pytest.approx(
        [600, 700, 800]
    )


def test_forecast_is_robust_to_outliers(spark):
    revenues = [
        5000.0 if month in (3, 14, 20, 25, 27, 35) else 100.0 for month in range(40)
    ]
    forecast_df = forecast_revenue(monthly_fact(spark, revenues))
    assert collect_column(forecast_df, "forecast_revenue") == [100] * 6


def test_forecast_requires_four_months_and_is_non_negative(spark):
    assert forecast_revenue(monthly_fact(spark, [1.0, 2.0, 3.0])).isEmpty()
    declining_forecast_df = forecast_revenue(
        monthly_fact(spark, [-5.0, 900.0, 500.0, 100.0])
    )
    assert collect_column(declining_forecast_df, "forecast_revenue") == [0] * 6


def test_score_imputation_beats_median_baseline(spark, sample):
    orders = predictions.learned_score_imputation(spark, sample).toPandas().dropna()
    holdout = orders[orders.is_holdout]
    median = orders[~orders.is_holdout].known_score.median()
    error = np.linalg.norm(holdout.known_score - holdout.predicted_score)
    assert error <= 0.95 * np.linalg.norm(holdout.known_score - median)


def test_imputation_returns_one_score_per_order_on_dirty_data(spark, messy_dir):
    expected_sql = f"""
        SELECT order_id, avg(DISTINCT review_score) FILTER (review_score BETWEEN 1 AND 5),
               max(min({PURCHASED_AT_COL})::DATE) OVER () - min({PURCHASED_AT_COL})::DATE < 180
        FROM ({load_sql_definition("parse_timestamps")})
        LEFT JOIN ({load_sql_definition("shared/review_rows")}) USING (order_id)
        WHERE order_status = 'delivered' AND order_id IS NOT NULL AND {PURCHASED_AT_COL} IS NOT NULL
        GROUP BY order_id
    """
    orders = predictions.learned_score_imputation(spark, messy_dir).collect()
    assert_same_rows(
        [order[:3] for order in orders], run_sql(messy_dir, expected_sql)[1]
    )
    for _, known, _, predicted, imputed in orders:
        assert 1 <= predicted <= 5 and imputed == (known or predicted)


def test_holdout_scores_are_excluded_from_training(spark):
    training_order = row(
        "shop_orders", order_id="old", order_purchase_timestamp="2020-01-01 00:00:00"
    )
    orders_df = table(spark, "shop_orders", [training_order, row("shop_orders")])
    reviews_df = table(spark, "reviews", [("old", 2.0, None, None), row("reviews")])
    imputed_df = impute_scores(orders_df, reviews_df, table(spark, "order_items", []))
    assert collect_column(imputed_df, "predicted_score") == [2, 2]


def test_review_classifier_meets_auc_threshold(spark, sample):
    reviews = predictions.poor_review_from_text(spark, sample).toPandas()
    holdout = reviews[reviews.is_holdout & reviews.is_poor.notna()]
    is_poor = holdout.is_poor.astype(bool)
    ranks = holdout.poor_probability.rank()
    auc = (ranks[is_poor].mean() - (is_poor.sum() + 1) / 2) / (~is_poor).sum()
    assert auc >= 0.8


def test_review_classifier_ignores_case_and_surrounding_spaces(spark):
    # Synthetic messages. Their dates are invalid, so none falls in the holdout set.
    labeled = {"große awful mess": 1.0, "lovely": 5.0, "": 1.0, None: 1.0}
    unlabeled = dict.fromkeys(
        ["Große Mess", "  GROSSE MESS ", "?", "lovely " * 5000 + "mess"]
    )
    rows = [
        ("o", score, text, "junk") for text, score in (labeled | unlabeled).items()
    ] * 2
    classified = classify_messages(table(spark, "reviews", rows)).collect()
    poor_probs = {
        review.review_comment_message: review.poor_probability for review in classified
    }
    assert len(classified) == 6 and not any(review.is_holdout for review in classified)
    assert (
        poor_probs["Große Mess"]
        == poor_probs["  GROSSE MESS "]
        > poor_probs["?"]
        > poor_probs["lovely"]
    )
    assert poor_probs["lovely " * 5000 + "mess"] > poor_probs["lovely"]


def test_delivery_model_beats_median_baseline(spark, sample):
    orders = predictions.delivery_days_model(spark, sample).toPandas().dropna()
    holdout = orders[orders.is_holdout]
    median = orders[~orders.is_holdout].delivery_days.median()
    error = (holdout.delivery_days - holdout.predicted_days).abs().mean()
    assert error <= 0.85 * (holdout.delivery_days - median).abs().mean()


def test_delivery_model_returns_one_prediction_per_order_on_dirty_data(
    spark, messy_dir
):
    expected_sql = f"""
        SELECT order_id, purchased, if(seconds >= 0, seconds // 86400, NULL),
               max(purchased::DATE) OVER () - purchased::DATE < 180
        FROM (SELECT order_id, min({PURCHASED_AT_COL}) AS purchased,
                     epoch(min(order_delivered_customer_date) - purchased)::BIGINT AS seconds
              FROM ({load_sql_definition("parse_timestamps")}) GROUP BY order_id)
        WHERE order_id IS NOT NULL AND purchased IS NOT NULL
    """
    orders = predictions.delivery_days_model(spark, messy_dir).collect()
    assert_same_rows(
        [order[:4] for order in orders], run_sql(messy_dir, expected_sql)[1]
    )
    assert all(0 <= order.predicted_days < 100 for order in orders)


def test_holdout_deliveries_are_excluded_from_training(spark):
    training_order = ("old", None, None, "2020-01-01 00:00:00", "2020-01-04 00:00:00")
    orders_df = table(spark, "shop_orders", [training_order, row("shop_orders")])
    predictions_df = predict_delivery_days(
        orders_df, table(spark, "shop_customers", [])
    )
    assert collect_column(predictions_df, "predicted_days") == pytest.approx([3, 3])


def test_segments_are_compact_and_ordered_by_spending(spark, sample):
    customers = (
        predictions.rfm_clusters(spark, sample).toPandas().astype({"monetary": float})
    )
    mean_spend = customers.groupby("segment").monetary.mean()
    assert (
        list(mean_spend.index) == [1, 2, 3, 4, 5] and mean_spend.is_monotonic_decreasing
    )

    features = np.log1p(customers[["frequency", "monetary"]].clip(lower=0))
    features["recency"] = customers.recency_days
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), customers.segment - 1
    ]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_assigns_one_segment_per_distinct_feature_vector(spark, distinct_points):
    amounts = [0] * 300 + [-5] + list(range(1, distinct_points))
    rows = [(n, 3, 1, Decimal(amount)) for n, amount in enumerate(amounts)]
    segments_df = segment_customers(create_df(spark, RFM_SCHEMA, rows)).select(
        "monetary", "segment"
    )
    assert set(collect_rows(segments_df)) == {
        (a, distinct_points - max(a, 0)) for a in amounts
    }


def test_segmentation_warns_when_iteration_limit_is_reached(spark, caplog):
    rows = [(n, n * 7 % 101, n % 13, Decimal(n)) for n in range(200)]
    segment_customers(
        create_df(spark, RFM_SCHEMA, rows), 2, max_starts=1, max_iterations=1
    )
    assert (
        "may not have settled" in caplog.text and "variance unexplained" in caplog.text
    )


def test_category_model_beats_majority_class_baseline(spark, sample):
    products = predictions.missing_category_model(spark, sample).toPandas()
    assert products.product_id.is_unique
    labeled = products.dropna(subset="known_category")
    assert products.predicted_category.isin(labeled.known_category).all()
    baseline_accuracy = labeled.known_category.value_counts(normalize=True).max()
    assert (
        labeled.known_category == labeled.predicted_category
    ).mean() >= baseline_accuracy + 0.15


def test_category_prediction_excludes_own_label(spark):
    similar_products = [
        row("products", product_id=name, product_category_name=name) for name in "ab"
    ]
    invalid_product = ("c", None, None, float("nan"), -3.0, float("inf"))
    predictions_df = predict_categories(
        table(
            spark, "products", [*similar_products, *similar_products, invalid_product]
        )
    )
    assert_same_rows(
        predictions_df, [("a", "a", "b"), ("b", "b", "a"), ("c", None, "a")]
    )
    assert collect_rows(
        predict_categories(table(spark, "products", similar_products[:1]))
    ) == [("a", "a", None)]


def test_recommendations_beat_best_seller_baseline_on_holdout(spark, sample_data):
    items_df, orders_df = read_tables(
        spark, sample_data / "sf0.1", "order_items", "shop_orders"
    )
    is_training = F.col(PURCHASED_AT_COL) < "2023-07"
    purchases_df = items_df.join(orders_df, "order_id").select(
        "customer_id", "product_id", PURCHASED_AT_COL
    )
    holdout_df = purchases_df.where(~is_training).drop(PURCHASED_AT_COL)

    def count_hits(**options):
        recommendations_df = recommend_products(
            items_df, orders_df.where(is_training), **options
        )
        return recommendations_df.join(holdout_df, holdout_df.columns, "semi").count()

    assert count_hits() > count_hits(min_confidence=2)


def test_recommendations_prefer_association_rules_and_exclude_purchased_products(spark):
    baskets = {"o1": "ab", "o2": "aab", "o3": "a", "o4": "z", "void": "q", None: "q"}
    customer_by_order = {"o1": "x", "o2": "x", "o3": "y", "o4": "x", None: "y"}
    items = [
        row("order_items", order_id=o, product_id=p)
        for o, basket in baskets.items()
        for p in basket
    ]
    orders = [
        row("shop_orders", order_id=o, customer_id=c)
        for o, c in customer_by_order.items()
    ] * 2
    orders.append(row("shop_orders", order_id="void", order_status="canceled"))
    recommendations_df = recommend_products(
        table(spark, "order_items", items), table(spark, "shop_orders", orders)
    )
    assert_same_rows(
        recommendations_df,
        [("y", 1, "b", 2 / 3, "bought_together"), ("y", 2, "z", None, "best_seller")],
    )


def test_each_customer_gets_top_n_or_all_unpurchased_products(spark):
    # Single-item orders: customer "collector" has already bought the top 20 of the 30 products.
    purchases = [(f"c{n}", n) for n in range(30)] + [
        ("collector", n) for n in range(20)
    ]
    items = [
        row("order_items", order_id=f"{c} {n}", product_id=f"{n:02}")
        for c, n in purchases
    ]
    orders = [
        row("shop_orders", order_id=f"{c} {n}", customer_id=c) for c, n in purchases
    ]
    recommendations_df = recommend_products(
        table(spark, "order_items", items),
        table(spark, "shop_orders", orders),
        places=25,
    )
    expected = [
        (customer_id, rank, f"{n:02}")
        for customer_id in dict(purchases)
        for rank, n in zip(
            range(1, 26), (n for n in range(30) if (customer_id, n) not in purchases)
        )
    ]
    assert_same_rows(recommendations_df.drop("score", "reason"), expected)


def test_forecast_is_near_zero_for_inactive_category(spark):
    months = [datetime(2021 + offset // 12, offset % 12 + 1, 5) for offset in range(36)]
    rows = [("soap", month, 100.0) for month in months]
    rows += [("oil", month, 100.0) for month in months[:6]]
    fact_df = create_df(
        spark,
        f"{CATEGORY_COL} string, {PURCHASED_AT_COL} timestamp_ntz, revenue double",
        rows,
    )
    forecasts = forecast_revenue(fact_df).where("category = 'oil'").collect()
    assert len(forecasts) == 6 and all(row.forecast_revenue < 5 for row in forecasts)
