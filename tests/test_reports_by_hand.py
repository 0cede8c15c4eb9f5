"""Test reports against small datasets with hand-calculated expected values."""

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, create_df, row, create_sales_sources, table
from tillroll.reports import customers, losses, orders, source_audits, trends
from tillroll.sources.schemas import CATEGORY_COL, ITEM_COLUMNS, PURCHASED_AT_COL

DECEMBER, JANUARY, FEBRUARY, MARCH = date(2020, 12, 1), *(
    date(2021, n, 1) for n in (1, 2, 3)
)


@pytest.fixture(scope="module")
def fact(spark):
    """Sales with a December tie, a cross-year ISO week, no February rows and zero March revenue."""
    rows = [
        ("o1", "p1", "x", "a", datetime(2020, 12, 31), 100.0, 5.0, 0),
        ("o1", "p2", "x", "b", datetime(2020, 12, 31), 100.0, 5.0, 0),
        ("o2", "p1", "x", "a", datetime(2021, 1, 2), 25.0, 1.0, 1),
        ("o2", "p1", "x", "a", datetime(2021, 1, 2), 25.0, 3.0, 1),
        ("o3", "p1", "y", "a", datetime(2021, 3, 1), 0.0, 4.0, 0),
    ]
    schema = (
        f"order_id string, product_id string, customer_id string, {CATEGORY_COL} string,"
        f" {PURCHASED_AT_COL} timestamp_ntz, revenue double, review_score double, is_weekend int"
    )
    sales_df = create_df(spark, schema, rows)
    return sales_df.selectExpr(
        "*", *(f"1 AS {name}" for name in {*ITEM_COLUMNS} - {*sales_df.columns})
    )


def test_month_over_month_fills_missing_months_and_handles_zero_baseline(fact):
    expected = [
        (DECEMBER, 200, None, None, None),
        (JANUARY, 50, -150, -75.0, None),
        (FEBRUARY, 0, -50, -100.0, None),
        (MARCH, 0, 0, None, None),
    ]
    assert_same_rows(trends.month_over_month(fact), expected)


def test_category_ranking_handles_ties_and_missing_months(fact):
    expected = [
        (DECEMBER, "a", 100, 1, 50.0, None),
        (DECEMBER, "b", 100, 1, 50.0, None),
        (JANUARY, "a", 50, 1, 100.0, 1),
        (MARCH, "a", 0, 1, None, None),
    ]
    assert_same_rows(trends.rank_categories_by_month(fact), expected)


def test_seasonality_baseline_includes_all_months_in_range(fact):
    expected = [("a", 12, 1, 100.0, 8 / 3), ("a", 1, 1, 50.0, 4 / 3)]
    expected += [("a", month, 1, 0.0, 0.0) for month in (2, 3)]
    assert_same_rows(
        trends.compute_seasonality_profile(fact).filter("category = 'a'"), expected
    )


def test_weekly_trend_does_not_split_iso_week_at_year_boundary(fact):
    expected = [
        (date(2020, 12, 28), 2020, 53, 2, 250.0, 50.0, 3.5),
        (MARCH, 2021, 9, 1, 0.0, 0.0, 4.0),
    ]
    assert_same_rows(trends.compute_weekly_trend(fact), expected)


def test_rolling_revenue_includes_days_without_sales(fact):
    daily_rows = trends.daily_rolling_revenue(fact).filter("category = 'a'").collect()
    totals_by_date = {day.order_date: day[2:] for day in daily_rows}
    assert len(totals_by_date) == 61
    expected = [(50, 150, 150, 50), (0, 150, 150, 50), (0, 50, 150, 50), (0, 0, 50, 50)]
    assert [totals_by_date[date(2021, 1, day)] for day in (2, 6, 7, 28)] == expected


def test_cohorts_are_assigned_by_first_purchase_month(fact):
    expected = [
        (DECEMBER, 0, 1, 1, 100.0, 200.0),
        (DECEMBER, 1, 1, 1, 100.0, 50.0),
        (MARCH, 0, 1, 1, 100.0, 0.0),
    ]
    assert_same_rows(customers.cohort_retention(fact), expected)


def test_rfm_scores_higher_ranked_of_two_customers_as_three(fact):
    expected = [("x", 58, 2, 250, 1, 3, 3), ("y", 0, 1, 0, 3, 1, 1)]
    assert_same_rows(customers.rfm_scores(fact), expected)


def test_order_totals_count_item_with_multiple_reviews_once(fact):
    expected = [
        ("o1", "x", "a", 2, 2, 200.0, 5.0),
        ("o2", "x", "a", 1, 1, 25.0, 2.0),
        ("o3", "y", "a", 1, 1, 0.0, 4.0),
    ]
    assert_same_rows(orders.order_level_sales(fact).drop("purchased_at"), expected)


def test_payments_are_reconciled_in_exact_cents(spark):
    items = [
        row("order_items", order_id=key, price=0.1, freight_value=0.2)
        for key in "aabcd"
    ]
    amounts = [
        ("a", 0.15),
        ("a", 0.15),
        ("b", 0.31),
        ("c", None),
        ("e", 1.0),
        (None, 1.0),
    ]
    payments = [
        row("payments", order_id=key, payment_value=value) for key, value in amounts
    ]
    reconciled_df = source_audits.reconcile_payments(
        table(spark, "order_items", items), table(spark, "payments", payments)
    )
    statuses = ["matched", "overpaid", "underpaid", "no_payments", "no_items"]
    assert_same_rows(reconciled_df.select("order_id", "status"), zip("abcde", statuses))


def test_column_profile_counts_code_points_for_string_columns_only(spark):
    df = create_df(
        spark, "s string, n int, e string", [("é🙂", 1, None)] * 2 + [(None, 2, None)]
    )
    expected = [
        ("t", "s", 3, 1, 1, 4),
        ("t", "n", 3, 0, 2, None),
        ("t", "e", 3, 3, 0, 0),
    ]
    assert_same_rows(source_audits.profile_columns({"t": df}), expected)


def test_source_audits_distinguish_duplicates_conflicts_orphans_and_nulls(spark):
    invalid_items = [
        {"order_id": None, "price": None},
        {"order_id": "unknown", "price": -1.0},
    ]
    tables = create_sales_sources(
        spark, order_items=[{}, {}, {"price": 0.0}, *invalid_items]
    ).by_name()
    key_audit_df = source_audits.audit_keys(tables).filter(
        "source_name = 'order_items'"
    )
    assert_same_rows(key_audit_df, [("order_items", 5, 1, 1, 1, 1, 3)])
    orphan_audit_df = source_audits.audit_orphan_keys(tables).filter("orphan_rows > 0")
    assert_same_rows(orphan_audit_df, [("order_items", "shop_orders", 5, 1, 1, 1)])
    price_profile_df = source_audits.profile_measures(tables).filter(
        "column_name = 'price'"
    )
    assert_same_rows(
        price_profile_df, [("order_items", "price", 5, 1, 20.0, 2, -1.0, 40.0)]
    )


def test_trimming_at_quartiles_keeps_interquartile_range(spark):
    sales_df = create_df(
        spark, "price double, freight_value double", [(10.0 * n, 0.0) for n in range(5)]
    )
    expected = [(0.0, 0.0, 40.0, 5, 100.0, 100.0), (0.25, 10.0, 30.0, 3, 60.0, 60.0)]
    assert_same_rows(losses.trim_sensitivity(sales_df, [0, 0.25]), expected)


def test_losses_are_grouped_by_spelling_variant_and_timestamp_pattern(spark):
    sources = create_sales_sources(
        spark,
        shop_orders=[{}, {"order_id": "o2", "order_status": "Delivered "}],
        order_items=[{}, {"order_id": "o2"}, {"order_id": "o2"}],
        reviews=[
            {"review_creation_date": text} for text in ("3 May 2023", "1 June 2023")
        ],
    )
    assert_same_rows(losses.respelling_losses(sources), [(None, "Delivered ", 1, 45.0)])
    expected = [("reviews", "review_creation_date", "9 A 9999", 2, "1 June 2023")]
    assert_same_rows(losses.time_text_faults(sources.by_name()), expected)
