"""Test that queries on empty tables return empty results or zeros instead of failing."""

import pytest

from tests.support import save_tables
from tillroll.cli import named_queries
from tillroll.sources.schemas import SCHEMAS

# Expected row counts for the queries that inspect their input while building the plan.
EXPECTED_ROWS = {
    "cleaning_audit": 5,
    "numeric_column_statistics": 13,
    "month_over_month": 0,
    "daily_rolling_revenue": 0,
    "rfm_scores": 0,
    "rfm_clusters": 0,
    "dashboard_cube": 0,
    "product_bundles": 0,
    "upsert_order_updates": 0,
    "approx_distinct_counts": 1,
    "approx_price_bounds": 3,
    "learned_score_imputation": 0,
    "poor_review_from_text": 0,
    "delivery_days_model": 0,
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_on_empty_tables(spark, tmp_path, name):
    data_dir = save_tables(tmp_path, dict.fromkeys(SCHEMAS, []))
    assert len(named_queries()[name](spark, data_dir).collect()) == EXPECTED_ROWS[name]
