"""Test that each estimate is within its documented error bound of the exact result."""

import pytest

from tests.support import collect_rows, run_sql, create_sales_sources
from tillroll.queries import approximations
from tillroll.queries.definitions import load_sql_definition
from tillroll.reports.estimates import (
    best_sellers,
    monthly_customer_sketches,
    rolling_customers,
)


@pytest.fixture(params=["messy", "sample"])
def data_dir(request, messy_dir, sample_data):
    return messy_dir if request.param == "messy" else sample_data / "sf0.1"


def query_exact_results(data_dir, columns, definition):
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({load_sql_definition(definition)})"
    )[1]


def assert_near_in_rank(estimate, quantile, prices):
    assert (
        sum(price < estimate for price in prices)
        <= (quantile + 0.001) * len(prices) + 1
    )
    assert (
        sum(price <= estimate for price in prices)
        >= (quantile - 0.001) * len(prices) - 1
    )


def near_count(ids):
    return pytest.approx(len(set(ids) - {None}), rel=0.05, abs=2)


def test_price_quantiles(spark, data_dir):
    prices = [
        p
        for (p,) in query_exact_results(data_dir, "price", "shared/item_rows")
        if p is not None
    ]
    estimates = approximations.approx_price_bounds(spark, data_dir).collect()
    assert [name for name, _, _ in estimates] == ["p01", "p50", "p99"]
    for name, count, estimate in estimates:
        assert count == len(prices)
        assert_near_in_rank(estimate, int(name[1:]) / 100, prices)


def test_trimming_is_exact_given_estimated_bounds(spark, data_dir):
    columns = "product_category_name_english, price, price + freight_value"
    input_rows = query_exact_results(data_dir, columns, "drop_duplicates")
    summary = approximations.approx_trimmed_summary(spark, data_dir).collect()
    ((lower, upper),) = {(row.lower_bound, row.upper_bound) for row in summary}
    for bound, quantile in ((lower, 0.01), (upper, 0.99)):
        assert_near_in_rank(bound, quantile, [price for _, price, _ in input_rows])
    assert sum(row.input_rows for row in summary) == len(input_rows)
    for row in summary:
        revenues = [
            r or 0
            for c, p, r in input_rows
            if c == row.category and lower <= p <= upper
        ]
        assert (row.kept_rows, row.total_revenue) == (
            len(revenues),
            pytest.approx(sum(revenues)),
        )


def test_distinct_counts(spark, data_dir):
    fact_rows = query_exact_results(
        data_dir, "category, order_id, customer_id, product_id", "shared/reported_fact"
    )
    estimates = approximations.approx_distinct_counts(spark, data_dir).collect()
    assert {row.category for row in estimates} == {
        "ALL",
        *(values[0] for values in fact_rows),
    }
    for category, row_count, *counts in estimates:
        ids = [values[1:] for values in fact_rows if category in ("ALL", values[0])]
        assert (row_count, *counts) == (len(ids), *map(near_count, zip(*ids)))


def test_rolling_customers(spark, data_dir):
    columns = "order_year * 12 + order_month, customer_id, order_status"
    orders = query_exact_results(data_dir, columns, "shared/order_features")
    sales = [
        (m, customer)
        for m, customer, status in orders
        if m and customer and status == "delivered"
    ]
    estimates = approximations.approx_rolling_customers(spark, data_dir).collect()
    assert len(estimates) == len({month for month, _ in sales})
    for month_start, order_rows, *counts in estimates:
        month_index = month_start.year * 12 + month_start.month
        windows = [
            [c for month, c in sales if 0 <= month_index - month < n]
            for n in (1, 12, month_index)
        ]
        assert (order_rows, *counts) == (len(windows[0]), *map(near_count, windows))


def test_new_customer_sketches_merge_with_existing_sketches(spark):
    old_df, new_df = (
        monthly_customer_sketches(
            create_sales_sources(spark, shop_orders=orders).shop_orders
        )
        for orders in ([{}], [{}, {"customer_id": "newcomer"}])
    )
    assert collect_rows(
        rolling_customers(old_df.union(new_df)).drop("month_start")
    ) == [(3, 2, 2, 2)]


def test_best_sellers(spark, data_dir):
    counts = dict(
        run_sql(data_dir, "SELECT product_id, count(*) FROM order_items GROUP BY 1")[1]
    )
    counts.pop(None)
    row_count = sum(counts.values())
    estimates = approximations.approx_best_sellers(spark, data_dir).collect()
    heavy_hitters = {
        product_id for product_id, count in counts.items() if count >= 0.005 * row_count
    }
    assert heavy_hitters <= {row.product_id for row in estimates}
    for product_id, estimate, total_rows in estimates:
        assert counts[product_id] >= 0.004 * row_count
        assert (estimate, total_rows) == (
            pytest.approx(counts[product_id], abs=0.001 * row_count),
            row_count,
        )


@pytest.mark.parametrize("is_hit", ["id < 1000", "id >= 199000", "id % 200 = 0"])
def test_detects_product_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark, is_hit
):
    items = spark.range(200_000).selectExpr(
        f"if({is_hit}, 'hit', string(id)) AS product_id"
    )
    assert collect_rows(best_sellers(items)) == [
        ("hit", pytest.approx(1100, abs=100), 200_000)
    ]
