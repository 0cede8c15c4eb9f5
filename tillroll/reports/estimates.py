"""Approximate reports built on small mergeable sketches, for when exact results are too expensive.

Only sketches are shuffled, never raw IDs or prices. No other report falls back to these
approximations automatically.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import revenue, total, total_amount
from tillroll.functions.times import month_index
from tillroll.operators.cleaning import Bounds, drop_nulls
from tillroll.operators.quantiles import approx_quantiles
from tillroll.plans.orders import filter_dated_sales
from tillroll.reports import measures
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings

RANK_ERROR = 0.001

# 2 ** 14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14
# A frequent-items sketch that tracks k items overcounts by at most 3.5 / k of all rows.
_FREQUENT_ITEMS_ERROR = 3.5


def _id_sketch(column: str) -> Column:
    # Hash first because the HLL sketch ignores empty strings, which are valid IDs here.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_PRECISION
    )


def price_quantiles(items: DataFrame, rank_error: float = RANK_ERROR) -> DataFrame:
    """Estimate the 1st, 50th and 99th price percentiles, each within `rank_error` * n ranks."""
    percentiles = (1, 50, 99)
    estimates = approx_quantiles("price", [p / 100 for p in percentiles], rank_error)
    summary = items.agg(
        F.count("price").alias("value_count"), estimates.alias("prices")
    )
    percentile_cols = (
        F.col("prices")[i].alias(f"p{p:02d}") for i, p in enumerate(percentiles)
    )
    return (
        summary.select("value_count", *percentile_cols)
        .unpivot("value_count", None, "quantile_name", "price")
        .select("quantile_name", "value_count", "price")
    )


def trimmed_summary(eligible_sales: DataFrame, bounds: Bounds) -> DataFrame:
    """Compute each category's input row count, and its row count and revenue within the price bounds."""
    in_bounds = bounds.contain("price")
    return eligible_sales.groupBy(measures.category()).agg(
        F.count("*").alias("input_rows"),
        *(bound.alias(name) for name, bound in bounds.as_columns().items()),
        F.count_if(in_bounds).alias("kept_rows"),
        total_amount(F.when(in_bounds, revenue())).alias("total_revenue"),
    )


def distinct_counts(fact: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and products per category, plus an ``ALL`` total row."""
    id_cols = {
        "orders": "order_id",
        "customers": "customer_id",
        "products": "product_id",
    }
    category_sketches = fact.groupBy(measures.category()).agg(
        measures.row_count(),
        *(_id_sketch(column).alias(name) for name, column in id_cols.items()),
    )
    overall_sketches = category_sketches.agg(
        F.lit("ALL").alias("category"),
        total("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in id_cols),
    )
    sketches = category_sketches.unionByName(overall_sketches)
    return sketches.withColumns({name: F.hll_sketch_estimate(name) for name in id_cols})


def monthly_customer_sketches(
    orders: DataFrame, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count delivered order rows and build an HLL sketch of their customer IDs per purchase month."""
    sales = drop_nulls(filter_dated_sales(orders, settings), ["customer_id"])
    return sales.groupBy(measures.purchase_month()).agg(
        F.count("*").alias("order_rows"), _id_sketch("customer_id").alias("customers")
    )


def rolling_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct customers from sketches alone.

    Sketches for the same month are merged, so sketches of new orders can be appended incrementally.
    """
    monthly_sketches = sketches.groupBy("month_start").agg(
        F.sum("order_rows").alias("order_rows"),
        F.hll_union_agg("customers").alias("customers"),
    )
    month_window = Window.orderBy(month_index("month_start"))

    def estimate_customers(start_offset: int) -> Column:
        merged = F.hll_union_agg("customers").over(
            month_window.rangeBetween(start_offset, 0)
        )
        return F.hll_sketch_estimate(merged)

    return monthly_sketches.select(
        "month_start",
        "order_rows",
        estimate_customers(0).alias("month_customers"),
        estimate_customers(-11).alias("trailing_customers"),
        estimate_customers(Window.unboundedPreceding).alias("total_customers"),
    )


def best_sellers(
    items: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the products that account for at least `min_share` of item rows with a product ID.

    Counts are never underestimated, and are overestimated by at most `error` times the total row
    count. There are therefore no false negatives, and no product with a share below
    `min_share` - `error` is reported.
    """
    if not 0 < error < min_share:
        raise ValueError(f"error must lie between 0 and min_share, got {error}")
    num_candidates = math.ceil(1 / (min_share - error))
    max_items_tracked = max(num_candidates, math.ceil(_FREQUENT_ITEMS_ERROR / error))
    summary = drop_nulls(items, ["product_id"]).selectExpr(
        f"approx_top_k(product_id, {num_candidates}, {max_items_tracked}) AS top",
        "count(*) AS total_rows",
    )
    top_products = summary.select(
        F.inline("top").alias("product_id", "estimated_rows"), "total_rows"
    )
    return top_products.filter(
        F.col("estimated_rows") >= F.col("total_rows") * min_share
    )
