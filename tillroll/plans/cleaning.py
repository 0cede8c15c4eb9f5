"""Clean the joined sales rows.

Cleaning runs in two stages, and their order matters. The first applies row-level checks: a row is
*eligible* if it is a sale, has all critical values and is not a duplicate. The second uses
table-wide statistics: price bounds over the eligible rows, then the median review score of the rows
within those bounds.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.functions.money import revenue
from tillroll.operators.cleaning import (
    Bounds,
    fill_missing,
    median,
    quantile_bounds,
    drop_nulls,
)
from tillroll.plans.combine import DuplicatePolicy, combine, with_parsed_timestamps
from tillroll.plans.orders import is_sale
from tillroll.plans.payments import PAYMENT_COLUMNS
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.tables import SalesSources
from tillroll.storage.scratch import ZSTD_WRITE_OPTIONS, materialize


@dataclass(frozen=True)
class CleaningStats:
    """Table-wide statistics used for outlier removal and imputation."""

    price_bounds: Bounds
    median_score: float | None


def filter_complete_sales(
    sales: DataFrame, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Drop rows that are not sales or are missing a critical value."""
    return drop_nulls(sales.filter(is_sale(settings)), settings.critical_columns)


def prefilter_sources(
    sources: SalesSources, settings: SalesSettings = DEFAULT_SETTINGS
) -> SalesSources:
    """Parse order timestamps and drop items and orders that cannot produce a complete sale."""

    def drop_incomplete(df: DataFrame) -> DataFrame:
        critical_columns = [
            name for name in settings.critical_columns if name in df.columns
        ]
        return drop_nulls(df, critical_columns) if critical_columns else df

    orders = with_parsed_timestamps(sources).shop_orders.filter(is_sale(settings))
    return sources.replace(
        order_items=drop_incomplete(sources.order_items),
        shop_orders=drop_incomplete(orders),
    )


def build_complete_sales(
    sources: SalesSources,
    settings: SalesSettings,
    duplicate_policy: DuplicatePolicy,
    *,
    with_payments: bool = True,
) -> DataFrame:
    """Join the sources and return the sales rows that have all critical values."""
    filtered_sources = prefilter_sources(sources, settings)
    sales = combine(
        filtered_sources, settings, duplicate_policy, with_payments=with_payments
    )
    return filter_complete_sales(sales, settings)


def eligible_sales(
    sources: SalesSources,
    settings: SalesSettings = DEFAULT_SETTINGS,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Return the deduplicated, complete sales rows, before outlier removal and imputation.

    Args:
        columns: Keep only these columns and those needed to clean them. Does not affect which rows
            are returned.
    """
    if columns is None:
        return build_complete_sales(sources, settings, DuplicatePolicy.DROP)
    with_payments = not {*columns, *settings.critical_columns}.isdisjoint(
        PAYMENT_COLUMNS
    )
    eligible_df = build_complete_sales(
        sources, settings, DuplicatePolicy.DROP, with_payments=with_payments
    )
    required_columns = (
        {*columns, "price", "freight_value"} if with_payments else {*columns, "price"}
    )
    return eligible_df.drop(
        *(name for name in eligible_df.columns if name not in required_columns)
    )


def compute_cleaning_stats(
    eligible_df: DataFrame, settings: SalesSettings = DEFAULT_SETTINGS
) -> CleaningStats:
    """Compute the price bounds and median review score from the materialized eligible rows.

    Takes a few scans, each reading only one or two columns.
    """
    bounds = quantile_bounds(
        eligible_df, "price", settings.price_quantiles, settings.quantile_error
    )
    if "review_score" not in eligible_df.columns:
        return CleaningStats(bounds, None)
    return CleaningStats(
        bounds, median(eligible_df.filter(bounds.contain("price")), "review_score")
    )


def trim_and_impute(eligible_df: DataFrame, stats: CleaningStats) -> DataFrame:
    """Drop price outliers, then impute missing scores and payments if those columns are present."""
    cleaned_df = eligible_df.filter(stats.price_bounds.contain("price"))
    if "review_score" in eligible_df.columns:
        cleaned_df = fill_missing(cleaned_df, "review_score", stats.median_score)
    if "payment_value" in eligible_df.columns:
        cleaned_df = fill_missing(cleaned_df, "payment_value", revenue())
    return cleaned_df


def clean_sales(
    sources: SalesSources,
    settings: SalesSettings = DEFAULT_SETTINGS,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Run both cleaning stages. The joins run once, eagerly; the result only scans their output."""
    eligible_df = materialize(
        eligible_sales(sources, settings, columns), ZSTD_WRITE_OPTIONS
    )
    return trim_and_impute(eligible_df, compute_cleaning_stats(eligible_df, settings))
