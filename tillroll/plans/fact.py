"""The sales fact table: one row per distinct item and review, cleaned and enriched with features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import quoted
from tillroll.plans.cleaning import clean_sales
from tillroll.plans.combine import JOINED_COLUMNS
from tillroll.plans.features import add_features, feature_definitions, source_columns
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.tables import SalesSources, read_sources
from tillroll.storage.folders import Location


def fact_columns(sources: SalesSources) -> list[str]:
    """Return all fact table column names: item columns, joined columns and features."""
    return [*sources.order_items.columns, *JOINED_COLUMNS, *feature_definitions()]


def build_fact(
    sources: SalesSources,
    settings: SalesSettings = DEFAULT_SETTINGS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Join, clean and enrich the sources. The result is cheap to read more than once.

    An order's ``payment_value`` is repeated on each of its rows, so do not sum it.

    Args:
        columns: Build only these columns. Returns the same rows, but shuffles and stores less data.
    """
    if columns is None:
        return add_features(clean_sales(sources, settings), settings)
    cleaned_df = clean_sales(sources, settings, source_columns(columns))
    return add_features(cleaned_df, settings, columns).selectExpr(*map(quoted, columns))


def load_fact(spark: SparkSession, data_dir: Location, *columns: str) -> DataFrame:
    """Build the default fact table from a Parquet directory, optionally limited to `columns`."""
    return build_fact(read_sources(spark, data_dir), columns=columns or None)
