"""Publish the fact table as Parquet, partitioned by purchase month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import total_amount
from tillroll.plans.features import add_features
from tillroll.settings import SalesSettings
from tillroll.sources.schemas import PURCHASED_AT_COL
from tillroll.sources.tables import write_table
from tillroll.storage.folders import Location
from tillroll.storage.scratch import ZSTD_WRITE_OPTIONS

MONTH_PARTITION_COLUMNS = ("order_year", "order_month")


def _rebalance_by_month(fact: DataFrame, settings: SalesSettings | None) -> DataFrame:
    """Rebalance by month to avoid small files. Unlike a repartition, this splits skewed months."""
    rebalanced_df = fact.hint(
        "rebalance", *MONTH_PARTITION_COLUMNS
    ).sortWithinPartitions(*MONTH_PARTITION_COLUMNS)
    if settings is None:
        return rebalanced_df
    return add_features(
        rebalanced_df,
        settings,
        [name for name in fact.columns if name not in MONTH_PARTITION_COLUMNS],
    )


def publish_fact(
    fact: DataFrame, path: Location, settings: SalesSettings | None = None
) -> DataFrame:
    """Overwrite the entire table and read it back.

    Args:
        settings: The settings used to build `fact`. If provided, feature columns are derived after
            rebalancing by month, which keeps them out of the shuffle and sort.
    """
    return write_table(
        _rebalance_by_month(fact, settings),
        path,
        MONTH_PARTITION_COLUMNS,
        write_options=ZSTD_WRITE_OPTIONS,
    )


def overwrite_month_partitions(
    rows: DataFrame, path: Location, settings: SalesSettings | None = None
) -> DataFrame:
    """Like `publish_fact`, but overwrite only the month partitions present in `rows`."""
    rebalanced_df = _rebalance_by_month(rows, settings)
    return write_table(
        rebalanced_df,
        path,
        MONTH_PARTITION_COLUMNS,
        keep_other_partitions=True,
        write_options=ZSTD_WRITE_OPTIONS,
    )


def filter_latest_month(fact: DataFrame) -> DataFrame:
    """Return the rows for the latest month that has data."""
    month = F.struct(*MONTH_PARTITION_COLUMNS)
    return fact.filter(month == fact.agg(F.max(month)).scalar())


def summarize_month_partitions(fact: DataFrame) -> DataFrame:
    """Return the row count, order count, revenue, and first and last purchase time per month."""
    return fact.groupBy(*MONTH_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("orders"),
        total_amount("revenue").alias("revenue"),
        F.min(PURCHASED_AT_COL).alias("first_purchase"),
        F.max(PURCHASED_AT_COL).alias("last_purchase"),
    )
