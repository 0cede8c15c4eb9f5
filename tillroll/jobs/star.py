"""Star schema for BI tools: a sales fact table with date, product and customer dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import total, total_amount
from tillroll.operators.calendar import get_date_range, explode_days
from tillroll.operators.joins import union_all
from tillroll.plans.features import add_features
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.schemas import (
    CATEGORY_COL,
    PRODUCT_MEASURES,
    PURCHASED_AT_COL,
    SCHEMAS,
)
from tillroll.sources.tables import write_tables
from tillroll.storage.folders import Location
from tillroll.storage.scratch import ZSTD_WRITE_OPTIONS

DIMENSION_KEYS = {
    "dates": "date_key",
    "products": "product_key",
    "customers": "customer_key",
}

_DATE_COLUMNS = (
    "order_year",
    "quarter",
    "order_month",
    "month_name",
    "order_week",
    "order_day",
    "order_dayofweek",
    "is_weekend",
    "season",
    "vn_season",
)
_PRODUCT_COLUMNS = ("product_id", CATEGORY_COL, *PRODUCT_MEASURES, "product_size")
_CUSTOMER_COLUMNS = tuple(SCHEMAS["shop_customers"].names)


def _surrogate_key(columns: Sequence[str]) -> Column:
    """Hash the dimension attributes, since one ID may map to several products or addresses.

    The key is deterministic across exports and can be added to the sales table without a join.
    """
    return F.md5(F.to_json(F.struct(*columns)))


def build_star_schema(
    fact: DataFrame, settings: SalesSettings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Split `fact` into a star schema that reproduces it exactly when joined on `DIMENSION_KEYS`.

    The date dimension covers every day from the first to the last purchase, as time series charts
    require.
    """
    key_exprs = {
        "date_key": F.to_date(PURCHASED_AT_COL),
        "product_key": _surrogate_key(_PRODUCT_COLUMNS),
        "customer_key": _surrogate_key(_CUSTOMER_COLUMNS),
    }

    def build_dimension(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
        return df.select(key_exprs[key].alias(key), *columns)

    dates = fact.sparkSession.range(1).select(
        explode_days(*get_date_range(fact, PURCHASED_AT_COL)).alias(PURCHASED_AT_COL)
    )
    products = fact.select(*_PRODUCT_COLUMNS).distinct()
    customers = fact.select(*_CUSTOMER_COLUMNS).distinct()
    return {
        "sales": fact.withColumns(key_exprs).drop(
            *_DATE_COLUMNS, *_PRODUCT_COLUMNS, *_CUSTOMER_COLUMNS
        ),
        "dates": build_dimension(
            add_features(dates, settings, _DATE_COLUMNS), "date_key", _DATE_COLUMNS
        ),
        "products": build_dimension(products, "product_key", _PRODUCT_COLUMNS),
        "customers": build_dimension(customers, "customer_key", _CUSTOMER_COLUMNS),
    }


def publish_star_schema(
    fact: DataFrame, output_dir: Location, settings: SalesSettings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Write the four star schema tables under `output_dir` and read them back."""
    return write_tables(
        fact.sparkSession,
        build_star_schema(fact, settings),
        output_dir,
        ZSTD_WRITE_OPTIONS,
    )


def validate_star_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count and the sales rows and revenue that join to it.

    A valid star schema has no duplicate keys, no orphaned sales rows and matching revenue totals.
    """
    sales = tables["sales"]

    def check_dimension(name: str, key: str) -> DataFrame:
        dimension_rows = tables[name].selectExpr(key, "1 AS member")
        sales_rows = sales.selectExpr(key, "1 AS sale", "revenue")
        grouped = union_all([dimension_rows, sales_rows]).groupBy(key)
        key_counts = grouped.agg(
            F.count("member").alias("members"),
            F.count("sale").alias("sales"),
            total_amount("revenue").alias("revenue"),
        )
        return key_counts.agg(
            F.lit(name).alias("table_name"),
            total("members").alias("row_count"),
            F.expr("count_if(members > 1) AS repeated_keys"),
            total(F.expr("if(members = 0, sales, 0)")).alias("orphan_rows"),
            total(F.expr("members * sales")).alias("sales_rows"),
            total_amount(F.expr("members * revenue")).alias("revenue"),
        )

    sales_summary = sales.agg(
        F.lit("sales").alias("table_name"),
        F.count("*").alias("row_count"),
        F.count("*").alias("sales_rows"),
        total_amount("revenue").alias("revenue"),
    )
    return union_all(
        [
            *(check_dimension(name, key) for name, key in DIMENSION_KEYS.items()),
            sales_summary,
        ]
    )
