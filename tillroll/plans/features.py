"""Derived feature columns for analysing cleaned sales."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.functions.money import convert, revenue
from tillroll.functions.times import elapsed_days, is_weekend, month_name
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.schemas import DELIVERED_AT_COL, PURCHASED_AT_COL


class Feature(NamedTuple):
    """A derived column, defined by a function and the names of its input columns or features."""

    derive: Callable[..., Column]
    inputs: list[str]


def feature_definitions(
    settings: SalesSettings = DEFAULT_SETTINGS,
) -> dict[str, Feature]:
    """Return all feature definitions by name, in fact table column order."""
    to_vnd = partial(convert, rate=settings.exchange_rate)
    return {
        "revenue": Feature(revenue, ["price", "freight_value"]),
        "order_year": Feature(F.year, [PURCHASED_AT_COL]),
        "order_month": Feature(F.month, [PURCHASED_AT_COL]),
        "order_day": Feature(F.dayofmonth, [PURCHASED_AT_COL]),
        "order_dayofweek": Feature(F.weekday, [PURCHASED_AT_COL]),
        "order_week": Feature(F.weekofyear, [PURCHASED_AT_COL]),
        "month_name": Feature(month_name, [PURCHASED_AT_COL]),
        "quarter": Feature(F.quarter, [PURCHASED_AT_COL]),
        "season": Feature(settings.seasons.label, ["order_month"]),
        "vn_season": Feature(settings.retail_seasons.label, ["order_month"]),
        "price_segment": Feature(settings.price_segments.label, ["price"]),
        "price_vnd": Feature(to_vnd, ["price"]),
        "revenue_vnd": Feature(to_vnd, ["revenue"]),
        "delivery_days": Feature(elapsed_days, [PURCHASED_AT_COL, DELIVERED_AT_COL]),
        "delivery_category": Feature(settings.delivery_speeds.label, ["delivery_days"]),
        "satisfaction": Feature(settings.satisfaction_levels.label, ["review_score"]),
        "product_size": Feature(settings.product_sizes.label, ["product_weight_g"]),
        "is_weekend": Feature(is_weekend, [PURCHASED_AT_COL]),
        "installment_category": Feature(
            settings.installment_terms.label, ["payment_installments"]
        ),
    }


def source_columns(names: Iterable[str]) -> set[str]:
    """Resolve the given fact columns to the cleaned source columns they depend on."""
    definitions = feature_definitions()
    columns = set(names)
    while derived := columns & definitions.keys():
        columns = (columns - derived).union(
            *(definitions[name].inputs for name in derived)
        )
    return columns


def add_features(
    df: DataFrame,
    settings: SalesSettings = DEFAULT_SETTINGS,
    names: Iterable[str] | None = None,
) -> DataFrame:
    """Add all features, or only those in `names`, to any DataFrame that has their input columns."""
    definitions = feature_definitions(settings)

    def resolve_column(name: str) -> Column:
        if name not in definitions:
            return as_column(name)
        derive, inputs = definitions[name]
        return derive(*map(resolve_column, inputs))

    feature_names = (
        definitions
        if names is None
        else [name for name in names if name in definitions]
    )
    return df.withColumns({name: resolve_column(name) for name in feature_names})
