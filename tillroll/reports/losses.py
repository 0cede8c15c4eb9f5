"""Reports on data lost to strict cleaning, to help decide whether to fix a source or change a setting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import percent, revenue, total_amount
from tillroll.functions.times import parse_time
from tillroll.operators.cleaning import Bounds
from tillroll.operators.joins import attach, union_all
from tillroll.operators.quantiles import exact_quantiles
from tillroll.plans.catalogue import translate_categories
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.schemas import CATEGORY_COL, DELIVERED_AT_COL, PURCHASED_AT_COL
from tillroll.sources.tables import SalesSources

# Columns expected to contain timestamp strings, by source table.
TIME_COLUMNS = {
    "order_items": ("shipping_limit_date",),
    "shop_orders": (PURCHASED_AT_COL, DELIVERED_AT_COL),
    "reviews": ("review_creation_date",),
}

# Fractions of rows that analysts commonly trim from each tail of the price distribution.
DEFAULT_TAIL_FRACTIONS = (0.0, 0.001, 0.005, 0.01, 0.025, 0.05)


def trim_sensitivity(
    eligible_sales: DataFrame, tail_fractions: Sequence[float] = DEFAULT_TAIL_FRACTIONS
) -> DataFrame:
    """Compute the price bounds and retained rows and revenue for each fraction trimmed from both tails."""
    quantiles = exact_quantiles(
        eligible_sales,
        "price",
        [*tail_fractions, *(1 - tail for tail in tail_fractions)],
    )

    def build_scenario(tail_fraction: float, bounds: Bounds) -> Column:
        in_bounds = bounds.contain("price")
        retained_revenue = total_amount(F.when(in_bounds, revenue()))
        return F.struct(
            F.lit(float(tail_fraction)).alias("tail_share"),
            *(bound.alias(name) for name, bound in bounds.as_columns().items()),
            F.count_if(in_bounds).alias("kept_rows"),
            retained_revenue.alias("kept_revenue"),
            percent(retained_revenue, total_amount(revenue())).alias(
                "kept_revenue_pct"
            ),
        )

    scenarios = map(
        build_scenario,
        tail_fractions,
        map(Bounds, quantiles, quantiles[len(tail_fractions) :]),
    )
    return eligible_sales.agg(F.array(*scenarios).alias("outcomes")).select(
        F.inline("outcomes")
    )


def time_text_faults(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and unparseable timestamps in `TIME_COLUMNS` by format pattern (``shape``).

    The pattern replaces each digit with 9 and each run of letters with A, so a bad upstream format
    appears as a single row with an example value. Null values have a null pattern.
    """
    raw_timestamps = union_all(
        tables[name]
        .unpivot([], list(columns), "column_name", "text")
        .withColumn("source_name", F.lit(name))
        for name, columns in TIME_COLUMNS.items()
    )
    format_pattern = F.regexp_replace(
        F.regexp_replace("text", r"\p{L}+", "A"), "[0-9]", "9"
    )
    return (
        raw_timestamps.filter(parse_time("text").isNull())
        .groupBy("source_name", "column_name", format_pattern.alias("shape"))
        .agg(F.count("*").alias("row_count"), F.min("text").alias("example"))
    )


def respelling_losses(
    sources: SalesSources, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise distinct items excluded due to case or surrounding spaces, by spelling variant.

    ``category`` and ``order_status`` hold the mismatched variant, or null for an exact match.
    """
    products = translate_categories(sources.products, sources.category_translation)
    categories = _match_spelling_variants(
        products, "product_id", CATEGORY_COL, settings.categories
    )
    statuses = _match_spelling_variants(
        sources.shop_orders, "order_id", "order_status", [settings.status]
    )
    items = attach(sources.order_items, categories, "product_id", "inner")
    excluded_items = attach(items, statuses, "order_id", "inner").filter(
        F.isnotnull(CATEGORY_COL) | F.isnotnull("order_status")
    )
    return (
        excluded_items.distinct()
        .groupBy(F.col(CATEGORY_COL).alias("category"), "order_status")
        .agg(F.count("*").alias("item_rows"), total_amount(revenue()).alias("revenue"))
    )


def _match_spelling_variants(
    df: DataFrame, key: str, column: str, allowed_values: Sequence[str] | None
) -> DataFrame:
    """Return the keys that match an allowed value, ignoring case and surrounding spaces.

    `column` is null if the key has an exact match, and otherwise holds the variant that sorts first.
    """
    value = F.col(column)
    if allowed_values is None:
        is_exact_match = is_normalised_match = value.isNotNull()
    else:
        is_exact_match = value.isin(list(allowed_values))
        is_normalised_match = F.lower(F.trim(value)).isin(
            [name.strip(" ").lower() for name in allowed_values]
        )
    variant = F.when(~F.bool_or(is_exact_match), F.min(value))
    return df.filter(is_normalised_match).groupBy(key).agg(variant.alias(column))
