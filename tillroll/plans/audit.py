"""Sales cleaning with an audit log that accounts for every dropped or imputed row.

A dropped row is attributed to the first rule it fails: not_delivered, missing_critical, duplicate
or price_outlier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import total
from tillroll.operators.cleaning import is_complete
from tillroll.operators.copies import repeat_rows
from tillroll.operators.joins import union_all
from tillroll.plans.cleaning import (
    build_complete_sales,
    compute_cleaning_stats,
    trim_and_impute,
)
from tillroll.plans.combine import (
    COPY_COUNT_COLUMN,
    DuplicatePolicy,
    combine,
    count_joined_rows,
    with_parsed_timestamps,
    with_placeholder_orders,
)
from tillroll.plans.orders import is_sale
from tillroll.session import run_concurrently
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.tables import SalesSources
from tillroll.storage.scratch import ZSTD_WRITE_OPTIONS, materialize

# The only sales columns that `AuditedSales.log` requires.
LOGGED_COLUMNS = ("price", "review_score", "payment_value")


class AuditedSales:
    """Cleaned sales rows and their audit log. The joins run once, at construction.

    Rows that fail the first two rules are counted without building their joined records.
    """

    def __init__(
        self,
        sources: SalesSources,
        settings: SalesSettings = DEFAULT_SETTINGS,
        columns: Sequence[str] | None = None,
    ):
        """Materialize the eligible rows, optionally pruned to `columns` (e.g. `LOGGED_COLUMNS`)."""
        eligible_df = build_complete_sales(sources, settings, DuplicatePolicy.COUNT)
        if columns:
            eligible_df = eligible_df.select(*columns, COPY_COUNT_COLUMN)
        results = run_concurrently(
            eligible_df.sparkSession,
            {
                "eligible": lambda: materialize(eligible_df, ZSTD_WRITE_OPTIONS),
                "joined": lambda: count_joined_rows(sources, settings).first(),
            },
        )
        self._eligible = results["eligible"]
        self._joined = results["joined"]
        self._figures = compute_cleaning_stats(self._eligible, settings)

    def cleaned(self) -> DataFrame:
        """Return the rows that pass all rules, with missing values imputed."""
        return trim_and_impute(self._eligible.drop(COPY_COUNT_COLUMN), self._figures)

    def log(self) -> DataFrame:
        """Return the affected row count per step, omitting imputation steps that affect no rows."""
        joined_count, sale_count = self._joined
        in_bounds = self._figures.price_bounds.contain("price")
        removal_counts = {
            "initial_rows": F.lit(joined_count),
            "not_delivered": F.lit(joined_count - sale_count),
            "missing_critical": sale_count - total(COPY_COUNT_COLUMN),
            "duplicate": total(COPY_COUNT_COLUMN) - F.count("*"),
            "price_outlier": F.count("*") - F.count_if(in_bounds),
        }
        imputation_counts = {
            f"fill_{name}": F.count_if(in_bounds & F.isnull(name))
            for name in ("review_score", "payment_value")
        }
        rule_counts = (removal_counts | imputation_counts).items()
        count_map = F.create_map(
            *(expr for rule, count in rule_counts for expr in (F.lit(rule), count))
        )
        steps = self._eligible.agg(count_map.alias("steps")).select(
            F.posexplode("steps").alias("step", "rule", "rows_affected")
        )

        rule = F.col("rule")
        bounds = self._figures.price_bounds.as_columns()
        median_score = F.lit(self._figures.median_score).cast("double")
        return steps.filter(
            rule.isin(*removal_counts) | (F.col("rows_affected") > 0)
        ).withColumns(
            {
                **{
                    name: F.when(rule == "price_outlier", bound)
                    for name, bound in bounds.items()
                },
                "fill_value": F.when(rule == "fill_review_score", median_score),
            }
        )


def removed_rows(
    sources: SalesSources, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every joined row that cleaning drops, unimputed, with the first ``rule`` it fails."""
    sales = combine(
        with_parsed_timestamps(with_placeholder_orders(sources)),
        settings,
        DuplicatePolicy.COUNT,
    )
    is_incomplete = ~is_complete(settings.critical_columns)
    failed_rule = F.when(~is_sale(settings), "not_delivered").when(
        is_incomplete, "missing_critical"
    )
    flagged_df = materialize(sales.withColumn("rule", failed_rule), ZSTD_WRITE_OPTIONS)

    eligible_df = flagged_df.filter("rule IS NULL")
    in_bounds = compute_cleaning_stats(
        eligible_df.select("price"), settings
    ).price_bounds.contain("price")
    duplicates = eligible_df.withColumns(
        {COPY_COUNT_COLUMN: F.col(COPY_COUNT_COLUMN) - 1, "rule": F.lit("duplicate")}
    )
    outliers = eligible_df.filter(~in_bounds.eqNullSafe(True)).withColumns(
        {COPY_COUNT_COLUMN: F.lit(1), "rule": F.lit("price_outlier")}
    )
    return repeat_rows(
        union_all([flagged_df.filter("rule IS NOT NULL"), duplicates, outliers]),
        COPY_COUNT_COLUMN,
    )
