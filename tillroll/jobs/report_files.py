"""Write each of the three standard reports as one sorted CSV file in a directory named after it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.reports import headline
from tillroll.session import run_concurrently
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.csv_exports import write_report
from tillroll.storage.folders import Location, child


def write_summary_statistics(
    fact: DataFrame,
    initial_rows: DataFrame,
    output_dir: Location,
    settings: SalesSettings = DEFAULT_SETTINGS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Write the ten summary metrics and read them back."""
    report = headline.summary_statistics(fact, initial_rows, settings, totals)
    return write_report(
        report, child(output_dir, "summary_statistics"), headline.metric_order()
    )


def write_category_summary(fact: DataFrame, output_dir: Location) -> DataFrame:
    """Write the category report, sorted by revenue descending, and read it back."""
    report = headline.category_summary(fact)
    return write_report(
        report, child(output_dir, "category_summary"), headline.revenue_order()
    )


def write_monthly_trend(fact: DataFrame, output_dir: Location) -> DataFrame:
    """Write the monthly report, sorted by month ascending, and read it back."""
    report = headline.monthly_trend(fact)
    return write_report(
        report, child(output_dir, "monthly_trend"), headline.month_order()
    )


def write_reports(
    fact: DataFrame,
    initial_rows: DataFrame,
    output_dir: Location,
    settings: SalesSettings = DEFAULT_SETTINGS,
    totals: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write all three reports concurrently and return them keyed by name."""
    return run_concurrently(
        fact.sparkSession,
        {
            "summary_statistics": lambda: write_summary_statistics(
                fact, initial_rows, output_dir, settings, totals
            ),
            "category_summary": lambda: write_category_summary(fact, output_dir),
            "monthly_trend": lambda: write_monthly_trend(fact, output_dir),
        },
    )
