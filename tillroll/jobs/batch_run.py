"""End-to-end batch job that builds the sales fact table and three reports from seven CSV exports."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.formats import from_dollars
from tillroll.functions.money import total_amount
from tillroll.jobs.report_files import write_reports
from tillroll.operators.joins import union_all
from tillroll.plans.audit import AuditedSales
from tillroll.plans.catalogue import count_selected_items
from tillroll.plans.features import add_features
from tillroll.reports import headline, products, quality, source_audits
from tillroll.session import run_concurrently
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.csv_exports import read_exports, write_csv
from tillroll.sources.tables import SalesSources
from tillroll.storage.folders import Location, child
from tillroll.storage.scratch import ZSTD_WRITE_OPTIONS, materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchResult:
    """The outputs of a batch run, read back from storage, and its data quality check results."""

    outputs: dict[str, DataFrame]
    findings: dict[str, list[Row]]

    def reconciliation(self) -> DataFrame:
        """Return each output's size and total revenue. All four revenue totals should match."""
        revenue_cols = {
            "sales_fact": "revenue",
            "summary_statistics": F.when(
                F.col("Metric") == "Total Revenue", from_dollars("Value")
            ),
            "category_summary": "total_revenue",
            "monthly_trend": "revenue",
        }
        return union_all(
            output_df.agg(
                F.lit(name).alias("output_name"),
                F.count("*").alias("row_count"),
                F.lit(len(output_df.columns)).alias("column_count"),
                total_amount(revenue_cols[name]).alias("total_revenue"),
            )
            for name, output_df in self.outputs.items()
        )


def run_sales_batch(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location,
    settings: SalesSettings = DEFAULT_SETTINGS,
    file_names: Mapping[str, str] | None = None,
    single_line: Collection[str] = (),
) -> BatchResult:
    """Write ``sales_fact`` and the three reports as CSV under `output_dir` and log check results.

    Each output is fully overwritten, so an interrupted run is safe to retry. Data quality checks
    are informational and never fail the run. See `read_exports` for `file_names` and `single_line`.

    Raises:
        SourceError: An export or a required column is missing. Raised before any output is written.
    """
    exports = read_exports(spark, input_dir, file_names, single_line).by_name()
    # Each source is read several times below, so materialize it to parse the CSV only once.
    sources = SalesSources.load(
        spark, lambda name: materialize(exports[name], ZSTD_WRITE_OPTIONS)
    )

    audited_sales = AuditedSales(sources, settings)
    fact = add_features(audited_sales.cleaned(), settings)
    shared_aggregates = run_concurrently(
        spark,
        {
            "initial_rows": lambda: materialize(
                count_selected_items(sources, settings)
            ),
            "totals": lambda: materialize(headline.fact_totals(fact)),
        },
    )
    initial_rows, totals = shared_aggregates.values()
    catalogue = (sources.products, sources.category_translation)
    checks = {
        "source_row_counts": source_audits.count_source_rows(sources.by_name()),
        "translation_coverage": products.translation_coverage(*catalogue),
        "category_share": products.category_share(*catalogue, settings),
        "cleaning_audit": audited_sales.log(),
        "quality_report": quality.quality_report(fact, totals),
        "dataset_summary": quality.dataset_summary(
            fact, initial_rows, len(fact.columns), totals
        ),
    }

    results = run_concurrently(
        spark,
        {
            "fact": lambda: write_csv(fact, child(output_dir, "sales_fact")),
            "reports": lambda: write_reports(
                fact, initial_rows, output_dir, settings, totals
            ),
            **{name: check.collect for name, check in checks.items()},
        },
    )
    findings = {name: results[name] for name in checks}
    _log_findings(findings)
    return BatchResult({"sales_fact": results["fact"], **results["reports"]}, findings)


def _log_findings(findings: Mapping[str, list[Row]]) -> None:
    for check_name, rows in findings.items():
        for row in rows:
            fields = (
                f"{key}={value}"
                for key, value in row.asDict().items()
                if value is not None
            )
            logger.info("%s: %s", check_name, ", ".join(fields))
