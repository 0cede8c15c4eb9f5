"""Tillroll: clean, enrich and report on an online shop's sales with PySpark."""

from tillroll.jobs.batch_run import run_sales_batch
from tillroll.plans.fact import build_fact
from tillroll.settings import SalesSettings
from tillroll.sources.csv_exports import read_exports
from tillroll.sources.tables import SalesSources, SourceError, read_sources

__all__ = [
    "SalesSettings",
    "SalesSources",
    "SourceError",
    "build_fact",
    "read_exports",
    "read_sources",
    "run_sales_batch",
]
