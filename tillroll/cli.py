"""Clean, enrich and report on an online shop's sales."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.batch_run import run_sales_batch
from tillroll.settings import STANDARD, SalesSettings, SettingsError
from tillroll.sources.tables import SourceError, write_table
from tillroll.storage.folders import child
from tillroll.streaming.files import ingest_folder

_QUERY_MODULES = (
    "sales",
    "inputs",
    "analyses",
    "publishing",
    "streams",
    "approximations",
    "predictions",
    "steps",
    "features",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """The ready-made jobs of `tillroll.queries`, by name."""
    modules = (
        importlib.import_module(f"tillroll.queries.{name}") for name in _QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (SettingsError, SourceError, FileExistsError) as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    run = add("run", _run)
    run.add_argument(
        "input_dir", help="holds <table>.csv for each of the seven sources"
    )
    run.add_argument("output_dir")
    run.add_argument(
        "--categories", nargs="+", default=STANDARD.categories, metavar="NAME"
    )
    run.add_argument(
        "--all-categories", action="store_true", help="select the whole catalogue"
    )
    run.add_argument(
        "--status", default=STANDARD.status, help="the status that counts as a sale"
    )
    run.add_argument(
        "--price-quantiles", nargs=2, type=float, default=STANDARD.price_quantiles
    )
    run.add_argument(
        "--quantile-error", type=float, help="estimate the bounds to this rank error"
    )
    run.add_argument("--exchange-rate", type=float, default=STANDARD.exchange_rate)
    run.add_argument(
        "--file",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="read a table from a file of another name",
    )
    run.add_argument(
        "--single-line",
        nargs="+",
        default=[],
        metavar="TABLE",
        help="tables without line breaks in their fields, whose files many tasks can then share",
    )

    query = add("query", _query)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "data_dir", help="holds <table>.parquet for each table that the job reads"
    )
    query.add_argument("--output-dir", help="keep the job's output below this folder")

    ingest = add("ingest", _ingest)
    ingest.add_argument(
        "landing_dir", help="files arrive in its folders order_items and reviews"
    )
    ingest.add_argument("output_dir")
    ingest.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    add("list", _list)
    return parser


def _session() -> SparkSession:
    return SparkSession.builder.appName("tillroll").getOrCreate()


def _run(arguments: argparse.Namespace) -> None:
    """Turn seven CSV exports into the sales fact and its three reports."""
    settings = SalesSettings(
        categories=None if arguments.all_categories else tuple(arguments.categories),
        status=arguments.status,
        price_quantiles=tuple(arguments.price_quantiles),
        quantile_error=arguments.quantile_error,
        exchange_rate=arguments.exchange_rate,
    )
    folders = arguments.input_dir, arguments.output_dir
    result = run_sales_batch(
        _session(), *folders, settings, dict(arguments.file), arguments.single_line
    )
    result.outputs["summary_statistics"].show(truncate=False)


def _query(arguments: argparse.Namespace) -> None:
    """Run one ready-made job over Parquet tables and show the start of its result."""
    job = named_queries()[arguments.name]
    if "output_dir" in inspect.signature(job).parameters:
        result = job(_session(), arguments.data_dir, arguments.output_dir)
    else:
        result = job(_session(), arguments.data_dir)
        if arguments.output_dir:
            result = write_table(result, child(arguments.output_dir, arguments.name))
    result.show()


def _ingest(arguments: argparse.Namespace) -> None:
    """Load the CSV files that have landed since the last time."""
    job = ingest_folder(
        _session(), arguments.landing_dir, arguments.output_dir, arguments.every
    )
    job.result().show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in named_queries().items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
