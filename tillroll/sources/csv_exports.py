"""Read and write spreadsheet- and database-style CSV: UTF-8, a header, quotes escaped by doubling.

Spark's defaults escape with backslashes, trim whitespace and end a record at any line break, each
of which would corrupt review messages.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tillroll.functions.columns import ColumnOrName
from tillroll.functions.csv_text import null_if_missing
from tillroll.functions.times import TIME_FORMAT
from tillroll.sources.schemas import SCHEMAS, SOURCE_KEYS
from tillroll.sources.tables import SalesSources, SourceError, conform_to_schema
from tillroll.storage.folders import (
    Location,
    escape_glob,
    child,
    read_first_lines,
    require_safe_to_overwrite,
)

# Set lineSep explicitly: auto-detection would also normalize line breaks inside quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIME_FORMAT,
}


def write_csv(
    df: DataFrame, path: Location, compression: str | None = None
) -> DataFrame:
    """Overwrite a folder of CSV files and return a DataFrame that reads them back.

    All values round-trip unchanged, except that empty strings are read back as null.

    Args:
        compression: A codec such as gzip. This module's readers infer it from the file extension.
    """
    require_safe_to_overwrite(df.sparkSession, path)
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="")
    writer.csv(os.fspath(path), compression=compression)
    return read_csv(df.sparkSession, path, df.schema)


def write_report(
    df: DataFrame, path: Location, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Write a single sorted file with `write_csv`. Intended for reports small enough for one task."""
    return write_csv(df.repartition(1).sortWithinPartitions(*order_by), path)


def read_csv(
    spark: SparkSession, path: Location, schema: StructType | str
) -> DataFrame:
    """Read `write_csv` output. Only empty fields become null; strings such as N/A are preserved."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(os.fspath(path))
    )


def read_export(
    spark: SparkSession, path: Location, table_name: str, *, single_line: bool = False
) -> DataFrame:
    """Load a table's raw CSV export from a file or a folder of files with the same header.

    Columns are matched by header name, and each file's line ending (LF or CRLF) is detected from
    its header. Missing-value tokens and unparseable numbers become null. Other strings are
    unchanged, so IDs and postal codes keep their leading zeros. By default each file is read by a
    single task, since fields may contain line breaks.

    Args:
        single_line: Assume that no field contains a line break, so files can be split across tasks.

    Raises:
        SourceError: The export or one of its columns is missing.
    """
    try:
        raw_df = _read_csv_as_strings(spark, os.fspath(path), single_line)
    except AnalysisException as error:
        raise SourceError(f"source {table_name} cannot be read from {path}") from error
    raw_df = raw_df.withColumns(
        {column: null_if_missing(column) for column in raw_df.columns}
    )
    return conform_to_schema(_strip_zero_fractions(raw_df, table_name), table_name)


def _read_csv_as_strings(
    spark: SparkSession, path: str, single_line: bool
) -> DataFrame:
    """Read all fields as strings, taking column names from the header."""

    def read_files(files: list[str], line_sep: str | None) -> DataFrame:
        options = {
            name: value for name, value in _CSV_OPTIONS.items() if name != "lineSep"
        }
        reader = spark.read.options(
            **options, multiLine=not single_line, enforceSchema=False
        )
        return reader.csv(files, lineSep=line_sep)

    if single_line:
        return read_files([path], None)
    files_by_line_sep = defaultdict(list)
    for file, header in read_first_lines(spark, path).items():
        files_by_line_sep["\r\n" if header.endswith("\r") else "\n"].append(
            escape_glob(file)
        )
    dfs = [
        df
        for sep, files in files_by_line_sep.items()
        if (df := read_files(files, sep)).columns
    ]
    return reduce(
        lambda left, right: left.unionByName(right), dfs or [read_files([path], "\n")]
    )


def _strip_zero_fractions(df: DataFrame, table_name: str) -> DataFrame:
    """Normalize ``3.0`` to ``3`` in integer columns; some tools export nullable ints as floats."""
    int_cols = [
        field.name
        for field in SCHEMAS[table_name]
        if isinstance(field.dataType, IntegralType)
    ]
    present_cols = [column for column in int_cols if column in df.columns]
    return df.withColumns(
        {column: F.regexp_replace(column, r"\.0+\z", "") for column in present_cols}
    )


def read_exports(
    spark: SparkSession,
    folder: Location,
    file_names: Mapping[str, str] | None = None,
    single_line: Collection[str] = (),
) -> SalesSources:
    """Load the seven sales source tables from a folder of CSV exports.

    Args:
        file_names: File name overrides by table. The default is ``<table>.csv``.
        single_line: Tables whose fields contain no line breaks; see `read_export`.
    """
    files = {name: f"{name}.csv" for name in SOURCE_KEYS} | dict(file_names or {})
    if unknown_sources := {*files, *single_line} - SOURCE_KEYS.keys():
        raise SourceError(
            f"there is no source called {', '.join(sorted(unknown_sources))}"
        )

    def read_source(name: str) -> DataFrame:
        return read_export(
            spark, child(folder, files[name]), name, single_line=name in single_line
        )

    return SalesSources.load(spark, read_source)
