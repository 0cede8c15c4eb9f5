"""Batch readers, streaming readers and writers for Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField

from tillroll.functions.columns import quoted
from tillroll.session import run_concurrently
from tillroll.sources.schemas import OPEN_SCHEMA_TABLES, SCHEMAS, SOURCE_KEYS
from tillroll.storage.folders import (
    Location,
    escape_glob,
    child,
    require_safe_to_overwrite,
)

MICRO_BATCH_BYTES = 32 * 2**30


class SourceError(ValueError):
    """Raised when a source table or a required column is missing."""


@dataclass(frozen=True)
class SalesSources:
    """The seven sales source tables, as returned by `conform_to_schema`."""

    order_items: DataFrame
    products: DataFrame
    category_translation: DataFrame
    shop_orders: DataFrame
    shop_customers: DataFrame
    reviews: DataFrame
    payments: DataFrame

    @classmethod
    def load(
        cls, spark: SparkSession, read_fn: Callable[[str], DataFrame]
    ) -> SalesSources:
        """Load all source tables concurrently by calling `read_fn` with each table name."""
        return cls(
            **run_concurrently(
                spark, {name: partial(read_fn, name) for name in SOURCE_KEYS}
            )
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return dict(vars(self))

    def replace(self, **tables: DataFrame) -> SalesSources:
        """Return a copy with the given tables replaced."""
        return SalesSources(**self.by_name() | tables)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns by name and cast them to their declared types.

    NaN is converted to null once, here, because Spark orders it above every other number and null
    checks do not catch it.

    Raises:
        SourceError: A declared column is missing.
    """
    fields = {field.name: field for field in df.schema}
    target_types = {field.name: field.dataType for field in SCHEMAS[name]}
    missing_cols = [column for column in target_types if column not in fields]
    if missing_cols:
        raise SourceError(
            f"source {name} lacks the column(s) {', '.join(missing_cols)}"
        )
    if name in OPEN_SCHEMA_TABLES:
        target_types |= {
            col: field.dataType
            for col, field in fields.items()
            if col not in target_types
        }
    return df.selectExpr(
        *(
            _build_cast_expr(fields[col], data_type)
            for col, data_type in target_types.items()
        )
    )


def _build_cast_expr(field: StructField, data_type: DataType) -> str:
    expr = quoted(field.name)
    if field.dataType != data_type:
        expr = f"try_cast({expr} AS {data_type.simpleString()})"
    if isinstance(data_type, DoubleType | FloatType):
        # Unlike nanvl, multiplication lets Spark push null checks down to the scan.
        expr = f"{expr} * if(isnan({expr}), NULL, {data_type.simpleString()}(1))"
    return f"{expr} AS {quoted(field.name)}"


def read_raw_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` as is."""
    path = child(data_dir, f"{name}.parquet")
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise SourceError(f"source {name} cannot be read from {path}") from error


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and conform it to its declared schema."""
    return conform_to_schema(read_raw_table(spark, data_dir, name), name)


def read_tables(
    spark: SparkSession, data_dir: Location, *names: str
) -> list[DataFrame]:
    """Read the named tables concurrently and return them in the order given."""
    read_actions = {name: partial(read_table, spark, data_dir, name) for name in names}
    return list(run_concurrently(spark, read_actions).values())


def read_sources(spark: SparkSession, data_dir: Location) -> SalesSources:
    """Read the seven sales source tables from a folder of Parquet tables."""
    return SalesSources.load(spark, partial(read_table, spark, data_dir))


def stream_table(
    spark: SparkSession,
    data_dir: Location,
    name: str,
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream the existing and newly arriving files of a Parquet table.

    A backlog is processed in micro-batches of about `batch_bytes`, which also limits how many rows
    a single key can send to a state partition per batch.
    """
    # The streaming file source requires a folder or a glob. A glob can also match a single file.
    folder = escape_glob(data_dir)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return conform_to_schema(reader.parquet(child(folder, f"{{{name}.parquet}}")), name)


def write_table(
    df: DataFrame,
    path: Location,
    partition_by: Sequence[str] = (),
    *,
    keep_other_partitions: bool = False,
    write_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back.

    Args:
        keep_other_partitions: Use dynamic partition overwrite to replace only partitions in `df`.
    """
    spark, path = df.sparkSession, os.fspath(path)
    require_safe_to_overwrite(spark, path)
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.options(**(write_options or {})).partitionBy(*partition_by).parquet(path)
    return (
        spark.read.schema(df.schema).parquet(path).selectExpr(*map(quoted, df.columns))
    )


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: Location,
    write_options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Write tables concurrently to ``<folder>/<name>`` and return DataFrames that read them back."""
    write_fn = partial(write_table, write_options=write_options)
    write_actions = {
        name: partial(write_fn, df, child(folder, name)) for name, df in tables.items()
    }
    return run_concurrently(spark, write_actions)
