"""Ingest third-party CSV files, whose headers and data quality vary.

A delivery is a row of ``file_name``, ``source_name`` and ``file_text``. Invalid files and records
are flagged instead of raising errors, so one sender's bad data does not fail the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.functions.csv_text import (
    null_if_missing,
    parse_number,
    split_fields,
    split_records,
)
from tillroll.operators.joins import union_all
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import MICRO_BATCH_BYTES, write_tables
from tillroll.storage.folders import Location, child, list_empty_files
from tillroll.storage.scratch import materialize

LANDING_SOURCES = ("order_items", "reviews")


def watch_landing_folder(
    spark: SparkSession, folder: Location, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream deliveries as they arrive at ``<folder>/<source_name>/<file_name>``.

    Senders must move a file into place only once it is fully written. Spark ignores names that
    start with a dot or an underscore, and emits no row for an empty file; see `empty_deliveries`.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    files = reader.text(
        child(folder, "{" + ",".join(LANDING_SOURCES) + "}"), wholetext=True
    )
    # The name is URI-encoded, so escape literal plus signs to avoid decoding them as spaces.
    escaped_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return files.select(
        F.url_decode(escaped_name).alias("file_name"),
        F.element_at(F.split("_metadata.file_path", "/"), -2).alias("source_name"),
        F.col("value").alias("file_text"),
    )


def empty_deliveries(spark: SparkSession, folder: Location) -> DataFrame:
    """Return a delivery row for each zero-byte file currently in the landing folder."""

    def build_source_rows(source: str) -> DataFrame:
        names = [
            name
            for name in list_empty_files(spark, child(folder, source))
            if name[0] not in "._"
        ]
        file_name = F.explode(F.lit(names).cast("array<string>"))
        return spark.range(0, 1, numPartitions=1).select(
            file_name, F.lit(source), F.lit("")
        )

    columns = "file_name", "source_name", "file_text"
    return union_all(
        build_source_rows(source).toDF(*columns) for source in LANDING_SOURCES
    )


def _split_header_and_records(files: DataFrame) -> DataFrame:
    """Filter to known sources and add each file's records, header and required column names."""
    required_cols = F.coalesce(
        *(
            F.when(F.col("source_name") == source, F.lit(SCHEMAS[source].names))
            for source in LANDING_SOURCES
        )
    )
    header = F.coalesce(split_fields(F.get("records", 0)), F.array())
    return (
        files.filter(F.col("source_name").isin(*LANDING_SOURCES))
        .withColumns({"records": split_records("file_text"), "needed": required_cols})
        .withColumn("header", header)
    )


def _format_array_difference(left_col: str, right_col: str) -> Column:
    return F.array_join(F.sort_array(F.array_except(left_col, right_col)), ",")


def check_headers(files: DataFrame) -> DataFrame:
    """Validate each file's header against its source schema.

    Adds ``status`` (ok, empty or missing_columns), ``missing_columns``, ``extra_columns`` and
    ``record_count``. Files from unknown sources are excluded.
    """
    status = (
        F.when(F.size("records") == 0, "empty")
        .when(F.size(F.array_except("needed", "header")) > 0, "missing_columns")
        .otherwise("ok")
    )
    return _split_header_and_records(files).select(
        *files.columns,
        status.alias("status"),
        _format_array_difference("needed", "header").alias("missing_columns"),
        _format_array_difference("header", "needed").alias("extra_columns"),
        F.greatest(F.size("records") - 1, F.lit(0))
        .cast("bigint")
        .alias("record_count"),
    )


def _extract_raw_records(files: DataFrame, source: str) -> DataFrame:
    """Explode a source's valid files into one row per record, matching fields by header name."""
    names = SCHEMAS[source].names
    positions = F.transform(
        "needed", lambda name: F.array_position("header", name).cast("int")
    )
    with_positions = _split_header_and_records(
        files.filter(F.col("source_name") == source)
    ).select(
        "file_name",
        "records",
        positions.alias("positions"),
        F.size("header").alias("width"),
    )
    usable_records = F.when(F.array_min("positions") > 0, F.col("records"))
    records = (
        with_positions.select(
            "*", F.posexplode(usable_records).alias("record_no", "record_text")
        )
        .filter("record_no > 0")
        .withColumn("fields", split_fields("record_text"))
    )
    raw_df = records.selectExpr(
        "file_name",
        "CAST(record_no AS bigint) AS record_no",
        "record_text",
        "size(fields) > width AS is_overlong",
        *(
            f"try_element_at(fields, positions[{i}]) AS {name}"
            for i, name in enumerate(names)
        ),
    )
    return raw_df.withColumns({name: null_if_missing(name) for name in names})


def parse_records(files: DataFrame, source: str) -> DataFrame:
    """Parse a source's records into typed columns, skipping files with invalid headers.

    Each row also has ``file_name``, ``record_no``, ``record_text`` and ``reject_reason``, which is
    too_many_fields, bad_number or null. The typed columns of a rejected record are null.
    """
    schema = SCHEMAS[source]
    numbers = {
        field.name: parse_number(field.name, field.dataType)
        for field in schema
        if isinstance(field.dataType, NumericType)
    }
    reason = F.when(F.col("is_overlong"), "too_many_fields")
    for name, number in numbers.items():
        reason = reason.when(F.isnotnull(name) & number.isNull(), "bad_number")
    is_accepted = F.isnull("reject_reason")
    values = {
        name: F.when(is_accepted, numbers.get(name, F.col(name)))
        for name in schema.names
    }
    parsed_df = (
        _extract_raw_records(files, source)
        .withColumn("reject_reason", reason)
        .withColumns(values)
    )
    return parsed_df.select(
        "file_name", "record_no", "record_text", "reject_reason", *values
    )


def accepted_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation, with their file name and record number."""
    return records.filter("reject_reason IS NULL").drop("record_text", "reject_reason")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected records with the location, reason and raw text the sender needs to fix them."""
    rejected_df = records.filter("reject_reason IS NOT NULL")
    return rejected_df.select("file_name", "record_no", "reject_reason", "record_text")


def load(files: DataFrame, source: str, folder: Location) -> dict[str, DataFrame]:
    """Write a source's ``accepted``, ``rejected_records`` and ``refused_files`` tables."""
    records = materialize(parse_records(files, source))
    header_checks = check_headers(files.filter(F.col("source_name") == source))
    outputs = {
        "accepted": accepted_records(records),
        "rejected_records": rejected_records(records),
        "refused_files": header_checks.filter("status != 'ok'"),
    }
    return write_tables(files.sparkSession, outputs, folder)
