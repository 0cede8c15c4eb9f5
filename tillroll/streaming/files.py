"""Streaming ingestion of CSV files from a landing folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import union_all
from tillroll.session import run_concurrently
from tillroll.sources.deliveries import (
    LANDING_SOURCES,
    accepted_records,
    check_headers,
    empty_deliveries,
    parse_records,
    rejected_records,
    watch_landing_folder,
)
from tillroll.sources.stored import BatchTable
from tillroll.storage.folders import Location, child
from tillroll.streaming.runner import StreamJob, start

FILE_LOG_TABLE = "files"
QUARANTINE_TABLE = "rejected_records"


def ingest_folder(
    spark: SparkSession,
    landing_dir: Location,
    output_dir: Location,
    every: str | None = None,
) -> StreamJob:
    """Run `ingest_files` on the files arriving in a landing folder, including empty files."""
    files = watch_landing_folder(spark, landing_dir)
    return ingest_files(
        files, output_dir, every, partial(empty_deliveries, spark, landing_dir)
    )


def ingest_files(
    files: DataFrame,
    output_dir: Location,
    every: str | None = None,
    list_skipped_files: Callable[[], DataFrame] | None = None,
) -> StreamJob:
    """Ingest each file in a stream exactly once. The job's result has one row per file.

    Writes a typed table per source under ``output_dir``, along with `QUARANTINE_TABLE` for malformed
    records and `FILE_LOG_TABLE`, which retains the raw text of any file rejected in full.

    Args:
        list_skipped_files: Returns the files that the stream skips. Each micro-batch includes those
            not yet in the file log.
    """
    spark = files.sparkSession
    tables = {
        name: BatchTable(spark, child(output_dir, name), df.schema)
        for name, df in _build_output_tables(files, _parse_sources(files)).items()
    }

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if list_skipped_files and not (skipped_files := list_skipped_files()).isEmpty():
            unlogged_files = skipped_files.join(
                tables[FILE_LOG_TABLE].read(), ["file_name", "source_name"], "anti"
            )
            batch_df = batch_df.unionByName(unlogged_files)
        records_by_source = {
            source: df.persist() for source, df in _parse_sources(batch_df).items()
        }
        try:
            outputs = _build_output_tables(batch_df, records_by_source).items()
            write_tasks = {
                name: partial(tables[name].write, df, batch_id) for name, df in outputs
            }
            run_concurrently(spark, write_tasks)
        finally:
            for df in records_by_source.values():
                df.unpersist()

    query = start(
        spark, files.writeStream.foreachBatch(ingest_batch), output_dir, every
    )
    return StreamJob(
        query,
        lambda: _summarize_ingested_files(
            {name: table.read() for name, table in tables.items()}
        ),
    )


def read_ingested(
    spark: SparkSession, output_dir: Location, table_name: str
) -> DataFrame:
    """Read a table written by `ingest_files`: a source, `QUARANTINE_TABLE` or `FILE_LOG_TABLE`."""
    return BatchTable(spark, child(output_dir, table_name)).read()


def _parse_sources(files: DataFrame) -> dict[str, DataFrame]:
    return {source: parse_records(files, source) for source in LANDING_SOURCES}


def _build_output_tables(
    files: DataFrame, records_by_source: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    rejected_file_text = F.when(F.col("status") != "ok", F.col("file_text"))
    return {
        **{source: accepted_records(df) for source, df in records_by_source.items()},
        QUARANTINE_TABLE: union_all(map(rejected_records, records_by_source.values())),
        FILE_LOG_TABLE: check_headers(files).withColumn(
            "file_text", rejected_file_text
        ),
    }


def _summarize_ingested_files(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each file's status and its accepted record, rejected record and distinct order counts."""
    ingested_records = union_all(
        tables[name].select("file_name", "order_id") for name in LANDING_SOURCES
    )
    accepted_counts = ingested_records.groupBy("file_name").agg(
        F.count("*").alias("accepted_records"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )
    rejected_counts = (
        tables[QUARANTINE_TABLE]
        .groupBy("file_name")
        .agg(F.count("*").alias("rejected_records"))
    )
    files = (
        tables[FILE_LOG_TABLE]
        .join(accepted_counts, "file_name", "left")
        .join(rejected_counts, "file_name", "left")
    )
    count_columns = ["accepted_records", "rejected_records", "distinct_orders"]
    return files.select("file_name", "source_name", "status", *count_columns).fillna(
        0, count_columns
    )
