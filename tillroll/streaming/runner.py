"""Shared helpers for starting streaming queries, deduplicating streams and writing results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.functions.columns import quoted
from tillroll.session import fallback_conf, is_local
from tillroll.sources.stored import KeyedTable
from tillroll.storage.folders import Location, child

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: Location,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``output_dir``.

    Args:
        every: A processing-time trigger interval such as "5 minutes", or None to process all
            currently available data and then stop.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    default_conf = dict(_ROCKSDB_STATE_STORE_CONF)
    if is_local(spark):
        # Each state partition is a RocksDB instance, and Spark's default of 200 overloads one machine.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with fallback_conf(spark, default_conf):
        return writer.trigger(**trigger).start(
            checkpointLocation=child(output_dir, "checkpoint")
        )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. All rows in a micro-batch share one timestamp, so a row is new if and only
    if its first-seen and last-seen timestamps are equal. Write the result in update mode.
    """
    grouped = df.withColumn("_seen", F.current_timestamp()).groupBy(
        *map(quoted, df.columns)
    )
    flagged_df = grouped.agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
    return flagged_df.filter("_is_new").drop("_is_new")


def deduplicate_before_stateful_op(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys`` ahead of an aggregation or a join.

    Spark allows neither after an aggregation without a watermark, which rules out `deduplicate_stream`.
    To limit skew, rows are first deduplicated per input partition, so each partition contributes at
    most one row per key to the global deduplication.
    """
    salted_df = df.withColumn("_salt", F.spark_partition_id()).dropDuplicates(
        [*keys, "_salt"]
    )
    return salted_df.drop("_salt").dropDuplicates(list(keys))


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, key: str, output_dir: Location, every: str | None
) -> StreamJob:
    """Upsert a streaming aggregate into a table, writing only the keys that changed."""
    spark = aggregate_df.sparkSession
    table = KeyedTable(spark, child(output_dir, "table"), key, aggregate_df.schema)
    update_writer = aggregate_df.writeStream.outputMode("update")
    writer = update_writer.foreachBatch(lambda batch_df, _: table.replace(batch_df))
    return StreamJob(start(spark, writer, output_dir, every), table.read)
