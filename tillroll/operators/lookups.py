"""Bucketed lookup tables for repeated joins that shuffle only the other side."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.session import is_local
from tillroll.storage.scratch import new_scratch_path

_BUCKET_KEY = "_bucket_key"


def _with_bucket_key(table: DataFrame, key: str) -> DataFrame:
    # Wrap the key in a struct so nulls match without a null-safe join, which would add a shuffle.
    return table.withColumn(_BUCKET_KEY, F.struct(as_column(key).alias("key")))


def store_bucketed(table: DataFrame, key: str) -> DataFrame:
    """Materialise a table bucketed and sorted by `key` for the lifetime of the application."""
    spark = table.sparkSession
    table_name = f"tillroll_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_local(spark):
        num_buckets = min(num_buckets, spark.sparkContext.defaultParallelism)
    writer = (
        _with_bucket_key(table, key)
        .repartition(num_buckets, _BUCKET_KEY)
        .write.format("parquet")
    )
    writer.bucketBy(num_buckets, _BUCKET_KEY).sortBy(_BUCKET_KEY)
    writer.saveAsTable(table_name, path=new_scratch_path(spark))
    # The DataFrame retains the bucketing metadata, so the catalog entry can be dropped.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def attach_bucketed(
    left: DataFrame, stored: DataFrame, key: str, how: str
) -> DataFrame:
    """Join like `attach` against a table from `store_bucketed`, without shuffling that table."""
    return (
        _with_bucket_key(left, key)
        .join(stored.drop(key), _BUCKET_KEY, how)
        .drop(_BUCKET_KEY)
    )
