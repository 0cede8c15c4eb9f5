"""Read corpus tables and filter them to the rows selected by an operator."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.storage.folders import Location, child


def read_corpus(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def resolve_tokenizer_path(name: str, directory: Location | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        os.environ["TOKENIZER_DIR"] if directory is None else directory, name
    )


def select_one_per_key(
    docs: DataFrame, key: Sequence[Column], keys_df: DataFrame
) -> DataFrame:
    """Deduplicate `docs` by `key`, keeping only rows whose key appears in `keys_df`.

    Key comparison is null-safe. Spark drops duplicate keys within each partition before the only
    shuffle of the rows, so even a heavily duplicated row does not cause skew.
    """
    key_names = [f"part_{i}" for i in range(len(key))]
    key_columns = (column.alias(name) for column, name in zip(key, key_names))
    keyed_df = docs.select(
        F.struct(*key_columns).alias("key"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated_df = keyed_df.withColumn("place", row_number).filter("place = 1")
    distinct_keys_df = (
        keys_df.toDF(*key_names).select(F.struct(*key_names).alias("key")).distinct()
    )
    return deduplicated_df.join(distinct_keys_df, "key", "semi").select("row.*")
