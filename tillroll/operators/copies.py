"""Count and expand duplicate rows, using null-safe equality across all columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import quoted
from tillroll.functions.money import total

COPIES_PER_TASK = 1_000_000


def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """Deduplicate rows and add their counts. Duplicates are combined before the shuffle."""
    return df.groupBy(*map(quoted, df.columns)).agg(
        F.expr(f"count(*) AS {quoted(name)}")
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``duplicate_rows`` (excluding first occurrences)."""
    return summarise_duplicates(count_copies(df, "_copies"), "_copies")


def summarise_duplicates(counts_df: DataFrame, count: str) -> DataFrame:
    """Compute `duplicate_count` from deduplicated rows that already have a count column."""
    return counts_df.agg(
        total(count).alias("row_count"), total(F.col(count) - 1).alias("duplicate_rows")
    )


def repeat_rows(df: DataFrame, count: str = "copies") -> DataFrame:
    """Repeat rows by their counts, inverting `count_copies`. Large counts span multiple tasks."""
    num_copies = F.col(count)
    low_count_df = df.filter(num_copies.between(1, COPIES_PER_TASK))
    chunk_offsets = F.sequence(
        F.lit(0).cast("bigint"), num_copies - 1, F.lit(COPIES_PER_TASK)
    )
    chunks_df = (
        df.filter(num_copies > COPIES_PER_TASK)
        .withColumn("_start", F.explode(chunk_offsets))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, count, "_start")
        .withColumn(
            count, F.least(num_copies - F.col("_start"), F.lit(COPIES_PER_TASK))
        )
        .drop("_start")
    )
    copy_index = F.explode(F.sequence(F.lit(1), num_copies.cast("int")))
    return (
        low_count_df.unionByName(chunks_df)
        .withColumn("_copy", copy_index)
        .drop(count, "_copy")
    )
