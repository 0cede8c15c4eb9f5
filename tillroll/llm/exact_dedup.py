"""Exact deduplication that avoids skew when one text makes up much of the corpus.

Duplicates are aggregated in three stages: per input partition, per digest and salt, and finally per
digest across salts. Every stage groups by the full content, so the digest is only a partitioning
key and a hash collision never merges different texts. Only native Spark functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.documents import select_one_per_key
from tillroll.operators.joins import attach
from tillroll.storage.scratch import materialize

SALT_BUCKETS = 256


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave other characters unchanged. Null becomes an empty string."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # On pure ASCII the built-in gives the same result many times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def sha256(content: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the UTF-8 encoded content."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    salts: int = SALT_BUCKETS,
) -> DataFrame:
    """Group rows by their full normalised text and mark the largest id in each group as kept.

    Null text is treated as empty, and a null id ranks below any other id. Identical rows are each
    counted and returned, so every occurrence of the retained row is marked ``kept``. Empty input
    produces an empty result, and other columns are ignored.

    Returns:
        One row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
    """
    rows = docs.select(
        docs[id_column].alias("id"), normalise(docs[text_column]).alias("content")
    )
    rows = rows.withColumn("digest", digest(F.col("content")))
    groups = materialize(_aggregate_by_content(rows, salts))

    # A collision-free digest is a sufficient join key, which avoids shuffling the text again.
    members = attach(
        rows.drop("content"), groups.filter("NOT collides"), "digest", "inner"
    )
    collisions = groups.filter("collides")
    if not collisions.isEmpty():
        members = members.unionByName(
            attach(rows, collisions, ["digest", "content"], "inner")
        )
    is_kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    return members.select(
        F.col("id").alias(id_column), "keep_id", "group_size", is_kept, "digest"
    )


def _aggregate_by_content(rows: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content, with ``content`` null unless its digest collides."""

    def merge_partials(partials: DataFrame, *keys: str) -> DataFrame:
        return partials.groupBy(*keys, "content").agg(
            F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )

    # Rows in a partition share one salt, so map-side aggregation acts as the per-partition stage.
    salted = rows.withColumns(
        {
            "keep_id": F.col("id"),
            "group_size": F.lit(1),
            "salt": F.spark_partition_id() % salts,
        }
    )
    salted_groups = merge_partials(salted, "digest", "salt")
    groups = merge_partials(salted_groups.repartition("digest"), "digest")
    flagged = groups.withColumn(
        "collides", F.count("*").over(Window.partitionBy("digest")) > 1
    )
    return flagged.withColumn("content", F.when(F.col("collides"), F.col("content")))


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return exactly one row per `find_exact_duplicates` group, with all columns unchanged."""
    groups = find_exact_duplicates(docs, id_column=id_column, text_column=text_column)
    keep_keys = groups.filter("kept").select(id_column, "digest")
    return select_one_per_key(
        docs, [docs[id_column], sha256(lower_ascii(docs[text_column]))], keep_keys
    )
