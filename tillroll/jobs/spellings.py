"""Normalize status, category, state and city spellings so exact matches do not drop rows."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import attach, union_all
from tillroll.sources.tables import write_table, write_tables
from tillroll.storage.folders import Location, child
from tillroll.storage.scratch import ScratchTables

# Columns with the same name are normalized together so join keys still match across tables.
NORMALIZED_COLUMNS = {
    "shop_orders": ("order_status",),
    "shop_customers": ("customer_state", "customer_city"),
    "products": ("product_category_name",),
    "category_translation": ("product_category_name", "product_category_name_english"),
}

# Combining diacritical marks produced by Unicode canonical decomposition (NFD).
_ACCENTS = re.compile(r"[\u0300-\u036f]")


def write_normalized_tables(
    tables: Mapping[str, DataFrame], output_dir: Location
) -> DataFrame:
    """Write each table as ``<name>.parquet`` with normalized spellings and return the audit log.

    Values are variants if they differ only in accents, case and leading or trailing spaces. Each is
    replaced with the most frequent variant; ties are broken by shortest length, then by greatest
    value. Nulls, other columns and duplicate rows are preserved, and the operation is idempotent.

    Returns:
        The stored ``replacements`` table, with one row per ``source_name``, ``column_name`` and
        ``old_value``. Each row has the ``new_value``, the ``changed_rows`` count, and
        ``rows_after``, the number of written rows that contain the new value.
    """
    spark = next(iter(tables.values())).sparkSession
    with ScratchTables(spark) as scratch:
        spelling_counts = scratch.store(
            _count_spellings(tables).withColumn(
                "plain", _normalize_text(F.col("value"))
            )
        )
        replacements = scratch.store(_build_replacements(spelling_counts))
        normalized_tables = {
            f"{name}.parquet": _apply_replacements(name, tables[name], replacements)
            for name in tables
        }
        stored_tables = write_tables(spark, normalized_tables, output_dir)

        counts_after = _count_spellings(
            {name: stored_tables[f"{name}.parquet"] for name in tables}
        )
        counts_after = counts_after.withColumnsRenamed(
            {"value": "new_value", "count": "rows_after"}
        )
        audit_log = attach(
            replacements, counts_after, ["source_name", "column_name", "new_value"]
        )
        return write_table(audit_log, child(output_dir, "replacements"))


def _count_spellings(tables: Mapping[str, DataFrame]) -> DataFrame:
    unpivoted_df = union_all(
        df.unpivot(
            [], list(NORMALIZED_COLUMNS[name]), "column_name", "value"
        ).withColumn("source_name", F.lit(name))
        for name, df in tables.items()
    )
    return unpivoted_df.dropna().groupBy("source_name", "column_name", "value").count()


def _normalize_text(value: Column) -> Column:
    """Build the key shared by spelling variants: strip accents, lowercase and trim spaces.

    This needs a UDF because Spark has no Unicode decomposition, so use it on small inputs only.
    """

    @F.arrow_udf("string")
    def normalize(values: pa.Array) -> pa.Array:
        decomposed = (unicodedata.normalize("NFD", text) for text in values.to_pylist())
        return pa.array(
            (_ACCENTS.sub("", text).lower().strip(" ") for text in decomposed), "string"
        )

    return normalize(value)


def _build_replacements(spelling_counts: DataFrame) -> DataFrame:
    group_keys = ["column_name", "plain"]
    totals = spelling_counts.groupBy(*group_keys, "value").agg(
        F.sum("count").alias("count")
    )
    canonical_value = F.max(F.struct("count", -F.length("value"), "value"))["value"]
    canonical_df = totals.groupBy(*group_keys).agg(canonical_value.alias("new_value"))
    changed_df = attach(spelling_counts, canonical_df, group_keys, "inner").filter(
        "value != new_value"
    )
    return changed_df.selectExpr(
        "source_name",
        "column_name",
        "value AS old_value",
        "new_value",
        "count AS changed_rows",
    )


def _apply_replacements(
    source_name: str, df: DataFrame, replacements: DataFrame
) -> DataFrame:
    for column in NORMALIZED_COLUMNS[source_name]:
        lookup_df = replacements.filter(
            (F.col("source_name") == source_name) & (F.col("column_name") == column)
        )
        lookup_df = lookup_df.select("old_value", "new_value").toDF(column, "_respelt")
        df = attach(df, lookup_df, column, match_nulls=False)
        df = df.withColumn(column, F.coalesce("_respelt", column)).drop("_respelt")
    return df
