"""Audits of the raw sources for data quality issues that joins and cleaning would hide."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.columns import quoted
from tillroll.functions.labels import RuleSet
from tillroll.functions.money import MONEY_TYPE, cents, total
from tillroll.operators.copies import count_copies
from tillroll.operators.joins import union_all
from tillroll.operators.profiles import MISSING_METRICS, RANGE_METRICS, profile
from tillroll.sources.schemas import PRODUCT_MEASURES, SOURCE_CATEGORY_COL, SOURCE_KEYS

# The (source, target) table pairs to check for referential integrity, by join key.
KEY_RELATIONSHIPS = {
    "order_id": (
        ("order_items", "shop_orders"),
        ("reviews", "shop_orders"),
        ("payments", "shop_orders"),
        ("shop_orders", "order_items"),
        ("shop_orders", "reviews"),
        ("shop_orders", "payments"),
    ),
    "product_id": (("order_items", "products"),),
    "customer_id": (("shop_orders", "shop_customers"),),
    SOURCE_CATEGORY_COL: (("products", "category_translation"),),
}

# The raw columns that hold amounts, sizes and scores.
RAW_MEASURES = {
    "order_items": ("price", "freight_value"),
    "products": PRODUCT_MEASURES,
    "reviews": ("review_score",),
    "payments": ("payment_installments", "payment_value"),
}

Tables = Mapping[str, DataFrame]


def _union_by_source(results: Tables) -> DataFrame:
    return union_all(
        result.select(F.lit(name).alias("source_name"), "*")
        for name, result in results.items()
    )


def count_source_rows(tables: Tables) -> DataFrame:
    """Count the rows in each source table."""
    return _union_by_source(
        {name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()}
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Profile each source column: row, null and distinct counts, plus total characters for strings."""
    return _union_by_source(
        {name: _profile_table_columns(table) for name, table in tables.items()}
    )


def _profile_table_columns(table: DataFrame) -> DataFrame:
    metrics = {
        "row_count": "count(*)",
        "null_count": MISSING_METRICS["missing"],
        "distinct_count": "count(DISTINCT {0})",
        "total_chars": "coalesce(sum(length({0})), 0)",
    }
    string_cols = [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
    return profile(table, table.columns, metrics).withColumn(
        "total_chars",
        F.when(F.col("column_name").isin(string_cols), F.col("total_chars")),
    )


def profile_measures(tables: Tables) -> DataFrame:
    """Profile each raw measure: missing values, non-positive values and value range."""
    metrics = {
        "row_count": "count(*)",
        **MISSING_METRICS,
        "not_positive": "count_if({0} <= 0)",
        **RANGE_METRICS,
    }
    return _union_by_source(
        {
            name: profile(tables[name], columns, metrics)
            for name, columns in RAW_MEASURES.items()
        }
    )


def audit_keys(tables: Tables) -> DataFrame:
    """Count duplicate rows and null, duplicate and conflicting keys, which inflate sales via join fan-out."""
    return _union_by_source(
        {name: _audit_key(tables[name], key) for name, key in SOURCE_KEYS.items()}
    )


def _audit_key(table: DataFrame, key: Sequence[str]) -> DataFrame:
    by_key = count_copies(table, "_copies").groupBy(*key)
    key_counts = by_key.agg(
        F.sum("_copies").alias("rows"), F.count("*").alias("versions")
    )
    key_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in key)
    return key_counts.selectExpr(
        "coalesce(sum(rows), 0) AS row_count",
        "coalesce(sum(rows - versions), 0) AS duplicate_rows",
        f"coalesce(sum(if({key_not_null}, 0, rows)), 0) AS null_key_rows",
        f"count_if({key_not_null} AND rows > 1) AS repeated_keys",
        f"count_if({key_not_null} AND versions > 1) AS conflicting_keys",
        f"coalesce(max(if({key_not_null}, rows, 0)), 0) AS max_rows_per_key",
    )


def audit_orphan_keys(tables: Tables) -> DataFrame:
    """Count rows whose key is null or missing from the target table, for each of `KEY_RELATIONSHIPS`."""
    return union_all(
        _audit_relationships(tables, key, table_pairs)
        for key, table_pairs in KEY_RELATIONSHIPS.items()
    )


def _audit_relationships(
    tables: Tables, key: str, table_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Audit all table pairs that share a key by counting rows per key, with one shuffle and no join."""
    table_names = list(dict.fromkeys(name for pair in table_pairs for name in pair))
    keys = _union_by_source(
        {name: tables[name].select(F.col(key).alias("key")) for name in table_names}
    )
    rows_per_key = keys.groupBy("key").agg(
        *(F.count_if(F.col("source_name") == name).alias(name) for name in table_names)
    )

    def audit_pair(source: str, target: str) -> Column:
        is_orphan = f"key IS NOT NULL AND {source} > 0 AND {target} = 0"
        return F.struct(
            F.lit(source).alias("from_table"),
            F.lit(target).alias("to_table"),
            total(source).alias("row_count"),
            total(F.expr(f"if(key IS NULL, {source}, 0)")).alias("null_key_rows"),
            total(F.expr(f"if({is_orphan}, {source}, 0)")).alias("orphan_rows"),
            F.count_if(F.expr(is_orphan)).alias("orphan_keys"),
        )

    audits = F.array(*(audit_pair(*pair) for pair in table_pairs))
    return rows_per_key.agg(audits.alias("links")).select(F.inline("links"))


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each order's deduplicated item charges against its payments, exact to the cent."""

    def amount_or_zero(column: str) -> Column:
        return F.coalesce(cents(column), F.lit(0))

    charge = amount_or_zero("price") + amount_or_zero("freight_value")
    ledger = union_all(
        [
            items.distinct().select("order_id", charge.alias("billed")),
            payments.select("order_id", amount_or_zero("payment_value").alias("paid")),
        ]
    )
    order_totals = (
        ledger.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *(
                F.sum(column).cast(MONEY_TYPE).alias(column)
                for column in ("billed", "paid")
            )
        )
    )
    difference = F.col("paid") - F.col("billed")
    status = (
        F.when(F.isnull("billed"), "no_items")
        .when(F.isnull("paid"), "no_payments")
        .when(difference == 0, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return order_totals.withColumns(
        {"difference": difference.cast(MONEY_TYPE), "status": status}
    )


def compute_label_distribution(
    label_specs: Mapping[str, tuple[DataFrame, str, RuleSet]],
) -> DataFrame:
    """Compute the row count and value range per label, to validate each rule set's thresholds.

    Args:
        label_specs: A mapping from rule set name to a ``(table, column, rules)`` tuple.
    """
    return union_all(
        table.groupBy(
            F.lit(name).alias("rule_set"), rules.label(column).alias("label")
        ).agg(
            F.count("*").alias("row_count"),
            F.min(column).cast("double").alias("min_value"),
            F.max(column).cast("double").alias("max_value"),
        )
        for name, (table, column, rules) in label_specs.items()
    )
