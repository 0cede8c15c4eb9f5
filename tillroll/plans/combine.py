"""Join the selected items with their products, orders, customers, reviews and payments.

Joins are null-safe and duplicate keys fan out, so an order with two reviews produces two rows for
each of its items.

Items are joined to products, and orders to customers; then all inputs are co-partitioned by order
ID in one shuffle. The long review messages are joined last, so the wide rows are never shuffled.
Skewed keys, whose row count or fan-out could overload a task, are processed separately, and only
their joins are split by output size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import quoted
from tillroll.functions.money import total
from tillroll.operators import fan_out
from tillroll.operators.cleaning import drop_nulls
from tillroll.operators.copies import count_copies
from tillroll.operators.gathering import repartition_by_packed_key, pack_ids, unpack_ids
from tillroll.operators.joins import attach, union_all
from tillroll.operators.sieve import bloom_prefilter
from tillroll.plans.catalogue import select_products
from tillroll.plans.orders import is_sale, parse_order_timestamps
from tillroll.plans.payments import PAYMENT_COLUMNS, rollup_payments
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.sources.schemas import (
    CATEGORY_COL,
    PRODUCT_MEASURES,
    SCHEMAS,
    SOURCE_CATEGORY_COL,
)
from tillroll.sources.tables import SalesSources
from tillroll.storage.scratch import materialize

COPY_COUNT_COLUMN = "_copies"
REVIEW_COLUMNS = ("review_score", "review_comment_message")

# Columns that the joins append to the item columns, in output order.
JOINED_COLUMNS = (
    CATEGORY_COL,
    *PRODUCT_MEASURES,
    *SCHEMAS["shop_orders"].names[1:],
    *SCHEMAS["shop_customers"].names[1:],
    *REVIEW_COLUMNS,
    *PAYMENT_COLUMNS,
)

_USUAL_REPEATS = 64

# Maximum number of hashes to match with an `isin` filter, which unlike a join never shuffles.
_LISTED_HASHES = 256

# ID columns that stay packed from the first shuffle to the last.
_IDS = ("order_id", "product_id", "seller_id", "customer_id")

# The tables joined on each key. Payments come fourth because they cause no fan-out.
_TABLES_BY_KEY = {
    "order_id": ("order_items", "shop_orders", "reviews", "payments"),
    "customer_id": ("shop_orders", "shop_customers"),
    "product_id": ("order_items", "products"),
}

# A function that joins two tables on a key, with join type "left" or "inner".
Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]


class DuplicatePolicy(Enum):
    """How to handle rows that are identical in all columns."""

    KEEP = auto()
    DROP = auto()
    COUNT = auto()

    def apply(self, df: DataFrame, suffix: str) -> DataFrame:
        """Apply the policy to one join input. `suffix` makes that input's count column unique."""
        if self is DuplicatePolicy.COUNT:
            return count_copies(df, f"{COPY_COUNT_COLUMN}_{suffix}")
        return df.distinct() if self is DuplicatePolicy.DROP else df


def join_sales(
    sources: SalesSources, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each selected item to all its matching rows, without parsing or cleaning."""
    return combine(with_placeholder_orders(sources), settings, DuplicatePolicy.KEEP)


def combine(
    sources: SalesSources,
    settings: SalesSettings,
    duplicate_policy: DuplicatePolicy,
    *,
    with_payments: bool = True,
) -> DataFrame:
    """Return the joined rows for the selected items that have a matching order.

    Two joined rows are duplicates if and only if all their input rows are equal. Duplicates are
    therefore dropped, or counted into `COPY_COUNT_COLUMN`, in each narrow input before the joins,
    so they never fan out.

    Args:
        with_payments: Whether to join payments. Skipping them does not affect the row count.
    """
    skewed_hashes = _get_skewed_key_hashes(sources, with_payments)
    if "order_id" not in skewed_hashes:
        return _combine_copartitioned(
            sources, settings, duplicate_policy, skewed_hashes, with_payments
        )

    def filter_by_order_skew(how: str) -> SalesSources:
        tables = {
            name: _filter_by_key_hash(
                getattr(sources, name), "order_id", skewed_hashes["order_id"], how
            )
            for name in _TABLES_BY_KEY["order_id"]
        }
        return sources.replace(**tables)

    unskewed_df = _combine_copartitioned(
        filter_by_order_skew("anti"),
        settings,
        duplicate_policy,
        skewed_hashes,
        with_payments,
    )
    return unskewed_df.unionByName(
        _combine_tiled(
            filter_by_order_skew("semi"), settings, duplicate_policy, with_payments
        )
    )


def _combine_copartitioned(
    sources: SalesSources,
    settings: SalesSettings,
    duplicate_policy: DuplicatePolicy,
    skewed_hashes: Mapping[str, DataFrame],
    with_payments: bool,
) -> DataFrame:
    """Implement `combine` for unskewed orders. Customer and product keys may still be skewed."""

    def join_and_repartition(key: str, how: str, **inputs: DataFrame) -> DataFrame:
        joined_dfs = []
        if key in skewed_hashes:
            skewed_inputs = {
                name: _filter_by_key_hash(df, key, skewed_hashes[key], "semi")
                for name, df in inputs.items()
            }
            inputs = {
                name: _filter_by_key_hash(df, key, skewed_hashes[key], "anti")
                for name, df in inputs.items()
            }
            left, right = (
                duplicate_policy.apply(pack_ids(skewed_inputs[name], *_IDS), name)
                for name in skewed_inputs
            )
            joined_dfs.append(fan_out.attach_many(left, right, key, how))
        packed = {name: pack_ids(df, *_IDS) for name, df in inputs.items()}
        left, right = (
            duplicate_policy.apply(repartition_by_packed_key(df, key), name)
            for name, df in packed.items()
        )
        joined_dfs.append(left.join(right, key, how))
        return repartition_by_packed_key(union_all(joined_dfs), "order_id")

    products = product_details(sources, settings, DuplicatePolicy.KEEP)
    customers = sources.shop_customers
    items = bloom_prefilter(sources.order_items, products, "product_id")
    line_items = join_and_repartition(
        "product_id", "inner", items=items, products=products
    )
    orders = join_and_repartition(
        "customer_id", "left", orders=sources.shop_orders, customers=customers
    )
    sales = line_items.join(orders, "order_id")
    if with_payments:
        payments = repartition_by_packed_key(
            drop_nulls(sources.payments, ["order_id"]), "order_id"
        )
        sales = sales.join(rollup_payments(payments, settings), "order_id", "left")
    reviews = _prepare_reviews(
        sources.replace(reviews=pack_ids(sources.reviews, *_IDS)), duplicate_policy
    )
    sales = sales.join(
        repartition_by_packed_key(reviews, "order_id"), "order_id", "left"
    )
    return _select_output_columns(unpack_ids(sales, *_IDS), items)


def _combine_tiled(
    sources: SalesSources,
    settings: SalesSettings,
    duplicate_policy: DuplicatePolicy,
    with_payments: bool,
) -> DataFrame:
    """Implement `combine` for orders of any size, at the cost of materializing each join's inputs."""
    products = product_details(sources, settings, duplicate_policy)
    join = fan_out.attach_many
    selected_order_ids = attach(
        sources.order_items, products, "product_id", "semi"
    ).select("order_id")
    orders = attach(
        sources.shop_orders, selected_order_ids.distinct(), "order_id", "semi"
    )
    filtered_sources = sources.replace(shop_orders=orders)
    enriched_orders = order_details(
        filtered_sources, settings, duplicate_policy, join, with_payments=with_payments
    )
    return enrich_items(
        duplicate_policy.apply(sources.order_items, "items"),
        products,
        enriched_orders,
        join,
    )


def _find_skewed_keys(sources: SalesSources, with_payments: bool) -> DataFrame:
    """Return the ``_hash`` of each key value that could overload a task, in one pass over the keys.

    ``kind`` is the join key's index in `_TABLES_BY_KEY`; ``repeats`` flags customers and products
    with unusually many rows in their dimension table.
    """
    key_hashes = union_all(
        getattr(sources, name).selectExpr(
            f"{key_index} kind", f"hash({key}) _hash", f"{table_index} side"
        )
        for key_index, (key, table_names) in enumerate(_TABLES_BY_KEY.items())
        for table_index, name in enumerate(table_names)
        if with_payments or name != "payments"
    )
    *row_counts, payment_count = (
        f"greatest(count_if(side = {table_index}), 1D)" for table_index in range(4)
    )
    is_large = F.expr(
        f"greatest({' * '.join(row_counts)}, {payment_count}) > {fan_out.TILE_ROWS}"
    )
    # Duplicate customer and product keys fan out again per order, so their threshold is much lower.
    has_high_fan_out = F.expr(f"kind > 0 AND {row_counts[1]} > {_USUAL_REPEATS}")
    flagged_df = key_hashes.groupBy("kind", "_hash").agg(
        is_large.alias("is_large"), has_high_fan_out.alias("repeats")
    )
    return flagged_df.filter("is_large OR repeats").drop("is_large")


def _get_skewed_key_hashes(
    sources: SalesSources, with_payments: bool
) -> dict[str, DataFrame]:
    """Map each join key that has skewed values to the hashes of those values.

    An order is also treated as skewed if it references a customer or product with high fan-out.
    """
    join_keys = list(_TABLES_BY_KEY)
    skewed_keys = materialize(_find_skewed_keys(sources, with_payments))
    skew_summary = skewed_keys.groupBy("kind").agg(F.max("repeats")).collect()
    skewed_hashes = {
        join_keys[key_index]: skewed_keys.filter(F.col("kind") == key_index)
        for key_index, _ in skew_summary
    }
    fan_out_hashes = []
    for key in (
        join_keys[key_index]
        for key_index, has_high_fan_out in skew_summary
        if has_high_fan_out
    ):
        referencing_df = getattr(sources, _TABLES_BY_KEY[key][0])
        matched_df = _filter_by_key_hash(
            referencing_df, key, skewed_hashes[key].filter("repeats"), "semi"
        )
        fan_out_hashes.append(matched_df.selectExpr("hash(order_id) AS _hash"))
    if fan_out_hashes:
        order_hashes = union_all(
            [skewed_keys.filter("kind = 0").select("_hash"), *fan_out_hashes]
        )
        skewed_hashes["order_id"] = materialize(order_hashes.distinct())
    return skewed_hashes


def _filter_by_key_hash(
    df: DataFrame, key: str, hashes: DataFrame, how: str
) -> DataFrame:
    """Keep ("semi") or drop ("anti") the rows whose key hash is in `hashes`."""
    hash_values = [
        value for (value,) in hashes.select("_hash").take(_LISTED_HASHES + 1)
    ]
    if len(hash_values) > _LISTED_HASHES:
        return df.join(hashes.select("_hash"), F.hash(key) == F.col("_hash"), how)
    is_match = F.hash(key).isin(hash_values)
    return df.filter(is_match if how == "semi" else ~is_match)


def choose_join_strategy(sources: SalesSources) -> Join:
    """Return `fan_out.attach_many` if one pass over the join keys finds skew, else `attach`."""
    return (
        fan_out.attach_many
        if _find_skewed_keys(sources, with_payments=False).count()
        else attach
    )


def product_details(
    sources: SalesSources, settings: SalesSettings, duplicate_policy: DuplicatePolicy
) -> DataFrame:
    """Build the product side of `combine`."""
    selected = select_products(sources.products, sources.category_translation, settings)
    return duplicate_policy.apply(selected.drop(SOURCE_CATEGORY_COL), "products")


def order_details(
    sources: SalesSources,
    settings: SalesSettings,
    duplicate_policy: DuplicatePolicy,
    join: Join,
    *,
    with_payments: bool = True,
) -> DataFrame:
    """Build the order side of `combine`: orders joined to their customers, payments and reviews."""
    customers = duplicate_policy.apply(sources.shop_customers, "customers")
    enriched_orders = join(
        duplicate_policy.apply(sources.shop_orders, "orders"),
        customers,
        "customer_id",
        "left",
    )
    if with_payments:
        payments = rollup_payments(sources.payments, settings)
        enriched_orders = attach(
            enriched_orders, payments, "order_id", match_nulls=False
        )
    return join(
        enriched_orders, _prepare_reviews(sources, duplicate_policy), "order_id", "left"
    )


def _prepare_reviews(
    sources: SalesSources, duplicate_policy: DuplicatePolicy
) -> DataFrame:
    return duplicate_policy.apply(
        sources.reviews.selectExpr("order_id", *REVIEW_COLUMNS), "reviews"
    )


def enrich_items(
    items: DataFrame, products: DataFrame, orders: DataFrame, join: Join = attach
) -> DataFrame:
    """Join items to products and orders, multiplying any duplicate counts into `COPY_COUNT_COLUMN`."""
    sales = join(
        join(items, products, "product_id", "inner"), orders, "order_id", "inner"
    )
    return _select_output_columns(sales, items)


def _select_output_columns(sales: DataFrame, items: DataFrame) -> DataFrame:
    available_columns = sales.columns
    count_columns = [
        name for name in available_columns if name.startswith(COPY_COUNT_COLUMN)
    ]
    output_columns = (*items.columns, *JOINED_COLUMNS)
    select_exprs = [
        quoted(name)
        for name in output_columns
        if name in available_columns and name not in count_columns
    ]
    if count_columns:
        select_exprs.append(
            " * ".join(f"coalesce({name}, 1)" for name in count_columns)
            + f" AS {COPY_COUNT_COLUMN}"
        )
    return sales.selectExpr(*select_exprs)


def with_parsed_timestamps(sources: SalesSources) -> SalesSources:
    """Parse the sources' order timestamps. Unparseable values all become null and compare equal."""
    return sources.replace(shop_orders=parse_order_timestamps(sources.shop_orders))


def with_placeholder_orders(sources: SalesSources) -> SalesSources:
    """Add a placeholder order, null except for its ID, for each orphaned order ID in the items.

    `combine` then keeps every item, and orphaned items still join to their reviews and payments.
    """
    known_ids = sources.shop_orders.selectExpr("order_id", "true AS is_known")
    referenced_ids = sources.order_items.selectExpr("order_id", "false AS is_known")
    all_ids = pack_ids(known_ids.union(referenced_ids), "order_id")
    distinct_ids = all_ids.groupBy("order_id").agg(F.max("is_known").alias("is_known"))
    orphaned_ids = materialize(
        unpack_ids(distinct_ids.filter("NOT is_known").select("order_id"), "order_id")
    )
    return sources.replace(shop_orders=union_all([sources.shop_orders, orphaned_ids]))


def count_joined_rows(
    sources: SalesSources, settings: SalesSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with the row count of `join_sales` and the count of rows with sale status.

    Each input is counted per join key and the counts are multiplied. The cost is therefore linear
    in the source size, even when duplicate or null keys would cause a join explosion.
    """
    products = product_details(sources, settings, DuplicatePolicy.KEEP)
    items = bloom_prefilter(sources.order_items, products, "product_id")
    product_counts = products.groupBy("product_id").count()
    line_items = attach(
        items.select("order_id", "product_id"), product_counts, "product_id", "inner"
    )
    # Only duplicate customer IDs cause fan-out, and there are usually few enough to broadcast.
    customer_counts = sources.shop_customers.groupBy("customer_id").count()
    customer_counts = materialize(customer_counts.filter("count > 1"))
    orders = attach(sources.shop_orders, customer_counts, "customer_id").fillna(
        1, ["count"]
    )
    count_dfs = [
        line_items.selectExpr("order_id", "count AS lines"),
        orders.select(
            "order_id",
            F.col("count").alias("orders"),
            F.when(is_sale(settings), F.col("count")).alias("sales"),
        ),
        sources.reviews.selectExpr("order_id", "1 AS reviews"),
    ]
    sum_exprs = (
        F.sum(name).alias(name) for name in ("lines", "orders", "sales", "reviews")
    )
    # A placeholder order has a null customer ID, so it matches every customer row with a null ID.
    null_customer_count = sources.shop_customers.selectExpr(
        "greatest(count_if(customer_id IS NULL), 1)"
    )
    item_review_count = F.expr("lines * coalesce(reviews, 1)")
    return (
        union_all(count_dfs)
        .groupBy("order_id")
        .agg(*sum_exprs)
        .withColumn("orders", F.coalesce("orders", null_customer_count.scalar()))
        .agg(
            total(item_review_count * F.col("orders")).alias("joined_rows"),
            total(item_review_count * F.col("sales")).alias("sale_rows"),
        )
    )
