"""Market basket analysis. Multiple units or duplicate rows of a product count once per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import drop_nulls
from tillroll.operators.components import connected_components
from tillroll.operators.joins import attach
from tillroll.operators.pairs import frequent_pairs
from tillroll.storage.scratch import materialize


def get_order_products(items: DataFrame) -> DataFrame:
    """Return the distinct non-null (order, product) pairs, materialized for reuse."""
    id_cols = ["order_id", "product_id"]
    return materialize(drop_nulls(items, id_cols).select(*id_cols).distinct())


def count_product_orders(order_products: DataFrame) -> DataFrame:
    """Count the ``orders`` that contain each product."""
    return order_products.groupBy("product_id").agg(F.count("*").alias("orders"))


def product_pairs(order_products: DataFrame, min_shared: int) -> DataFrame:
    """Return product pairs sharing at least `min_shared` orders, with each product's order count."""
    pairs = frequent_pairs(order_products, "order_id", "product_id", min_shared)
    pairs = pairs.toDF("product_a", "product_b", "shared_orders")
    order_counts = count_product_orders(order_products)
    for side in "ab":
        join_key = f"product_{side}"
        pairs = attach(
            pairs, order_counts.toDF(join_key, f"orders_{side}"), join_key, "inner"
        )
    return pairs


def products_bought_together(items: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return `product_pairs` with ``lift``, the ratio of observed to expected co-occurrences."""
    order_products = get_order_products(items)
    total_orders = order_products.agg(F.count_distinct("order_id")).scalar()
    expected_shared = F.col("orders_a") / total_orders * F.col("orders_b")
    lift = F.col("shared_orders") / expected_shared
    return product_pairs(order_products, min_shared).withColumn("lift", lift)


def product_families(order_products: DataFrame, min_shared: int) -> DataFrame:
    """Group products with identical sets of shared orders into families, materialized for reuse.

    Each ``product_id`` has its ``orders``, its ``shared_orders`` with any other pairing candidate,
    and its ``family``, represented by the member with the fewest orders. Products with fewer than
    `min_shared` shared orders are excluded. Order sets are compared by a 128-bit fingerprint.
    """
    candidates = count_product_orders(order_products).filter(
        F.col("orders") >= min_shared
    )
    candidate_items = attach(order_products, candidates, "product_id", "inner")
    multi_product_orders = (
        candidate_items.groupBy("order_id").count().filter("count > 1")
    )
    fingerprint = (F.bit_xor(F.xxhash64(F.lit(salt), "order_id")) for salt in range(2))
    by_product = attach(
        candidate_items, multi_product_orders, "order_id", "semi"
    ).groupBy("product_id", "orders")
    products = by_product.agg(
        F.count("*").alias("shared_orders"), F.array(*fingerprint).alias("set")
    )
    products = products.filter(F.col("shared_orders") >= min_shared)
    representative = F.min(F.struct("orders", "product_id"))["product_id"]
    family_ids = products.groupBy("set").agg(representative.alias("family"))
    return materialize(attach(products, family_ids, "set", "inner").drop("set"))


def family_pairs(
    order_products: DataFrame, families: DataFrame, min_shared: int
) -> DataFrame:
    """Compute `product_pairs` using only the representative product of each family."""
    representative_items = attach(
        order_products, families.filter("product_id = family"), "product_id", "semi"
    )
    return product_pairs(materialize(representative_items), min_shared)


def product_bundles(
    items: DataFrame, min_shared: int = 2, max_order_ratio: int = 20
) -> DataFrame:
    """Assign every product to a bundle: its connected component in the co-purchase graph.

    Two products have an edge if they share at least `min_shared` orders and these make up at least
    1 / `max_order_ratio` of each product's orders. The second condition prevents a best seller from
    connecting everything. The bundle ID is the smallest product ID in the bundle.

    Only each family's representative is paired. Other members are connected to it if they can have
    an edge at all. It has the fewest orders, so it has every edge that they have.
    """
    order_products = get_order_products(items)
    families = product_families(order_products, min_shared)
    families = families.filter(
        F.col("shared_orders") * max_order_ratio >= F.col("orders")
    )
    is_edge = F.col("shared_orders") * max_order_ratio >= F.greatest(
        "orders_a", "orders_b"
    )
    inter_family_edges = family_pairs(order_products, families, min_shared).filter(
        is_edge
    )
    intra_family_edges = families.filter("product_id != family").select(
        "product_id", "family"
    )
    edges = inter_family_edges.select("product_a", "product_b").union(
        intra_family_edges
    )
    components = connected_components(edges).toDF("product_id", "component")
    bundles = components.groupBy("component").agg(
        F.min("product_id").alias("bundle_id"), F.count("*").alias("bundle_size")
    )
    bundled_products = attach(components, bundles, "component", "inner")
    return attach(
        count_product_orders(order_products), bundled_products, "product_id"
    ).select(
        "product_id",
        "orders",
        F.coalesce("bundle_id", "product_id").alias("bundle_id"),
        F.coalesce("bundle_size", F.lit(1)).alias("bundle_size"),
    )
