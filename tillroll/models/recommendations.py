"""Recommend products to each customer using association rules mined from all delivered orders.

Rules target families of products that are always bought together (see `product_families`), so two
identical large orders produce one rule instead of one per product pair. Most families contain a
single product, and their votes map directly to customer-product pairs without being expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import drop_nulls
from tillroll.operators.joins import attach, union_all
from tillroll.operators.ranking import running_totals, top_per_group
from tillroll.plans.orders import is_sale
from tillroll.reports.baskets import (
    family_pairs,
    product_families,
    count_product_orders,
)
from tillroll.settings import DEFAULT_SETTINGS, SalesSettings
from tillroll.storage.scratch import ZSTD_WRITE_OPTIONS, materialize

# Number of best sellers to broadcast. Only customers who bought nearly this many need the rest.
_LEADING_SELLERS = 4096


def recommend_products(
    items: DataFrame,
    orders: DataFrame,
    settings: SalesSettings = DEFAULT_SETTINGS,
    places: int = 5,
    min_shared_orders: int = 2,
    min_confidence: float = 0.03,
) -> DataFrame:
    """Return each customer's top `places` unpurchased products, ranked from 1 in ``place``.

    A rule A -> B requires at least `min_shared_orders` orders containing both products, making up
    at least `min_confidence` of A's orders. A recommendation's ``score`` sums the rule confidences
    over the customer's purchased products, and its ``reason`` is bought_together. Remaining slots
    are filled with best sellers, with reason best_seller and a null score. A customer gets fewer
    rows only if no other product was ever sold.
    """
    purchases = _get_purchases(items, orders, settings)
    order_products = purchases.filter("is_first_buyer").select("order_id", "product_id")
    owned = purchases.select("customer_id", "product_id").distinct()

    families = product_families(order_products, min_shared_orders)
    shared = families.filter("product_id != family").select("family").distinct()
    members = materialize(attach(families, shared, "family", "semi"))
    rules = materialize(
        _build_association_rules(
            order_products, families, shared, min_shared_orders, min_confidence
        ),
        ZSTD_WRITE_OPTIONS,
    )
    rule_votes = _compute_votes(owned, members, rules, min_confidence, places)
    best_sellers = _get_best_seller_candidates(owned, order_products, places)

    combined = union_all(
        [rule_votes, best_sellers, owned.withColumn("is_owned", F.lit(True))]
    )
    max_aggs = (F.max(name).alias(name) for name in ("position", "is_owned"))
    # Scoring and ranking share one shuffle, which carries no order-level or item-level rows.
    candidates = (
        combined.repartition("customer_id")
        .groupBy(*owned.columns)
        .agg(_sum_votes(), *max_aggs)
    )
    unpurchased = candidates.filter("is_owned IS NULL")
    order_by = [F.desc("score"), F.expr("if(score IS NULL, position, 0)"), "product_id"]
    return top_per_group(
        unpurchased, ["customer_id"], order_by, places, salted=False
    ).selectExpr(
        "customer_id",
        "place",
        "product_id",
        "score",
        "if(score IS NULL, 'best_seller', 'bought_together') AS reason",
    )


def _get_purchases(
    items: DataFrame, orders: DataFrame, settings: SalesSettings
) -> DataFrame:
    """Return one row per delivered order, product and buyer, materialized for reuse."""
    id_cols = ["order_id", "customer_id"]
    buyers = drop_nulls(orders.filter(is_sale(settings)), id_cols).select(*id_cols)
    is_first_buyer = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("customer_id")) == 1
    )
    buyers = (
        buyers.repartition("order_id")
        .distinct()
        .withColumn("is_first_buyer", is_first_buyer)
    )
    order_products = (
        drop_nulls(items, ["product_id"]).select("order_id", "product_id").distinct()
    )
    return materialize(
        attach(order_products, buyers, "order_id", "inner"), ZSTD_WRITE_OPTIONS
    )


def _build_association_rules(
    contents: DataFrame,
    families: DataFrame,
    shared: DataFrame,
    min_shared_orders: int,
    min_confidence: float,
) -> DataFrame:
    """Build a rule from each ``family`` to every family that any of its members recommends.

    Multi-product families, listed in `shared`, also get a rule to themselves. ``from_shared`` and
    ``to_shared`` flag whether the antecedent and the consequent are multi-product families.
    """
    cross_family_rules = family_pairs(contents, families, min_shared_orders).selectExpr(
        "stack(2, product_a, product_b, orders_a, product_b, product_a, orders_b)"
        " AS (family, suggested, orders)",
        "shared_orders",
    )
    self_rules = families.filter("product_id = family").selectExpr(
        "*", "family AS suggested"
    )
    rules = cross_family_rules.unionByName(self_rules.drop("product_id"))
    rules = rules.filter(F.expr("shared_orders / orders") >= min_confidence)
    for join_key, flag_col in (("family", "from_shared"), ("suggested", "to_shared")):
        flags = shared.selectExpr(f"family AS {join_key}", f"true AS {flag_col}")
        rules = attach(rules, flags, join_key).fillna(False, [flag_col])
    return rules.filter("from_shared OR family != suggested")


def _compute_votes(
    owned: DataFrame,
    members: DataFrame,
    rules: DataFrame,
    min_confidence: float,
    places: int,
) -> DataFrame:
    """Apply the rules to each customer's purchases, returning customer-product ``vote`` rows.

    `members` holds the products that belong to multi-product families.
    """
    owned_families = attach(owned, members, "product_id", "inner")
    owned_families = owned_families.groupBy("customer_id", "family", "orders").agg(
        F.expr("count(*) AS owned")
    )
    singletons = owned.selectExpr("customer_id", "product_id AS family")
    matched_rules = union_all(
        [
            attach(
                owned_families,
                rules.filter("from_shared").drop("orders"),
                "family",
                "inner",
            ),
            attach(singletons, rules.filter("NOT from_shared"), "family", "inner"),
        ]
    )
    votes = matched_rules.filter(
        F.expr("shared_orders / orders") >= min_confidence
    ).selectExpr(
        "customer_id",
        "suggested AS family",
        "nvl(owned, 1) * shared_orders / orders AS vote",
        "to_shared",
    )

    by_family = union_all([votes.filter("to_shared"), owned_families]).groupBy(
        "customer_id", "family"
    )
    scores = by_family.agg(_sum_votes(), F.expr("nvl(sum(owned), 0) AS owned"))
    ranked_members = _rank_products(members, ["family"], ["product_id"])
    positions = _get_candidate_positions(scores.filter("score IS NOT NULL"), places)
    member_scores = attach(positions, ranked_members, ["family", "position"], "inner")
    direct_votes = votes.filter("NOT to_shared").selectExpr(
        "customer_id", "family AS product_id", "vote"
    )
    return direct_votes.unionByName(
        member_scores.selectExpr("customer_id", "product_id", "score AS vote")
    )


def _sum_votes() -> Column:
    # Round the sum so that floating-point addition order cannot reorder tied scores.
    return F.expr("rint(sum(vote) * 1e9) / 1e9 AS score")


def _get_best_seller_candidates(
    owned: DataFrame, contents: DataFrame, places: int
) -> DataFrame:
    """Return enough best sellers to fill each customer's slots, with sales rank as ``position``."""
    ranking = _rank_products(
        materialize(count_product_orders(contents)),
        [],
        [F.desc("orders"), "product_id"],
    )
    positions = _get_candidate_positions(
        owned.groupBy("customer_id").agg(F.expr("count(*) AS owned")), places
    )
    is_top = F.col("position") <= _LEADING_SELLERS
    top_sellers = attach(
        positions.filter(is_top),
        F.broadcast(ranking.filter(is_top)),
        "position",
        "inner",
    )
    return top_sellers.unionByName(
        attach(positions.filter(~is_top), ranking, "position", "inner")
    )


def _rank_products(products: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """Assign each product a 1-based ``position`` within its `keys` group."""
    ranked = running_totals(
        products.withColumn("rows", F.lit(1)), keys, order_by, ["rows"]
    )
    return ranked.select(*keys, F.col("running_rows").alias("position"), "product_id")


def _get_candidate_positions(owned_counts: DataFrame, places: int) -> DataFrame:
    """Explode each row into enough positions to leave `places` after excluding owned products."""
    positions = owned_counts.withColumn(
        "position", F.expr(f"explode(sequence(1L, owned + {places}))")
    )
    return positions.drop("owned")
