import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tests.messy_shop import generate_messy_tables
from tests.support import assert_same_rows, create_df, row, collect_rows, table
from tillroll.models.recommendations import recommend_products
from tillroll.operators import pairs
from tillroll.operators.components import connected_components
from tillroll.queries.analyses import product_bundles
from tillroll.reports import baskets as basket_reports


def count_all_pairs(baskets):
    return Counter(pair for items in baskets for pair in combinations(sorted(items), 2))


def reference_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


@pytest.mark.parametrize("min_shared", [2, 3])
def test_frequent_pairs_are_exact_with_many_large_baskets(
    spark, monkeypatch, min_shared
):
    monkeypatch.setattr(pairs, "SMALL_BASKET_ITEMS", 3)
    monkeypatch.setattr(pairs, "TILE_ITEMS", 5)
    rng = random.Random(min_shared)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 3, 4, 6, 6, 17])) for _ in range(70)
    ]
    baskets.append(range(40))
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    pairs_df = pairs.frequent_pairs(
        create_df(spark, "b int, i int", rows), "b", "i", min_shared
    )
    counts = count_all_pairs(baskets).items()
    assert_same_rows(
        pairs_df, [(*pair, count) for pair, count in counts if count >= min_shared]
    )


def test_frequent_pairs_counts_large_baskets_without_pair_explosion(spark):
    # Enumerating all pairs in either large basket would produce five billion rows.
    large_baskets = spark.range(200_000).selectExpr("id % 2 AS b", "id DIV 2 AS i")
    items = large_baskets.union(
        create_df(spark, "b bigint, i bigint", [(2, 5), (2, 99_999), (2, -1)])
    )
    assert collect_rows(pairs.frequent_pairs(items, "b", "i", 3)) == [(5, 99_999, 3)]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(500), 500)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2000, 2000),
    ]
    edges += [(3000, 3001), (3001, 3000), (3000, 3001)]
    actual = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, "a int, b int", edges)
    ).collect():
        actual[component].add(node)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert set(map(frozenset, actual.values())) == set(expected.values())


def test_bundles_match_brute_force_reference(spark, messy_dir):
    orders = defaultdict(set)
    for order_id, _, product_id, *_ in generate_messy_tables()["order_items"]:
        if order_id is not None and product_id is not None:
            orders[order_id].add(product_id)
    order_counts = Counter(
        product for products in orders.values() for product in products
    )
    edges = [
        (a, b)
        for (a, b), pair_count in count_all_pairs(orders.values()).items()
        if pair_count >= 2 and 20 * pair_count >= max(order_counts[a], order_counts[b])
    ]
    bundles = reference_connected_components(order_counts, edges)
    assert len(set(bundles.values())) > 1
    expected = [
        (product, order_counts[product], min(b), len(b))
        for product, b in bundles.items()
    ]
    assert_same_rows(product_bundles(spark, messy_dir), expected)


def test_identical_large_orders_do_not_cause_pair_explosion(spark):
    items = spark.range(200_001).selectExpr(
        "string(id DIV 100000) AS order_id", "lpad(id % 100000, 5, '0') AS product_id"
    )
    bundles = (
        basket_reports.product_bundles(items)
        .select("bundle_id", "bundle_size")
        .distinct()
    )
    assert collect_rows(bundles) == [("00000", 100_000)]

    orders = [row("shop_orders", order_id=key, customer_id=key) for key in "012"]
    recommendations = recommend_products(
        items, table(spark, "shop_orders", orders), places=2
    )
    assert_same_rows(
        recommendations,
        [("2", n, f"0000{n}", 2 / 3, "bought_together") for n in (1, 2)],
    )
