"""Test recommendations against a reference implementation and check their shuffle volume."""

import random
from collections import Counter, defaultdict
from itertools import permutations

from tests.support import assert_same_rows, row, table
from tests.traffic import NO_BROADCAST_CONF, count_shuffled_rows
from tillroll.models import recommendations


def recommend(spark, baskets, order_customers, **options):
    items = [
        row("order_items", order_id=o, product_id=p)
        for o, basket in baskets.items()
        for p in basket
    ]
    orders = [row("shop_orders", order_id=o, customer_id=c) for o, c in order_customers]
    return recommendations.recommend_products(
        table(spark, "order_items", items),
        table(spark, "shop_orders", orders),
        **options,
    )


def test_single_product_and_bundle_scores_match_reference(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_LEADING_SELLERS", 3)
    rng = random.Random(7)
    bundles = [*"abcdefghijkl", "mn", "opq", "rstuvwxy"]
    baskets = {
        f"o{n}": "".join(rng.sample(bundles, rng.randint(1, 3))) for n in range(70)
    }
    baskets |= {f"alone{n}": product for n, product in enumerate("nnnnnnnnnqqz")}
    order_customers = [(order, f"c{rng.randrange(60)}") for order in baskets] + [
        ("o1", "second")
    ]

    order_counts = Counter(product for basket in baskets.values() for product in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    products_by_customer = defaultdict(set)
    expected = []
    for order, customer in order_customers:
        products_by_customer[customer].update(baskets[order])
    for customer, purchased in products_by_customer.items():
        scores = Counter()
        for (antecedent, consequent), pair_count in pair_counts.items():
            if (
                antecedent in purchased
                and pair_count >= 2
                and pair_count / order_counts[antecedent] >= 0.2
            ):
                scores[consequent] += pair_count / order_counts[antecedent]
        ranked = sorted(
            (-round(scores[p], 9), 0 if p in scores else -order_counts[p], p)
            for p in order_counts.keys() - purchased
        )
        expected += [
            (customer, rank, p, scores.get(p))
            for rank, (*_, p) in enumerate(ranked[:5], 1)
        ]
    assert_same_rows(
        recommend(spark, baskets, order_customers, min_confidence=0.2).drop("reason"),
        expected,
    )


def test_single_product_score_contributions_are_shuffled_once(spark, set_conf):
    set_conf(NO_BROADCAST_CONF)
    baskets = {
        f"o{n}": [f"p{(n + offset) % 100}" for offset in range(4)] for n in range(100)
    }
    recommendations_df = recommend(
        spark, baskets, [(order, order) for order in baskets]
    )
    # Per customer: 16 score contributions, 9 best sellers, and 4 purchases shuffled a few times.
    assert count_shuffled_rows(recommendations_df, "customer_id") <= 100 * (
        16 + 9 + 4 * 6
    )
