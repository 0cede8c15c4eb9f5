"""Test that the sales joins minimize the number and width of shuffled rows."""

import pytest

from tests.support import assert_same_rows, row, save_tables, create_sales_sources
from tests.traffic import (
    NO_BROADCAST_CONF,
    generate_skewed_product_tables,
    count_shuffled_rows,
    get_shuffled_types,
)
from tillroll import read_sources
from tillroll.operators import fan_out, sieve
from tillroll.plans.cleaning import eligible_sales
from tillroll.plans.combine import (
    count_joined_rows,
    join_sales,
    with_placeholder_orders,
)

ORDERS = 200
SELECTED = range(1, ORDERS, 4)
EDGE_CASE_IDS = [
    None,
    "",
    "a",
    "0a",
    "0A",
    "0a ",
    "61",
    "00",
    "ff",
    "ff00",
    "ff0061",
    "é",
    "c3a9",
]
# Broadcast joins are enabled, but every table exceeds the threshold.
MIN_BROADCAST_THRESHOLD_CONF = NO_BROADCAST_CONF | {
    "spark.sql.autoBroadcastJoinThreshold": "1"
}


@pytest.fixture(scope="module")
def mixed_shop(spark, tmp_path_factory):
    """Sources with single-item orders, a quarter of which are in a selected category."""
    products = [
        row("products", product_id=f"p{n}", product_category_name=category)
        for n in range(ORDERS)
        for category in ["fragrancias" if n in SELECTED else "tools"]
    ]
    tables = generate_skewed_product_tables(ORDERS) | {"products": products}
    return read_sources(spark, save_tables(tmp_path_factory.mktemp("mixed"), tables))


def test_items_in_unselected_categories_are_not_shuffled(mixed_shop, set_conf):
    set_conf(MIN_BROADCAST_THRESHOLD_CONF)
    assert count_shuffled_rows(eligible_sales(mixed_shop), "seller_id") == 2 * len(
        SELECTED
    )


def test_unselected_categories_are_excluded_when_bloom_filter_is_saturated(
    mixed_shop, monkeypatch
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", 1)
    assert_same_rows(
        eligible_sales(mixed_shop).select("order_id"), [(f"o{n}",) for n in SELECTED]
    )


def test_count_joined_rows_does_not_shuffle_unselected_items(mixed_shop, set_conf):
    set_conf(MIN_BROADCAST_THRESHOLD_CONF)
    items_df = mixed_shop.order_items
    selected_df = items_df.filter(items_df.product_id.isin([f"p{n}" for n in SELECTED]))
    full_df, filtered_df = map(
        count_joined_rows, (mixed_shop, mixed_shop.replace(order_items=selected_df))
    )
    assert count_shuffled_rows(full_df, "product_id") == count_shuffled_rows(
        filtered_df, "product_id"
    )
    assert_same_rows(full_df, [(len(SELECTED), len(SELECTED))])


def test_all_four_order_join_inputs_use_a_binary_join_key(mixed_shop, set_conf):
    set_conf(NO_BROADCAST_CONF)
    assert (
        get_shuffled_types(eligible_sales(mixed_shop), "order_id").count("binary") >= 4
    )


def test_binary_key_encoding_round_trips_without_collisions(spark):
    sources = create_sales_sources(
        spark,
        order_items=[
            {"order_id": k, "product_id": k, "seller_id": k} for k in EDGE_CASE_IDS
        ],
        products=[{"product_id": k} for k in EDGE_CASE_IDS],
        shop_orders=[{"order_id": k, "customer_id": k} for k in EDGE_CASE_IDS],
        shop_customers=[{"customer_id": k, "customer_city": k} for k in EDGE_CASE_IDS],
        reviews=[{"order_id": k, "review_comment_message": k} for k in EDGE_CASE_IDS],
    )
    id_columns = ("order_id", "product_id", "seller_id", "customer_id")
    joined_df = join_sales(sources).select(
        *id_columns, "customer_city", "review_comment_message"
    )
    assert_same_rows(joined_df, [(k,) * 6 for k in EDGE_CASE_IDS])


def test_missing_orders_are_detected_using_binary_ids(spark, set_conf, monkeypatch):
    set_conf(NO_BROADCAST_CONF)
    monkeypatch.setattr("tillroll.plans.combine.materialize", lambda df: df)
    ids = [*EDGE_CASE_IDS, "o1"]
    sources = with_placeholder_orders(
        create_sales_sources(spark, order_items=[{"order_id": k} for k in ids * 2])
    )
    assert get_shuffled_types(sources.shop_orders, "order_id") == ["binary"]
    assert_same_rows(sources.shop_orders.select("order_id"), [(k,) for k in ids])


def test_salted_join_shuffles_each_side_once(spark, set_conf, monkeypatch):
    set_conf(NO_BROADCAST_CONF)
    monkeypatch.setattr(fan_out, "TILE_ROWS", 4)
    left_df, right_df = (
        spark.range(6).selectExpr("'a' AS k", f"id AS {name}") for name in "xy"
    )
    joined_df = fan_out.attach_many(left_df, right_df, "k")
    assert len(get_shuffled_types(joined_df, "_tile")) == 2
    assert_same_rows(joined_df, [("a", x, y) for x in range(6) for y in range(6)])


def test_deduplication_shuffles_ids_as_binary(spark, tmp_path, set_conf, monkeypatch):
    set_conf(NO_BROADCAST_CONF)
    monkeypatch.setattr(fan_out, "TILE_ROWS", ORDERS // 20)
    duplicated_tables = {
        name: rows * 2 for name, rows in generate_skewed_product_tables(ORDERS).items()
    }
    eligible_df = eligible_sales(
        read_sources(spark, save_tables(tmp_path, duplicated_tables))
    )
    for name in ("order_id", "seller_id", "customer_id"):
        assert set(get_shuffled_types(eligible_df, name)) == {"binary"}
    assert eligible_df.count() == ORDERS


def test_results_are_unchanged_when_hot_keys_exceed_filter_list_limit(
    mixed_shop, monkeypatch
):
    monkeypatch.setattr(fan_out, "TILE_ROWS", 1)
    monkeypatch.setattr("tillroll.plans.combine._LISTED_HASHES", 1)
    duplicated_sources = mixed_shop.replace(
        order_items=mixed_shop.order_items.union(mixed_shop.order_items)
    )
    assert_same_rows(
        eligible_sales(duplicated_sources).select("order_id"),
        [(f"o{n}",) for n in SELECTED],
    )
