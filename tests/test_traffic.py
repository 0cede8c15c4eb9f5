"""Test that the sales jobs shuffle and materialize no more rows than necessary."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    row,
    save_tables,
    create_sales_sources,
    table,
)
from tests.traffic import (
    NO_BROADCAST_CONF,
    generate_skewed_product_tables,
    get_parquet_codecs,
    count_shuffled_rows,
    track_scratch_tables,
)
from tillroll import SalesSettings, read_sources
from tillroll.jobs import publish
from tillroll.jobs.batch_run import run_sales_batch
from tillroll.jobs.fact_store import FactStore
from tillroll.operators import fan_out, sieve
from tillroll.plans.cleaning import eligible_sales
from tillroll.plans.combine import (
    DuplicatePolicy,
    combine,
    join_sales,
    with_placeholder_orders,
)
from tillroll.queries import analyses, publishing, sales, steps
from tillroll.reports.movements import restatement
from tillroll.reports.orders import order_level_sales
from tillroll.settings import DEFAULT_SETTINGS
from tillroll.sources.csv_exports import write_csv

ORDERS = 200


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return save_tables(
        tmp_path_factory.mktemp("best_seller"), generate_skewed_product_tables(ORDERS)
    )


@pytest.fixture
def items_stored_for_tiling(monkeypatch):
    """Make the top product a hot key; return a function counting items materialized for salting."""
    monkeypatch.setattr(fan_out, "TILE_ROWS", ORDERS // 20)
    scratch_tables = track_scratch_tables(monkeypatch)
    return lambda: sum(
        df.count() for df in scratch_tables if {"_row", "price"} <= {*df.columns}
    )


def test_deduplication_and_payment_aggregation_reuse_join_shuffles(
    spark, shop_dir, set_conf
):
    set_conf(NO_BROADCAST_CONF)
    eligible_df = eligible_sales(read_sources(spark, shop_dir))
    expected = {
        "seller_id": 2,
        "order_status": 2,
        "customer_city": 2,
        "payment_type": 1,
    }
    assert {
        column: count_shuffled_rows(eligible_df, column) / ORDERS for column in expected
    } == expected


def test_string_join_keys_do_not_collide_with_null_keys(spark):
    keys = [None, "", "~", "~~", "~a", "a"]
    sources = create_sales_sources(
        spark,
        order_items=[{"order_id": key, "product_id": key} for key in keys],
        products=[{"product_id": key} for key in keys],
        shop_orders=[{"order_id": key, "customer_id": key} for key in keys],
        shop_customers=[
            {"customer_id": key, "customer_city": repr(key)} for key in keys
        ],
        payments=[{"order_id": key, "payment_type": str(key)} for key in keys],
    )
    columns = ("order_id", "product_id", "customer_id", "payment_type", "customer_city")
    assert_same_rows(
        join_sales(sources).select(*columns), [(*[k] * 4, repr(k)) for k in keys]
    )


@pytest.mark.parametrize("copies", [DuplicatePolicy.KEEP, DuplicatePolicy.COUNT])
def test_isolating_hot_keys_preserves_results(spark, messy_dir, monkeypatch, copies):
    sources = with_placeholder_orders(read_sources(spark, messy_dir))
    expected = combine(sources, DEFAULT_SETTINGS, copies).collect()
    monkeypatch.setattr(fan_out, "TILE_ROWS", 4)
    monkeypatch.setattr("tillroll.plans.combine._USUAL_REPEATS", 1)
    assert_same_rows(combine(sources, DEFAULT_SETTINGS, copies), expected)


@pytest.mark.parametrize("words", [1, sieve.FILTER_WORDS])
@pytest.mark.parametrize("listed", [slice(0, 0), slice(0, None, 2), slice(1, None, 2)])
def test_bloom_joins_are_exact_even_when_filter_is_saturated(
    spark, monkeypatch, words, listed
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    values = [(None,), *((str(n),) for n in range(200))]
    df, keys_df = (
        create_df(spark, "id string", rows * 2) for rows in (values, values[listed])
    )
    assert_same_rows(sieve.bloom_semi_join(df, keys_df, "id"), values[listed] * 2)
    assert_same_rows(
        sieve.bloom_anti_join(df, keys_df, "id"), [*{*values} - {*values[listed]}] * 2
    )


def test_restatement_shuffles_unchanged_order_totals_once(spark, set_conf):
    set_conf(NO_BROADCAST_CONF)
    schema = "order_id string, month_start date, rows bigint, revenue decimal(18,2)"
    totals = [(f"o{n}", date(2023, 1, 1), 1, Decimal(45)) for n in range(ORDERS)]
    before_df = create_df(spark, schema, totals)
    after_df = create_df(spark, schema, totals[1:])
    restatement_df = restatement(
        before_df, after_df, create_df(spark, "order_id string", [("o0",)])
    )
    assert count_shuffled_rows(restatement_df, "month_start") == 2 * ORDERS
    assert_same_rows(restatement_df.select("order_id", "reason"), [("o0", "left")])


def test_reading_refreshed_fact_does_not_shuffle_unchanged_orders(
    spark, shop_dir, tmp_path, monkeypatch, set_conf
):
    store = FactStore(tmp_path, read_sources(spark, shop_dir))
    monkeypatch.setattr(store, "write_reports", dict)
    store.build()
    now = datetime(2023, 2, 1)
    cancellation = (1, *row("shop_orders", order_status="canceled"), now, now)
    store.refresh(table(spark, "order_updates", [cancellation]))
    set_conf(NO_BROADCAST_CONF)
    assert count_shuffled_rows(store.read(), "revenue") == 1
    assert store.read().count() == ORDERS - 1


def test_batch_run_on_compressed_exports_salts_only_the_hot_key(
    spark, shop_dir, tmp_path, items_stored_for_tiling
):
    for name, source_df in read_sources(spark, shop_dir).by_name().items():
        write_csv(source_df, tmp_path / "in" / f"{name}.csv", "gzip")
    fact_df = run_sales_batch(spark, tmp_path / "in", tmp_path / "out").outputs[
        "sales_fact"
    ]
    assert_same_rows(fact_df.groupBy("revenue").count(), [(45.0, ORDERS)])
    assert items_stored_for_tiling() == ORDERS // 10


@pytest.mark.parametrize(
    "query",
    [
        publishing.export_fact_csv,
        publishing.publish_fact_by_month,
        publishing.dashboard_star_export,
        sales.quarantine_rejected_rows,
        sales.sales_fact,
        sales.cleaning_audit,
        sales.sales_cleaned,
        analyses.order_level_sales,
        sales.sales_joined,
        steps.drop_duplicates,
        steps.filter_delivered,
    ],
)
def test_only_the_hot_key_is_salted(spark, shop_dir, items_stored_for_tiling, query):
    query(spark, shop_dir)
    assert items_stored_for_tiling() == ORDERS // 10


def test_refresh_finds_affected_orders_without_shuffling_reviewed_orders(
    spark, shop_dir, tmp_path, monkeypatch, set_conf
):
    store = FactStore(tmp_path, read_sources(spark, shop_dir))
    find_affected_orders = store._orders_moved_by
    shuffled_row_counts = []

    def find_affected_orders_spy(*args):
        set_conf(NO_BROADCAST_CONF)
        affected_df = find_affected_orders(*args)
        shuffled_row_counts.append(count_shuffled_rows(affected_df, "review_score"))
        return affected_df

    monkeypatch.setattr(store, "_orders_moved_by", find_affected_orders_spy)
    monkeypatch.setattr(store, "write_reports", dict)
    store.build()
    now = datetime(2023, 2, 1)
    store.refresh(table(spark, "order_updates", [(1, *row("shop_orders"), now, now)]))
    assert shuffled_row_counts == [0]


def test_refresh_adds_and_removes_unchanged_order_as_price_bounds_shift(
    spark, tmp_path, monkeypatch
):
    prices = {"cheap": 10.0, None: 20.0, "o1": 30.0}
    sources = create_sales_sources(
        spark,
        shop_orders=[{"order_id": "cheap"}, {"order_id": None}],
        order_items=[
            {"order_id": key, "price": price} for key, price in prices.items()
        ],
    )
    store = FactStore(tmp_path, sources, SalesSettings(price_quantiles=(0.25, 0.75)))
    monkeypatch.setattr(store, "write_reports", dict)
    store.build()
    for day, status, expected in [
        (1, "delivered", [(None, 20.0)]),
        (2, "canceled", []),
    ]:
        now = datetime(2023, 2, day)
        update = (day, *row("shop_orders", order_status=status), now, now)
        store.refresh(table(spark, "order_updates", [update]))
        assert_same_rows(store.read().select("order_id", "price"), expected)


def test_export_writes_uncompressed_csv_from_zstd_scratch_tables(
    spark, shop_dir, tmp_path, monkeypatch
):
    scratch_tables = track_scratch_tables(monkeypatch)
    exported_df = publishing.export_fact_csv(spark, shop_dir, tmp_path)
    assert get_parquet_codecs(
        *(df for df in scratch_tables if "price" in df.columns)
    ) == {"ZSTD"}
    assert all(path.endswith(".csv") for path in exported_df.inputFiles())
    assert exported_df.count() == ORDERS


@pytest.mark.parametrize(
    "query",
    [
        publishing.export_fact_csv,
        sales.quarantine_rejected_rows,
        sales.sales_fact,
        sales.cleaning_audit,
        sales.sales_cleaned,
        sales.sales_joined,
        steps.drop_duplicates,
    ],
)
def test_sales_scratch_tables_use_zstd_compression(spark, shop_dir, monkeypatch, query):
    monkeypatch.setattr(fan_out, "TILE_ROWS", ORDERS // 20)
    scratch_tables = track_scratch_tables(monkeypatch)
    query(spark, shop_dir)
    assert get_parquet_codecs(
        *(df for df in scratch_tables if "price" in df.columns)
    ) == {"ZSTD"}


def test_partitioning_by_month_does_not_shuffle_feature_columns(
    spark, messy_dir, monkeypatch, set_conf
):
    writes, original_write = [], publish.write_table

    def write_spy(df, *args, **kwargs):
        writes.append((df, written_df := original_write(df, *args, **kwargs)))
        return written_df

    monkeypatch.setattr(publish, "write_table", write_spy)
    publishing.publish_fact_by_month(spark, messy_dir)
    (full_df, _), (latest_df, written_df) = writes
    assert_same_rows(written_df, sales.sales_fact(spark, messy_dir))
    set_conf(NO_BROADCAST_CONF)
    assert (
        count_shuffled_rows(full_df, "season")
        == count_shuffled_rows(latest_df, "season")
        == 0
    )
    assert get_parquet_codecs(written_df) == {"ZSTD"}


def test_star_schema_tables_use_zstd_compression(spark, shop_dir, tmp_path):
    publishing.dashboard_star_export(spark, shop_dir, tmp_path)
    tables = [
        spark.read.parquet(str(table_dir))
        for table_dir in (tmp_path / "star").iterdir()
    ]
    assert [get_parquet_codecs(df) for df in tables] == [{"ZSTD"}] * 4


def test_order_lines_and_headers_are_each_shuffled_once(spark, shop_dir, set_conf):
    orders_df = analyses.order_level_sales(spark, shop_dir)
    set_conf({"spark.sql.adaptive.enabled": "false"})
    assert count_shuffled_rows(orders_df) == 2 * ORDERS


def test_isolating_large_orders_preserves_totals(spark, messy_dir, monkeypatch):
    fact_df = sales.sales_fact(spark, messy_dir)
    expected = order_level_sales(fact_df).collect()
    assert any(order.quantity > 1 for order in expected)
    monkeypatch.setattr(fan_out, "TILE_ROWS", 1)
    assert_same_rows(order_level_sales(fact_df), expected)


def test_filter_delivered_parses_timestamps_before_shuffling(spark, shop_dir, set_conf):
    set_conf(NO_BROADCAST_CONF)
    nodes = [
        steps.filter_delivered(spark, shop_dir)._jdf.queryExecution().executedPlan()
    ]
    shuffle_schemas = ""
    while nodes:
        node = nodes.pop()
        shuffle_schemas += (
            node.schema().catalogString() if node.nodeName() == "Exchange" else ""
        )
        nodes += map(node.children().apply, range(node.children().size()))
    assert "order_purchase_timestamp:timestamp_ntz" in shuffle_schemas
    assert "order_purchase_timestamp:string" not in shuffle_schemas
