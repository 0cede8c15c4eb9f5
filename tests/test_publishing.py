from collections import Counter
from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    row,
    collect_rows,
    create_sales_sources,
    table,
)
from tillroll import SalesSettings
from tillroll.jobs import publish, star
from tillroll.jobs.fact_store import FactStore
from tillroll.jobs.order_store import OrderStore
from tillroll.operators.joins import attach
from tillroll.plans.fact import load_fact
from tillroll.queries.publishing import spreadsheet_sample
from tillroll.sources.stored import KeyedTable


@pytest.fixture(scope="module")
def fact(spark, messy_dir):
    return load_fact(spark, messy_dir)


def updates(spark, *entries):
    """Build an order update log from (update ID, day of change, default order overrides) tuples."""
    rows = [
        (
            update_id,
            *row("shop_orders", **overrides),
            datetime(2023, 2, day),
            datetime(2023, 3, 1),
        )
        for update_id, day, overrides in entries
    ]
    return table(spark, "order_updates", rows)


def test_republishing_month_overwrites_only_its_partition(fact, tmp_path):
    publish.publish_fact(fact, tmp_path)
    original_files = set(tmp_path.glob("*/*/*.parquet"))
    stored_df = publish.overwrite_month_partitions(
        publish.filter_latest_month(fact), tmp_path
    )
    changed_files = original_files ^ set(tmp_path.glob("*/*/*.parquet"))
    assert len({path.parent for path in changed_files}) == 1
    assert_same_rows(stored_df, fact)


def test_joining_star_schema_reconstructs_fact_table(fact, tmp_path):
    tables = star.publish_star_schema(fact, tmp_path)
    joined_df = tables["sales"]
    for dimension, join_key in star.DIMENSION_KEYS.items():
        joined_df = attach(joined_df, tables[dimension], join_key)
    assert_same_rows(joined_df.select(fact.columns), fact)

    days = sorted(day for day, *_ in tables["dates"].collect())
    assert len(days) == (days[-1] - days[0]).days + 1
    checks = star.validate_star_schema(tables).collect()
    assert not any(check.repeated_keys or check.orphan_rows for check in checks)
    assert {check.sales_rows for check in checks} == {fact.count()}


def test_sample_contains_unmodified_rows_from_every_stratum(
    spark, messy_dir, fact, tmp_path
):
    stratum_cols = ["product_category_name_english", "price_segment"]
    stratum_sizes = Counter(collect_rows(fact.select(stratum_cols)))
    sample_df = spreadsheet_sample(spark, messy_dir, tmp_path)
    sample_counts = Counter(
        collect_rows(sample_df.select(*stratum_cols, "stratum_rows"))
    )
    assert sample_counts == {
        (*key, size): min(size, 200) for key, size in stratum_sizes.items()
    }
    assert Counter(collect_rows(sample_df.drop("stratum_rows"))) <= Counter(
        collect_rows(fact)
    )
    assert len(list(tmp_path.glob("*/*.csv"))) == 1


def test_late_and_replayed_batches_do_not_overwrite_newer_updates(spark, tmp_path):
    null_key_order = row("shop_orders", order_id=None)
    store = OrderStore(spark, tmp_path)
    store.start(
        table(spark, "shop_orders", [row("shop_orders")] * 2 + [null_key_order] * 2)
    )
    newer_df = updates(
        spark, (5, 9, {"order_status": None}), (4, 9, {}), (6, 9, {"order_id": None})
    )
    older_df = updates(
        spark, (7, 1, {"order_status": "shipped"}), (8, 1, {"order_id": "new"})
    )
    for batch_df in (newer_df, older_df, newer_df):
        store.merge(batch_df)
    assert_same_rows(
        store.read().select("order_id", "order_status", "update_id"),
        [("o1", None, 5), ("new", "delivered", 8), *[(None, "delivered", None)] * 2],
    )


def test_retried_refresh_recomputes_indirectly_affected_orders(
    spark, tmp_path, monkeypatch
):
    prices = {
        "a": 10.0,
        "b": 20.0,
        "c": 30.0,
        "d": 40.0,
        "e": 50.0,
        "late": 60.0,
        "later": 70.0,
    }
    scores = {"b": 1.0, "c": 1.0, "e": 5.0}
    pending_orders = [
        {"order_id": key, "order_status": "shipped"} for key in ("late", "later")
    ]
    sources = create_sales_sources(
        spark,
        shop_orders=[*({"order_id": key} for key in "abcde"), *pending_orders],
        order_items=[
            {"order_id": key, "price": price} for key, price in prices.items()
        ],
        reviews=[
            {"order_id": key, "review_score": score} for key, score in scores.items()
        ],
    )
    store = FactStore(tmp_path, sources, SalesSettings(price_quantiles=(0.25, 0.75)))

    def read_stored_scores():
        return sorted(collect_rows(store.read().select("order_id", "review_score")))

    store.build()
    assert read_stored_scores() == [("b", 1.0), ("c", 1.0), ("d", 1.0)]

    original_replace = KeyedTable.replace

    def fail_before_fact_write(self, rows, keys=None):
        if "revenue" in rows.columns:
            raise InterruptedError
        original_replace(self, rows, keys)

    delivery_updates_df = updates(
        spark, (1, 9, {"order_id": "late"}), (2, 9, {"order_id": "later"})
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "replace", fail_before_fact_write)
        store.refresh(delivery_updates_df)
    store.refresh(delivery_updates_df)
    assert read_stored_scores() == [("c", 1.0), ("d", 3.0), ("e", 5.0)]

    stale_updates_df = updates(
        spark, (3, 1, {"order_id": "late", "order_status": "canceled"})
    )
    reports = store.refresh(stale_updates_df)
    assert read_stored_scores() == [("c", 1.0), ("d", 3.0), ("e", 5.0)]
    assert collect_rows(reports["category_summary"]) == [("perfumery", 3, 135.0, 3.0)]


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_refresh_interrupted_after_any_write_resumes_with_new_updates(
    spark, tmp_path, monkeypatch, writes
):
    sources = create_sales_sources(
        spark,
        shop_orders=[{"order_id": key} for key in "abcde"],
        order_items=[
            {"order_id": key, "price": 10.0 + n} for n, key in enumerate("abcdefg")
        ],
    )
    store = FactStore(tmp_path, sources, SalesSettings(price_quantiles=(0.25, 0.75)))
    monkeypatch.setattr(store, "write_reports", dict)
    store.build()
    expected = store.read().collect()
    original_replace = KeyedTable.replace
    completed_writes = []

    def fail_after_nth_write(*args):
        completed_writes.append(original_replace(*args))
        if len(completed_writes) == writes:
            raise InterruptedError

    monkeypatch.setattr(KeyedTable, "replace", fail_after_nth_write)
    deliveries = [(n, 9, {"order_id": key}) for n, key in enumerate("fg")]
    with pytest.raises(InterruptedError):
        store.refresh(updates(spark, *deliveries))
    cancellations = [
        (n + 2, 10, order | {"order_status": "canceled"}) for n, _, order in deliveries
    ]
    store.refresh(updates(spark, *deliveries, *cancellations))
    assert_same_rows(store.read(), expected)
