"""Test the physical plan properties required to run at scale."""

import re

import pytest

from tests.support import executed_plan
from tillroll import SalesSources, read_sources
from tillroll.operators import fan_out
from tillroll.plans.cleaning import eligible_sales
from tillroll.plans.combine import count_joined_rows, join_sales
from tillroll.plans.features import add_features
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import conform_to_schema

ROWS = 12_000


def create_skewed_sources(spark, skewed_table, skewed_key):
    """Create sources with unique keys, except for one hot key in a third of one table's rows."""
    id_exprs = {
        name: "md5(string(id))" for name in ("order_id", "product_id", "customer_id")
    }
    text_columns = (
        "seller_id",
        "shipping_limit_date",
        "customer_city",
        "review_comment_message",
    )
    literal_exprs = {
        "product_category_name": "'perfumery'",
        "product_category_name_english": "'perfumery'",
        "order_status": "'delivered'",
        "order_purchase_timestamp": "'2023-01-02 10:00:00'",
    }

    def create_table(name):
        exprs = (
            id_exprs | dict.fromkeys(text_columns, "md5(string(-id))") | literal_exprs
        )
        if name == skewed_table:
            exprs[skewed_key] = f"if(id % 3 = 0, md5('0'), {id_exprs[skewed_key]})"
        columns = (
            f"{exprs.get(column, 'id')} AS {column}" for column in SCHEMAS[name].names
        )
        df = spark.range(
            0, 1 if name == "category_translation" else ROWS, numPartitions=8
        )
        return conform_to_schema(df.selectExpr(*columns), name)

    return SalesSources.load(spark, create_table)


@pytest.mark.parametrize(
    ("table", "key", "split_joins"),
    [
        ("order_items", "product_id", 1),
        ("order_items", "order_id", 1),
        ("shop_orders", "customer_id", 1),
        ("shop_orders", "order_id", 2),
        ("reviews", "order_id", 2),
        ("shop_customers", "customer_id", 3),
    ],
)
def test_every_fan_out_join_affected_by_a_hot_key_is_salted(
    spark, monkeypatch, table, key, split_joins
):
    salt_calls, original_salt = [], fan_out._dealt
    monkeypatch.setattr(fan_out, "TILE_ROWS", ROWS // 10)
    monkeypatch.setattr(
        fan_out, "_dealt", lambda *args: salt_calls.append(args) or original_salt(*args)
    )
    sources = create_skewed_sources(spark, table, key)
    row_count = eligible_sales(sources).count()
    assert len(salt_calls) == 2 * split_joins
    assert row_count == count_joined_rows(sources).first().sale_rows


def test_review_messages_are_joined_last_and_shuffled_twice(spark, messy_dir, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    sales_df = eligible_sales(read_sources(spark, messy_dir))
    nodes = [sales_df._jdf.queryExecution().executedPlan()]
    shuffle_count = 0
    while nodes:
        node = nodes.pop()
        shuffle_count += (
            node.nodeName() == "Exchange"
            and "review_comment" in node.output().toString()
        )
        nodes += map(node.children().apply, range(node.children().size()))
    assert shuffle_count == 2


def test_fact_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, messy_dir, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sources = read_sources(spark, messy_dir)
    for df in (join_sales(sources), add_features(eligible_sales(sources))):
        assert not re.search(
            "Python|Cartesian|Broadcast|SinglePartition", executed_plan(df)
        )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, messy_dir, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(
        eligible_sales(read_sources(spark, messy_dir), columns=["order_id"])
    )
    assert re.search(r"PushedFilters: \[[^\]]*\(order_status,delivered\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(price\)", plan)
    assert "review_creation_date" not in plan
    assert "payments.parquet" not in plan
