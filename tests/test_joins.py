import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, executed_plan, create_df, collect_column
from tillroll.operators import fan_out
from tillroll.operators.fan_out import attach_many
from tillroll.operators.joins import attach
from tillroll.operators.lookups import attach_bucketed, store_bucketed

LEFT = [("a", 1), ("b", 2), (None, 3), ("", 4)]
RIGHT = [("a", 10), ("a", 11), (None, 30), ("z", 99)]
MATCHED = [("a", 1, 10), ("a", 1, 11), ("b", 2, None), ("", 4, None)]


@pytest.fixture
def sides(spark):
    return create_df(spark, "k string, x int", LEFT), create_df(
        spark, "k string, y int", RIGHT
    )


def test_null_keys_match_each_other_but_not_empty_strings(sides):
    assert_same_rows(attach(*sides, "k"), [*MATCHED, (None, 3, 30)])


def test_null_safe_matching_can_be_disabled(sides):
    assert_same_rows(
        attach(*sides, "k", match_nulls=False), [*MATCHED, (None, 3, None)]
    )


def test_semi_and_anti_joins_do_not_duplicate_rows(sides):
    assert_same_rows(attach(*sides, "k", "semi"), [("a", 1), (None, 3)])
    assert_same_rows(attach(*sides, "k", "anti"), [("b", 2), ("", 4)])


@pytest.mark.parametrize("tile_rows", [1, 4, 100])
def test_skew_handling_preserves_join_results(sides, monkeypatch, tile_rows):
    monkeypatch.setattr(fan_out, "TILE_ROWS", tile_rows)
    duplicated_dfs = (df.union(df) for df in sides)
    expected = [*MATCHED[:2], (None, 3, 30)] * 4 + MATCHED[2:] * 2
    assert_same_rows(attach_many(*duplicated_dfs, "k"), expected)


def test_high_fan_out_null_key_is_distributed_across_partitions(spark):
    left_df, right_df = (
        spark.range(2000).selectExpr("string(NULL) AS k", f"id AS {name}")
        for name in "xy"
    )
    partition_counts_df = (
        attach_many(left_df, right_df, "k").groupBy(F.spark_partition_id()).count()
    )
    row_counts = collect_column(partition_counts_df, "count")
    assert sum(row_counts) == 2000**2 and max(row_counts) < sum(row_counts) / 3


def test_join_does_not_shuffle_bucketed_table(spark, sides, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = attach_bucketed(sides[0], store_bucketed(sides[1], "k"), "k", "left")
    assert_same_rows(joined_df, [*MATCHED, (None, 3, 30)])
    plan = executed_plan(joined_df)
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
