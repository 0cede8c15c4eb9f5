import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_rows
from tillroll.operators import copies, cube
from tillroll.operators.groups import Mode, aggregate_by, split_by_group_size
from tillroll.operators.ranking import running_totals, top_per_group
from tillroll.operators.sampling import stratified_sample

RNG = random.Random(2)
GROUPED = [
    (RNG.choice(["hot"] * 3 + ["a", None]), n, RNG.randint(-5, 50)) for n in range(900)
]
GROUPED.append(("alone", 900, 7))


@pytest.fixture
def grouped(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return create_df(spark, "g string, n int, x int", GROUPED)


def rows_by_group():
    groups = defaultdict(list)
    for row in GROUPED:
        groups[row[0]].append(row)
    return groups.values()


def test_running_totals_accumulate_across_partitions(grouped):
    expected = [
        (*row, running_total, sum(x for _, _, x in rows))
        for rows in rows_by_group()
        for row, running_total in zip(rows, accumulate(x for _, _, x in rows))
    ]
    assert_same_rows(running_totals(grouped, ["g"], ["n"], ["x"]), expected)


def test_top_per_group_ranks_across_partitions(grouped):
    expected = [
        (*row, rank)
        for rows in rows_by_group()
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r[2], r[1]))[:3], start=1
        )
    ]
    assert_same_rows(top_per_group(grouped, ["g"], [F.desc("x"), "n"], 3), expected)


def test_split_by_group_size_isolates_oversized_groups(grouped):
    small_groups_df, large_groups_df = split_by_group_size(grouped, ["g"], 1)
    assert collect_rows(small_groups_df) == [("alone", 900, 7)]
    assert large_groups_df.count() == 900
    assert split_by_group_size(grouped, ["g"], 900)[1] is None


def test_stratified_sample_meets_quotas_and_is_deterministic(grouped):
    sample = collect_rows(stratified_sample(grouped, ["g"], 100, seed=1))
    stratum_sizes = Counter(group for group, _, _ in GROUPED)
    assert Counter(r[0] for r in sample) == {
        group: min(n, 100) for group, n in stratum_sizes.items()
    }
    assert len(set(sample)) == len(sample)
    assert all(r[:3] in GROUPED and r[3] == stratum_sizes[r[0]] for r in sample)
    assert statistics.mean(r[1] for r in sample) == pytest.approx(450, abs=60)

    assert_same_rows(
        stratified_sample(grouped.repartition(3), ["g"], 100, seed=1), sample
    )
    assert set(collect_rows(stratified_sample(grouped, ["g"], 100, seed=2))) != set(
        sample
    )


def test_aggregate_by_applies_per_column_aggregations(spark):
    rows = [
        ("a", "y", 1),
        ("a", "x", 4),
        ("a", None, 2),
        ("a", None, 2),
        ("b", None, None),
    ]
    df = create_df(spark, "k string, kind string, x int", [*rows, (None, "x", 9)])
    agg_spec = {
        "usual": ("kind", Mode("none")),
        "total": ("x", "sum"),
        "values": ("x", "distinct"),
        "spread": ("x", lambda column: F.max(column) - F.min(column)),
    }
    expected = [("a", "x", 9, 3, 3), ("b", "none", 0, 0, None)]
    assert_same_rows(aggregate_by(df, ["k"], agg_spec), expected)
    with pytest.raises(ValueError, match="unknown aggregate"):
        aggregate_by(df, ["k"], {"x": ("x", "middle")})


def test_duplicates_are_counted_and_restored(spark, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_TASK", 4)
    rows = [("a", None)] * 9 + [("a", 1)] * 8 + [(None, None)] * 4 + [("b", 2)]
    df = create_df(spark, "k string, x int", rows)
    assert collect_rows(copies.duplicate_count(df)) == [(22, 18)]
    assert_same_rows(copies.repeat_rows(copies.count_copies(df)), rows)


@pytest.mark.parametrize("max_cells", [1, 100])
def test_cube_counts_distinct_ids_for_every_grouping_set(spark, monkeypatch, max_cells):
    monkeypatch.setattr(cube, "MAX_CELLS", max_cells)
    ids = [*range(60), None]
    rows = [
        (RNG.choice(["x", "y", None]), RNG.randint(1, 3), RNG.choice(ids))
        for _ in range(150)
    ]
    members_by_cell = defaultdict(set)
    for (a, b, member), (grouping_a, grouping_b) in product(
        rows, product((0, 1), repeat=2)
    ):
        if member is not None:
            members_by_cell[
                2 * grouping_a + grouping_b,
                None if grouping_a else a,
                None if grouping_b else b,
            ].add(member)
    df = create_df(spark, "a string, b int, member int", rows)
    counts_df = cube.cube_distinct_counts(df, ["a", "b"], {"members": "member"})
    assert_same_rows(
        counts_df, [(*cell, len(members)) for cell, members in members_by_cell.items()]
    )
