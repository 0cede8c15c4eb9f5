import random

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, collect_column
from tillroll.operators.cleaning import median, quantile_bounds
from tillroll.operators.quantiles import (
    SortedColumn,
    exact_quantiles,
    quantile_of_ranked,
    ranked_values,
)

RNG = random.Random(1)
PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.99, 1]
DISTRIBUTIONS = {
    "one value": [3.5],
    "all equal": [2.0] * 50,
    "cents": [round(RNG.lognormvariate(4, 1), 2) for _ in range(3000)],
    "a third equal": [9.99] * 500 + [RNG.uniform(9, 11) for _ in range(1000)],
    "both signs": [RNG.gauss(0, 1e-3) for _ in range(999)] + [0.0, -0.0],
    "crowded": [1e6 + RNG.random() * 1e-6 for _ in range(2000)] + [1e6 + 5000],
    "every magnitude": [
        RNG.choice([-1, 1]) * 10.0 ** RNG.randint(-30, 300) for _ in range(300)
    ],
}


def create_numeric_df(spark, values):
    return create_df(spark, "x double", [(value,) for value in values])


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_exact_quantiles_match_numpy(spark, shape):
    df = create_numeric_df(spark, [*DISTRIBUTIONS[shape], None, float("nan")])
    expected = np.quantile(DISTRIBUTIONS[shape], PROBABILITIES)
    assert exact_quantiles(df, "x", PROBABILITIES) == pytest.approx(
        expected, rel=1e-15, abs=0
    )


def test_grouped_quantiles_are_correct_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = DISTRIBUTIONS | {None: [1.0, 2.0]}
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_df(spark, "shape string, x double", [*rows, ("no values", None)])
    ranked_groups = ranked_values(df, ["shape"], "x").groupBy("shape")
    expected = [
        (name, *np.quantile(values, PROBABILITIES).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        ranked_groups.agg(*map(quantile_of_ranked, PROBABILITIES)), expected
    )


def test_exact_quantiles_treat_infinities_as_extremes(spark):
    infinity = float("inf")
    df = create_numeric_df(spark, [infinity, 1.0, -infinity, 2.0, infinity])
    assert exact_quantiles(df, "x", [0.1, 0.5, 0.6, 0.9]) == [
        -infinity,
        2.0,
        infinity,
        infinity,
    ]


def test_all_null_column_has_no_quantiles(spark):
    df = create_numeric_df(spark, [None])
    assert median(df, "x") is None
    assert quantile_bounds(df, "x", (0.01, 0.99), rank_error=0.01) == (None, None)
    with pytest.raises(IndexError):
        SortedColumn(df, "x").values_at([0])


@pytest.mark.parametrize(
    ("prices", "kept"),
    [
        ([10.0, 20.0, 30.0, 40.0], [20.0, 30.0]),
        ([10.0, 20.0], []),
        ([10.0, 10.0], [10.0, 10.0]),
    ],
)
def test_bounds_are_interpolated_and_inclusive(spark, prices, kept):
    df = create_numeric_df(spark, prices)
    assert (
        collect_column(
            df.filter(quantile_bounds(df, "x", (0.01, 0.99)).contain("x")), "x"
        )
        == kept
    )
