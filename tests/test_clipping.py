import math
import random
import statistics
from collections import defaultdict

import pytest

from tests.messy_shop import generate_messy_tables
from tests.support import assert_same_rows, create_df
from tillroll.operators import clipping
from tillroll.queries.analyses import iterative_price_clipping


def reference_sigma_clip(rows):
    groups = defaultdict(list)
    for key, value in rows:
        if key is not None and value is not None and math.isfinite(value):
            groups[key].append(value)
    for key, values in groups.items():
        inliers, iterations = values, 0
        while True:
            mean = statistics.fmean(inliers)
            max_deviation = (
                3 * (statistics.stdev(inliers) if len(inliers) > 1 else 0) + 0.005
            )
            remaining = [
                value for value in inliers if abs(value - mean) <= max_deviation
            ]
            if len(remaining) == len(inliers):
                break
            inliers, iterations = remaining, iterations + 1
        yield key, len(values), len(inliers), iterations, mean, min(inliers), max(
            inliers
        )


@pytest.mark.parametrize(
    "small_group_values", [1, 2048], ids=["aggregated", "in arrays"]
)
def test_both_clipping_strategies_match_reference(
    spark, monkeypatch, small_group_values
):
    monkeypatch.setattr(clipping, "SMALL_GROUP_VALUES", small_group_values)
    rng = random.Random(4)
    groups = {
        "single": [7.0],
        "constant": [0.1] * 30,
        "one typo": [20.0] * 30 + [2000.0],
        "ladder": [20.0] * 40 + [21.0] * 9 + [10.0**power for power in range(2, 6)],
        "noisy": [round(rng.gauss(100, 5), 2) for _ in range(300)] + [-100.0],
        "unusable": [None, math.nan, math.inf],
        None: [1.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    clipped_df = clipping.clip_outliers(
        create_df(spark, "k string, x double", rows), "k", "x"
    )
    assert_same_rows(clipped_df, reference_sigma_clip(rows))


def test_price_clipping_matches_reference_on_messy_data(spark, messy_dir):
    prices = [
        (values[2], values[5]) for values in generate_messy_tables()["order_items"]
    ]
    assert_same_rows(
        iterative_price_clipping(spark, messy_dir), reference_sigma_clip(prices)
    )
