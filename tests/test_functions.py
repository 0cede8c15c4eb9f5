from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.messy_shop import INVALID_TIMESTAMPS
from tests.support import create_df, collect_column
from tillroll import settings
from tillroll.functions import formats, money, times
from tillroll.functions.labels import at_least, label_by_rules
from tillroll.plans.features import add_features, source_columns


def apply(spark, column_fn, data_type, inputs):
    return collect_column(
        create_df(spark, f"x {data_type}", [(x,) for x in inputs]), column_fn("x")
    )


def test_parses_only_valid_timestamps_in_expected_format(spark):
    invalid = [
        *INVALID_TIMESTAMPS,
        "0000-01-01 00:00:00",
        "2022-07-19 10:00:60",
        "2022-07-19 10:00:00\n",
    ]
    valid = ["2024-02-29 23:59:59", "2022-03-13 02:30:00", "0001-01-01 00:00:00"]
    parsed = apply(spark, times.parse_time, "string", valid + invalid)
    assert parsed == [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2022-01-01 23:00:00", "2022-01-02 01:00:00", 0),
        ("2022-01-01 23:00:00", "2022-01-02 23:00:00", 1),
        ("2022-01-01 23:00:00", "2022-01-01 22:00:00", -1),
        ("2022-03-12 12:00:00", "2022-03-13 12:00:00", 1),
        ("2022-01-01 23:00:00", None, None),
    ],
)
def test_elapsed_days_are_floored_and_ignore_dst(spark, start, end, days):
    df = create_df(spark, "a string, b string", [(start, end)])
    assert collect_column(
        df, times.elapsed_days(times.parse_time("a"), times.parse_time("b"))
    ) == [days]


def test_calendar_features_for_new_year_in_previous_iso_year(spark):
    df = create_df(
        spark, "order_purchase_timestamp timestamp_ntz", [(datetime(2017, 1, 1),)]
    )
    expected = {
        "order_year": 2017,
        "order_dayofweek": 6,
        "order_week": 52,
        "month_name": "January",
        "quarter": 1,
        "season": "Summer",
        "vn_season": "Q1-TetSeason",
        "is_weekend": 1,
    }
    assert (
        add_features(df, names=expected).select(*expected).first().asDict() == expected
    )


def test_features_resolve_to_source_columns():
    assert source_columns(["revenue_vnd", "order_id"]) == {
        "price",
        "freight_value",
        "order_id",
    }


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (
            settings.PRICE_SEGMENTS,
            {
                None: [None, -1, 0],
                "Budget": [0.01, 50],
                "Mid-range": [50.01, 150],
                "Premium": [150.01, 500],
                "Luxury": [500.01, float("inf")],
            },
        ),
        (
            settings.DELIVERY_SPEEDS,
            {
                "Unknown": [None],
                "Fast": [-1, 7],
                "Normal": [8, 14],
                "Slow": [15, 21],
                "Very Slow": [22],
            },
        ),
        (
            settings.SATISFACTION_LEVELS,
            {
                "No Review": [None],
                "Poor": [2.5],
                "Average": [3],
                "Good": [4],
                "Excellent": [4.5],
            },
        ),
        (
            settings.PRODUCT_SIZES,
            {"Unknown": [None], "Mini": [0, 99], "Regular": [100, 499], "Large": [500]},
        ),
        (
            settings.INSTALLMENT_TERMS,
            {
                "Cash/Single": [None, 1],
                "Short-term": [0, 3],
                "Medium-term": [4, 6],
                "Long-term": [7],
            },
        ),
    ],
)
def test_labels_on_both_sides_of_bin_boundaries(spark, rules, expected):
    inputs = [value for values in expected.values() for value in values]
    labels = [label for label, values in expected.items() for _ in values]
    assert apply(spark, rules.label, "double", inputs) == labels


def test_custom_label_rules_apply_in_order(spark):
    rules = [(lambda n: n % 2 == 0, "even"), (at_least(3), "large")]
    labels = apply(
        spark, lambda x: label_by_rules(x, rules, "other"), "int", [4, 5, 1, None]
    )
    assert labels == ["even", "large", "other", "other"]
    assert apply(spark, lambda x: label_by_rules(x, [], "all"), "int", [1]) == ["all"]


def test_conversion_rounds_half_to_even_and_cents_half_up(spark):
    converted = apply(
        spark, lambda x: money.convert(x, 23_000.0), "double", [0.0625, 0.1875, None]
    )
    assert converted == [1438, 4312, None]
    rounded = apply(spark, money.cents, "double", [0.125, -0.125, 10.005])
    assert rounded == [Decimal("0.13"), Decimal("-0.13"), Decimal("10.01")]


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_amount_has_no_rounding_error(spark, partitions):
    amounts_df = spark.range(0, 1_000_000, numPartitions=partitions).selectExpr(
        "19.99D + 0.1D AS x"
    )
    assert collect_column(amounts_df, money.total_amount("x")) == [20_090_000.0]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([None], 0),
        ([0.0625, 0.0625, -1.0], -0.875),
        ([1.0, float("inf")], float("inf")),
    ],
)
def test_total_amount_preserves_fractional_cents(spark, amounts, expected):
    assert apply(spark, money.total_amount, "double", amounts) == [expected]


def test_percent_is_null_for_zero_denominator(spark):
    assert apply(spark, lambda x: money.percent(F.lit(1), x), "int", [0, 8]) == [
        None,
        12.5,
    ]


def test_amount_formatting_matches_python(spark):
    amounts = [1234.5, 2.675, 0.125, 0.375, -9876543.219, 0.0]
    assert apply(spark, formats.as_dollars, "double", amounts) == [
        f"${a:,.2f}" for a in amounts
    ]
    without_separators = apply(
        spark, lambda x: formats.as_dollars(x, separators=False), "double", amounts
    )
    assert without_separators == [f"${a:.2f}" for a in amounts]
    assert apply(spark, formats.as_percentage, "double", [1234.25, None]) == [
        "1234.2%",
        None,
    ]
    assert apply(spark, formats.from_dollars, "string", ["$-1,234.50"]) == [-1234.5]


def test_formats_date_range(spark):
    formatted = apply(
        spark,
        lambda x: formats.format_date_range(x, x),
        "date",
        [date(2021, 1, 5), None],
    )
    assert formatted == ["2021-01-05 to 2021-01-05", None]


@pytest.mark.parametrize(
    "wrong", [{"price_quantiles": (0.9, 0.1)}, {"quantile_error": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        settings.SalesSettings(**wrong)
