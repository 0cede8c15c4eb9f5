from datetime import date, datetime
from decimal import Decimal

from tests.support import assert_same_rows, create_df
from tillroll.reports.movements import monthly_totals, restatement, revenue_bridge
from tillroll.sources.schemas import CATEGORY_COL, PURCHASED_AT_COL

DECEMBER, JANUARY, FEBRUARY, MARCH = date(2022, 12, 1), *(
    date(2023, n, 1) for n in (1, 2, 3)
)


def fact(spark, key_schema, rows):
    rows = [
        (*key, datetime(month.year, month.month, 9), amount)
        for *key, month, amount in rows
    ]
    return create_df(
        spark, f"{key_schema}, {PURCHASED_AT_COL} timestamp_ntz, revenue double", rows
    )


def run_revenue_bridge(spark, rows):
    return revenue_bridge(
        fact(spark, f"{CATEGORY_COL} string, product_id string", rows)
    )


def to_decimals(*amounts):
    return [Decimal(f"{amount:.2f}") for amount in amounts]


def test_revenue_bridge_decomposes_monthly_changes(spark):
    rows = [
        ("soap", "halved", DECEMBER, 5.0),
        ("soap", "halved", DECEMBER, 5.01),
        ("soap", "halved", JANUARY, 6.0),
        ("soap", None, DECEMBER, 2.0),
        ("soap", None, JANUARY, 2.5),
        ("soap", None, JANUARY, None),
        ("soap", "stopped", DECEMBER, 7.0),
        ("soap", "started", JANUARY, 3.0),
        ("oil", "started", MARCH, 1.0),
    ]
    expected = [
        ("soap", JANUARY, *to_decimals(19.01, 11.5, 3, -7, -3.01, -0.5)),
        ("soap", FEBRUARY, *to_decimals(11.5, 0, 0, -11.5, 0, 0)),
        ("soap", MARCH, *to_decimals(0, 0, 0, 0, 0, 0)),
        ("oil", JANUARY, *to_decimals(0, 0, 0, 0, 0, 0)),
        ("oil", FEBRUARY, *to_decimals(0, 0, 0, 0, 0, 0)),
        ("oil", MARCH, *to_decimals(0, 1, 1, 0, 0, 0)),
    ]
    assert_same_rows(run_revenue_bridge(spark, rows), expected)


def test_revenue_bridge_requires_two_months(spark):
    assert run_revenue_bridge(spark, []).isEmpty()
    assert run_revenue_bridge(spark, [("soap", "bar", MARCH, 1.0)]).isEmpty()


def test_restatement_assigns_reason_to_each_changed_order_month(spark):
    def build_monthly_totals(*rows):
        return monthly_totals(fact(spark, "order_id string", rows), "order_id")

    unchanged_rows = [("same", MARCH, 1.0), ("split", MARCH, 1.0)]
    before_df = build_monthly_totals(
        *unchanged_rows,
        *(
            (order_id, JANUARY, 2.0)
            for order_id in (None, "gone", "late", "twice", "split")
        ),
    )
    after_df = build_monthly_totals(
        *unchanged_rows,
        *[("twice", JANUARY, 1.0)] * 2,
        ("late", FEBRUARY, 2.0),
        ("new", MARCH, None),
        ("dear", MARCH, 9.0),
    )
    updated_order_ids = [None, "gone", "late", "twice", "twice", "new", "same", "split"]
    updates_df = create_df(
        spark, "order_id string", [(order_id,) for order_id in updated_order_ids]
    )
    expected = [
        (None, JANUARY, 1, 0, *to_decimals(2, 0), "price_bounds"),
        ("dear", MARCH, 0, 1, *to_decimals(0, 9), "price_bounds"),
        ("new", MARCH, 0, 1, *to_decimals(0, 0), "entered"),
        ("gone", JANUARY, 1, 0, *to_decimals(2, 0), "left"),
        ("late", JANUARY, 1, 0, *to_decimals(2, 0), "moved"),
        ("late", FEBRUARY, 0, 1, *to_decimals(0, 2), "moved"),
        ("split", JANUARY, 1, 0, *to_decimals(2, 0), "moved"),
        ("twice", JANUARY, 1, 2, *to_decimals(2, 2), "changed"),
    ]
    assert_same_rows(restatement(before_df, after_df, updates_df), expected)
    assert restatement(before_df, before_df, updates_df.limit(0)).isEmpty()
