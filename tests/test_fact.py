"""Test the fact table's business rules on minimal datasets that are easy to verify by hand."""

from tests.support import assert_same_rows, collect_rows, create_sales_sources
from tillroll import SalesSettings, build_fact
from tillroll.plans.audit import AuditedSales, removed_rows
from tillroll.plans.catalogue import count_selected_items, select_products
from tillroll.plans.combine import count_joined_rows, join_sales
from tillroll.plans.fact import fact_columns
from tillroll.reports import headline

UNTRIMMED = SalesSettings(price_quantiles=(0, 1))


def orders(*order_ids):
    return [{"order_id": order_id} for order_id in order_ids]


def summary(sources, settings=UNTRIMMED):
    fact_df = build_fact(sources, settings)
    return dict(
        headline.summary_statistics(fact_df, count_selected_items(sources)).collect()
    )


def test_categories_match_exactly_with_source_name_fallback(spark):
    names = ["fragrancias", "perfumery", "Perfumery", "perfumery_x", None]
    sources = create_sales_sources(
        spark, products=[{"product_category_name": name} for name in names]
    )
    selected_df = select_products(sources.products, sources.category_translation)
    assert_same_rows(
        selected_df.select("product_category_name", "product_category_name_english"),
        [("fragrancias", "perfumery"), ("perfumery", "perfumery")],
    )


def test_orphan_item_joins_reviews_payments_and_null_customer(spark):
    sources = create_sales_sources(
        spark, shop_orders=[], shop_customers=[{"customer_id": None}]
    )
    columns = ["order_status", "customer_city", "review_score", "payment_type"]
    assert collect_rows(join_sales(sources).select(columns)) == [
        (None, "vila nova", 5.0, "voucher")
    ]


def test_only_distinct_reviews_fan_out_items(spark):
    reviews = [{}, {"review_creation_date": "later"}, {"review_score": 2.0}]
    metrics = summary(
        create_sales_sources(spark, reviews=reviews, order_items=[{"price": 1229.5}])
    )
    assert metrics["Total Revenue"] == "$2,469.00"
    assert metrics["Average Order Value"] == "$1234.50"
    assert metrics["Average Review Score"] == "3.50/5.0"
    assert metrics["Data Retention Rate"] == "200.0%"


def test_imputes_payment_only_for_orders_without_payment_rows(spark):
    payments = [
        {"order_id": "tie", "payment_type": "voucher", "payment_value": 10.0},
        {"order_id": "tie", "payment_type": "bank_slip", "payment_installments": 3},
        {"order_id": "blank", "payment_type": None, "payment_value": float("nan")},
    ]
    order_rows = orders("tie", "blank", "unpaid")
    sources = create_sales_sources(
        spark, shop_orders=order_rows, order_items=order_rows, payments=payments
    )
    columns = ["order_id", "payment_value", "payment_installments", "payment_type"]
    assert_same_rows(
        build_fact(sources, columns=columns),
        [
            ("tie", 55.0, 3, "bank_slip"),
            ("blank", 0.0, 1, "credit_card"),
            ("unpaid", 45.0, None, None),
        ],
    )


def test_median_score_is_computed_after_outlier_removal(spark):
    order_rows = orders("a", "b", "unrated", "outlier")
    scores = {"a": 4.0, "b": 5.0, "outlier": 1.0}
    sources = create_sales_sources(
        spark,
        shop_orders=order_rows,
        order_items=[*order_rows[:3], {"order_id": "outlier", "price": 9000.0}],
        reviews=[
            {"order_id": key, "review_score": score} for key, score in scores.items()
        ],
    )
    fact_df = build_fact(sources, columns=["order_id", "review_score", "satisfaction"])
    rated_rows = [("a", 4.0, "Good"), ("b", 5.0, "Excellent")]
    assert_same_rows(fact_df, [*rated_rows, ("unrated", 4.5, "Excellent")])


def test_skips_score_imputation_when_no_scores_exist(spark):
    fact_df = build_fact(
        create_sales_sources(spark, reviews=[]),
        columns=["review_score", "satisfaction"],
    )
    assert collect_rows(fact_df) == [(None, "No Review")]


def test_price_segment_mode_breaks_ties_by_lower_price(spark):
    metrics = summary(
        create_sales_sources(spark, order_items=[{"price": 900.0}, {"price": 200.0}])
    )
    assert metrics["Most Common Price Segment"] == "Premium"


def test_empty_selection_returns_zero_and_null_metrics(spark):
    metrics = summary(create_sales_sources(spark, products=[]))
    zero_counts = {"Total Orders": "0", "Unique Customers": "0", "Unique Products": "0"}
    assert metrics == dict.fromkeys(headline.METRICS) | zero_counts | {
        "Total Revenue": "$0.00"
    }


def test_settings_control_status_critical_columns_and_exchange_rate(spark):
    sources = create_sales_sources(
        spark,
        shop_orders=[{"order_status": "shipped", "customer_id": None}, {}],
        order_items=[{}, {"seller_id": None}],
    )
    settings = SalesSettings(
        status="shipped", critical_columns=("seller_id",), exchange_rate=2
    )
    fact_df = build_fact(sources, settings, ["order_status", "seller_id", "price_vnd"])
    assert collect_rows(fact_df) == [("shipped", "s1", 80.0)]


def test_extra_item_columns_are_preserved_and_used_in_deduplication(spark):
    sources = create_sales_sources(spark)
    gift_items_df = sources.order_items.selectExpr(
        "*", "explode(array('a', 'b', 'b')) AS `gift.note`"
    )
    sources = sources.replace(order_items=gift_items_df)
    fact_df = build_fact(sources)
    assert fact_df.columns == fact_columns(sources)
    assert (len(fact_df.columns), fact_df.count()) == (44, 2)


def test_removed_rows_are_attributed_to_first_failed_rule(spark):
    sources = create_sales_sources(
        spark,
        shop_orders=[
            {"order_delivered_customer_date": "junk"},
            {"order_delivered_customer_date": "other junk"},
            {"order_id": "void", "order_status": None, "customer_id": None},
        ],
        order_items=[
            *orders("void", "void"),
            {"price": None},
            {"order_item_id": 1},
            {"order_item_id": 2},
            {"price": 140.0},
        ],
    )
    audited = AuditedSales(sources)
    assert collect_rows(audited.log()) == [
        (0, "initial_rows", 10, None, None, None),
        (1, "not_delivered", 2, None, None, None),
        (2, "missing_critical", 2, None, None, None),
        (3, "duplicate", 3, None, None, None),
        (4, "price_outlier", 1, 40.0, 138.0, None),
    ]
    assert_same_rows(
        removed_rows(sources).groupBy("rule").count(),
        [
            ("not_delivered", 2),
            ("missing_critical", 2),
            ("duplicate", 3),
            ("price_outlier", 1),
        ],
    )
    assert audited.cleaned().count() == 2


def test_counts_large_join_without_materializing_it(spark):
    sources = create_sales_sources(
        spark,
        order_items=orders(None) * 10_000 + [{}],
        reviews=orders(None) * 10_000,
        shop_customers=[{"customer_id": None}] * 10_000,
    )
    assert collect_rows(count_joined_rows(sources)) == [(10**12 + 1, 1)]


def test_critical_payment_column_is_checked_when_not_selected(spark):
    sources = create_sales_sources(
        spark, shop_orders=orders("o1", "unpaid"), order_items=orders("o1", "unpaid")
    )
    settings = SalesSettings(critical_columns=("price", "payment_value"))
    assert collect_rows(build_fact(sources, settings, ["order_id"])) == [("o1",)]
