import math

import pytest

from tests.support import assert_same_rows, row, save_tables, collect_column
from tillroll.queries.publishing import repair_spellings
from tillroll.sources.tables import read_raw_table

STATUSES = ["delivered", "delivered", " Delivered", "delivered\t", None]
CITIES = ["são", "sa\u0303o", "SAO"]
TABLES = {
    "shop_orders": [row("shop_orders", order_status=status) for status in STATUSES],
    "shop_customers": [row("shop_customers", customer_city=city) for city in CITIES],
    "products": [
        row("products", product_category_name="Óleo", product_weight_g=math.nan)
    ]
    * 2,
    "category_translation": [("oleo", "oil")],
}


def test_repair_spellings_normalizes_variants_and_is_idempotent(spark, tmp_path):
    source_dir = save_tables(tmp_path / "in", TABLES)
    repaired_dir = tmp_path / "out" / "repaired"
    expected = [
        ("shop_orders", "order_status", " Delivered", "delivered", 1, 3),
        ("shop_customers", "customer_city", "sa\u0303o", "são", 1, 3),
        ("shop_customers", "customer_city", "SAO", "são", 1, 3),
        ("category_translation", "product_category_name", "oleo", "Óleo", 1, 1),
    ]
    assert_same_rows(repair_spellings(spark, source_dir, tmp_path / "out"), expected)
    for name, rows in TABLES.items():
        repaired_df = read_raw_table(spark, repaired_dir, name)
        assert repaired_df.dtypes == read_raw_table(spark, source_dir, name).dtypes
        assert repaired_df.count() == len(rows)
    weights = collect_column(
        read_raw_table(spark, repaired_dir, "products"), "product_weight_g"
    )
    assert all(map(math.isnan, weights))

    with pytest.raises(FileExistsError):
        repair_spellings(spark, repaired_dir, tmp_path / "out")
    assert repair_spellings(spark, repaired_dir).isEmpty()
