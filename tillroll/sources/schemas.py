"""Schemas and logical keys of the source tables.

The exports are not validated upstream, so any column may be null and any key may be duplicated.
Order and review timestamps arrive as strings.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SOURCE_CATEGORY_COL = "product_category_name"
CATEGORY_COL = "product_category_name_english"
PURCHASED_AT_COL = "order_purchase_timestamp"
DELIVERED_AT_COL = "order_delivered_customer_date"
PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

_STRING = StringType()
_DOUBLE = DoubleType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "order_items": _table(
        order_id=_STRING,
        order_item_id=LongType(),
        product_id=_STRING,
        seller_id=_STRING,
        shipping_limit_date=_STRING,
        price=_DOUBLE,
        freight_value=_DOUBLE,
    ),
    "products": _table(
        product_id=_STRING,
        product_category_name=_STRING,
        **dict.fromkeys(PRODUCT_MEASURES, _DOUBLE),
    ),
    "category_translation": _table(
        product_category_name=_STRING,
        product_category_name_english=_STRING,
    ),
    "shop_orders": _table(
        order_id=_STRING,
        customer_id=_STRING,
        order_status=_STRING,
        order_purchase_timestamp=_STRING,
        order_delivered_customer_date=_STRING,
    ),
    "shop_customers": _table(
        customer_id=_STRING,
        customer_city=_STRING,
        customer_state=_STRING,
        customer_zip_code_prefix=_STRING,
    ),
    "reviews": _table(
        order_id=_STRING,
        review_score=_DOUBLE,
        review_comment_message=_STRING,
        review_creation_date=_STRING,
    ),
    "payments": _table(
        order_id=_STRING,
        payment_type=_STRING,
        payment_installments=IntegerType(),
        payment_value=_DOUBLE,
    ),
    "order_updates": _table(
        update_id=LongType(),
        order_id=_STRING,
        customer_id=_STRING,
        order_status=_STRING,
        order_purchase_timestamp=_STRING,
        order_delivered_customer_date=_STRING,
        updated_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
    ),
    "csv_files": _table(file_name=_STRING, source_name=_STRING, file_text=_STRING),
}

ITEM_COLUMNS = tuple(SCHEMAS["order_items"].names)
ID_COLUMNS = ("order_id", "customer_id", "product_id")

# An order's latest update is the one that sorts highest by these columns.
UPDATE_VERSION_COLUMNS = ("updated_at", "update_id")

# Join keys of the seven sales source tables.
SOURCE_KEYS = {
    "order_items": ("order_id", "order_item_id"),
    "products": ("product_id",),
    "category_translation": (SOURCE_CATEGORY_COL,),
    "shop_orders": ("order_id",),
    "shop_customers": ("customer_id",),
    "reviews": ("order_id",),
    "payments": ("order_id",),
}

# Tables whose undeclared columns are passed through to the sales fact table.
OPEN_SCHEMA_TABLES = frozenset({"order_items"})
