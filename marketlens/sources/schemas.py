"""Declared schemas of the eight marketplace export tables.

Identifiers and free text are strings, counts and scores ints, money
``decimal(18,2)`` and every time a timestamp without zone.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, IntegerType, StringType, StructField,
                               StructType, TimestampNTZType)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", TimestampNTZType()),
        ("order_approved_at", TimestampNTZType()),
        ("order_delivered_carrier_date", TimestampNTZType()),
        ("order_delivered_customer_date", TimestampNTZType()),
        ("order_estimated_delivery_date", TimestampNTZType()),
    ),
    "customers": _schema(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", IntegerType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
    ),
    "order_items": _schema(
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("shipping_limit_date", TimestampNTZType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", StringType()),
        ("order_id", StringType()),
        ("review_score", IntegerType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", TimestampNTZType()),
        ("review_answer_timestamp", TimestampNTZType()),
    ),
    "order_payments": _schema(
        ("order_id", StringType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", IntegerType()),
        ("payment_value", MONEY),
    ),
    "products": _schema(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_name_length", IntegerType()),
        ("product_description_length", IntegerType()),
        ("product_photos_qty", IntegerType()),
        ("product_weight_g", IntegerType()),
        ("product_length_cm", IntegerType()),
        ("product_height_cm", IntegerType()),
        ("product_width_cm", IntegerType()),
    ),
    "sellers": _schema(
        ("seller_id", StringType()),
        ("seller_zip_code_prefix", IntegerType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
    ),
    "product_category_name_translation": _schema(
        ("product_category_name", StringType()),
        ("product_category_name_english", StringType()),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
