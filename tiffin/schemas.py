"""Explicit input schemas. Schema inference is never used."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The columns of Spark's Kafka source, stored unchanged in the raw table.
ENVELOPE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestamptype INT"
)

CUSTOMERS_SCHEMA = "customer_id STRING, name STRING, city STRING, join_date DATE"
RESTAURANTS_SCHEMA = (
    "restaurant_id STRING, name STRING, city STRING, country STRING, time_zone STRING"
)
MENU_ITEMS_SCHEMA = (
    "restaurant_id STRING, item_id STRING, name STRING, category STRING, price DOUBLE, "
    "is_vegetarian BOOLEAN, spice_level INT"
)
CUSTOMERS_HISTORY, RESTAURANTS_HISTORY, MENU_ITEMS_HISTORY = (
    f"version_id BIGINT, {dimension_schema}, valid_from TIMESTAMP, valid_to TIMESTAMP"
    for dimension_schema in (CUSTOMERS_SCHEMA, RESTAURANTS_SCHEMA, MENU_ITEMS_SCHEMA)
)
REVIEWS_SCHEMA = (
    "review_id STRING, order_id STRING, customer_id STRING, restaurant_id STRING, "
    "review_text STRING, rating INT, review_timestamp TIMESTAMP"
)
REVIEW_LABELS_SCHEMA = "review_id STRING, hand_label STRING, is_holdout BOOLEAN"
LEXICON_SCHEMA = "term STRING, weight INT"

# The JSON fields that producers send in an order message and in each of its items.
ITEM_FIELDS = {
    "item_id": StringType(),
    "name": StringType(),
    "category": StringType(),
    "quantity": IntegerType(),
    "unit_price": DoubleType(),
    "subtotal": DoubleType(),
}
ORDER_FIELDS = {
    "order_id": StringType(),
    "timestamp": StringType(),
    "restaurant_id": StringType(),
    "customer_id": StringType(),
    "order_type": StringType(),
    "items": ArrayType(
        StructType([StructField(*field) for field in ITEM_FIELDS.items()])
    ),
    "total_amount": DoubleType(),
    "payment_method": StringType(),
    "order_status": StringType(),
    "created_at": StringType(),
}


def order_schema(field_paths: Collection[str]) -> StructType:
    """Return the order schema pruned to field paths such as ``order_id`` or ``items.subtotal``."""
    schema = StructType()
    for name, data_type in ORDER_FIELDS.items():
        if name in field_paths:
            schema.add(name, data_type)
        elif isinstance(data_type, ArrayType):
            nested_fields = [
                field
                for field in data_type.elementType
                if f"{name}.{field.name}" in field_paths
            ]
            if nested_fields:
                schema.add(name, ArrayType(StructType(nested_fields)))
    return schema
