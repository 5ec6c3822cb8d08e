"""Parse raw topic messages into order events, order lines and current orders.

JSON parsing dominates the cost of every job, so callers specify the columns they need and
only those fields are parsed, once. Everything except ``current_orders`` works row by row and
supports both batch and streaming DataFrames.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    from_json,
    inline_outer,
    json_object_keys,
    length,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from tiffin.functions.money import items_amount
from tiffin.functions.nulls import all_not_null
from tiffin.functions.times import parse_instant
from tiffin.operators.keys import latest_per_key
from tiffin.schemas import ORDER_FIELDS, order_schema

# Maps each item-level column of an order line to its source field in the item.
ITEM_COLUMNS = {
    "item_id": "item_id",
    "item_name": "name",
    "item_category": "category",
    "quantity": "quantity",
    "unit_price": "unit_price",
    "subtotal": "subtotal",
}
_ORDER_HEADER_COLUMNS = (
    "order_id",
    "order_timestamp",
    "restaurant_id",
    "customer_id",
    "order_type",
)
LINE_COLUMNS = (
    *_ORDER_HEADER_COLUMNS,
    *ITEM_COLUMNS,
    "total_amount",
    "payment_method",
    "order_status",
    "created_at",
    "offset",
)
ORDER_COLUMNS = (
    *_ORDER_HEADER_COLUMNS,
    "payment_method",
    "order_status",
    "total_amount",
    "created_at",
    "line_count",
    "amount",
)

# Sort key for the messages of one order; the highest value is the latest message.
MESSAGE_VERSION = ("created_at", "broker_timestamp", "partition", "offset")

# Source JSON field for each column whose name differs from it.
_SOURCE_FIELD = {
    "order_timestamp": "timestamp",
    "line_count": "items.subtotal",
    "amount": "items.subtotal",
}

_CORRUPT_RECORD_COLUMN = "_flawed_text"
# NaN and Infinity are not valid JSON and would propagate through any sum that includes them.
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
}
# Regex matching the variant types accepted for each field type.
_JSON_KINDS = {"string": "", "integer": "^BIGINT", "double": "^(BIGINT|DECIMAL|DOUBLE)"}


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's order fields as sent. All are null if the payload is not a JSON object."""
    broker_time = col("broker_timestamp").alias("kafka_timestamp")
    return _decode(messages, ORDER_FIELDS).select(*ORDER_FIELDS, "offset", broker_time)


def extract_message_fields(messages: DataFrame, *columns: str) -> DataFrame:
    """Extract the requested columns from every message, including malformed ones.

    Each name is one of ``ORDER_COLUMNS``, an envelope column (the timestamp is exposed as
    ``broker_timestamp``), or ``items.<field>``, which yields an ``items`` array with only the
    requested fields. Fields that are missing, of the wrong type or unparseable are null.
    """
    decoded = _decode(messages, {_SOURCE_FIELD.get(name, name) for name in columns})
    output_columns = dict.fromkeys(name.partition(".")[0] for name in columns)
    return decoded.select(*(_order_column(name) for name in output_columns))


def order_events(messages: DataFrame, *columns: str) -> DataFrame:
    """Return ``order_id`` and the requested columns for every message that has an order id."""
    return extract_message_fields(messages, "order_id", *columns).filter(
        all_not_null("order_id")
    )


def order_lines(messages: DataFrame, *columns: str) -> DataFrame:
    """Explode order events into one row per item, with the requested columns (default: ``LINE_COLUMNS``).

    Lines from duplicate messages and older order versions are not deduplicated. ``total_amount`` is the
    order total repeated on each line, so sum ``subtotal`` instead. An item that is not a
    JSON object yields a line with null item columns.
    """
    columns = columns or LINE_COLUMNS
    order_columns = [name for name in columns if name not in ITEM_COLUMNS]
    item_fields = {name: ITEM_COLUMNS[name] for name in columns if name in ITEM_COLUMNS}
    item_paths = [f"items.{field}" for field in item_fields.values()] or [
        "items.quantity"
    ]
    lines = order_events(messages, *order_columns, *item_paths).select(
        *order_columns, explode("items").alias("item")
    )
    return lines.withColumns(
        {name: col("item")[field] for name, field in item_fields.items()}
    ).select(*columns)


def current_orders(messages: DataFrame, *columns: str) -> DataFrame:
    """Return ``order_id`` and the requested columns (default: ``ORDER_COLUMNS``) from each order's latest message.

    ``amount`` is the exact decimal sum of the item subtotals, or null if any subtotal would overflow.
    """
    columns = columns or ORDER_COLUMNS
    output_columns = dict.fromkeys(
        name.partition(".")[0] for name in ("order_id", *columns)
    )
    return latest_per_key(
        order_events(messages, *columns, *MESSAGE_VERSION),
        ["order_id"],
        MESSAGE_VERSION,
        list(output_columns),
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that produce no order lines, with their raw payload and rejection reason."""
    output_columns = ("partition", "offset", "broker_timestamp", "value", "order_id")
    fields = extract_message_fields(messages, *output_columns, "items.quantity")
    reason = (
        when(all_not_null("order_id"), "no_items")
        .when(zeroifnull(length("value")) == 0, "empty")
        .when(~_is_json_object(col("value").cast("string")), "malformed")
        .otherwise("no_order_id")
    )
    return fields.filter(~has_order_lines()).select(
        *output_columns, reason.alias("reason")
    )


def has_order_lines() -> Column:
    """Check whether a row from ``extract_message_fields`` has an order id and at least one item."""
    return all_not_null("order_id", "items") & (size("items") > 0)


def _decode(messages: DataFrame, paths: Collection[str]) -> DataFrame:
    schema = order_schema(paths).add(_CORRUPT_RECORD_COLUMN, "string")
    order = from_json(col("value").cast("string"), schema, _JSON_OPTIONS)

    # The parser returns partial results on a type mismatch, which is intended, but also for some
    # truncated payloads. The few corrupt records are therefore checked for well-formed JSON.
    def is_well_formed(parsed: Column) -> Column:
        return parsed[_CORRUPT_RECORD_COLUMN].isNull() | _is_json_object(
            parsed[_CORRUPT_RECORD_COLUMN]
        )

    # A single non-object element makes the parser return null for the entire array.
    def with_recovered_items(parsed: Column) -> Column:
        recovered = parsed.withField(
            "items",
            _parse_items_individually(
                parsed[_CORRUPT_RECORD_COLUMN], schema["items"].dataType.elementType
            ),
        )
        return when(parsed["items"].isNull(), recovered).otherwise(parsed)

    well_formed = F.filter(array(order), is_well_formed)
    # Predicates pushed down through a projection would each re-parse the JSON. Pushdown stops at a
    # generator, so the order is unpacked with one that yields exactly one row.
    fields = inline_outer(
        transform(well_formed, with_recovered_items)
        if "items" in schema.names
        else well_formed
    )
    return messages.withColumnRenamed("timestamp", "broker_timestamp").select(
        "*", fields
    )


def _parse_items_individually(text: Column, item_type: StructType) -> Column:
    """Parse each item separately using the JSON parser's type rules. Non-object elements become null."""

    def parse_field(item: Column, field: StructField) -> Column:
        value = try_variant_get(item, f"$.{field.name}", "variant")
        has_valid_type = schema_of_variant(value).rlike(
            _JSON_KINDS[field.dataType.typeName()]
        )
        return when(has_valid_type, value.try_cast(field.dataType)).alias(field.name)

    def parse_item(item: Column) -> Column:
        is_object = schema_of_variant(item).startswith("OBJECT")
        return when(
            is_object, struct(*(parse_field(item, field) for field in item_type))
        )

    return transform(
        try_variant_get(try_parse_json(text), "$.items", "array<variant>"), parse_item
    )


def _is_json_object(text: Column) -> Column:
    return json_object_keys(text).isNotNull()


def _order_column(name: str) -> Column:
    match name:
        case "order_timestamp" | "created_at":
            return parse_instant(col(_SOURCE_FIELD.get(name, name))).alias(name)
        case "line_count":
            return zeroifnull(array_size("items")).alias(name)
        case "amount":
            return items_amount(col("items")).alias(name)
        case _:
            return col(name)
