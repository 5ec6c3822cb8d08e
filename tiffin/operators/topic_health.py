"""Topic and producer health checks on raw messages: schema drift, offset gaps, duplicates and ingest lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    floor,
    from_json,
    inline,
    length,
    lit,
    map_entries,
    schema_of_variant,
    struct,
    transform,
    when,
    zeroifnull,
)

from tiffin.functions.text import content_hash
from tiffin.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from tiffin.operators.messages import extract_message_fields, order_events
from tiffin.operators.ordered import GREATEST, exact_median, with_preceding_aggregate
from tiffin.schemas import ORDER_FIELDS
from tiffin.storage.scratch import materialize

OFFSETS_PER_SLICE = 100_000

# Maps Spark type name prefixes to JSON types. All other types are numbers.
_KIND_BY_TYPE = {
    "STRI": "string",
    "ARRA": "array",
    "OBJE": "object",
    "BOOL": "boolean",
    "VOID": "null",
}


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count how often each top-level field occurs with each JSON type or is missing.

    Parsing with the fixed schema nulls out mistyped fields and ignores new ones, so neither is visible
    elsewhere. There are few distinct message schemas, so messages are aggregated by schema before
    being exploded into fields.
    """
    fields = from_json(col("value").cast("string"), "MAP<STRING, VARIANT>")
    message_schema = transform(
        map_entries(fields),
        lambda entry: _field_kind_struct(entry["key"], _json_kind(entry["value"])),
    )
    schema_counts = messages.groupBy(message_schema.alias("shape")).agg(
        count("*").alias("message_count"),
        *_first_and_last_seen("timestamp", "timestamp"),
    )
    missing_names = array_except(lit(list(ORDER_FIELDS)), col("shape.field_name"))
    missing_fields = transform(
        missing_names, lambda name: _field_kind_struct(name, lit("missing"))
    )
    return (
        schema_counts.select("*", inline(array_union("shape", missing_fields)))
        .groupBy(
            "field_name",
            "json_kind",
            col("field_name").isin(*ORDER_FIELDS).alias("is_declared"),
        )
        .agg(
            F.sum("message_count").alias("message_count"),
            *_first_and_last_seen("first_seen", "last_seen"),
        )
    )


def find_offset_gaps(
    messages: DataFrame, offsets_per_slice: int = OFFSETS_PER_SLICE
) -> DataFrame:
    """Return each range of missing offsets between consecutive received messages in a partition."""
    received_offsets = messages.select("partition", "offset", "timestamp").distinct()
    slice_exprs = [floor(col("offset") / offsets_per_slice)]
    position = struct("offset", "timestamp")
    with_previous = with_preceding_aggregate(
        received_offsets,
        "before",
        GREATEST,
        position,
        ["partition"],
        ["offset"],
        slice_exprs,
    )
    return with_previous.select(
        "partition",
        (col("before.offset") + 1).alias("first_missing"),
        (col("offset") - 1).alias("last_missing"),
        (col("offset") - col("before.offset") - 1).alias("missing_count"),
        col("before.timestamp").alias("time_before"),
        col("timestamp").alias("time_after"),
    ).filter(col("missing_count") > 0)


def repeated_orders(messages: DataFrame) -> DataFrame:
    """Return orders that have multiple messages, with counts by cause.

    A redelivery has the same partition and offset, a resend has the same payload at a new offset, and
    a version has a distinct payload.
    """
    events = order_events(messages, "value", "partition", "offset", "broker_timestamp")
    delivery_counts = events.groupBy(
        "order_id", content_hash("value").alias("version"), "partition", "offset"
    ).agg(
        count("*").alias("deliveries"),
        *_first_and_last_seen("broker_timestamp", "broker_timestamp"),
    )
    deliveries = F.sum("deliveries")
    sends = count("*")
    versions = count_distinct("version")
    order_stats = delivery_counts.groupBy("order_id").agg(
        deliveries.alias("message_count"),
        versions.alias("versions"),
        (sends - versions).alias("resends"),
        (deliveries - sends).alias("redeliveries"),
        *_first_and_last_seen("first_seen", "last_seen"),
    )
    return order_stats.filter(col("message_count") > 1)


def compute_ingest_lag(messages: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Compute daily volume per partition and the lag in seconds from message creation to broker arrival."""
    group_cols = ["partition", "broker_date"]
    message_metrics = materialize(
        extract_message_fields(
            messages, "partition", "broker_timestamp", "value", "created_at"
        ).select(
            "partition",
            utc_date("broker_timestamp").alias("broker_date"),
            zeroifnull(length("value")).alias("bytes"),
            micros_between("created_at", "broker_timestamp").alias("lag"),
        )
    )
    agg_exprs = {
        "message_count": count("*"),
        "value_bytes": F.sum("bytes"),
        "timed_count": count("lag"),
        "early_count": count_if(col("lag") < 0),
        "late_count": count_if(col("lag") > late_after_seconds * MICROS_PER_SECOND),
    }
    daily_stats = message_metrics.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items()),
        F.max("lag").alias("longest"),
    )
    return daily_stats.join(
        exact_median(message_metrics, group_cols, "lag"), group_cols, "left"
    ).select(
        *group_cols,
        *agg_exprs,
        (col("median") / MICROS_PER_SECOND).alias("median_lag"),
        (col("longest") / MICROS_PER_SECOND).alias("max_lag"),
    )


def _first_and_last_seen(
    first_seen_col: str, last_seen_col: str
) -> tuple[Column, Column]:
    return F.min(first_seen_col).alias("first_seen"), F.max(last_seen_col).alias(
        "last_seen"
    )


def _field_kind_struct(name: Column, kind: Column) -> Column:
    return struct(name.alias("field_name"), kind.alias("json_kind"))


def _json_kind(value: Column) -> Column:
    kind_by_prefix = create_map(
        *(lit(text) for entry in _KIND_BY_TYPE.items() for text in entry)
    )
    # Detect arrays with a cast to avoid inferring the type of every element.
    is_array = value.try_cast("ARRAY<VARIANT>").isNotNull()
    type_name = when(is_array, "ARRAY").otherwise(
        coalesce(schema_of_variant(value), lit("VOID"))
    )
    return coalesce(kind_by_prefix[type_name.substr(1, 4)], lit("number"))
