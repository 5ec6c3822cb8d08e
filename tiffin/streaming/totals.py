"""Streaming order and revenue aggregates: incrementally updates the gold tables and hourly sales.

Structured Streaming does not support distinct counts, and a set of order ids per group would grow
without bound in one state row. Instead, the state holds one small marker per group and order, which only
records whether the order is new to the group. Markers come from an aggregation, which reduces a batch to
one row per group and order before the shuffle. Each batch then adds its new orders to the stored count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tiffin.functions.nulls import all_not_null
from tiffin.functions.times import MICROS_PER_HOUR, period_start, add_micros
from tiffin.operators.gold import CUSTOMER_GROUP, RESTAURANT_GROUP, with_order_hour
from tiffin.operators.keys import union_by_name
from tiffin.operators.messages import order_events
from tiffin.operators.ordered import SUM
from tiffin.sources.feeds import Feed
from tiffin.storage import tables
from tiffin.storage.freshness import record_processed_messages
from tiffin.storage.keyed import KeyedTable, MergeRule
from tiffin.storage.lakehouse import Lakehouse
from tiffin.streaming.copies import is_first_batch, with_batch_time
from tiffin.streaming.runner import cached, for_each_batch, merge_each_batch


def _build_gold_merge_rule(
    table: tables.Table, key_types: dict[str, str], *output_exprs: str
) -> MergeRule:
    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in key_types.items()
    )
    return MergeRule(
        table,
        schema=f"{key_schema}, total_orders BIGINT, priced_lines BIGINT, revenue DOUBLE",
        keys=tuple(key_types),
        added=("total_orders", "priced_lines", "revenue"),
        shown=(*key_types, "total_orders", *output_exprs),
    )


STREAMING_GOLD_RULES = (
    _build_gold_merge_rule(
        tables.REVENUE_BY_RESTAURANT,
        dict.fromkeys(RESTAURANT_GROUP, "STRING"),
        "revenue AS total_revenue",
        "try_divide(revenue, priced_lines) AS avg_item_revenue",
    ),
    _build_gold_merge_rule(tables.ORDERS_BY_HOUR, {"order_hour": "INT"}),
    _build_gold_merge_rule(
        tables.CUSTOMER_ORDER_PATTERNS,
        dict.fromkeys(CUSTOMER_GROUP, "STRING"),
        "revenue AS total_spend",
    ),
)
HOURLY_SALES = MergeRule(
    tables.Table(tables.GOLD, "hourly_sales"),
    schema=(
        "restaurant_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
        "total_orders BIGINT, line_count BIGINT, revenue DOUBLE"
    ),
    keys=("restaurant_id", "window_start"),
    added=("total_orders",),
)


def merge_gold(
    lake: Lakehouse, enriched_feed: Feed, time_zone: str = "UTC"
) -> dict[tables.Table, DataFrame]:
    """Merge incoming enriched order lines into the three gold tables and return the updated tables.

    Markers identify their group by a hash. Names, cities and amounts bypass the state store and are
    unioned with the markers.
    """
    targets = [KeyedTable(lake, rule) for rule in STREAMING_GOLD_RULES]
    group_keys = [key for rule in STREAMING_GOLD_RULES for key in rule.keys]
    lines = with_order_hour(enriched_feed.rows, time_zone)
    new_order_markers = (
        with_batch_time(
            lines.select(
                "order_id", inline(array(*map(_hash_group_keys, STREAMING_GOLD_RULES)))
            )
        )
        .groupBy("high", "low", "order_id")
        .agg(is_first_batch().alias("is_new"))
        .filter("is_new")
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        agg_exprs = (
            count("*").alias("rows"),
            count("subtotal").alias("priced_lines"),
            F.sum("subtotal").alias("revenue"),
        )
        with cached(
            batch.groupBy("high", "low", *group_keys).agg(*agg_exprs)
        ) as batch_totals:
            new_order_counts = batch_totals.filter(all_not_null("high")).select(
                struct("high", "low").alias("group"), "rows"
            )
            for target in targets:
                groups = batch_totals.filter(isnull("high")).groupBy(*target.rule.keys)
                groups = groups.agg(
                    *(F.sum(name).alias(name) for name in ("priced_lines", "revenue"))
                )
                increments = groups.withColumn(
                    "group", _hash_group_keys(target.rule)
                ).join(new_order_counts, "group", "left")
                target.merge(
                    increments.withColumn("total_orders", zeroifnull("rows")), batch_id
                )

    markers_and_lines = union_by_name(
        [new_order_markers.select("high", "low"), lines.select(*group_keys, "subtotal")]
    )
    for_each_batch(
        lake,
        enriched_feed.with_rows(markers_and_lines),
        STREAMING_GOLD_RULES[0].table,
        merge_batch,
    )
    for rule in STREAMING_GOLD_RULES:
        record_processed_messages(lake, rule.table, enriched_feed.messages)
    return {target.rule.table: target.read() for target in targets}


def merge_hourly_sales(lake: Lakehouse, messages: Feed) -> DataFrame:
    """Merge incoming order lines into sales per restaurant and UTC hour, and return the updated table.

    Subtotals are summed per message first. Hourly totals and markers share one aggregation, so each
    message is parsed only once. No watermark is used: a single message with a bad timestamp could
    advance it by years, and all subsequent messages would be dropped as late data.
    """
    window_keys = list(HOURLY_SALES.keys)
    events = order_events(
        messages.rows,
        "restaurant_id",
        "order_timestamp",
        "line_count",
        "items.subtotal",
    )
    revenue = aggregate("items.subtotal", lit(None).cast("double"), SUM.combine)
    state = (
        with_batch_time(
            events.filter(all_not_null("order_timestamp") & (col("line_count") > 0))
        )
        .withColumns(
            {
                "window_start": period_start("order_timestamp", MICROS_PER_HOUR),
                "revenue": revenue,
            }
        )
        .groupingSets(
            [[*window_keys, "order_id"], window_keys], *window_keys, "order_id"
        )
        .agg(
            is_first_batch().alias("is_new"),
            *(F.sum(name).alias(name) for name in ("line_count", "revenue")),
        )
    )

    def aggregate_hourly_updates(updates: DataFrame) -> DataFrame:
        new_order_count = count_if(all_not_null("order_id") & col("is_new")).alias(
            "total_orders"
        )
        totals = (
            F.max(when(isnull("order_id"), col(name))).alias(name)
            for name in ("line_count", "revenue")
        )
        return (
            updates.groupBy(window_keys)
            .agg(new_order_count, *totals)
            .withColumn("window_end", add_micros("window_start", MICROS_PER_HOUR))
        )

    return merge_each_batch(
        messages.with_rows(state),
        KeyedTable(lake, HOURLY_SALES),
        aggregate_hourly_updates,
    )


def _hash_group_keys(rule: MergeRule) -> Column:
    """Return a 128-bit hash of the table name and group keys. Spark's hash skips nulls, so null flags are included."""
    hash_inputs = [
        lit(rule.table.name),
        *(expr for key in rule.keys for expr in (isnull(key), col(key))),
    ]
    return struct(
        *(xxhash64(lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
    )
