"""Incremental sessionization of customer orders by inactivity gap.

Spark's ``session_window`` either needs a watermark or rewrites all sessions in every batch, and it
shuffles all of a customer's rows to one task. This module instead buckets time into slots as long as
the gap. Two orders in the same slot always share a session, so sessions are computed over a customer's
slots, whose count is bounded by the time range, and each batch recomputes only the affected sessions.
Both tables are partitioned by the days their rows span, so a batch reads only overlapping partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lag,
    sequence,
    when,
)

from tiffin.functions.nulls import all_not_null
from tiffin.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    micros_between,
    period_number,
    add_micros,
)
from tiffin.operators.keys import lookup
from tiffin.operators.messages import order_events
from tiffin.sources.feeds import Feed
from tiffin.storage.keyed import KeyedTable, MergeRule
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import GOLD, SILVER, Table
from tiffin.streaming.runner import cached, for_each_batch


def _day_range_partition(first: str, last: str) -> str:
    """Build the SQL expression for a row's partition key: its first and last UTC epoch day."""
    return f"concat(floor(unix_seconds({first}) / 86400), '_', floor(unix_seconds({last}) / 86400))"


CUSTOMER_SESSIONS = MergeRule(
    Table(GOLD, "customer_sessions"),
    schema=(
        "customer_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, "
        "total_orders BIGINT, restaurant_count BIGINT"
    ),
    keys=("customer_id", "session_start"),
    keep_if="total_orders IS NOT NULL",
    section=_day_range_partition(
        "session_start", "coalesce(session_end, session_start)"
    ),
)
# Customer, order and restaurant per slot, needed for exact distinct counts when sessions merge.
SESSION_VISITS = MergeRule(
    Table(SILVER, "session_visits"),
    schema="customer_id STRING, order_id STRING, restaurant_id STRING, first_time TIMESTAMP, last_time TIMESTAMP",
    keys=("customer_id", "order_id", "restaurant_id", "first_time", "last_time"),
    section=_day_range_partition("first_time", "last_time"),
)

_SLOT_KEYS = ["customer_id", "slot"]
_SESSION_TO_SPAN_COLUMNS = {"session_start": "first_time", "session_end": "last_time"}


def merge_customer_sessions(
    lake: Lakehouse, messages: Feed, gap_minutes: int = 60
) -> DataFrame:
    """Merge incoming orders into customer sessions and return the sessions table.

    An inactivity gap of at least ``gap_minutes`` ends a session; a late-arriving order can bridge such
    a gap. ``gap_minutes`` is part of the stored state and must not change between runs.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    join_keys = list(CUSTOMER_SESSIONS.keys)
    sessions_table = KeyedTable(lake, CUSTOMER_SESSIONS)
    visits_table = KeyedTable(lake, SESSION_VISITS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_visits = visits_table.merge(
            _aggregate_visits(batch_df, gap_micros), batch_id
        )
        padded_spans = new_visits.withColumns(
            {
                "first_time": add_micros("first_time", -gap_micros),
                "last_time": add_micros("last_time", gap_micros),
            }
        )
        # Sessions only grow, so stale versions do not affect the result and need not be deduplicated.
        stored_sessions = _on_days_of(
            padded_spans, sessions_table, batch_id
        ).withColumnsRenamed(_SESSION_TO_SPAN_COLUMNS)
        with cached(
            _join_spans_by_slot(stored_sessions, padded_spans, gap_micros).distinct()
        ) as affected_sessions:
            existing_visits = _join_spans_by_slot(
                _on_days_of(affected_sessions, visits_table, batch_id),
                affected_sessions,
                gap_micros,
            )
            recomputed_sessions = _sessionize_visits(
                new_visits.unionByName(existing_visits), gap_micros
            )
            # If an affected session now starts earlier, its old key is unmatched in the join, which deletes that row.
            affected_keys = affected_sessions.select(
                "customer_id", col("first_time").alias("session_start")
            ).distinct()
            sessions_table.merge(
                recomputed_sessions.join(affected_keys, join_keys, "full"), batch_id
            )

    for_each_batch(lake, messages, CUSTOMER_SESSIONS.table, process_batch)
    return sessions_table.read()


def _aggregate_visits(messages: DataFrame, gap_micros: int) -> DataFrame:
    """Return the first and last timestamp of each order within each slot."""
    return (
        order_events(messages, "customer_id", "restaurant_id", "order_timestamp")
        .groupBy(
            "customer_id",
            "order_id",
            "restaurant_id",
            period_number("order_timestamp", gap_micros),
        )
        .agg(
            F.min("order_timestamp").alias("first_time"),
            F.max("order_timestamp").alias("last_time"),
        )
        .filter(all_not_null("customer_id", "first_time"))
    )


def _sessionize_visits(visits: DataFrame, gap_micros: int) -> DataFrame:
    """Group each customer's visits into sessions separated by at least ``gap_micros``."""
    visits = visits.withColumn("slot", period_number("first_time", gap_micros))
    session_bounds = F.min("first_time").alias("session_start"), F.max(
        "last_time"
    ).alias("session_end")
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    idle_micros = micros_between(
        lag("session_end").over(customer_window), "session_start"
    )
    continuation_slots = (
        visits.groupBy(*_SLOT_KEYS)
        .agg(*session_bounds)
        .withColumn(
            "beginning",
            when(idle_micros.isNull() | (idle_micros >= gap_micros), col("slot")),
        )
        .select(
            *_SLOT_KEYS, F.max("beginning").over(customer_window).alias("first_slot")
        )
        .filter(col("first_slot") < col("slot"))
    )
    order_count = count_distinct("order_id")
    restaurant_count = count_distinct("restaurant_id")
    return (
        lookup(visits, continuation_slots, _SLOT_KEYS)
        .groupBy("customer_id", coalesce("first_slot", "slot"))
        .agg(
            *session_bounds,
            order_count.alias("total_orders"),
            restaurant_count.alias("restaurant_count"),
        )
    )


def _join_spans_by_slot(
    stored_spans: DataFrame, spans: DataFrame, gap_micros: int
) -> DataFrame:
    """Return each stored span once per slot it shares with any of the same customer's ``spans``."""
    slots = explode(
        sequence(
            period_number("first_time", gap_micros),
            period_number("last_time", gap_micros),
        )
    ).alias("slot")
    target_slots = spans.select("customer_id", slots).distinct()
    return lookup(
        stored_spans.select("*", slots), target_slots, _SLOT_KEYS, "left_semi"
    ).drop("slot")


def _on_days_of(spans: DataFrame, table: KeyedTable, batch_id: int) -> DataFrame:
    """Read the rows written before ``batch_id`` from partitions whose day range overlaps ``spans``."""
    span_days = explode(
        sequence(
            period_number("first_time", MICROS_PER_DAY),
            period_number("last_time", MICROS_PER_DAY),
        )
    )
    # Safe to collect: the number of distinct days is bounded by the date range.
    days = (
        {day for (day,) in spans.select(span_days).distinct().collect()}
        if batch_id
        else set()
    )

    def overlaps_spans(partition: str) -> bool:
        first, last = map(int, partition.split("_"))
        return not days.isdisjoint(range(first, last + 1))

    return table.read_unmerged(batch_id, overlaps_spans)
