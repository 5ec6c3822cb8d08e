"""Alerts for order surges, negative reviews of recent orders, and stalled orders.

None of these jobs uses a watermark. Messages can arrive days late and producer clocks can be off
by years, and alerts must not depend on message arrival order.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
)

from tiffin.functions.nulls import all_not_null
from tiffin.functions.text import tidy_label
from tiffin.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    timestamp_literal,
    micros_between,
    period_number,
    period_start,
    add_micros,
)
from tiffin.operators.messages import extract_message_fields, order_events
from tiffin.operators.sentiment import NEGATIVE, Labeller
from tiffin.sources.feeds import Feed, file_feed
from tiffin.storage.keyed import KeyedTable, MergeRule
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import GOLD, SILVER, Table
from tiffin.storage.versions import VersionedFolders
from tiffin.streaming.copies import (
    deduplicate_stream,
    is_first_batch,
    deduplicate_within_arrow_batches,
    with_batch_time,
)
from tiffin.streaming.runner import append, cached, for_each_batch, merge_each_batch

CLOSING_STATUSES = ("delivered", "completed", "cancelled")

ORDER_SURGES = MergeRule(
    Table(GOLD, "order_surges"),
    schema="restaurant_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, total_orders BIGINT",
    keys=("restaurant_id", "window_start"),
)
NEGATIVE_REVIEW_ALERTS = Table(GOLD, "negative_review_alerts")
_COMPLAINTS = Table(SILVER, "complaints")
_COMPLAINT = ("review_id", "review_timestamp", "order_id")
STALLED_ORDERS = MergeRule(
    Table(GOLD, "stalled_orders"),
    schema="order_id STRING, first_seen TIMESTAMP, deadline TIMESTAMP, closed_at TIMESTAMP, outcome STRING",
    keys=("order_id",),
    keep_if="outcome IS NOT NULL",
)


def merge_order_surges(
    lake: Lakehouse,
    messages: Feed,
    min_orders: int = 10,
    window_minutes: int = 30,
    slide_minutes: int = 10,
) -> DataFrame:
    """Upsert one alert per restaurant and sliding window with at least ``min_orders`` orders."""
    events = order_events(messages.rows, "restaurant_id", "order_timestamp").filter(
        all_not_null("restaurant_id")
    )
    bucket_start = period_start(
        "order_timestamp", math.gcd(window_minutes, slide_minutes) * MICROS_PER_MINUTE
    ).alias("step")
    window = F.window("step", f"{window_minutes} minutes", f"{slide_minutes} minutes")
    window_bounds = col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )
    surges = (
        deduplicate_within_arrow_batches(
            events.select("restaurant_id", "order_id", bucket_start)
        )
        .select("restaurant_id", "order_id", window)
        .select("restaurant_id", *window_bounds, "order_id")
        .dropDuplicates()
        .groupBy("restaurant_id", "window_start", "window_end")
        .agg(count("*").alias("total_orders"))
        .filter(col("total_orders") >= min_orders)
    )
    return merge_each_batch(
        messages.with_rows(surges),
        KeyedTable(lake, ORDER_SURGES),
        lambda batch_df: batch_df,
    )


def append_negative_review_alerts(
    lake: Lakehouse,
    messages: Feed,
    reviews: Feed,
    label: Labeller,
    hours: int = 72,
    salts: int = 16,
) -> DataFrame:
    """Append one alert for each negative review written within ``hours`` of the order it references.

    The stream-stream join buffers both sides in state, so either may arrive first. Spark cannot split
    a skewed key in such a join, so order events are distributed over periods of ``hours`` and ``salts``
    salt values, and each negative review is replicated to every combination that could hold its order.
    Both parameters are part of the state and must not change between runs.
    """
    window_micros = hours * MICROS_PER_HOUR
    events = order_events(
        messages.rows, "order_timestamp", "restaurant_id", "customer_id"
    )
    orders = deduplicate_stream(
        events.filter(all_not_null("order_timestamp"))
    ).withColumns(
        {
            "period": period_number("order_timestamp", window_micros),
            "salt": pmod(F.hash(*events.columns), lit(salts)),
        }
    )
    review_period = period_number("review_timestamp", window_micros)
    negative_reviews = (
        deduplicate_stream(_stream_negative_reviews(lake, reviews, label))
        .withColumn("period", explode(array(review_period - 1, review_period)))
        .withColumn("salt", explode(sequence(lit(0), lit(salts - 1))))
    )
    alerts = (
        negative_reviews.join(orders, ["order_id", "period", "salt"])
        .filter(
            micros_between("order_timestamp", "review_timestamp").between(
                0, window_micros
            )
        )
        .select(*_COMPLAINT, "order_timestamp", "restaurant_id", "customer_id")
    )
    return append(
        lake,
        Feed(f"{messages.source}_and_{reviews.source}", alerts),
        NEGATIVE_REVIEW_ALERTS,
    )


def merge_stalled_orders(lake: Lakehouse, messages: Feed, hours: int = 2) -> DataFrame:
    """Flag orders that closed, or are still open, more than ``hours`` after they were first seen.

    The current time is the topic's maximum broker timestamp so far, including messages without an
    order. The streaming aggregation only updates orders that receive a message, so open orders that
    are not yet overdue are also saved in a snapshot of pending orders, which every batch checks against
    the current time. The snapshot holds at most the orders from the last ``hours``.
    """
    alerts_table = KeyedTable(lake, STALLED_ORDERS)
    pending_snapshots = VersionedFolders(
        lake.progress(messages.source, f"{STALLED_ORDERS.table.name}_watched"), "batch"
    )

    broker_timestamp = col("broker_timestamp")
    events = extract_message_fields(
        messages.rows, "order_id", "order_status", "broker_timestamp"
    )
    orders = (
        with_batch_time(events)
        .groupBy("order_id")
        .agg(
            F.min(broker_timestamp).alias("first_seen"),
            F.min(
                when(
                    tidy_label("order_status").isin(*CLOSING_STATUSES), broker_timestamp
                )
            ).alias("closed_at"),
            F.max(broker_timestamp).alias("last_seen"),
            is_first_batch().alias("is_new"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _, snapshot_dir = pending_snapshots.newest(before=batch_id)
        if snapshot_dir:
            batch_df = _merge_order_observations(
                batch_df.unionByName(
                    lake.spark.read.schema(batch_df.schema).parquet(snapshot_dir.uri)
                )
            )
        with cached(
            batch_df.withColumn(
                "deadline", add_micros("first_seen", hours * MICROS_PER_HOUR)
            )
        ) as candidate_orders:
            now = timestamp_literal(
                candidate_orders.agg(F.max(unix_micros("last_seen"))).first()[0]
            )
            is_open = isnull("closed_at")
            is_overdue = col("deadline") < now
            outcome = when(col("closed_at") > col("deadline"), "closed_late").when(
                is_open & is_overdue, "open"
            )
            # A null outcome retracts the alert when a late-arriving event shows the order closed on time.
            changes = candidate_orders.filter(
                all_not_null("order_id") & (outcome.isNotNull() | ~col("is_new"))
            )
            alerts_table.merge(changes.withColumn("outcome", outcome), batch_id)
            # Also retain the most recently seen order, to carry the current time into the next batch.
            pending_snapshots.write(
                candidate_orders.filter(
                    (is_open & ~is_overdue) | (col("last_seen") == now)
                ),
                batch_id,
            )

    for_each_batch(
        lake, messages.with_rows(orders), STALLED_ORDERS.table, process_batch
    )
    return alerts_table.read()


def _stream_negative_reviews(
    lake: Lakehouse, reviews: Feed, label: Labeller
) -> DataFrame:
    """Label new reviews per micro-batch, which works with any labeller, and stream the negative ones.

    A retried batch writes its negative reviews again, so the caller must deduplicate.
    """
    staging_dir = lake.progress(reviews.source, f"{_COMPLAINTS.name}_found")

    def write_negative_reviews(batch_df: DataFrame, _batch_id: int) -> None:
        negative_reviews = label(batch_df.filter(all_not_null(*_COMPLAINT))).filter(
            col("sentiment") == NEGATIVE
        )
        negative_reviews.select(*_COMPLAINT).write.parquet(
            staging_dir.uri, mode="append"
        )

    staging_dir.make_folder()
    for_each_batch(lake, reviews, _COMPLAINTS, write_negative_reviews)
    return file_feed(
        lake.spark,
        _COMPLAINTS.name,
        staging_dir.uri,
        reviews.rows.select(*_COMPLAINT).schema.toDDL(),
    ).rows


def _merge_order_observations(observations: DataFrame) -> DataFrame:
    """Aggregate to one row per order, since an order can appear in both the pending snapshot and the batch."""
    min_exprs = (
        F.min(name).alias(name) for name in ("first_seen", "closed_at", "is_new")
    )
    return observations.groupBy("order_id").agg(
        *min_exprs, F.max("last_seen").alias("last_seen")
    )
