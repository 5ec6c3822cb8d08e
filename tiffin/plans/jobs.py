"""End-to-end jobs. Each is safe to rerun: it appends new data and rebuilds the derived tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tiffin.operators.enrichment import Dimensions
from tiffin.operators.sentiment import Labeller
from tiffin.plans import stages
from tiffin.plans.backfill import backfill
from tiffin.plans.stages import RowCounts
from tiffin.sources.feeds import Feed, table_feed
from tiffin.storage.freshness import record_processed_messages
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.scratch import materialize
from tiffin.storage.tables import ORDERS_ENRICHED, ORDERS_RAW, ORDERS_SILVER, Table
from tiffin.streaming.lines import append_enriched_lines
from tiffin.streaming.totals import merge_gold


def run_layers(
    lake: Lakehouse,
    topic: Feed,
    dimensions: Dimensions,
    reviews: DataFrame,
    label: Labeller,
    time_zone: str = "UTC",
) -> RowCounts:
    """Run the raw, silver, gold and review stages in order, each reading its upstream tables."""
    counts = stages.ingest(lake.set_up(), topic)
    return (
        counts
        | refresh_layers(lake, dimensions, time_zone)
        | run_reviews(lake, reviews, label)
    )


def refresh_layers(
    lake: Lakehouse, dimensions: Dimensions, time_zone: str = "UTC"
) -> RowCounts:
    """Refresh the silver, enriched and gold tables from the raw table."""
    counts = stages.clean(lake, table_feed(lake, ORDERS_RAW))
    return (
        counts
        | stages.refresh_enriched(lake, dimensions)
        | stages.refresh_gold(lake, time_zone)
    )


def topic_to_enriched(
    lake: Lakehouse, topic: Feed, dimensions: Dimensions
) -> RowCounts:
    """Load the raw and silver tables concurrently from the topic, then rebuild the enriched table."""
    counts = stages.run_concurrently(
        lake.set_up(),
        partial(stages.ingest, topic=topic),
        partial(stages.clean, messages=topic),
    )
    # Both streams started together and consumed all messages available then, so the raw count applies to silver.
    record_processed_messages(lake, ORDERS_SILVER, counts[ORDERS_RAW.name])
    return counts | stages.refresh_enriched(lake, dimensions)


def topic_to_gold(
    lake: Lakehouse, topic: Feed, dimensions: Dimensions, time_zone: str = "UTC"
) -> RowCounts:
    """Run ``topic_to_enriched`` and rebuild the three gold tables."""
    return topic_to_enriched(lake, topic, dimensions) | stages.refresh_gold(
        lake, time_zone=time_zone
    )


def update_gold(
    lake: Lakehouse, messages: Feed, dimensions: Dimensions, time_zone: str = "UTC"
) -> dict[Table, DataFrame]:
    """Incrementally update the enriched and gold tables from new messages and return the gold tables.

    The joins run in a separate stream because Spark only splits skewed join keys in stateless
    streams. A lakehouse must maintain these tables either incrementally or by full refresh, not both.
    """
    append_enriched_lines(lake, messages, dimensions)
    return merge_gold(lake, table_feed(lake, ORDERS_ENRICHED), time_zone)


def rebuild_dates(
    lake: Lakehouse,
    dimensions: Dimensions,
    start_date: date,
    end_date: date,
    time_zone: str = "UTC",
) -> DataFrame:
    """Backfill an order date range from the raw table, refresh enriched and gold, and return a per-date report."""
    stages.clean_by_date(lake, table_feed(lake, ORDERS_RAW))
    report = backfill(lake, lake.read(ORDERS_RAW), start_date, end_date)
    stages.refresh_enriched(lake, dimensions)
    stages.refresh_gold(lake, time_zone)
    return report


def ingest_and_report(lake: Lakehouse, topic: Feed) -> DataFrame:
    """Ingest the topic and return the rows added, total rows and offset range per partition."""
    is_first_run = not lake.has(ORDERS_RAW)
    stats_before = (
        None if is_first_run else _snapshot_partition_stats(lake.read(ORDERS_RAW))
    )
    stages.ingest(lake, topic)
    stats_after = _snapshot_partition_stats(lake.read(ORDERS_RAW))
    if is_first_run:
        stats_before = stats_after.limit(0)
    previous_counts = stats_before.select(
        "partition", col("rows_total").alias("rows_before")
    )
    rows_added = col("rows_total") - zeroifnull("rows_before")
    return stats_after.join(previous_counts, "partition", "left").select(
        "partition",
        rows_added.alias("rows_added"),
        "rows_total",
        "min_offset",
        "max_offset",
    )


def clean_and_quarantine(lake: Lakehouse, messages: Feed) -> RowCounts:
    """Route each new message to either the silver table or the quarantine table."""
    return stages.run_concurrently(
        lake,
        *(
            partial(stage, messages=messages)
            for stage in (stages.clean, stages.quarantine)
        )
    )


def run_reviews(lake: Lakehouse, reviews: DataFrame, label: Labeller) -> RowCounts:
    """Label all reviews and summarise them per restaurant."""
    return stages.label_reviews(lake, reviews, label) | stages.summarise_reviews(lake)


def _snapshot_partition_stats(raw_messages: DataFrame) -> DataFrame:
    """Materialize the row count and offset range per partition so later loads do not change them."""
    offset_bounds = F.min("offset").alias("min_offset"), F.max("offset").alias(
        "max_offset"
    )
    return materialize(
        raw_messages.groupBy("partition").agg(
            count("*").alias("rows_total"), *offset_bounds
        )
    )
