"""Stages of the medallion pipeline. Each can run independently and returns its output tables' row counts."""

import logging
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from tiffin.operators import gold, history
from tiffin.operators.enrichment import Dimensions, enrich
from tiffin.operators.messages import order_lines, rejected_messages
from tiffin.operators.sentiment import Labeller, sentiment_by_restaurant
from tiffin.plans.backfill import append_by_date
from tiffin.sources.feeds import Feed
from tiffin.sources.succession import raw_feed
from tiffin.storage import tables
from tiffin.storage.freshness import (
    processed_message_count,
    record_processed_messages,
    row_count,
)
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import Table
from tiffin.streaming.runner import append

log = logging.getLogger(__name__)

# Total row counts after a load, keyed by table name.
RowCounts = dict[str, int]


def ingest(lake: Lakehouse, topic: Feed, inherited: Feed | None = None) -> RowCounts:
    """Append the topic's new messages to the raw table, byte for byte.

    An erasure job also passes the previous lakehouse's ``inherited_messages``, which are ingested unchanged.
    """
    return _append(lake, tables.ORDERS_RAW, raw_feed(lake, topic, inherited))


def clean(lake: Lakehouse, messages: Feed) -> RowCounts:
    """Flatten new messages from the raw table or topic into order lines and append them to the silver table."""
    counts = _append(lake, tables.ORDERS_SILVER, messages.transform(order_lines))
    return counts | (
        clean_by_date(lake, messages) if lake.has(tables.ORDERS_BY_DATE) else {}
    )


def clean_by_date(lake: Lakehouse, messages: Feed) -> RowCounts:
    """Append order lines to the date-partitioned table. Once that table exists, ``clean`` also updates it."""
    return _report_row_count(
        tables.ORDERS_BY_DATE, append_by_date(lake, messages).count()
    )


def quarantine(lake: Lakehouse, messages: Feed) -> RowCounts:
    """Append the new messages that ``clean`` drops to the quarantine table."""
    return _append(
        lake, tables.ORDERS_QUARANTINE, messages.transform(rejected_messages)
    )


def refresh_enriched(lake: Lakehouse, dimensions: Dimensions) -> RowCounts:
    """Rebuild the enriched table from stored order lines, applying current dimension values to all past orders."""
    return _rebuild_derived_tables(
        lake,
        _resolve_lines_table(lake),
        {tables.ORDERS_ENRICHED: partial(enrich, dimensions=dimensions)},
    )


def refresh_enriched_as_of(lake: Lakehouse, histories: Dimensions) -> RowCounts:
    """Rebuild the point-in-time enriched table using the dimension attributes valid at order time."""
    enrich_as_of = partial(history.enrich_as_of, histories=histories)
    return _rebuild_derived_tables(
        lake, _resolve_lines_table(lake), {tables.ORDERS_ENRICHED_AS_OF: enrich_as_of}
    )


def merge_histories(
    lake: Lakehouse, histories: Dimensions, snapshots: Dimensions, at: datetime
) -> RowCounts:
    """Merge the current snapshots into the three SCD Type 2 dimension histories."""
    counts = {}
    for table, (dimension, versions), snapshot in zip(
        tables.MERGED_HISTORY_TABLES, histories.described(), snapshots
    ):
        counts |= _replace(
            lake, table, history.merge_snapshot(dimension, versions, snapshot, at)
        )
    return counts


def refresh_gold(
    lake: Lakehouse,
    time_zone: str = "UTC",
    only: Collection[Table] = tables.GOLD_TABLES,
) -> RowCounts:
    """Rebuild the gold tables, all from the same version of the enriched table."""
    builders = {
        tables.REVENUE_BY_RESTAURANT: gold.revenue_by_restaurant,
        tables.ORDERS_BY_HOUR: partial(gold.orders_by_hour, time_zone=time_zone),
        tables.CUSTOMER_ORDER_PATTERNS: gold.customer_order_patterns,
    }
    return _rebuild_derived_tables(
        lake, tables.ORDERS_ENRICHED, {table: builders[table] for table in only}
    )


def label_reviews(lake: Lakehouse, reviews: DataFrame, label: Labeller) -> RowCounts:
    """Rebuild the table of labelled reviews."""
    return _replace(lake, tables.REVIEWS_WITH_SENTIMENT, label(reviews))


def summarise_reviews(lake: Lakehouse) -> RowCounts:
    """Rebuild the summary from the stored labels so they stay consistent even if labelling is non-deterministic."""
    summary = sentiment_by_restaurant(lake.read(tables.REVIEWS_WITH_SENTIMENT))
    return _replace(lake, tables.SENTIMENT_BY_RESTAURANT, summary)


def run_concurrently(
    lake: Lakehouse, *stages: Callable[[Lakehouse], RowCounts]
) -> RowCounts:
    """Run independent stages concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(lake.spark)(stage), lake)
            for stage in stages
        ]
    return {
        name: count for future in futures for name, count in future.result().items()
    }


def _resolve_lines_table(lake: Lakehouse) -> Table:
    return (
        tables.ORDERS_BY_DATE
        if lake.has(tables.ORDERS_BY_DATE)
        else tables.ORDERS_SILVER
    )


def _rebuild_derived_tables(
    lake: Lakehouse,
    source: Table,
    builders: dict[Table, Callable[[DataFrame], DataFrame]],
) -> RowCounts:
    """Rebuild tables from one source version and propagate its processed message count to track freshness."""
    message_count = processed_message_count(lake, source)
    source_df = lake.read(source)
    counts = run_concurrently(
        lake,
        *(
            partial(_replace, table=table, rows=build(source_df))
            for table, build in builders.items()
        )
    )
    for table in builders:
        record_processed_messages(lake, table, message_count)
    return counts


def _append(lake: Lakehouse, table: Table, feed: Feed) -> RowCounts:
    append(lake, feed, table)
    return _report_row_count(table, row_count(lake, table))


def _replace(lake: Lakehouse, table: Table, rows: DataFrame) -> RowCounts:
    return _report_row_count(table, lake.replace(table, rows).count())


def _report_row_count(table: Table, count: int) -> RowCounts:
    log.info("%s.%s holds %d rows", table.layer, table.name, count)
    return {table.name: count}
