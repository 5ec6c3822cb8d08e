"""Input filters for a lakehouse that replaces another in a customer data erasure. Other lakehouses are unfiltered.

A successor stores the erased customers and the offsets that its predecessors consumed. Messages at those
offsets are read from the predecessor's raw table and all others from the topic, so none are lost or duplicated.
"""

from pyspark.sql import DataFrame

from tiffin import schemas
from tiffin.operators.erasure import (
    inside_ranges,
    outside_ranges,
    exclude_customers,
    without_messages_of,
    without_stored_messages_of,
)
from tiffin.sources.feeds import Feed, file_feed, table_feed
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import ERASED_CUSTOMERS, INHERITED_OFFSETS, ORDERS_RAW


def is_successor(lake: Lakehouse) -> bool:
    return lake.folder(ERASED_CUSTOMERS).exists()


def exclude_erased_customers(lake: Lakehouse, rows: DataFrame) -> DataFrame:
    """Filter out rows for erased customers, which the upstream source may still contain."""
    if "customer_id" not in rows.columns or not is_successor(lake):
        return rows
    return exclude_customers(rows, lake.read(ERASED_CUSTOMERS))


def filter_successor_messages(lake: Lakehouse, topic: Feed) -> Feed:
    """Filter out topic messages that a predecessor consumed or that reference an erased customer."""
    if not is_successor(lake):
        return topic
    unconsumed_feed = topic.transform(outside_ranges, lake.read(INHERITED_OFFSETS))
    return unconsumed_feed.transform(without_messages_of, lake.read(ERASED_CUSTOMERS))


def inherited_messages(lake: Lakehouse, predecessor: Lakehouse) -> Feed:
    """Stream the predecessor's messages at the inherited offsets, excluding any that reference an erased customer."""
    consumed_feed = table_feed(predecessor, ORDERS_RAW).transform(
        inside_ranges, lake.read(INHERITED_OFFSETS)
    )
    return consumed_feed.transform(
        without_stored_messages_of,
        predecessor.read(ORDERS_RAW),
        lake.read(ERASED_CUSTOMERS),
    )


def raw_feed(lake: Lakehouse, topic: Feed, inherited_feed: Feed | None = None) -> Feed:
    """Build the raw table's input feed from the topic and, during an erasure, from ``inherited_messages``."""
    if not is_successor(lake):
        return topic
    if inherited_feed is None:
        # A checkpoint requires a fixed number of sources, so replace the predecessor with a glob that matches nothing.
        inherited_feed = file_feed(
            lake.spark,
            "nothing",
            lake.progress("*", "nothing").uri,
            schemas.ENVELOPE_SCHEMA,
        )
    return topic.with_rows(
        inherited_feed.rows.unionByName(filter_successor_messages(lake, topic).rows)
    )
