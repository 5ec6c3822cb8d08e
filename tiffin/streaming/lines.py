"""Append-only order line tables, loaded incrementally as messages arrive."""

from pyspark.sql import DataFrame

from tiffin.functions.nulls import all_not_null
from tiffin.functions.text import content_hash
from tiffin.operators.enrichment import Dimensions, enrich
from tiffin.operators.messages import order_lines
from tiffin.sources.feeds import Feed
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import ORDERS_ENRICHED, SILVER, Table
from tiffin.streaming.copies import deduplicate_stream
from tiffin.streaming.runner import append

ORDERS_DEDUPLICATED = Table(SILVER, "orders_deduplicated")


def append_distinct_lines(lake: Lakehouse, messages: Feed) -> DataFrame:
    """Append each message's order lines once, even if the same payload is resent or redelivered.

    The deduplication state stores a hash of each payload rather than the payload itself.
    """
    return append(
        lake, messages.transform(_deduplicate_order_lines), ORDERS_DEDUPLICATED
    )


def append_enriched_lines(
    lake: Lakehouse, messages: Feed, dimensions: Dimensions
) -> DataFrame:
    """Append new order lines enriched with current dimension attributes. Existing rows are not updated."""
    return append(
        lake,
        messages.transform(order_lines).transform(enrich, dimensions),
        ORDERS_ENRICHED,
    )


def _deduplicate_order_lines(messages: DataFrame) -> DataFrame:
    payloads = messages.filter(all_not_null("value")).select(
        "value", "offset", content_hash("value").alias("digest")
    )
    return order_lines(deduplicate_stream(payloads, ["digest"]))
