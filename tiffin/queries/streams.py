"""Streaming jobs, each run once over all available source data."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.sources.dataset import Dataset, Source
from tiffin.storage.lakehouse import Lakehouse
from tiffin.streaming import alerts, best_sellers, current, lines, sessions, totals


def order_current_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each order, merging duplicate, updated and late-arriving messages."""
    with Lakehouse.temporary(spark) as lake:
        return current.merge_current_orders(lake, Dataset(spark, source).message_feed())


def sentiment_incremental(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each review, incrementally labelled with its sentiment."""
    dataset = Dataset(spark, source)
    with Lakehouse.temporary(spark) as lake:
        return current.merge_current_reviews(
            lake, dataset.review_feed(), dataset.labeller()
        )


def stream_dedup_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines after deduplicating resent and redelivered messages."""
    with Lakehouse.temporary(spark) as lake:
        return lines.append_distinct_lines(lake, Dataset(spark, source).message_feed())


def stream_enrich(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich order lines incrementally, without rewriting existing rows."""
    dataset = Dataset(spark, source)
    with Lakehouse.temporary(spark) as lake:
        return lines.append_enriched_lines(
            lake, dataset.message_feed(), dataset.dimensions()
        )


def stream_hourly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate live orders and revenue by restaurant and clock hour."""
    with Lakehouse.temporary(spark) as lake:
        return totals.merge_hourly_sales(lake, Dataset(spark, source).message_feed())


def stream_order_surges(spark: SparkSession, source: Source) -> DataFrame:
    """Return alerts for restaurants that receive at least 10 orders within 30 minutes."""
    with Lakehouse.temporary(spark) as lake:
        return alerts.merge_order_surges(lake, Dataset(spark, source).message_feed())


def stream_customer_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Group each customer's orders into sessions with gaps of less than one hour."""
    with Lakehouse.temporary(spark) as lake:
        return sessions.merge_customer_sessions(
            lake, Dataset(spark, source).message_feed()
        )


def stream_negative_review_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return alerts for orders that receive a negative review within three days."""
    dataset = Dataset(spark, source)
    with Lakehouse.temporary(spark) as lake:
        return alerts.append_negative_review_alerts(
            lake, dataset.message_feed(), dataset.review_feed(), dataset.labeller()
        )


def stream_stalled_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders that were still open two hours after they first appeared on the topic."""
    with Lakehouse.temporary(spark) as lake:
        return alerts.merge_stalled_orders(lake, Dataset(spark, source).message_feed())


def approx_best_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the most frequently ordered menu items across all restaurants using fixed-size state."""
    with Lakehouse.temporary(spark) as lake:
        return best_sellers.track_best_sellers(
            lake, Dataset(spark, source).message_feed()
        )
