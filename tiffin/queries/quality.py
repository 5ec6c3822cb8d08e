"""Data quality checks for the topic, order lines, dimensions and layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tiffin.operators import (
    dimension_keys,
    gold,
    history,
    messages,
    quality,
    topic_health,
)
from tiffin.operators.enrichment import DIMENSION_KEYS, enrich
from tiffin.plans import jobs
from tiffin.sources.dataset import Dataset, Source
from tiffin.storage import tables
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.scratch import materialize


def rejected_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Load the silver table and quarantine messages that yield no order lines, with a rejection reason."""
    with Lakehouse.temporary(spark) as lake:
        jobs.clean_and_quarantine(lake, Dataset(spark, source).message_feed())
        return lake.read(tables.ORDERS_QUARANTINE)


def message_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Detect schema drift: fields that producers add, omit or send with a different type."""
    return topic_health.detect_schema_drift(Dataset(spark, source).messages())


def offset_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find missing offset ranges, which ingestion silently skips."""
    return topic_health.find_offset_gaps(Dataset(spark, source).messages())


def repeated_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate orders, broken down into versions, resends and redeliveries."""
    return topic_health.repeated_orders(Dataset(spark, source).messages())


def ingest_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Compute message volume and ingestion lag per partition and day."""
    return topic_health.compute_ingest_lag(Dataset(spark, source).messages())


def line_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Count order lines with invalid timestamps, items, quantities or amounts per restaurant."""
    columns = (
        "restaurant_id",
        "order_timestamp",
        "item_id",
        "quantity",
        "unit_price",
        "subtotal",
    )
    return quality.line_validation(Dataset(spark, source).lines(*columns))


def silver_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each silver column for nulls, string formatting issues and value ranges."""
    return quality.profile_columns(Dataset(spark, source).lines())


def order_total_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose stated total differs from the sum of their item subtotals."""
    return quality.find_total_mismatches(
        Dataset(spark, source).orders("restaurant_id", "total_amount", "amount")
    )


def dimension_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report null and duplicate dimension keys and the order lines they affect."""
    dataset = Dataset(spark, source)
    return dimension_keys.report_invalid_keys(
        dataset.lines(*DIMENSION_KEYS), dataset.dimensions()
    )


def unmatched_dimension_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer, restaurant and menu item keys referenced by orders but missing from the dimensions."""
    dataset = Dataset(spark, source)
    return dimension_keys.find_unmatched_keys(
        dataset.lines(*DIMENSION_KEYS, "order_id", "subtotal"), dataset.dimensions()
    )


def dimension_key_repairs(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the intended dimension key for IDs that fail to join only because of case or padding."""
    dataset = Dataset(spark, source)
    return dimension_keys.suggest_key_repairs(
        dataset.lines(*DIMENSION_KEYS, "order_id", "subtotal"), dataset.dimensions()
    )


def missing_menu_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Infer rows for items that appear in orders but are missing from the menu dimension."""
    dataset = Dataset(spark, source)
    lines = dataset.lines(
        "restaurant_id",
        "item_id",
        "order_timestamp",
        "item_name",
        "item_category",
        "unit_price",
    )
    return dimension_keys.missing_menu_entries(lines, dataset.dimensions())


def dimension_history_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps and overlaps in each dimension key's validity intervals, and the order lines they affect."""
    dataset = Dataset(spark, source)
    return history.find_history_gaps_and_overlaps(
        dataset.lines(*DIMENSION_KEYS, "order_timestamp"), dataset.histories()
    )


def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Derive every layer from the raw messages and reconcile counts and amounts across layers."""
    dataset = Dataset(spark, source)
    order_columns = ("order_id", "order_timestamp", "restaurant_id", "customer_id")
    parsed = materialize(
        messages.extract_message_fields(
            dataset.messages(), *order_columns, "items.item_id", "items.subtotal"
        )
    )
    lines = parsed.filter(messages.has_order_lines()).select(
        *order_columns, inline("items")
    )
    required_columns = (
        *gold.RESTAURANT_GROUP,
        *gold.CUSTOMER_GROUP,
        "order_id",
        "order_timestamp",
        "subtotal",
    )
    enriched = materialize(
        enrich(lines, dataset.dimensions()).select(*required_columns)
    )
    return quality.reconcile(
        messages=dataset.messages(),
        rejected=parsed.filter(~messages.has_order_lines()),
        lines=lines,
        enriched=enriched,
        restaurants=gold.revenue_by_restaurant(enriched),
        customers=gold.customer_order_patterns(enriched),
        hours=gold.orders_by_hour(enriched),
    )
