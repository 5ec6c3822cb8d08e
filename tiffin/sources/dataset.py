"""Readers for input tables in a directory or lakehouse, and for the derived data that most reports share.

For a lakehouse source, order lines, current orders and gold tables are read from storage if they are up
to date with the raw messages. If a table is stale, a warning is logged and its rows are recomputed.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline
from pyspark.sql.types import StructType

from tiffin import schemas
from tiffin.operators import gold
from tiffin.operators.enrichment import DIMENSION_KEYS, Dimensions, enrich
from tiffin.operators.keys import latest_per_key
from tiffin.operators.messages import (
    LINE_COLUMNS,
    ORDER_COLUMNS,
    MESSAGE_VERSION,
    current_orders,
    order_events,
    order_lines,
)
from tiffin.operators.sentiment import Labeller, current_reviews, make_lexicon_labeller
from tiffin.sources.feeds import Feed, file_feed, table_feed
from tiffin.sources.succession import exclude_erased_customers
from tiffin.storage import tables
from tiffin.storage.freshness import pending_messages
from tiffin.storage.keyed import KeyedTable
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.scratch import materialize
from tiffin.streaming.current import CURRENT_ORDERS

log = logging.getLogger(__name__)

# Either a directory containing each input table as ``<name>.parquet`` (a file or a directory),
# or a lakehouse, in which case messages are read from its raw table.
Source = str | Lakehouse


def input_path(input_dir: str, table: tables.Table) -> str:
    """Return the table's Parquet path within an input directory."""
    name = "order_messages" if table == tables.ORDERS_RAW else table.name
    return f"{str(input_dir).rstrip('/')}/{name}.parquet"


class Dataset:
    """Batch and streaming reader for the input tables of one source."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source

    def messages(self) -> DataFrame:
        return self._read(tables.ORDERS_RAW, schemas.ENVELOPE_SCHEMA)

    def customers(self) -> DataFrame:
        return self._read(tables.DIM_CUSTOMERS, schemas.CUSTOMERS_SCHEMA)

    def restaurants(self) -> DataFrame:
        return self._read(tables.DIM_RESTAURANTS, schemas.RESTAURANTS_SCHEMA)

    def menu_items(self) -> DataFrame:
        return self._read(tables.DIM_MENU_ITEMS, schemas.MENU_ITEMS_SCHEMA)

    def dimensions(self) -> Dimensions:
        return Dimensions(self.customers(), self.restaurants(), self.menu_items())

    def histories(self) -> Dimensions:
        """Return the dimension histories, preferring the lakehouse's merged history tables where they exist."""
        history_schemas = (
            schemas.CUSTOMERS_HISTORY,
            schemas.RESTAURANTS_HISTORY,
            schemas.MENU_ITEMS_HISTORY,
        )
        candidates = zip(
            tables.MERGED_HISTORY_TABLES, tables.HISTORY_TABLES, history_schemas
        )
        return Dimensions(
            *(
                self._read(merged if self._has(merged) else original, schema)
                for merged, original, schema in candidates
            )
        )

    def reviews(self) -> DataFrame:
        return self._read(tables.REVIEWS, schemas.REVIEWS_SCHEMA).select(
            StructType.fromDDL(schemas.REVIEWS_SCHEMA).names
        )

    def review_labels(self) -> DataFrame:
        return self._read(tables.REVIEW_LABELS, schemas.REVIEW_LABELS_SCHEMA)

    def lexicon(self) -> DataFrame:
        return self._read(tables.LEXICON, schemas.LEXICON_SCHEMA)

    def message_feed(self) -> Feed:
        """Return the messages as a stream. All data is already available, so micro-batches are large."""
        if isinstance(self.source, Lakehouse):
            return table_feed(self.source, tables.ORDERS_RAW)
        return file_feed(
            self.spark,
            "files_orders",
            input_path(self.source, tables.ORDERS_RAW),
            schemas.ENVELOPE_SCHEMA,
        )

    def review_feed(self) -> Feed:
        """Return the reviews as a stream."""
        if isinstance(self.source, Lakehouse):
            feed = table_feed(self.source, tables.REVIEWS)
            return feed.with_rows(exclude_erased_customers(self.source, feed.rows))
        return file_feed(
            self.spark,
            tables.REVIEWS.name,
            input_path(self.source, tables.REVIEWS),
            schemas.REVIEWS_SCHEMA,
        )

    def lines(self, *columns: str) -> DataFrame:
        """Return one row per item of each parseable message, with the given columns (all by default)."""
        for table in (tables.ORDERS_BY_DATE, tables.ORDERS_SILVER):
            if self._is_current(table):
                return self.source.read(table).select(*(columns or LINE_COLUMNS))
        return order_lines(self.messages(), *columns)

    def enriched_lines(self, *columns: str) -> DataFrame:
        """Return order lines with the given columns, the dimension keys and all dimension attributes."""
        return enrich(self.lines(*DIMENSION_KEYS, *columns), self.dimensions())

    def orders(self, *columns: str) -> DataFrame:
        """Return the latest message for each order, with the given columns (all by default)."""
        if not self._is_current(CURRENT_ORDERS.table):
            return current_orders(self.messages(), *columns)
        top_level_columns = dict.fromkeys(
            name.partition(".")[0] for name in ("order_id", *(columns or ORDER_COLUMNS))
        )
        item_fields = [
            name for name in schemas.ITEM_FIELDS if f"items.{name}" in columns
        ] or schemas.ITEM_FIELDS
        items_col = arrays_zip(
            *(col("items")[name].alias(name) for name in item_fields)
        )
        return (
            KeyedTable(self.source, CURRENT_ORDERS)
            .read_stored()
            .withColumn("items", items_col)
            .select(*top_level_columns)
        )

    def lines_and_orders(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return all lines and the current orders with at least the given fields, parsing messages at most once."""
        if self._is_current(CURRENT_ORDERS.table):
            return self.lines(), self.orders(*columns)
        events_df = materialize(
            order_events(self.messages(), *columns, *MESSAGE_VERSION)
        )
        order_columns = events_df.drop("items").columns
        return events_df.select(*order_columns, inline("items")), latest_per_key(
            events_df, ["order_id"], MESSAGE_VERSION, order_columns
        )

    def restaurant_totals(self) -> DataFrame:
        """Return revenue per restaurant from the gold table, or recompute it if the table is missing or stale."""
        if self._is_current(tables.REVENUE_BY_RESTAURANT):
            return self.source.read(tables.REVENUE_BY_RESTAURANT)
        return gold.revenue_by_restaurant(self.enriched_lines("order_id", "subtotal"))

    def customer_totals(self) -> DataFrame:
        """Return orders per customer from the gold table, or recompute them if the table is missing or stale."""
        if self._is_current(tables.CUSTOMER_ORDER_PATTERNS):
            return self.source.read(tables.CUSTOMER_ORDER_PATTERNS)
        return gold.customer_order_patterns(self.enriched_lines("order_id", "subtotal"))

    def labeller(self) -> Labeller:
        """Return a sentiment labeller built from the source's lexicon."""
        return make_lexicon_labeller(self.lexicon())

    def current_reviews(self) -> DataFrame:
        """Return the latest record for each review."""
        return current_reviews(self.reviews())

    def labelled_reviews(self) -> DataFrame:
        """Return the latest record for each review, labelled with its sentiment."""
        return self.current_reviews().transform(self.labeller())

    def _has(self, table: tables.Table) -> bool:
        return isinstance(self.source, Lakehouse) and self.source.has(table)

    def _is_current(self, table: tables.Table) -> bool:
        if not self._has(table):
            return False
        if pending_count := pending_messages(self.source, table):
            log.warning(
                "%s is %d messages behind and is not used.",
                self.source.name(table),
                pending_count,
            )
        return not pending_count

    def _read(self, table: tables.Table, schema: str) -> DataFrame:
        if isinstance(self.source, Lakehouse):
            return exclude_erased_customers(self.source, self.source.read(table))
        return self.spark.read.schema(schema).parquet(input_path(self.source, table))
