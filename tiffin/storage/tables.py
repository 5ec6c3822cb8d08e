"""Lakehouse layers and table identifiers shared across jobs."""

from typing import NamedTuple

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")


class Table(NamedTuple):
    """A table's layer and name, which the lakehouse configuration maps to a qualified table name."""

    layer: str
    name: str


ORDERS_RAW = Table(BRONZE, "orders_raw")
REVIEWS = Table(BRONZE, "reviews")
REVIEW_LABELS = Table(BRONZE, "review_labels")
# Metadata from the customer erasures that produced this lakehouse.
ERASED_CUSTOMERS = Table(BRONZE, "erased_customers")
INHERITED_OFFSETS = Table(BRONZE, "inherited_offsets")

DIM_CUSTOMERS = Table(SILVER, "dim_customers")
DIM_RESTAURANTS = Table(SILVER, "dim_restaurants")
DIM_MENU_ITEMS = Table(SILVER, "dim_menu_items")
LEXICON = Table(SILVER, "lexicon")
ORDERS_SILVER = Table(SILVER, "orders_silver")
ORDERS_BY_DATE = Table(SILVER, "orders_silver_by_date")
ORDERS_QUARANTINE = Table(SILVER, "orders_quarantine")
ORDERS_ENRICHED = Table(SILVER, "orders_enriched")
ORDERS_ENRICHED_AS_OF = Table(SILVER, "orders_enriched_as_of")

REVENUE_BY_RESTAURANT = Table(GOLD, "revenue_by_restaurant")
ORDERS_BY_HOUR = Table(GOLD, "orders_by_hour")
CUSTOMER_ORDER_PATTERNS = Table(GOLD, "customer_order_patterns")
REVIEWS_WITH_SENTIMENT = Table(GOLD, "reviews_with_sentiment")
SENTIMENT_BY_RESTAURANT = Table(GOLD, "sentiment_by_restaurant")

DIMENSION_TABLES = (DIM_CUSTOMERS, DIM_RESTAURANTS, DIM_MENU_ITEMS)
# Dimension history as delivered by upstream systems, and as extended by merging in snapshots.
HISTORY_TABLES = tuple(
    Table(SILVER, f"{table.name}_history") for table in DIMENSION_TABLES
)
DIM_CUSTOMERS_HISTORY = HISTORY_TABLES[0]
MERGED_HISTORY_TABLES = tuple(
    Table(SILVER, f"{table.name}_merged") for table in HISTORY_TABLES
)
GOLD_TABLES = (REVENUE_BY_RESTAURANT, ORDERS_BY_HOUR, CUSTOMER_ORDER_PATTERNS)
# Read-only inputs populated by upstream systems.
INPUT_TABLES = (*DIMENSION_TABLES, *HISTORY_TABLES, REVIEWS, REVIEW_LABELS, LEXICON)
