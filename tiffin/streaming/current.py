"""Tables holding the latest version of each order and review.

Versions are ordered by the records' own fields rather than by arrival, so these jobs need no
streaming state, and late-arriving stale versions and retried batches have no effect.
"""

from pyspark.sql import DataFrame

from tiffin import schemas
from tiffin.functions.money import AMOUNT_TYPE
from tiffin.operators.messages import ORDER_COLUMNS, MESSAGE_VERSION, current_orders
from tiffin.operators.sentiment import REVIEW_VERSION, Labeller, current_reviews
from tiffin.sources.feeds import Feed
from tiffin.storage.keyed import KeyedTable, MergeRule
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import SILVER, Table
from tiffin.streaming.runner import merge_each_batch

CURRENT_ORDERS = MergeRule(
    Table(SILVER, "order_current_state"),
    schema=(
        "order_id STRING, order_timestamp TIMESTAMP, restaurant_id STRING, customer_id STRING, "
        "order_type STRING, payment_method STRING, order_status STRING, total_amount DOUBLE, "
        f"created_at TIMESTAMP, line_count INT, amount {AMOUNT_TYPE}, "
        f"items {schemas.ORDER_FIELDS['items'].simpleString()}, "
        "broker_timestamp TIMESTAMP, partition INT, offset BIGINT"
    ),
    keys=("order_id",),
    newest_by=MESSAGE_VERSION,
    shown=tuple(
        "CAST(amount AS DOUBLE) AS amount" if name == "amount" else name
        for name in ORDER_COLUMNS
    ),
)

CURRENT_REVIEWS = MergeRule(
    Table(SILVER, "reviews_current"),
    schema=f"{schemas.REVIEWS_SCHEMA}, sentiment STRING",
    keys=("review_id",),
    newest_by=REVIEW_VERSION,
)


def merge_current_orders(lake: Lakehouse, messages: Feed) -> DataFrame:
    """Upsert the latest version of each order and return the table."""
    table = KeyedTable(lake, CURRENT_ORDERS)
    return merge_each_batch(
        messages, table, lambda batch_df: current_orders(batch_df, *table.columns)
    )


def merge_current_reviews(lake: Lakehouse, reviews: Feed, label: Labeller) -> DataFrame:
    """Label only the incoming reviews, upsert them and return the table."""
    return merge_each_batch(
        reviews,
        KeyedTable(lake, CURRENT_REVIEWS),
        lambda batch_df: label(current_reviews(batch_df)),
    )
