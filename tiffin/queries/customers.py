"""Customer queries: loyalty, ordering behaviour, segmentation and recommendations."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.learning.recommendations import recommend_restaurants
from tiffin.learning.returns import score_returns
from tiffin.learning.segments import segment_customers
from tiffin.operators import customers, sketches
from tiffin.sources.dataset import Dataset, Source
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import GOLD, Table

DAILY_CUSTOMER_SKETCHES = Table(GOLD, "daily_customer_sketches")


def customer_loyalty_scores(
    spark: SparkSession,
    source: Source,
    as_of: datetime = datetime(2024, 4, 8, tzinfo=UTC),
) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) from 1 to 5 relative to all customers."""
    return customers.compute_rfm_scores(
        Dataset(spark, source).orders("customer_id", "order_timestamp", "amount"), as_of
    )


def customer_activation(
    spark: SparkSession, source: Source, since: date = date(2024, 1, 15)
) -> DataFrame:
    """Compute customer activation and time to first order for each weekly sign-up cohort."""
    dataset = Dataset(spark, source)
    return customers.compute_weekly_activation(
        dataset.orders("customer_id", "order_timestamp"), dataset.customers(), since
    )


def customer_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention in each subsequent week for weekly cohorts of new customers."""
    return customers.compute_weekly_retention(
        Dataset(spark, source).orders("customer_id", "order_timestamp")
    )


def customer_reorder_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each customer's typical and maximum interval between orders."""
    return customers.compute_reorder_gaps(
        Dataset(spark, source).orders("customer_id", "order_timestamp")
    )


def customer_favourites(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's favourite restaurant, order hour and item category."""
    orders = Dataset(spark, source).orders(
        "customer_id", "restaurant_id", "order_timestamp", "items.category"
    )
    return customers.compute_favourites(orders)


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Write daily cardinality sketches and use them to estimate daily, weekly and four-week active customers."""
    daily_sketches = sketches.build_daily_customer_sketches(
        Dataset(spark, source).lines("customer_id", "order_timestamp")
    )
    with Lakehouse.temporary(spark) as lake:
        return sketches.estimate_active_customers(
            lake.replace(DAILY_CUSTOMER_SKETCHES, daily_sketches)
        )


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customers into five segments by order count, order value and basket size."""
    orders = Dataset(spark, source).orders("customer_id", "amount", "line_count")
    with Lakehouse.temporary(spark) as lake:
        return segment_customers(lake, orders)


def restaurant_recommendations(
    spark: SparkSession,
    source: Source,
    as_of: datetime = datetime(2024, 3, 25, tzinfo=UTC),
) -> DataFrame:
    """For each customer, recommend five restaurants they had not ordered from before ``as_of``."""
    orders = Dataset(spark, source).orders(
        "customer_id", "restaurant_id", "order_timestamp"
    )
    with Lakehouse.temporary(spark) as lake:
        return recommend_restaurants(lake, orders, as_of)


def customer_return_model(
    spark: SparkSession,
    source: Source,
    as_of: datetime = datetime(2024, 3, 11, tzinfo=UTC),
) -> DataFrame:
    """Predict each customer's probability of reordering in the four weeks starting at ``as_of``."""
    orders = Dataset(spark, source).orders("customer_id", "order_timestamp")
    with Lakehouse.temporary(spark) as lake:
        return score_returns(lake, orders, as_of)
