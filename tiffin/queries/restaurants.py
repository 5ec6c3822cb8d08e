"""Restaurant queries: revenue, kitchen load and menu performance."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.learning.forecast import forecast_demand
from tiffin.operators import baskets, kitchen, menu, revenue, sketches
from tiffin.operators.messages import MESSAGE_VERSION, order_events
from tiffin.sources.dataset import Dataset, Source
from tiffin.storage.lakehouse import Lakehouse


def net_revenue_by_restaurant(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue excluding duplicates and cancellations, alongside the gold table's gross revenue."""
    columns = ("restaurant_id", "order_status", "amount", "items.subtotal")
    return revenue.net_revenue(*Dataset(spark, source).lines_and_orders(*columns))


def daily_restaurant_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily revenue per restaurant, with a trailing seven-day window and a running total."""
    return revenue.daily_revenue(
        Dataset(spark, source).orders("restaurant_id", "order_timestamp", "amount")
    )


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue, orders and customers by restaurant, city and country, with a grand total."""
    return revenue.revenue_rollup(
        Dataset(spark, source).enriched_lines("order_id", "subtotal")
    )


def channel_payment_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each restaurant's orders and billed totals by order type and payment method."""
    orders = Dataset(spark, source).orders(
        "restaurant_id", "order_type", "payment_method", "total_amount"
    )
    return revenue.channel_payment_mix(orders)


def diet_spice_preferences(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate spend on vegetarian and other items by customer city and spice level."""
    return revenue.diet_spice_preferences(
        Dataset(spark, source).enriched_lines("order_id", "quantity", "subtotal")
    )


def orders_by_local_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by weekday and hour in each restaurant's local time zone."""
    dataset = Dataset(spark, source)
    return kitchen.orders_by_local_hour(
        dataset.orders("restaurant_id", "order_timestamp"), dataset.restaurants()
    )


def restaurant_peak_load(spark: SparkSession, source: Source) -> DataFrame:
    """Find each restaurant's busiest rolling one-hour window."""
    return kitchen.compute_peak_load(
        Dataset(spark, source).orders("restaurant_id", "order_timestamp", "amount")
    )


def unusual_order_days(
    spark: SparkSession, source: Source, before: date = date(2024, 4, 8)
) -> DataFrame:
    """Detect spikes and drops in each restaurant's daily orders against its history for the same weekday."""
    return kitchen.detect_daily_anomalies(
        Dataset(spark, source).orders("restaurant_id", "order_timestamp"), before
    )


def order_status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the duration of order status transitions per restaurant."""
    events = order_events(
        Dataset(spark, source).messages(),
        "restaurant_id",
        "order_status",
        *MESSAGE_VERSION
    )
    return kitchen.compute_status_transitions(events)


def top_items_per_restaurant(
    spark: SparkSession, source: Source, count: int = 3
) -> DataFrame:
    """Return each restaurant's best-selling items by revenue."""
    item_columns = ("items.item_id", "items.name", "items.quantity", "items.subtotal")
    return menu.top_items(
        Dataset(spark, source).orders("restaurant_id", *item_columns), count
    )


def unsold_menu_items(
    spark: SparkSession,
    source: Source,
    as_of: datetime = datetime(2024, 4, 8, tzinfo=UTC),
) -> DataFrame:
    """Find menu items with no orders in the four weeks before ``as_of``."""
    dataset = Dataset(spark, source)
    return menu.find_unsold_items(
        dataset.lines("restaurant_id", "item_id", "order_timestamp"),
        dataset.menu_items(),
        as_of,
    )


def menu_price_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each item's charged prices with its menu price and report the revenue impact."""
    dataset = Dataset(spark, source)
    orders = dataset.orders(
        "restaurant_id", "items.item_id", "items.quantity", "items.unit_price"
    )
    return menu.audit_prices(orders, dataset.menu_items())


def item_pair_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute confidence and lift for pairs of items ordered together."""
    return baskets.compute_pair_affinity(
        Dataset(spark, source).orders("restaurant_id", "items.item_id")
    )


def frequent_item_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Find frequent itemsets of two to four items as candidates for meal deals."""
    return baskets.frequent_item_sets(
        Dataset(spark, source).orders("restaurant_id", "items.item_id")
    )


def approx_restaurant_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct order and customer counts per restaurant."""
    return sketches.estimate_restaurant_reach(
        Dataset(spark, source).lines("restaurant_id", "order_id", "customer_id")
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate order value quantiles per restaurant."""
    return sketches.estimate_order_value_quantiles(
        Dataset(spark, source).orders("restaurant_id", "amount")
    )


def hourly_demand_forecast(
    spark: SparkSession,
    source: Source,
    as_of: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Forecast hourly orders per city for the week starting at ``as_of``."""
    dataset = Dataset(spark, source)
    orders = dataset.orders("restaurant_id", "order_timestamp")
    with Lakehouse.temporary(spark) as lake:
        return forecast_demand(lake, orders, dataset.restaurants(), as_of)
