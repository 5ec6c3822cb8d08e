"""The three gold tables and their ranked views.

Every input line is counted, regardless of status or duplicate messages. Null keys form their own
group. See ``operators.revenue`` for metrics that exclude duplicates and cancellations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    row_number,
)

from tiffin.functions.times import hour_of_day
from tiffin.operators.keys import lookup
from tiffin.operators.ordered import count_rows_below

RESTAURANT_GROUP = ("restaurant_id", "restaurant_name", "restaurant_city", "country")
CUSTOMER_GROUP = ("customer_id", "customer_name", "customer_city")


def revenue_by_restaurant(enriched: DataFrame) -> DataFrame:
    """Compute the order count, total revenue and average line revenue per restaurant."""
    return _aggregate_order_totals(
        enriched,
        RESTAURANT_GROUP,
        total_revenue=F.sum("subtotal"),
        avg_item_revenue=avg("subtotal"),
    )


def orders_by_hour(lines: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Count orders per hour of day across all dates."""
    return _aggregate_order_totals(with_order_hour(lines, time_zone), ("order_hour",))


def customer_order_patterns(enriched: DataFrame) -> DataFrame:
    """Compute the order count and total spend per customer."""
    return _aggregate_order_totals(
        enriched, CUSTOMER_GROUP, total_spend=F.sum("subtotal")
    )


def with_order_hour(lines: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add the hour of the day at which each line was ordered."""
    return lines.withColumn("order_hour", hour_of_day("order_timestamp", time_zone))


def rank_by_revenue(restaurants: DataFrame) -> DataFrame:
    """Add ``revenue_rank`` to the stored revenue table and sort by descending revenue.

    Revenues that are equal to the cent share a rank, and null ranks last.
    """
    sort_key = coalesce(F.round(-col("total_revenue"), 2), lit(float("inf")))
    restaurants = restaurants.withColumn("shortfall", sort_key)
    ranks = count_rows_below(restaurants, [], "shortfall").select(
        "shortfall", (col("below") + 1).alias("revenue_rank")
    )
    return (
        lookup(restaurants, ranks, ["shortfall"])
        .drop("shortfall")
        .orderBy("revenue_rank")
    )


def top_customers(customers: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` customer rows by order count, breaking ties by id, name and city."""
    order_by = [
        desc("total_orders"),
        *(asc_nulls_last(name) for name in CUSTOMER_GROUP),
    ]
    position = row_number().over(Window.orderBy(*order_by))
    return (
        customers.orderBy(*order_by)
        .limit(count)
        .select(position.alias("position"), "*")
    )


def _aggregate_order_totals(
    lines: DataFrame, group_columns: tuple[str, ...], **measures: Column
) -> DataFrame:
    aliased_measures = (measure.alias(name) for name, measure in measures.items())
    return lines.groupBy(*group_columns).agg(
        count_distinct("order_id").alias("total_orders"), *aliased_measures
    )
