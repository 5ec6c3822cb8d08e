"""Menu analytics: top-selling items, unsold items and price audits."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    bool_or,
    col,
    count_if,
    desc_nulls_first,
    every,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from tiffin.functions.money import is_too_large, to_cents
from tiffin.functions.nulls import all_not_null
from tiffin.operators.keys import lookup, top_n_per_key

MENU_KEY = ["restaurant_id", "item_id"]


def top_items(orders: DataFrame, count: int = 3) -> DataFrame:
    """Return each restaurant's top ``count`` items by revenue from its current orders.

    Revenue that would overflow is null and ranks first.
    """
    subtotal = col("subtotal")
    item_ids = col("items.item_id").alias("listed")
    items = orders.select(
        "restaurant_id", item_ids, posexplode("items").alias("index", "item")
    )
    # Count only an item's first occurrence in each order to avoid the shuffle of a distinct count.
    is_first_occurrence = (
        array_position("listed", col("item.item_id")) == col("index") + 1
    )
    sales = (
        items.select(
            "restaurant_id", "item.*", is_first_occurrence.alias("first_listing")
        )
        .filter(all_not_null(*MENU_KEY))
        .groupBy(*MENU_KEY)
        .agg(
            F.min("name").alias("item_name"),
            count_if("first_listing").alias("total_orders"),
            zeroifnull(F.sum("quantity")).alias("units"),
            when(
                ~bool_or(is_too_large(subtotal)), zeroifnull(F.sum(to_cents(subtotal)))
            ).alias("revenue"),
        )
    )
    return top_n_per_key(
        sales, ["restaurant_id"], [desc_nulls_first("revenue"), asc("item_id")], count
    ).select(
        "restaurant_id",
        "position",
        "item_id",
        "item_name",
        "total_orders",
        "units",
        col("revenue").cast("double"),
    )


def find_unsold_items(
    lines: DataFrame, menu_items: DataFrame, as_of: datetime, days: int = 28
) -> DataFrame:
    """Return menu items with no orders in the ``days`` days before ``as_of``, with their last order time."""
    distinct_items = (
        menu_items.filter(all_not_null(*MENU_KEY))
        .groupBy(*MENU_KEY)
        .agg(F.min("name").alias("item_name"))
    )
    last_sales = (
        lines.filter(col("order_timestamp") < as_of)
        .groupBy(*MENU_KEY)
        .agg(F.max("order_timestamp").alias("last_ordered"))
    )
    is_unsold = isnull("last_ordered") | (
        col("last_ordered") < as_of - timedelta(days=days)
    )
    return distinct_items.join(last_sales, MENU_KEY, "left").filter(is_unsold)


def audit_prices(orders: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Compute the count and amount of overcharges and undercharges per menu item sold in current orders.

    If the menu lists several prices for an item, any price within that range is accepted. Items
    without a price or a positive quantity are skipped and left to line validation. A price that would
    overflow counts as incorrect and makes the amounts null.
    """
    price_ranges = (
        menu_items.filter(all_not_null("price"))
        .groupBy(*MENU_KEY)
        .agg(
            to_cents(F.min("price")).alias("lowest_price"),
            to_cents(F.max("price")).alias("highest_price"),
        )
    )
    items = orders.select("restaurant_id", inline("items")).filter(
        all_not_null("unit_price") & (col("quantity") > 0)
    )
    charged_price = to_cents(col("unit_price"))
    overflow_price = when(is_too_large(col("unit_price")), col("unit_price"))
    overcharge = charged_price - col("highest_price")
    undercharge = col("lowest_price") - charged_price

    def sum_price_errors(price_error: Column) -> Column:
        total = F.sum(greatest(price_error, lit(0)) * col("quantity")).cast("double")
        return when(every(price_error.isNotNull()), total)

    return (
        lookup(items, price_ranges, MENU_KEY, "inner")
        .groupBy(
            *MENU_KEY,
            *(
                col(name).cast("double").alias(name)
                for name in ("lowest_price", "highest_price")
            )
        )
        .agg(
            F.count("*").alias("line_count"),
            count_if((overcharge > 0) | (overflow_price > 0)).alias(
                "overcharged_lines"
            ),
            sum_price_errors(overcharge).alias("overcharged_amount"),
            count_if((undercharge > 0) | (overflow_price < 0)).alias(
                "undercharged_lines"
            ),
            sum_price_errors(undercharge).alias("undercharged_amount"),
        )
    )
