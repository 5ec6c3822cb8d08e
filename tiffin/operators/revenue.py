"""Revenue aggregations: deduplicated net revenue and breakdowns by date, location, channel and dish type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lag,
    lit,
    nullif,
    row_number,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tiffin.functions.nulls import all_not_null
from tiffin.functions.text import tidy_label
from tiffin.functions.times import utc_date
from tiffin.operators.keys import union_by_name
from tiffin.session import cpu_bound_partition_count

# Maps each rollup column, from coarsest to finest, to the name of its aggregation level.
_ROLLUP_LEVELS = {
    "country": "country",
    "restaurant_city": "city",
    "restaurant_id": "restaurant",
}


def net_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each restaurant's gross revenue from all lines and net revenue from current, non-cancelled orders."""
    cancelled_expr = (
        tidy_label("order_status").eqNullSafe("cancelled").alias("cancelled")
    )
    is_cancelled = col("cancelled")

    def sum_amount_if(condition: Column) -> Column:
        return F.sum(when(condition, col("amount")).otherwise(0)).cast("double")

    return (
        union_by_name(
            [
                lines.select("restaurant_id", "subtotal"),
                orders.select("restaurant_id", "amount", cancelled_expr),
            ]
        )
        .groupBy("restaurant_id")
        .agg(
            zeroifnull(F.sum("subtotal")).alias("gross_revenue"),
            count_if(is_cancelled).alias("cancelled_orders"),
            sum_amount_if(is_cancelled).alias("cancelled_amount"),
            count_if(~is_cancelled).alias("net_orders"),
            sum_amount_if(~is_cancelled).alias("net_revenue"),
        )
        .withColumn("avg_order_value", try_divide("net_revenue", "net_orders"))
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Compute revenue per restaurant and UTC date, with a rolling 7-day sum and a running total."""
    daily_totals = (
        orders.filter(all_not_null("order_timestamp"))
        .groupBy("restaurant_id", utc_date("order_timestamp").alias("order_date"))
        .agg(count("*").alias("total_orders"), F.sum("amount").alias("amount"))
    )
    date_window = Window.partitionBy("restaurant_id").orderBy(unix_date("order_date"))
    revenue_exprs = {
        "revenue": col("amount"),
        "revenue_7d": F.sum("amount").over(date_window.rangeBetween(-6, 0)),
        "revenue_to_date": F.sum("amount").over(date_window),
    }
    return daily_totals.withColumns(
        {name: expr.cast("double") for name, expr in revenue_exprs.items()}
    ).drop("amount")


def revenue_rollup(enriched: DataFrame) -> DataFrame:
    """Roll up orders, customers and revenue by restaurant, city and country, with a grand total.

    ``level`` distinguishes subtotal rows from groups whose location is null in the data. A rollup
    expands its input for every level and distinct count. To avoid that, each order and customer is
    attributed to exactly one restaurant per group. This makes the distinct counts additive, so only
    the restaurant-level aggregates need to be rolled up.
    """
    location_cols = list(_ROLLUP_LEVELS)
    depths = range(len(_ROLLUP_LEVELS) + 1)

    def sum_by(rows: DataFrame, *group_cols: str) -> DataFrame:
        return rows.groupBy(*group_cols).agg(
            *(
                F.sum(name).alias(name)
                for name in rows.columns
                if name not in group_cols
            )
        )

    def select_by_level(values: Sequence[Column]) -> Column:
        level_exprs = [
            when(grouping(name) == 0, value)
            for name, value in zip(location_cols, values[1:])
        ]
        return coalesce(*reversed(level_exprs), values[0])

    order_totals = _aggregate_per_order(
        enriched, [*location_cols, "customer_id"], "subtotal"
    )
    customer_totals = sum_by(
        _with_distinct_count_weights(order_totals, "order_id"),
        *location_cols,
        "customer_id",
    )
    restaurant_totals = sum_by(
        _with_distinct_count_weights(customer_totals, "customer_id"), *location_cols
    )
    level_totals = restaurant_totals.rollup(*location_cols).agg(
        select_by_level(
            [lit(level) for level in ("all", *_ROLLUP_LEVELS.values())]
        ).alias("level"),
        select_by_level([F.sum(f"order_id_{depth}") for depth in depths]).alias(
            "total_orders"
        ),
        select_by_level([F.sum(f"customer_id_{depth}") for depth in depths]).alias(
            "total_customers"
        ),
        F.sum("subtotal").alias("total_revenue"),
    )
    # A rollup of empty input has no grand total row, so union in one with zero counts.
    zero_total = enriched.sparkSession.sql(
        "SELECT 'all' AS level, 0L AS total_orders, 0L AS total_customers"
    )
    agg_exprs = (
        F.sum(name).alias(name)
        for name in ("total_orders", "total_customers", "total_revenue")
    )
    return (
        union_by_name([level_totals, zero_total])
        .groupBy("level", *_ROLLUP_LEVELS)
        .agg(*agg_exprs)
    )


def channel_payment_mix(orders: DataFrame) -> DataFrame:
    """Aggregate each restaurant's current orders and billed totals by order type and payment method."""
    normalised_labels = (
        coalesce(nullif(tidy_label(name), lit("")), lit("unknown")).alias(name)
        for name in ("order_type", "payment_method")
    )
    restaurant_orders = F.sum("total_orders").over(Window.partitionBy("restaurant_id"))
    return (
        orders.select("restaurant_id", *normalised_labels, "total_amount")
        .groupBy("restaurant_id", "order_type", "payment_method")
        .agg(
            count("*").alias("total_orders"),
            F.sum("total_amount").alias("billed_total"),
        )
        .withColumn("order_share", col("total_orders") / restaurant_orders)
    )


def diet_spice_preferences(enriched: DataFrame) -> DataFrame:
    """Break down each customer city's spend by vegetarian flag and spice level."""
    city_revenue = F.sum("revenue").over(Window.partitionBy("customer_city"))
    group_cols = ("customer_city", "is_vegetarian", "spice_level")
    return (
        _aggregate_per_order(enriched, group_cols, "quantity", "subtotal")
        .groupBy(*group_cols)
        .agg(
            count("order_id").alias("total_orders"),
            F.sum("quantity").alias("units"),
            F.sum("subtotal").alias("revenue"),
        )
        .withColumn(
            "city_share",
            when(F.round(city_revenue, 2) != 0, col("revenue") / city_revenue),
        )
    )


def _aggregate_per_order(
    lines: DataFrame, group_cols: Sequence[str], *measure_cols: str
) -> DataFrame:
    """Sum ``measure_cols`` by ``order_id`` and ``group_cols``.

    The result has nearly as many rows as the input, so the lines are repartitioned first. Otherwise the
    partial aggregation would run in the few large upstream join tasks and hold all their orders in memory.
    """
    repartitioned = lines.repartition(
        cpu_bound_partition_count(lines.sparkSession), "order_id"
    )
    return repartitioned.groupBy("order_id", *group_cols).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )


def _with_distinct_count_weights(rows: DataFrame, key: str) -> DataFrame:
    """Replace ``key`` with weight columns ``<key>_<depth>`` that sum to its distinct non-null count.

    Among rows with the same key and first ``depth`` location columns, one has weight 1 and the rest have 0.
    """
    key_window = Window.partitionBy(key).orderBy(*_ROLLUP_LEVELS)
    first_row_flags = [row_number().over(key_window) == 1]
    for name in _ROLLUP_LEVELS:
        first_row_flags.append(
            first_row_flags[-1] | ~lag(name).over(key_window).eqNullSafe(col(name))
        )
    weights = {
        f"{key}_{depth}": (all_not_null(key) & is_first).cast("int")
        for depth, is_first in enumerate(first_row_flags)
    }
    return rows.withColumns(weights).drop(key)
