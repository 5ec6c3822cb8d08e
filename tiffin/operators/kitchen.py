"""Kitchen metrics: order volume, peak load, daily anomalies and status transition times."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_diff,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    when,
)

from tiffin.functions.nulls import all_not_null
from tiffin.functions.text import tidy_label
from tiffin.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    hour_of_day,
    is_zone_name,
    micros_between,
    period_number,
    add_micros,
    utc_date,
    weekday,
)
from tiffin.operators.keys import lookup
from tiffin.operators.messages import MESSAGE_VERSION
from tiffin.operators.ordered import GREATEST, split_hot_keys, with_preceding_aggregate
from tiffin.operators.topic_health import OFFSETS_PER_SLICE
from tiffin.storage.scratch import materialize


def orders_by_local_hour(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Count orders per time zone, weekday and hour in each restaurant's local time, falling back to UTC."""
    zones = (
        restaurants.groupBy("restaurant_id")
        .agg(F.min("time_zone").alias("time_zone"))
        .filter(is_zone_name(col("time_zone")))
    )
    orders_with_zone = lookup(
        orders.filter(all_not_null("order_timestamp")), zones, ["restaurant_id"]
    ).fillna({"time_zone": "UTC"})
    zone = col("time_zone")
    hourly_counts = orders_with_zone.groupBy(
        zone,
        weekday("order_timestamp", zone).alias("local_weekday"),
        hour_of_day("order_timestamp", zone).alias("local_hour"),
    ).agg(count("*").alias("total_orders"))
    return hourly_counts.withColumn(
        "zone_share",
        col("total_orders") / F.sum("total_orders").over(Window.partitionBy(zone)),
    )


def compute_peak_load(orders: DataFrame) -> DataFrame:
    """Find each restaurant's busiest rolling one-hour window, choosing the earliest on ties.

    An order enters the window when it is placed and expires an hour later. Every order that expires
    during a clock hour was in the window when that hour began, so running totals are computed
    independently per clock hour, which spreads a busy restaurant over many tasks.
    """
    totals_by_timestamp = (
        orders.filter(all_not_null("restaurant_id", "order_timestamp"))
        .groupBy("restaurant_id", "order_timestamp")
        .agg(count("*").alias("orders"), F.sum("amount").alias("amount"))
    )
    load_events = totals_by_timestamp.select(
        "*", explode(lit([False, True])).alias("leaves")
    ).withColumn(
        "time",
        add_micros(
            "order_timestamp", when(col("leaves"), MICROS_PER_HOUR).otherwise(0)
        ),
    )
    hour_window = Window.partitionBy("restaurant_id", "clock_hour")

    def rolling_sum(name: str) -> Column:
        expiring = when(col("leaves"), col(name)).otherwise(0)
        delta = when(col("leaves"), -col(name)).otherwise(col(name))
        return F.sum(expiring).over(hour_window) + F.sum(delta).over(
            hour_window.orderBy("time")
        )

    rolling_totals = load_events.withColumn(
        "clock_hour", period_number("time", MICROS_PER_HOUR)
    ).withColumns(
        {
            "peak_orders": rolling_sum("orders"),
            "peak_end": col("time"),
            "peak_amount": rolling_sum("amount").cast("double"),
        }
    )
    peak = min_by(
        struct("peak_orders", "peak_end", "peak_amount"),
        struct(-col("peak_orders"), "peak_end"),
    )
    return (
        rolling_totals.filter(~col("leaves"))
        .groupBy("restaurant_id")
        .agg(F.sum("orders").alias("total_orders"), peak.alias("peak"))
        .select("restaurant_id", "total_orders", "peak.*")
    )


def detect_daily_anomalies(
    orders: DataFrame, cutoff_date: date, weeks: int = 4, min_deviation: float = 3.0
) -> DataFrame:
    """Find UTC dates on which a restaurant's order count, including zero, is far above or below its baseline.

    The baseline is the mean for the same weekday over the previous ``weeks`` weeks. After a restaurant's first
    order, days without orders count as 0, and a date is evaluated only once it has that many weeks of history.
    ``deviation`` is in standard deviations of a Poisson count (Anscombe, 1948), so one threshold suits
    small and large restaurants. Dates on or after ``cutoff_date`` are incomplete and excluded.
    """
    daily_counts = (
        orders.filter(all_not_null("restaurant_id", "order_timestamp"))
        .groupBy("restaurant_id", utc_date("order_timestamp").alias("day"))
        .count()
        .withColumn("first_day", F.min("day").over(Window.partitionBy("restaurant_id")))
    )
    # Exploding each count into the following weeks also generates rows for dates with no orders.
    lag_weeks = col("age")
    counts_with_baseline = (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(weeks))))
        .withColumn("order_date", date_add("day", 7 * lag_weeks))
        .filter(date_diff("order_date", "first_day") >= 7 * weeks)
        .groupBy("restaurant_id", "order_date")
        .agg(
            F.sum(when(lag_weeks == 0, col("count")).otherwise(0)).alias(
                "total_orders"
            ),
            (F.sum(when(lag_weeks > 0, col("count")).otherwise(0)) / weeks).alias(
                "usual_orders"
            ),
        )
    )
    sqrt_difference = sqrt(col("total_orders") + 3 / 8) - sqrt(
        col("usual_orders") + 3 / 8
    )
    return counts_with_baseline.withColumn(
        "deviation", 2 * sqrt_difference / math.sqrt(1 + 1 / weeks)
    ).filter((col("order_date") < cutoff_date) & (F.abs("deviation") >= min_deviation))


def compute_status_transitions(events: DataFrame) -> DataFrame:
    """Compute the count and duration of order status transitions per restaurant.

    Consecutive messages with the same status are collapsed into one run. A transition's duration is
    measured from the start of one run to the start of the next.
    """
    statuses = events.filter(all_not_null("order_status", "created_at")).select(
        "order_id",
        "restaurant_id",
        tidy_label("order_status").alias("status"),
        *MESSAGE_VERSION
    )
    regular_rows, hot_rows = split_hot_keys(statuses, ["order_id"])
    status_changes = _with_previous_status(_filter_status_changes(regular_rows))
    if hot_rows is not None:
        # A hot order can have an unbounded number of versions, resends per version, or offsets per timestamp.
        slices = [
            period_number("created_at", MICROS_PER_MINUTE),
            struct("created_at", period_number("broker_timestamp", MICROS_PER_MINUTE)),
            struct(
                "broker_timestamp",
                "partition",
                floor(col("offset") / OFFSETS_PER_SLICE),
            ),
        ]
        status_changes = status_changes.unionByName(
            _with_previous_status(
                materialize(_filter_status_changes(hot_rows.distinct(), slices)), slices
            )
        )
    duration_seconds = (
        micros_between("previous.created_at", "created_at") / MICROS_PER_SECOND
    )
    return (
        status_changes.filter(all_not_null("previous"))
        .groupBy(
            "restaurant_id",
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("transition_count"),
            avg(duration_seconds).alias("avg_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
        )
    )


def _with_previous_status(
    statuses: DataFrame, slices: Sequence[Column] = ()
) -> DataFrame:
    return with_preceding_aggregate(
        statuses,
        "previous",
        GREATEST,
        struct(*MESSAGE_VERSION, "status"),
        ["order_id"],
        MESSAGE_VERSION,
        slices,
    )


def _filter_status_changes(
    statuses: DataFrame, slices: Sequence[Column] = ()
) -> DataFrame:
    is_unchanged = col("status").eqNullSafe(col("previous.status"))
    return (
        _with_previous_status(statuses, slices).filter(~is_unchanged).drop("previous")
    )
