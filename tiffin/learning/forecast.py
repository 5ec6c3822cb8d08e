"""Hourly order forecast per city for the coming week.

Demand has weekly seasonality, but the history of a single hour of the week is sparse in a small
city. Each hour's history is therefore shrunk towards a prior from the city's hour-of-day and
day-of-week profiles, with less shrinkage at higher order volumes (a gamma-Poisson estimate).
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    zeroifnull,
)

from tiffin.functions.nulls import all_not_null
from tiffin.functions.times import MICROS_PER_HOUR, micros_between, add_micros
from tiffin.operators.keys import lookup
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import GOLD, Table

log = logging.getLogger(__name__)

DEMAND_FORECAST = Table(GOLD, "hourly_demand_forecast")
FORECAST_QUALITY = Table(GOLD, "forecast_quality")

HOURS_PER_WEEK = 168
# Expected order count at which an hour's own history and the city-level prior have equal weight.
SHRINKAGE_PRIOR_ORDERS = 50


def forecast_demand(
    lake: Lakehouse,
    orders: DataFrame,
    restaurants: DataFrame,
    start: datetime,
    history_weeks: int = 11,
) -> DataFrame:
    """Write and return the forecast for the week beginning at ``start``, based on the preceding weeks.

    Also writes the RMSE against that week's actual orders, for the forecast and for a baseline that repeats last week.
    """
    hourly_counts = _aggregate_by_hour_of_week(
        orders, restaurants, start, history_weeks
    )

    def sum_past_orders(*partition_cols: Column) -> Column:
        return F.sum("past_orders").over(Window.partitionBy("city", *partition_cols))

    prior = (
        sum_past_orders(col("slot") % 24)
        / sum_past_orders()
        * sum_past_orders(floor(col("slot") / 24))
    )
    posterior = (
        prior
        * (col("past_orders") + SHRINKAGE_PRIOR_ORDERS)
        / (prior + SHRINKAGE_PRIOR_ORDERS)
    )
    forecast = lake.replace(
        DEMAND_FORECAST,
        hourly_counts.select(
            "city",
            add_micros(lit(start), col("slot") * MICROS_PER_HOUR).alias("hour_start"),
            "actual_orders",
            "last_week_orders",
            (posterior / history_weeks).alias("forecast_orders"),
        ),
    )
    metrics = forecast.agg(
        _rmse("forecast_orders").alias("forecast_rmse"),
        _rmse("last_week_orders").alias("last_week_rmse"),
    )
    log.info(
        "Demand forecast: %s", lake.replace(FORECAST_QUALITY, metrics).first().asDict()
    )
    return forecast


def _aggregate_by_hour_of_week(
    orders: DataFrame, restaurants: DataFrame, start: datetime, history_weeks: int
) -> DataFrame:
    """Count historical, last-week and forecast-week orders for all 168 slots of each city with past orders."""
    cities = (
        restaurants.filter(all_not_null("city"))
        .groupBy("restaurant_id")
        .agg(F.min("city").alias("city"))
    )
    hour_offset = floor(micros_between(lit(start), "order_timestamp") / MICROS_PER_HOUR)
    week_offset = floor(hour_offset / HOURS_PER_WEEK)
    counts = {
        "past_orders": count_if(week_offset < 0),
        "last_week_orders": count_if(week_offset == -1),
        "actual_orders": count_if(week_offset == 0),
    }
    slot_counts = (
        lookup(
            orders.filter(week_offset.between(-history_weeks, 0)),
            cities,
            ["restaurant_id"],
            "inner",
        )
        .groupBy("city", pmod(hour_offset, HOURS_PER_WEEK).alias("slot"))
        .agg(
            struct(*(count.alias(name) for name, count in counts.items())).alias(
                "counts"
            )
        )
    )
    city_counts = slot_counts.groupBy("city").agg(
        map_from_entries(collect_list(struct("slot", "counts"))).alias("by_slot"),
        F.sum("counts.past_orders").alias("history"),
    )
    return (
        city_counts.filter(col("history") > 0)
        .withColumn("slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .select(
            "city",
            "slot",
            *(
                zeroifnull(col("by_slot")[col("slot")][name]).alias(name)
                for name in counts
            )
        )
    )


def _rmse(column: str) -> Column:
    return sqrt(avg((col(column) - col("actual_orders")) ** 2))
