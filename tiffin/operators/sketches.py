"""Approximate aggregations using bounded-size sketches that can be merged without shuffling raw ids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from tiffin.functions.nulls import all_not_null
from tiffin.functions.times import utc_date

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_restaurant_reach(lines: DataFrame) -> DataFrame:
    """Compute each restaurant's exact line count and approximate distinct order and customer counts."""
    return lines.groupBy("restaurant_id").agg(
        count("*").alias("line_count"),
        _estimate_cardinality(_build_hll_sketch("order_id")).alias("approx_orders"),
        _estimate_cardinality(_build_hll_sketch("customer_id")).alias(
            "approx_customers"
        ),
    )


def build_daily_customer_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and a mergeable HyperLogLog sketch of customer ids for each UTC date."""
    return (
        lines.filter(all_not_null("customer_id", "order_timestamp"))
        .groupBy(utc_date("order_timestamp").alias("order_date"))
        .agg(
            count("*").alias("line_count"),
            _build_hll_sketch("customer_id").alias("customers"),
        )
    )


def estimate_active_customers(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct customers over trailing windows of ``window_days`` days for each date with orders."""
    day_offset = explode(sequence(lit(0), lit(max(window_days) - 1)))
    exploded = daily_sketches.withColumn("age", day_offset).withColumn(
        "order_date", date_add("order_date", col("age"))
    )
    window_sketches = {
        days: hll_union_agg(when(col("age") < days, col("customers")))
        for days in window_days
    }
    daily_estimates = exploded.groupBy("order_date").agg(
        F.max(when(col("age") == 0, col("line_count"))).alias("line_count"),
        *(
            _estimate_cardinality(sketch).alias(f"active_{days}d")
            for days, sketch in window_sketches.items()
        ),
    )
    return daily_estimates.filter(all_not_null("line_count"))


def estimate_order_value_quantiles(
    orders: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Compute the exact minimum and maximum and approximate quantiles of order amount per restaurant."""
    amount = col("amount").cast("double")
    estimates = percentile_approx(amount, list(quantiles.values()), QUANTILE_ACCURACY)
    return orders.groupBy("restaurant_id").agg(
        count("*").alias("total_orders"),
        F.min(amount).alias("min_amount"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max(amount).alias("max_amount"),
    )


def _build_hll_sketch(id_col: str) -> Column:
    # Hash the id first, because the sketch ignores empty strings.
    return hll_sketch_agg(when(all_not_null(id_col), xxhash64(id_col)), SKETCH_BITS)


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself so the estimate depends only on the ids, not on update order.
    return hll_sketch_estimate(hll_union(sketch, sketch))
