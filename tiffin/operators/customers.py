"""Customer metrics computed from current orders: RFM scores, activation, retention, reorder gaps and favourites."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    date_diff,
    explode,
    floor,
    inline,
    lag,
    lit,
    lpad,
    min_by,
    row_number,
    struct,
    transform,
    trunc,
    when,
    zeroifnull,
)

from tiffin.functions.nulls import all_not_null
from tiffin.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    hour_of_day,
    micros_between,
    period_number,
    utc_date,
    week_start,
)
from tiffin.operators.ordered import (
    GREATEST,
    exact_median,
    count_rows_below,
    split_hot_keys,
    with_preceding_aggregate,
)
from tiffin.storage.scratch import materialize


def compute_rfm_scores(
    orders: DataFrame, as_of: datetime, levels: int = 5
) -> DataFrame:
    """Score customers from 1 to ``levels`` on recency, frequency and spend, using orders before ``as_of``.

    A score reflects the fraction of customers who rank strictly lower. To avoid a global ranking,
    this computes the exact lower bound of each score and compares customers against those thresholds.
    """
    customers = materialize(
        orders.filter(all_not_null("customer_id") & (col("order_timestamp") < as_of))
        .groupBy("customer_id")
        .agg(
            date_diff(utc_date(lit(as_of)), utc_date(F.max("order_timestamp"))).alias(
                "recency_days"
            ),
            count("*").alias("total_orders"),
            F.sum("amount").cast("double").alias("total_spend"),
        )
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("total_orders"),
        "spend_score": col("total_spend"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    score = 1 + floor(levels * col("below") / max(customers.count(), 1))
    # Safe to collect: at most one row per metric and score.
    thresholds = (
        count_rows_below(metric_values, ["measure"], "merit")
        .groupBy("measure", score.alias("score"))
        .agg(F.min("merit").alias("begins_at"))
        .collect()
    )

    def score_metric(metric: str) -> Column:
        scores = (
            when(metrics[metric] >= row.begins_at, row.score)
            for row in thresholds
            if row.measure == metric
        )
        return array_max(array(lit(1), *scores))

    return customers.withColumns({metric: score_metric(metric) for metric in metrics})


def compute_weekly_activation(
    orders: DataFrame, customers: DataFrame, history_start: date
) -> DataFrame:
    """Compute activation counts and time to first order for each weekly sign-up cohort.

    First orders before ``history_start`` are unknown, so weeks that start before it are flagged
    ``before_order_history``. An order before the join date indicates an incorrect date; those
    customers are counted separately.
    """
    signups = (
        customers.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(F.min("join_date").alias("joined"))
    )
    first_orders = orders.groupBy("customer_id").agg(
        utc_date(F.min("order_timestamp")).alias("first_order")
    )
    days_to_first_order = date_diff("first_order", "joined")
    return (
        signups.filter(all_not_null("joined"))
        .join(first_orders, "customer_id", "left")
        .groupBy(trunc("joined", "week").alias("join_week"))
        .agg(
            count("*").alias("customers"),
            count_if(days_to_first_order < 0).alias("ordered_before_joining"),
            count_if(days_to_first_order >= 0).alias("activated"),
            count_if(days_to_first_order.between(0, 6)).alias(
                "activated_in_first_week"
            ),
            avg(when(days_to_first_order >= 0, days_to_first_order)).alias(
                "avg_days_to_first_order"
            ),
        )
        .withColumn("before_order_history", col("join_week") < history_start)
    )


def compute_weekly_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly active customers and retention for cohorts defined by first-order week."""
    # The set size is bounded by the number of calendar weeks, regardless of a customer's order volume.
    customers = (
        orders.filter(all_not_null("customer_id", "order_timestamp"))
        .groupBy("customer_id")
        .agg(collect_set(week_start("order_timestamp")).alias("weeks"))
    )
    activity = (
        customers.select(
            array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
        )
        .groupBy(
            "cohort_week",
            (date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    retention = col("active_customers") / cohort_size
    return activity.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        retention.alias("retention"),
    )


def compute_reorder_gaps(orders: DataFrame) -> DataFrame:
    """Compute the median and maximum gap, in hours, between each customer's consecutive orders."""
    valid_orders = orders.filter(all_not_null("customer_id", "order_timestamp")).select(
        "customer_id", "order_timestamp"
    )
    regular_orders, hot_key_orders = split_hot_keys(valid_orders, ["customer_id"])
    gap_stats = _reorder_gaps_unsliced(regular_orders)
    if hot_key_orders is not None:
        gap_stats = gap_stats.unionByName(_reorder_gaps_sliced(hot_key_orders))
    hour_columns = {
        "median_gap_hours": col("median") / MICROS_PER_HOUR,
        "max_gap_hours": col("longest") / MICROS_PER_HOUR,
    }
    return gap_stats.withColumns(hour_columns).drop("median", "longest")


def compute_favourites(orders: DataFrame) -> DataFrame:
    """Find each customer's most frequent restaurant, UTC hour and item category, breaking ties by lowest value."""

    def make_facet_struct(facet: str, value: Column) -> Column:
        return struct(lit(facet).alias("facet"), value.alias("value"))

    def most_frequent_value(facet: str) -> Column:
        sort_key = when(
            (col("facet") == facet) & all_not_null("value"),
            struct(-col("count"), "value"),
        )
        return min_by("value", sort_key)

    sortable_hour = lpad(hour_of_day("order_timestamp").cast("string"), 2, "0")
    facet_values = concat(
        array(
            make_facet_struct("restaurant", col("restaurant_id")),
            make_facet_struct("hour", sortable_hour),
        ),
        transform(
            coalesce("items.category", array()),
            lambda category: make_facet_struct("category", category),
        ),
    )
    counts = (
        orders.filter(all_not_null("customer_id"))
        .select("customer_id", inline(facet_values))
        .groupBy("customer_id", "facet", "value")
        .count()
    )
    restaurant_orders = when(col("facet") == "restaurant", col("count"))
    non_null_restaurant_orders = when(all_not_null("value"), restaurant_orders)
    return counts.groupBy("customer_id").agg(
        F.sum(restaurant_orders).alias("total_orders"),
        count(non_null_restaurant_orders).alias("restaurant_count"),
        most_frequent_value("restaurant").alias("favourite_restaurant"),
        zeroifnull(F.max(non_null_restaurant_orders)).alias("favourite_orders"),
        most_frequent_value("hour").cast("int").alias("favourite_hour"),
        most_frequent_value("category").alias("favourite_category"),
    )


def _reorder_gaps_unsliced(orders: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id")
    previous_timestamp = lag("order_timestamp").over(
        customer_window.orderBy("order_timestamp")
    )
    gaps = orders.withColumn(
        "gap", micros_between(previous_timestamp, "order_timestamp")
    )
    gap_rank = row_number().over(customer_window.orderBy(asc_nulls_last("gap")))
    is_median_row = F.abs(2 * gap_rank - count("gap").over(customer_window) - 1) <= 1
    return (
        gaps.withColumn("middle_gap", when(is_median_row, col("gap")))
        .groupBy("customer_id")
        .agg(*_gap_aggregates(count("*")), avg("middle_gap").alias("median"))
    )


def _reorder_gaps_sliced(orders: DataFrame) -> DataFrame:
    timestamp_counts = orders.groupBy("customer_id", "order_timestamp").count()
    timestamp = col("order_timestamp")
    minute_buckets = [period_number("order_timestamp", MICROS_PER_MINUTE)]
    lagged = with_preceding_aggregate(
        timestamp_counts,
        "previous",
        GREATEST,
        timestamp,
        ["customer_id"],
        ["order_timestamp"],
        minute_buckets,
    )
    # One order per timestamp gets the gap since the previous timestamp; the rest have a gap of zero.
    weighted_gaps = array(
        struct(
            micros_between("previous", timestamp).alias("gap"), lit(1).alias("orders")
        ),
        struct(lit(0).alias("gap"), (col("count") - 1).alias("orders")),
    )
    gaps = materialize(
        lagged.select("customer_id", timestamp, inline(weighted_gaps)).filter(
            col("orders") > 0
        )
    )
    medians = exact_median(gaps, ["customer_id"], "gap", weight=col("orders"))
    return (
        gaps.groupBy("customer_id")
        .agg(*_gap_aggregates(F.sum("orders")))
        .join(medians, "customer_id", "left")
    )


def _gap_aggregates(order_count: Column) -> list[Column]:
    return [
        order_count.alias("total_orders"),
        F.min("order_timestamp").alias("first_order"),
        F.max("order_timestamp").alias("last_order"),
        F.max("gap").alias("longest"),
    ]
