"""Data quality checks: line validation, order totals, column profiling and cross-layer reconciliation."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    least,
    length,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from tiffin.functions.money import to_cents
from tiffin.functions.nulls import all_not_null
from tiffin.operators.keys import union_by_name

AMOUNT_TOLERANCE = 0.005


def line_validation(lines: DataFrame) -> DataFrame:
    """Count, per restaurant, the order lines that fail each validation rule and those that fail any rule."""
    quantity = col("quantity")
    price = col("unit_price")
    subtotal = col("subtotal")
    rules = {
        "no_timestamp": isnull("order_timestamp"),
        "no_item_id": isnull("item_id"),
        "bad_quantity": quantity.isNull() | (quantity < 1),
        "bad_amount": ~all_not_null("unit_price", "subtotal")
        | (least(price, subtotal) < 0),
        "subtotal_mismatch": F.abs(subtotal - quantity * price) > AMOUNT_TOLERANCE,
    }
    return lines.groupBy("restaurant_id").agg(
        count("*").alias("line_count"),
        *(count_if(is_violated).alias(name) for name, is_violated in rules.items()),
        count_if(reduce(operator.or_, rules.values())).alias("invalid_lines"),
    )


def find_total_mismatches(orders: DataFrame) -> DataFrame:
    """Return current orders whose stated total is null or differs from the item sum, or whose item sum overflows."""
    difference = to_cents(col("total_amount")) - col("amount")
    return orders.filter(~difference.eqNullSafe(0)).select(
        "order_id",
        "restaurant_id",
        "total_amount",
        col("amount").cast("double"),
        coalesce(difference.cast("double"), col("total_amount") - col("amount")).alias(
            "difference"
        ),
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile a DataFrame in a single pass, returning one row per column with its null count and value range.

    String columns report their maximum length and the number of values that are empty or have leading
    or trailing spaces.
    """

    def build_column_profile(field: StructField) -> Column:
        def cast_if_type(expected_type: type[DataType], cast_to: str) -> Column:
            return (
                rows[field.name]
                if isinstance(field.dataType, expected_type)
                else lit(None)
            ).cast(cast_to)

        string_col = cast_if_type(StringType, "string")
        numeric_col = cast_if_type(NumericType, "double")
        timestamp_col = cast_if_type(TimestampType, "timestamp")
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(rows[field.name].isNull()).alias("null_count"),
            count_if(
                (string_col == "")
                | string_col.startswith(" ")
                | string_col.endswith(" ")
            ).alias("untidy_count"),
            F.max(length(string_col)).alias("max_length"),
            F.min(numeric_col).alias("min_number"),
            F.max(numeric_col).alias("max_number"),
            F.min(timestamp_col).alias("min_time"),
            F.max(timestamp_col).alias("max_time"),
        )

    return rows.agg(
        array(*map(build_column_profile, rows.schema)).alias("columns")
    ).select(inline("columns"))


def reconcile(
    *,
    messages: DataFrame,
    rejected: DataFrame,
    lines: DataFrame,
    enriched: DataFrame,
    restaurants: DataFrame,
    customers: DataFrame,
    hours: DataFrame,
) -> DataFrame:
    """Return one row reconciling message, line and order counts and revenue from the raw layer to the gold tables.

    Line counts differ when duplicate dimension keys cause join fan-out. Order counts differ when
    messages for the same order have different order hours.
    """
    metrics = union_by_name(
        [
            messages.agg(count("*").alias("messages")),
            rejected.agg(count("*").alias("dropped_messages")),
            lines.agg(
                count("*").alias("silver_lines"),
                count_distinct("order_id").alias("silver_orders"),
                F.sum("subtotal").alias("silver_revenue"),
            ),
            enriched.agg(count("*").alias("enriched_lines")),
            restaurants.agg(F.sum("total_revenue").alias("restaurant_revenue")),
            customers.agg(F.sum("total_spend").alias("customer_spend")),
            hours.agg(F.sum("total_orders").alias("hourly_orders")),
        ]
    )
    return metrics.agg(
        *(zeroifnull(F.max(name)).alias(name) for name in metrics.columns)
    ).withColumns(
        {
            "lines_agree": col("enriched_lines") == col("silver_lines"),
            "orders_agree": col("hourly_orders") == col("silver_orders"),
        }
    )
