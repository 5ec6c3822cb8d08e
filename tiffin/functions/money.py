"""Exact decimal arithmetic for money. Messages contain doubles, whose sums depend on the order of addition."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, lit, when

# Decimal precision is capped at 38 digits: single values use 28 and order totals 32, leaving headroom to sum orders.
AMOUNT_TYPE = "decimal(32,2)"


def to_cents(value: Column) -> Column:
    """Cast to a decimal rounded half up to cents. Magnitudes of 1e26 or more become null, as sums could overflow."""
    return value.try_cast("decimal(28,2)")


def is_too_large(value: Column) -> Column:
    return value.isNotNull() & to_cents(value).isNull()


def items_amount(items: Column) -> Column:
    """Sum the item subtotals exactly, each rounded to cents. Return 0 if there are none and null on overflow."""
    zero = lit(0).cast(AMOUNT_TYPE)

    def add_subtotal(total: Column, item: Column) -> Column:
        return (total + to_cents(coalesce(item["subtotal"], lit(0.0)))).try_cast(
            AMOUNT_TYPE
        )

    return when(items.isNull(), zero).otherwise(aggregate(items, zero, add_subtotal))
