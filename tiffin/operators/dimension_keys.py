"""Data quality checks and suggested repairs for the join keys between order lines and dimensions.

The reports identify a key in any dimension by the same three columns: ``dimension``, ``key_id`` (the
customer or restaurant id) and ``item_id`` (null except for menu items).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tiffin.functions.nulls import all_not_null
from tiffin.functions.text import tidy_label
from tiffin.operators.enrichment import Dimension, Dimensions
from tiffin.operators.keys import lookup, union_by_name
from tiffin.operators.menu import MENU_KEY

GENERIC_KEY_COLUMNS = ("dimension", "key_id", "item_id")


def report_invalid_keys(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Report null and duplicate dimension keys, with the number of order lines each would fan out in a join."""
    invalid_keys = union_by_name(
        _find_invalid_keys(dimension, rows)
        for dimension, rows in dimensions.described()
    )
    line_counts = (
        explode_dimension_keys(lines, dimensions)
        .groupBy(*GENERIC_KEY_COLUMNS)
        .agg(count("*").alias("lines"))
    )
    affected_lines = zeroifnull(when(col("problem") != "null_key", col("lines")))
    return (
        lookup(invalid_keys, line_counts, GENERIC_KEY_COLUMNS, match_nulls=True)
        .withColumn("affected_lines", affected_lines)
        .drop("lines")
    )


def find_unmatched_keys(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Find foreign keys with no matching dimension row, with their line count, order count and summed subtotal."""
    foreign_keys = explode_dimension_keys(lines, dimensions, "order_id", "subtotal")
    unmatched = lookup(
        foreign_keys,
        _distinct_dimension_keys(dimensions),
        GENERIC_KEY_COLUMNS,
        "left_anti",
        match_nulls=True,
    )
    return unmatched.groupBy(*GENERIC_KEY_COLUMNS).agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("total_orders"),
        F.sum("subtotal").alias("total_subtotal"),
    )


def suggest_key_repairs(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Suggest fixes for unmatched keys that match exactly one known key, ignoring case and surrounding spaces."""
    normalized_key = _normalize_key("key_id", "item_id").alias("spelling")
    unambiguous = (
        _distinct_dimension_keys(dimensions)
        .groupBy("dimension", normalized_key)
        .agg(
            F.min("key_id").alias("meant_key_id"),
            F.min("item_id").alias("meant_item_id"),
            count("*").alias("keys"),
        )
        .filter(col("keys") == 1)
    )
    unmatched = find_unmatched_keys(lines, dimensions).select("*", normalized_key)
    return lookup(unmatched, unambiguous, ["dimension", "spelling"], "inner").drop(
        "spelling", "keys"
    )


def missing_menu_entries(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Infer one menu row for each ordered item whose normalized key is missing from the menu.

    Name, category and price each take the latest non-null value from the order lines, so that a
    late-arriving dimension can be backfilled from the orders. Each id uses the spelling found in the
    dimensions, falling back to the most frequent one in the order lines.
    """

    def latest_non_null(name: str) -> Column:
        return F.max(when(all_not_null(name), struct("order_timestamp", name))).alias(
            name
        )

    attributes = {
        "item_name": "name",
        "item_category": "category",
        "unit_price": "price",
    }
    normalized_key = _normalize_key(*MENU_KEY).alias("spelling")
    ordered_items = (
        lines.filter(all_not_null(*MENU_KEY))
        .groupBy(*MENU_KEY)
        .agg(
            *map(latest_non_null, attributes),
            count("*").alias("lines"),
            F.min("order_timestamp").alias("first_ordered"),
        )
        .select("*", normalized_key)
    )
    missing_items = (
        lookup(
            ordered_items,
            dimensions.menu_items.select(normalized_key).distinct(),
            ["spelling"],
            "left_anti",
        )
        .groupBy("spelling")
        .agg(
            *(
                F.min(struct(-col("lines"), *MENU_KEY))[key].alias(key)
                for key in MENU_KEY
            ),
            *(F.max(source)[source].alias(name) for source, name in attributes.items()),
            F.sum("lines").alias("line_count"),
            F.min("first_ordered").alias("first_ordered"),
        )
    )
    for key in MENU_KEY:
        grouped_ids = union_by_name(
            [dimensions.restaurants, dimensions.menu_items]
        ).groupBy(tidy_label(key).alias("spelling"))
        canonical_ids = grouped_ids.agg(F.min(key).alias("known"))
        missing_items = lookup(
            missing_items.withColumn("spelling", tidy_label(key)),
            canonical_ids,
            ["spelling"],
        )
        missing_items = missing_items.withColumn(key, coalesce("known", key)).drop(
            "known", "spelling"
        )
    return missing_items


def _normalize_key(*id_columns: str) -> Column:
    return array(*map(tidy_label, id_columns))


def generic_key_columns(dimension: Dimension) -> list[Column]:
    """Return expressions that map the dimension's key to ``GENERIC_KEY_COLUMNS``."""
    item_id = (
        col("item_id") if "item_id" in dimension.keys else lit(None).cast("string")
    )
    return [
        expr.alias(name)
        for name, expr in zip(
            GENERIC_KEY_COLUMNS, (lit(dimension.name), col(dimension.keys[0]), item_id)
        )
    ]


def _distinct_dimension_keys(dimensions: Dimensions) -> DataFrame:
    return union_by_name(
        rows.filter(all_not_null(*dimension.keys)).select(
            *generic_key_columns(dimension)
        )
        for dimension, rows in dimensions.described()
    ).distinct()


def explode_dimension_keys(
    lines: DataFrame, dimensions: Dimensions, *passthrough_columns: str
) -> DataFrame:
    """Explode each order line into one row per dimension, holding its foreign key to that dimension."""
    keys = (
        struct(*generic_key_columns(dimension))
        for dimension, _ in dimensions.described()
    )
    return lines.select(inline(array(*keys)), *passthrough_columns)


def _find_invalid_keys(dimension: Dimension, rows: DataFrame) -> DataFrame:
    variants = rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
    key_counts = variants.groupBy(*dimension.keys).agg(
        count("*").alias("variants"), F.sum("copies").alias("row_count")
    )
    problem = (
        when(~all_not_null(*dimension.keys), "null_key")
        .when(col("variants") > 1, "conflict")
        .when(col("row_count") > 1, "copies")
    )
    return key_counts.select(
        *generic_key_columns(dimension), problem.alias("problem"), "row_count"
    ).filter(all_not_null("problem"))
