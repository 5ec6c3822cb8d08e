"""Enrich order lines with customer, restaurant and menu attributes."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, min_by, struct

from tiffin.operators.keys import lookup

# Join keys from order lines to the dimensions. These are the leading columns of the enriched output.
DIMENSION_KEYS = ("restaurant_id", "item_id", "customer_id")


class Dimension(NamedTuple):
    """A dimension table's expected primary key and the mapping from its attributes to output column names."""

    name: str
    keys: tuple[str, ...]
    attributes: dict[str, str]


CUSTOMERS = Dimension(
    "dim_customers",
    ("customer_id",),
    {"name": "customer_name", "city": "customer_city"},
)
RESTAURANTS = Dimension(
    "dim_restaurants",
    ("restaurant_id",),
    {"name": "restaurant_name", "city": "restaurant_city", "country": "country"},
)
MENU_ITEMS = Dimension(
    "dim_menu_items",
    ("restaurant_id", "item_id"),
    {"is_vegetarian": "is_vegetarian", "spice_level": "spice_level"},
)


class Dimensions(NamedTuple):
    """The three dimension DataFrames. Primary key constraints are not enforced."""

    customers: DataFrame
    restaurants: DataFrame
    menu_items: DataFrame

    def described(self) -> Iterator[tuple[Dimension, DataFrame]]:
        return zip((CUSTOMERS, RESTAURANTS, MENU_ITEMS), self)


def enrich(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Left-join dimension attributes onto batch or streaming order lines.

    A null or unmatched key yields null attributes. A duplicate dimension key produces one
    row per match; pass ``deduplicate_dimensions(dimensions)`` to prevent this fan-out.

    The menu is joined first. It uses the most memory when broadcast and adds the least data per line,
    so that join finishes before the lines are shuffled and sorted for the customer join.
    """
    customers, restaurants, menu_items = dimension_tables = list(dimensions.described())
    columns = [
        *lines.columns,
        *(
            name
            for dimension, _ in dimension_tables
            for name in dimension.attributes.values()
        ),
    ]
    for dimension, rows in (menu_items, customers, restaurants):
        attributes = rows.select(*dimension.keys, *dimension.attributes)
        lines = lookup(
            lines, attributes.withColumnsRenamed(dimension.attributes), dimension.keys
        )
    return move_keys_first(lines.select(*columns))


def move_keys_first(lines: DataFrame) -> DataFrame:
    return lines.select(
        *DIMENSION_KEYS, *(name for name in lines.columns if name not in DIMENSION_KEYS)
    )


def deduplicate_dimensions(dimensions: Dimensions) -> Dimensions:
    """Deduplicate each dimension by key, keeping the first row ordered by its attributes, nulls last."""
    return Dimensions(
        *(
            deduplicate_by_key(rows, dimension.keys, list(dimension.attributes))
            for dimension, rows in dimensions.described()
        )
    )


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return the key and attribute columns of the first row per key, ordered by ``attributes`` with nulls last."""
    sort_keys = [expr for name in attributes for expr in (isnull(name), col(name))]
    first_row = min_by(struct(*attributes), struct(*sort_keys))
    return rows.groupBy(*keys).agg(first_row.alias("first")).select(*keys, "first.*")
