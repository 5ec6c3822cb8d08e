"""Market basket analysis: item pair affinity and frequent itemsets.

A basket is the set of item ids in one order, so its size is bounded by the message size.
Candidate itemsets are generated only within a basket, and only from smaller itemsets that are
frequent (Apriori; Agrawal and Srikant, 1994). A large catering order is therefore counted in full
but only adds work for the itemsets it shares with other orders.

During the search, each row holds an itemset prefix (``chosen``) and the candidate items that
sort after it (``remaining``). ``orders`` is the number of orders the row represents.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tiffin.functions.nulls import all_not_null
from tiffin.operators.keys import lookup, union_by_name
from tiffin.session import cpu_bound_partition_count
from tiffin.storage.scratch import materialize

# Up to this size, enumerating a basket's combinations is cheaper than pruning infrequent items first.
SMALL_BASKET = 8


def compute_pair_affinity(orders: DataFrame, min_orders: int = 5) -> DataFrame:
    """Compute confidence and lift for item pairs that occur in at least ``min_orders`` of a restaurant's baskets."""
    is_frequent = col("set_orders") >= min_orders
    baskets = _build_baskets(orders)
    frequent_items = materialize(_count_extensions(baskets).filter(is_frequent))
    small, large = _prune_infrequent_items(baskets, frequent_items)
    pairs = _count_extensions(
        union_by_name(
            [
                _extend_itemsets(small),
                _distribute_large_baskets(_extend_itemsets(large)),
            ]
        )
    ).filter(is_frequent)
    pairs = pairs.withColumns({"item_a": col("chosen")[0], "item_b": col("item_id")})
    for side in ("a", "b"):
        item = col("item_id").alias(f"item_{side}")
        count = col("set_orders").alias(f"orders_{side}")
        pairs = lookup(
            pairs,
            frequent_items.select("restaurant_id", item, count),
            ["restaurant_id", f"item_{side}"],
        )
    pair_orders = col("set_orders")
    return lookup(pairs, _count_baskets(baskets), ["restaurant_id"]).select(
        "restaurant_id",
        "item_a",
        "item_b",
        pair_orders.alias("pair_orders"),
        (pair_orders / col("orders_a")).alias("confidence_a"),
        (pair_orders / col("orders_b")).alias("confidence_b"),
        (pair_orders / col("orders_a") * col("baskets") / col("orders_b")).alias(
            "lift"
        ),
    )


def frequent_item_sets(
    orders: DataFrame,
    max_size: int = 4,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 50),
) -> DataFrame:
    """Find each restaurant's itemsets of 2 to ``max_size`` items that meet both ``min_orders`` and ``min_support``.

    Spark's FPGrowth is unsuitable: its support threshold is global rather than per restaurant, and it has
    no itemset size limit, so five identical catering orders would make it enumerate all their subsets.
    """
    baskets = _build_baskets(orders)
    basket_counts = materialize(_count_baskets(baskets))
    has_min_support = (
        col("set_orders") * min_support.denominator
        >= col("baskets") * min_support.numerator
    )

    def find_frequent_extensions(candidates: DataFrame) -> DataFrame:
        itemset_counts = _count_extensions(candidates).filter(
            col("set_orders") >= min_orders
        )
        return materialize(
            lookup(itemset_counts, basket_counts, ["restaurant_id"]).filter(
                has_min_support
            )
        )

    small, large = _prune_infrequent_items(baskets, find_frequent_extensions(baskets))
    levels = []
    for _ in range(2, max_size + 1):
        small = _extend_itemsets(small)
        large = _distribute_large_baskets(materialize(_extend_itemsets(large)))
        levels.append(find_frequent_extensions(union_by_name([small, large])))
        small = _filter_frequent_extensions(small, levels[-1])
        large = _filter_frequent_extensions(large, levels[-1])
    item_ids = array_append("chosen", col("item_id"))
    return union_by_name(levels).select(
        "restaurant_id",
        array_join(item_ids, ",").alias("item_ids"),
        size(item_ids).alias("set_size"),
        "set_orders",
        (col("set_orders") / col("baskets")).alias("support"),
    )


def _build_baskets(orders: DataFrame) -> DataFrame:
    """Build the non-empty baskets from orders, each starting with an empty prefix."""
    item_ids = sort_array(array_distinct(array_compact("items.item_id")))
    baskets = materialize(
        orders.select("restaurant_id", "order_id", item_ids.alias("remaining"))
    )
    initial_columns = {
        "chosen": array().cast("ARRAY<STRING>"),
        "orders": lit(1).cast("bigint"),
    }
    return baskets.filter(
        all_not_null("restaurant_id") & (size("remaining") > 0)
    ).withColumns(initial_columns)


def _count_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("restaurant_id").agg(F.count("*").alias("baskets"))


def _prune_infrequent_items(
    baskets: DataFrame, frequent_items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split baskets into small and large, pruning infrequent items from large ones and merging identical results."""
    is_small = size("remaining") <= SMALL_BASKET
    basket_items = baskets.filter(~is_small).withColumn("item_id", explode("remaining"))
    large = (
        lookup(basket_items, frequent_items, ["restaurant_id", "item_id"], "left_semi")
        .groupBy("restaurant_id", "chosen", "order_id")
        .agg(sort_array(collect_list("item_id")).alias("remaining"))
        .groupBy("restaurant_id", "chosen", "remaining")
        .agg(F.count("*").alias("orders"))
    )
    return baskets.filter(is_small).drop("order_id"), large


def _distribute_large_baskets(baskets: DataFrame) -> DataFrame:
    """Repartition the prefixes of large baskets to avoid skew, since one basket can yield millions of itemsets."""
    return baskets.repartition(
        cpu_bound_partition_count(baskets.sparkSession),
        "restaurant_id",
        "chosen",
        "remaining",
    )


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Extend the prefix with each remaining item except the last, keeping the items after it as candidates."""
    exploded = baskets.filter(size("remaining") > 1).select(
        "*", posexplode("remaining").alias("index", "item_id")
    )
    return exploded.filter(col("index") < size("remaining") - 1).select(
        "restaurant_id",
        "orders",
        array_append("chosen", col("item_id")).alias("chosen"),
        F.slice("remaining", col("index") + 2, size("remaining")).alias("remaining"),
    )


def _count_extensions(baskets: DataFrame) -> DataFrame:
    """Count the orders (``set_orders``) for each itemset formed by a prefix plus one more ``item_id``."""
    extended = baskets.select(
        "restaurant_id", "chosen", "orders", explode("remaining").alias("item_id")
    )
    return extended.groupBy("restaurant_id", "chosen", "item_id").agg(
        F.sum("orders").alias("set_orders")
    )


def _filter_frequent_extensions(baskets: DataFrame, extensions: DataFrame) -> DataFrame:
    """Keep only the remaining items that form a frequent itemset with the prefix.

    Each prefix has at most (mean basket size / support threshold) such items. An outer join is used
    so that Spark, which cannot estimate the size of the exploded baskets, never broadcasts them.
    """
    join_keys = ["restaurant_id", "chosen"]
    allowed = (
        extensions.groupBy(*join_keys)
        .agg(collect_list("item_id").alias("allowed"))
        .filter(size("allowed") > 1)
    )
    frequent_remaining = sort_array(
        array_intersect("remaining", coalesce("allowed", array()))
    )
    extensible = baskets.filter(size("remaining") > 1)
    return (
        lookup(extensible, allowed, join_keys)
        .withColumn("remaining", frequent_remaining)
        .drop("allowed")
    )
