"""Approximate tracking of the most frequently ordered menu items using fixed-size state."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, from_json, inline, to_json

from tiffin.functions.nulls import all_not_null
from tiffin.operators.menu import MENU_KEY
from tiffin.operators.messages import order_lines
from tiffin.sources.feeds import Feed
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import GOLD, Table
from tiffin.streaming.runner import for_each_batch

BEST_SELLERS = Table(GOLD, "best_sellers")


def track_best_sellers(
    lake: Lakehouse, messages: Feed, share: float = 0.002
) -> DataFrame:
    """List every menu item with at least ``share`` of all order lines, and none with less than half that.

    The state is a single frequent-items sketch (Anderson et al., 2017), whose size depends only on
    ``share``. With k counters it overestimates a count by less than 3 / k of all lines; k is chosen
    to keep that error below ``share / 4``, and the reporting threshold is ``0.75 * share``.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(12 / share)
    lines = order_lines(messages.rows, *MENU_KEY).filter(all_not_null(*MENU_KEY))
    item_keys = lines.select(to_json(array(*MENU_KEY)).alias("entry"))
    summary = item_keys.agg(
        expr(f"approx_top_k(entry, {top_k}, {max_items_tracked})").alias("leaders"),
        count("*").alias("total_lines"),
    )

    def write_best_sellers(batch_df: DataFrame, _batch_id: int | None = None) -> None:
        top_items = batch_df.select(inline("leaders"), "total_lines")
        key_parts = from_json("item", "ARRAY<STRING>")
        best_sellers = top_items.filter(
            col("count") >= 0.75 * share * col("total_lines")
        ).select(
            *(key_parts[index].alias(name) for index, name in enumerate(MENU_KEY)),
            col("count").alias("approx_lines"),
            "total_lines",
        )
        lake.replace(BEST_SELLERS, best_sellers)

    for_each_batch(
        lake, Feed(messages.source, summary), BEST_SELLERS, write_best_sellers
    )
    if not lake.has(BEST_SELLERS):
        write_best_sellers(lake.spark.createDataFrame([], summary.schema))
    return lake.read(BEST_SELLERS)
