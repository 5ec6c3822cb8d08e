"""Loading and date-range backfills for the cleaned orders table partitioned by order date.

Once this table exists, the enriched and gold tables are built from it, so backfilled data survives later refreshes.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, zeroifnull

from tiffin.functions.times import utc_date
from tiffin.operators.keys import lookup
from tiffin.operators.messages import extract_message_fields, order_lines
from tiffin.sources.feeds import Feed
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.scratch import materialize
from tiffin.storage.tables import ORDERS_BY_DATE
from tiffin.streaming.runner import cached, for_each_batch


def load_by_date(lake: Lakehouse, lines: DataFrame) -> DataFrame:
    """Write the order lines, overwriting the UTC order date partitions present in ``lines``."""
    return lake.replace_partitions(
        ORDERS_BY_DATE, _with_order_date(lines), "order_date"
    )


def append_by_date(lake: Lakehouse, messages: Feed) -> DataFrame:
    """Append order lines from new messages, rewriting only the affected date partitions."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_with_order_date(order_lines(batch))) as new_lines:
            # Safe to collect: the number of distinct calendar dates is bounded.
            dates = {
                day for (day,) in new_lines.select("order_date").distinct().collect()
            }
            partition_filter = coalesce(
                col("order_date").isin(dates - {None}), lit(False)
            )
            partition_filter |= isnull("order_date") & lit(None in dates)
            existing_lines = (
                lake.read(ORDERS_BY_DATE).filter(partition_filter)
                if batch_id
                else new_lines.limit(0)
            )
            lake.replace_partitions(
                ORDERS_BY_DATE,
                new_lines.unionByName(existing_lines),
                "order_date",
                once=f"batch_{batch_id}",
            )

    for_each_batch(lake, messages, ORDERS_BY_DATE, process_batch)
    if lake.has(ORDERS_BY_DATE):
        return lake.read(ORDERS_BY_DATE)
    return load_by_date(
        lake, order_lines(lake.spark.createDataFrame([], messages.rows.schema))
    )


def backfill(
    lake: Lakehouse, messages: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Rebuild the partitions from ``start_date`` to ``end_date`` inclusive, and return line counts for every date.

    Messages can arrive arbitrarily late, so the raw messages cannot be pruned by broker timestamp. Only
    the order timestamp is parsed for filtering; the full payload is parsed only for matching messages.
    Partitions in the range that have no matching lines are cleared.
    """
    if end_date < start_date:
        raise ValueError(
            f"The range ends on {end_date}, before it begins on {start_date}."
        )
    if not lake.has(ORDERS_BY_DATE):
        load_by_date(lake, order_lines(messages).limit(0))
    counts_before = materialize(lake.read(ORDERS_BY_DATE).groupBy("order_date").count())
    stale_dates = [
        day
        for day, _ in counts_before.filter(
            col("order_date").between(start_date, end_date)
        ).collect()
    ]

    timestamped_messages = extract_message_fields(
        messages, "order_timestamp", "value", "offset"
    )
    messages_in_range = timestamped_messages.filter(
        utc_date("order_timestamp").between(start_date, end_date)
    ).drop("order_timestamp")
    totals_after = (
        lake.replace_partitions(
            ORDERS_BY_DATE,
            _with_order_date(order_lines(messages_in_range)),
            "order_date",
            stale_dates,
        )
        .groupBy("order_date")
        .agg(count("*").alias("lines_after"), F.sum("subtotal").alias("total_subtotal"))
    )
    return lookup(
        materialize(totals_after), counts_before, ["order_date"], match_nulls=True
    ).select(
        "order_date",
        zeroifnull("count").alias("lines_before"),
        "lines_after",
        "total_subtotal",
    )


def _with_order_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_date", utc_date("order_timestamp"))
