"""Running aggregates, ranks and medians that avoid sorting a large group in a single task.

A window function shuffles all rows of a key to one task. Here a key's rows are partitioned into
consecutive slices, such as minutes. Each slice is sorted independently, and only one partial aggregate
per slice is combined across the slices of a key.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    signum,
)

from tiffin.functions.nulls import all_not_null
from tiffin.operators.keys import lookup
from tiffin.storage.scratch import materialize

# Approximate row count at which a key is treated as hot. The session setting overrides the default.
HOT_KEY_SETTING = "spark.tiffin.hotKeyRows"
HOT_KEY_ROWS = 50_000
_SAMPLED_ROWS_PER_HOT_KEY = 50


class Aggregator(NamedTuple):
    """An aggregate function paired with a function that combines two partial results, ignoring nulls."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: coalesce(left + right, left, right))
LEAST = Aggregator(F.min, least)
GREATEST = Aggregator(F.max, greatest)


def with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    aggregator: Aggregator,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    slices: Sequence[Column] = (),
) -> DataFrame:
    """Add column ``name`` with ``value`` aggregated over the preceding rows of the same key (null for the first row).

    Each of ``slices`` must be non-decreasing in ``order_by`` order. List them from coarse to fine; each
    subdivides the previous one. Without slices, this is a plain window function. With slices,
    ``rows`` is scanned more than once and should be cheap to read.
    """
    slice_columns = {
        f"_{name}_slice_{level}": column for level, column in enumerate(slices)
    }
    sliced = rows.withColumns({**slice_columns, name: value})
    return _aggregate_preceding(
        sliced, name, aggregator, keys, order_by, list(slice_columns)
    ).drop(*slice_columns)


def log_scale_bin(value: Column) -> Column:
    """Return a log-scale bin for slicing numbers of unknown range. Each bin is 0.1% wider than the previous one."""
    return floor(signum(value) * log1p(F.abs(value)) * 1000)


def count_rows_below(
    rows: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """For each key and distinct non-null value, count the rows equal to it (``rows``) and less than it (``below``)."""
    counts = (
        rows.filter(all_not_null(value_column))
        .groupBy(*keys, value_column)
        .agg(count("*").alias("rows"))
    )
    ranked = with_preceding_aggregate(
        counts,
        "below",
        SUM,
        col("rows"),
        keys,
        [value_column],
        [log_scale_bin(col(value_column))],
    )
    return ranked.fillna({"below": 0})


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight: Column | None = None,
) -> DataFrame:
    """Compute the exact ``median`` of each key's non-null values, with an optional frequency ``weight``.

    Spark's built-in ``median`` holds all values of a key in memory. Here a first pass counts rows per bin to
    find the one or two bins containing the median, and a second pass sorts only the values in those bins.
    """
    binned = rows.filter(all_not_null(value_column)).select(
        *keys,
        value_column,
        log_scale_bin(col(value_column)).alias("bin"),
        (lit(1) if weight is None else weight).alias("rows"),
    )
    contains_median = (2 * col("below") <= col("total")) & (
        2 * (col("below") + col("rows")) >= col("total")
    )

    key_window = Window.partitionBy(*keys)
    median_bins = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("total", F.sum("rows").over(key_window))
        .withColumn(
            "below", F.sum("rows").over(key_window.orderBy("bin")) - col("rows")
        )
        .filter(contains_median)
        .drop("rows")
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy(value_column)
    return (
        lookup(binned, median_bins, [*keys, "bin"], "inner", match_nulls=True)
        .groupBy(*keys, "bin", "total", "below", value_column)
        .agg(F.sum("rows").alias("rows"))
        .withColumn(
            "below", col("below") + F.sum("rows").over(bin_window) - col("rows")
        )
        .filter(contains_median)
        .groupBy(*keys)
        .agg(((F.min(value_column) + F.max(value_column)) / 2).alias("median"))
    )


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into regular-key rows and hot-key rows. The latter is ``None`` if there are no hot keys.

    Slicing costs extra shuffles, which are wasted on the many customers or orders with only a few
    rows. Sampling detects the few keys that need it. The sample affects only how a key is processed,
    never the result: all rows of a key end up in the same DataFrame.
    """
    rows = materialize(rows)
    hot_key_threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS))
    )
    sample_threshold = min(hot_key_threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    sample_counts = (
        rows.sample(sample_threshold / hot_key_threshold, seed=0).groupBy(*keys).count()
    )
    hot_keys = sample_counts.filter(col("count") >= sample_threshold).select(*keys)
    if hot_keys.isEmpty():
        return rows, None
    hot_keys = materialize(hot_keys.withColumn("_hot", lit(True)))
    flagged_rows = lookup(rows, hot_keys, keys, match_nulls=True)
    return flagged_rows.filter(isnull("_hot")).drop("_hot"), flagged_rows.filter(
        "_hot"
    ).drop("_hot")


def _aggregate_preceding(
    rows: DataFrame,
    name: str,
    aggregator: Aggregator,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_columns: list[str],
) -> DataFrame:
    partition_columns = [*keys, *slice_columns]
    preceding_window = (
        Window.partitionBy(*partition_columns)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_slice = rows.withColumn(
        name, aggregator.aggregate(col(name)).over(preceding_window)
    )
    if not slice_columns:
        return within_slice
    slice_totals = rows.groupBy(*partition_columns).agg(
        aggregator.aggregate(col(name)).alias(name)
    )
    preceding_totals = _aggregate_preceding(
        slice_totals, name, aggregator, keys, slice_columns, slice_columns[:-1]
    ).withColumnRenamed(name, "_carried")
    joined = lookup(within_slice, preceding_totals, partition_columns, match_nulls=True)
    return joined.withColumn(name, aggregator.combine(col("_carried"), col(name))).drop(
        "_carried"
    )
