"""Joins and per-key selections that tolerate key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from tiffin.functions.nulls import all_not_null


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    also: Column | None = None,
) -> DataFrame:
    """Join ``table`` to ``rows`` on ``keys`` and the optional condition ``also``. Null keys match only with ``match_nulls``.

    There is no broadcast hint, because every table here grows with the business: Spark broadcasts
    it while it is small enough and shuffles it otherwise. Adaptive query execution then splits a hot key
    across tasks, but only if the join shares no shuffle with an upstream or downstream aggregation.
    Null-safe equality guarantees this, because it partitions by a different expression than the plain key.
    """
    if not match_nulls:
        table = table.filter(all_not_null(*keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    conditions = key_conditions if also is None else [*key_conditions, also]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` of the latest row per key, ordered by ``version_columns`` with nulls lowest.

    Uses an aggregate, so at most one row per key and task is shuffled regardless of the number of duplicates.
    """
    value_columns = [name for name in columns if name not in (*keys, *version_columns)]
    latest_row = F.max(struct(*version_columns, *value_columns))
    return (
        rows.groupBy(*keys)
        .agg(latest_row.alias("_newest"))
        .select(*keys, "_newest.*")
        .select(*columns)
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in ``position``.

    Spark applies this limit within each task before the shuffle, so few rows are shuffled even for a hot key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= count)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
