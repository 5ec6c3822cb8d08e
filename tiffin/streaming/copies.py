"""Helpers for deduplicating streams and detecting first-seen keys."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, current_timestamp, struct


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row for each value of ``keys`` (all columns by default), even across restarts.

    No watermark is used, because duplicates can arrive arbitrarily late.
    """
    return deduplicate_within_arrow_batches(stream, keys).dropDuplicates(keys)


def deduplicate_within_arrow_batches(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by ``keys`` within each Arrow batch, without a shuffle.

    Spark's streaming deduplication shuffles every duplicate to the task that owns the key, so a
    producer stuck in a retry loop would overload that task. Streams have no built-in way to combine
    rows before that shuffle without storing them in state. Only the keys leave the JVM.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(key_values: pa.Array) -> pa.Array:
        table = pa.Table.from_struct_array(key_values)
        row_indices = np.arange(len(key_values))
        grouped = table.append_column("_row", pa.array(row_indices)).group_by(
            table.column_names, use_threads=False
        )
        return pa.array(
            np.isin(row_indices, grouped.aggregate([("_row", "min")])["_row_min"])
        )

    return stream.filter(
        is_first_occurrence.asNondeterministic()(struct(*(keys or stream.columns)))
    )


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp to each row. Spark reuses this timestamp when it retries the batch."""
    return stream.withColumn("batch_time", current_timestamp())


def is_first_batch() -> Column:
    """Return an aggregate that is true for groups first seen in the current batch. Requires ``with_batch_time``."""
    return F.min("batch_time") == F.max("batch_time")
