"""Filters that exclude erased customers and separate previously ingested messages from new ones.

The filters support both batch and streaming DataFrames. Erased customers are identified only by digests of their ids.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count_if,
    dense_rank,
    expr,
    lit,
    pmod,
    sha2,
    shiftright,
    unhex,
    xxhash64,
)

from tiffin.functions.nulls import all_not_null
from tiffin.operators.keys import lookup, union_by_name
from tiffin.operators.messages import extract_message_fields
from tiffin.storage.scratch import materialize

# Offset ranges are split at multiples of 2**_BLOCK_BITS to spread a large partition over many join keys.
_BLOCK_BITS = 16
# Maximum number of 64-bit words in the Bloom filter of erased customers, so it can always be broadcast.
_FILTER_WORDS = 2**20
_BITS_PER_DIGEST = 4


def find_inactive_customers(
    messages: DataFrame, other_tables: Iterable[DataFrame], since: datetime
) -> DataFrame:
    """Return each ``customer_id`` in the messages or other tables with no message received at or after ``since``."""
    message_customers = extract_message_fields(
        messages, "customer_id", "broker_timestamp"
    )
    all_customers = union_by_name(
        [message_customers, *(table.select("customer_id") for table in other_tables)]
    ).filter(all_not_null("customer_id"))
    recent_count = count_if(col("broker_timestamp") >= since).alias("recent")
    return (
        all_customers.groupBy("customer_id")
        .agg(recent_count)
        .filter(col("recent") == 0)
        .select("customer_id")
    )


def hash_customer_ids(customers: DataFrame) -> DataFrame:
    """Hash each non-null ``customer_id`` and return the distinct ``customer_digest`` values."""
    return (
        _with_customer_digest(customers.filter(all_not_null("customer_id")))
        .select("customer_digest")
        .distinct()
    )


def exclude_customers(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """Drop rows whose hashed ``customer_id`` is in ``digests``. Other rows, including null ids, are unchanged."""
    return lookup(
        _with_customer_digest(rows), digests, ["customer_digest"], "left_anti"
    ).drop("customer_digest")


def without_messages_of(messages: DataFrame, digests: DataFrame) -> DataFrame:
    """Drop messages of the customers in ``digests``. The rest, including unparseable ones, are kept byte for byte."""
    return (
        exclude_customers(_with_customer_id(messages), digests)
        .drop("customer_id")
        .toDF(*messages.columns)
    )


def without_stored_messages_of(
    messages: DataFrame, stored: DataFrame, digests: DataFrame
) -> DataFrame:
    """Filter like ``without_messages_of`` without having to shuffle the messages, which must also be in the batch ``stored``.

    The digests may be too large to broadcast, so a Bloom filter is broadcast instead. Its few false positives
    in ``stored`` are identified up front with an exact join and retained, so the result is exact.
    """
    word_index = pmod(xxhash64("customer_digest"), _FILTER_WORDS)
    bit_masks = (
        expr(f"shiftleft(1L, int(xxhash64(customer_digest, {bit}) & 63))")
        for bit in range(_BITS_PER_DIGEST)
    )
    digest_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_filter = broadcast(
        materialize(
            digests.groupBy(word_index.alias("_word")).agg(
                bit_or(digest_mask).alias("_bits")
            )
        )
    )
    is_candidate = all_not_null("customer_digest", "_bits") & (
        col("_bits").bitwiseAND(digest_mask) == digest_mask
    )

    def join_bloom_filter(rows: DataFrame) -> DataFrame:
        return _with_customer_digest(_with_customer_id(rows)).join(
            bloom_filter, word_index == col("_word"), "left"
        )

    candidates = (
        join_bloom_filter(stored)
        .filter(is_candidate)
        .select("customer_digest")
        .distinct()
    )
    false_positives = materialize(
        lookup(candidates, digests, ["customer_digest"], "left_anti").withColumn(
            "_clear", lit(True)
        )
    )
    retained_messages = lookup(
        join_bloom_filter(messages), false_positives, ["customer_digest"]
    ).filter(~is_candidate | all_not_null("_clear"))
    return retained_messages.drop(
        "customer_id", "customer_digest", "_word", "_bits", "_clear"
    ).toDF(*messages.columns)


def compute_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return one row per contiguous offset range, with ``partition``, ``block``, ``first`` and ``last``."""
    run_id = col("offset") - dense_rank().over(
        Window.partitionBy("partition", "block").orderBy("offset")
    )
    return (
        _with_offset_block(messages.select("partition", "offset").distinct())
        .withColumn("run", run_id)
        .groupBy("partition", "block", "run")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        .drop("run")
    )


def inside_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the messages within any of the ranges from ``compute_offset_ranges``."""
    return _join_offset_ranges(messages, ranges, "left_semi")


def outside_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the messages outside all of the ranges from ``compute_offset_ranges``."""
    return _join_offset_ranges(messages, ranges, "left_anti")


def _join_offset_ranges(messages: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    in_range = col("offset").between(col("first"), col("last"))
    return lookup(
        _with_offset_block(messages), ranges, ["partition", "block"], how, also=in_range
    ).drop("block")


def _with_offset_block(messages: DataFrame) -> DataFrame:
    return messages.withColumn("block", shiftright("offset", _BLOCK_BITS))


def _with_customer_id(messages: DataFrame) -> DataFrame:
    envelope_columns = messages.withColumnRenamed(
        "timestamp", "broker_timestamp"
    ).columns
    return extract_message_fields(messages, "customer_id", *envelope_columns)


def _with_customer_digest(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "customer_digest", unhex(sha2(col("customer_id").cast("string"), 256))
    )
