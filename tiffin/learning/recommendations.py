"""Recommend restaurants that a customer has not tried, based on the orders of similar customers.

Customers with the same primary restaurant form a cohort (the ``circle`` column). The primary
restaurant is the one they order from most, discounted by its popularity. A restaurant's score for
a customer is the number of cohort members who order there, plus a fraction for global popularity.

Each customer contributes to one cohort, which avoids pairwise joins of customers or restaurants.
No customer-restaurant cross join is needed either: for a customer who has tried t restaurants,
the top k untried ones are always within the first t + k entries of a ranking.
"""

import logging
import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tiffin.functions.nulls import all_not_null
from tiffin.operators.keys import lookup, union_by_name, top_n_per_key
from tiffin.operators.ordered import (
    SUM,
    log_scale_bin,
    split_hot_keys,
    with_preceding_aggregate,
)
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.scratch import materialize
from tiffin.storage.tables import GOLD, Table

log = logging.getLogger(__name__)

RECOMMENDATIONS = Table(GOLD, "restaurant_recommendations")
RECOMMENDATION_QUALITY = Table(GOLD, "recommendation_quality")

_VISIT_KEYS = ["customer_id", "restaurant_id"]
_SHARDS_PER_SCORE = 4096
_ENTRIES_PER_TASK = 250_000


def recommend_restaurants(
    lake: Lakehouse, orders: DataFrame, as_of: datetime, count: int = 5
) -> DataFrame:
    """Write and return ``count`` recommendations per customer, based on the orders before ``as_of``.

    Later orders are used only to measure the hit rate, which is written alongside that of a
    popularity baseline.
    """
    is_past = col("order_timestamp") < as_of
    visits = materialize(
        orders.filter(all_not_null(*_VISIT_KEYS, "order_timestamp"))
        .groupBy(*_VISIT_KEYS)
        .agg(count_if(is_past).alias("orders"))
    )
    train_visits = visits.filter(col("orders") > 0)
    test_visits = visits.filter(col("orders") == 0)
    restaurants = materialize(
        train_visits.groupBy("restaurant_id").agg(F.count("*").alias("patrons"))
    )
    history = lookup(train_visits, restaurants, ["restaurant_id"])
    customers = materialize(_assign_cohorts(history))

    cohort_visits = lookup(history, customers, ["customer_id"])
    cohort_counts = cohort_visits.groupBy("circle", "restaurant_id", "patrons").agg(
        F.count("*").alias("peers")
    )
    rankings = _rank_restaurants(
        union_by_name([cohort_counts, restaurants.withColumn("peers", lit(0))])
    )
    untried = (
        _generate_candidates(customers, rankings, count)
        .join(visits, _VISIT_KEYS, "left")
        .filter(zeroifnull("orders") == 0)
    )
    candidates = materialize(
        untried.withColumn("ordered_later", all_not_null("orders"))
    )

    def select_top(score_col: str) -> DataFrame:
        return top_n_per_key(
            candidates, ["customer_id"], [desc(score_col), asc("restaurant_id")], count
        )

    recommended = materialize(select_top("score"))
    ground_truth = lookup(test_visits, restaurants, ["restaurant_id"], "left_semi")
    _report_metrics(
        lake,
        lookup(ground_truth, customers, ["customer_id"], "left_semi"),
        recommended,
        select_top("patrons"),
    )
    return lake.replace(
        RECOMMENDATIONS,
        recommended.select("customer_id", "position", "restaurant_id", "score"),
    )


def _assign_cohorts(history: DataFrame) -> DataFrame:
    """Return each customer's cohort (``circle``, their primary restaurant's ID) and number of restaurants ``tried``."""
    affinity = struct(col("orders") / sqrt("patrons"), "restaurant_id")
    primary_restaurant = max_by("restaurant_id", affinity)
    return history.groupBy("customer_id").agg(
        primary_restaurant.alias("circle"), F.count("*").alias("tried")
    )


def _rank_restaurants(entries: DataFrame) -> DataFrame:
    """Score and rank the restaurants within each cohort. A null ``circle`` denotes the global ranking."""
    score = col("peers") + col("patrons") / (col("patrons") + 1)
    shard = pmod(xxhash64("restaurant_id"), _SHARDS_PER_SCORE)
    regular, hot = split_hot_keys(
        entries.withColumns({"score": score, "behind": -score, "shard": shard}),
        ["circle"],
    )

    def with_rank(df: DataFrame, *buckets: Column) -> DataFrame:
        counted = with_preceding_aggregate(
            df,
            "rank",
            SUM,
            lit(1),
            ["circle"],
            ["behind", "shard", "restaurant_id"],
            buckets,
        )
        return counted.withColumn("rank", zeroifnull("rank") + 1)

    if hot is None:
        return with_rank(regular)
    return with_rank(regular).unionByName(
        with_rank(hot, log_scale_bin(col("behind")), struct("behind", "shard"))
    )


def _generate_candidates(
    customers: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return the top ``tried + count`` entries of each customer's cohort ranking and of the global ranking.

    The entries use far more memory than their shuffle size suggests, so the partition count is based on row count.
    """
    cohorts = explode(array("circle", lit(None))).alias("circle")
    queries = customers.select(
        "customer_id", (col("tried") + count).alias("depth"), cohorts
    )
    entry_count = queries.agg(F.sum("depth")).first()[0] or 0
    partition_count = max(
        customers.sparkSession.sparkContext.defaultParallelism,
        math.ceil(entry_count / _ENTRIES_PER_TASK),
    )
    candidates = _fetch_top_ranked(queries, rankings).repartition(
        partition_count, *_VISIT_KEYS
    )
    return candidates.groupBy(*_VISIT_KEYS).agg(
        F.max("score").alias("score"), F.max("patrons").alias("patrons")
    )


def _fetch_top_ranked(queries: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the top ``depth`` entries of the ranking for each query's ``circle``.

    Rankings are split into blocks that double in size, which allows an equi-join that reads at most
    twice the entries it keeps. Skewed cohorts, especially the global one, are salted (the ``lane``
    column), and each block is replicated to the salt values that request it.
    """
    salt_counts = queries.groupBy("circle").agg(
        ceil(F.sum("depth") / _ENTRIES_PER_TASK).alias("lanes")
    )
    hot_cohorts = materialize(salt_counts.filter(col("lanes") > 1))
    salt = zeroifnull(pmod(xxhash64("customer_id"), col("lanes"))).alias("lane")
    block = explode(sequence(lit(0), floor(log2("depth")))).alias("block")
    requests = lookup(queries, hot_cohorts, ["circle"], match_nulls=True).select(
        *queries.columns, salt, block
    )

    join_keys = ["circle", "block", "lane"]
    blocks = rankings.withColumn("block", floor(log2("rank")))
    replicated = lookup(
        blocks,
        requests.select(*join_keys).distinct(),
        ["circle", "block"],
        "inner",
        match_nulls=True,
    )
    return lookup(requests, replicated, join_keys, "inner", match_nulls=True).filter(
        col("rank") <= col("depth")
    )


def _report_metrics(
    lake: Lakehouse,
    ground_truth: DataFrame,
    recommended: DataFrame,
    baseline: DataFrame,
) -> None:
    """Write and log the model and baseline hit rates over known customers who later tried another known restaurant."""
    groups = {
        "test_customers": ground_truth,
        "hits": recommended.filter("ordered_later"),
        "popular_hits": baseline.filter("ordered_later"),
    }
    members = union_by_name(
        df.select("customer_id", lit(name).alias("group"))
        for name, df in groups.items()
    ).distinct()
    metrics = (
        members.agg(*(count_if(col("group") == name).alias(name) for name in groups))
        .withColumn("hit_rate", try_divide("hits", "test_customers"))
        .withColumn("popular_hit_rate", try_divide("popular_hits", "test_customers"))
    )
    log.info(
        "Recommendations: %s",
        lake.replace(RECOMMENDATION_QUALITY, metrics).first().asDict(),
    )
