"""Analysis of sentiment-labelled reviews by star rating, time, menu item and order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from tiffin.functions.nulls import all_not_null
from tiffin.functions.text import tokens
from tiffin.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, week_start
from tiffin.operators.keys import lookup, union_by_name, top_n_per_key
from tiffin.operators.ordered import LEAST, split_hot_keys, with_preceding_aggregate
from tiffin.operators.sentiment import NEGATIVE, NEUTRAL, POSITIVE, SENTIMENTS
from tiffin.storage.scratch import materialize

_CUSTOMER_RESTAURANT_KEY = ("customer_id", "restaurant_id")
_MAX_TIME_SENTINEL = 2**63 - 1
_SHARDS_PER_INSTANT = 1024


def valid_rating() -> Column:
    """Return the rating if it is between 1 and 5, otherwise null."""
    return when(col("rating").between(1, 5), col("rating"))


def validate_against_orders(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Validate each review against its order; ``verdict`` is ``verified`` or the first failed check."""
    order_details = orders.select(
        "order_id",
        "order_timestamp",
        *(col(name).alias(f"order_{name}") for name in _CUSTOMER_RESTAURANT_KEY),
    )
    required_cols = (
        *_CUSTOMER_RESTAURANT_KEY,
        "review_timestamp",
        "order_customer_id",
        "order_restaurant_id",
        "order_timestamp",
    )
    verdict = (
        when(isnull("order_id"), "no_order_id")
        .when(isnull("found"), "unknown_order")
        .when(col("customer_id") != col("order_customer_id"), "other_customer")
        .when(col("restaurant_id") != col("order_restaurant_id"), "other_restaurant")
        .when(col("review_timestamp") < col("order_timestamp"), "before_order")
        .when(~all_not_null(*required_cols), "incomplete")
        .otherwise("verified")
    )
    joined = lookup(reviews, order_details.withColumn("found", lit(True)), ["order_id"])
    return joined.select(
        "review_id",
        "order_id",
        "review_timestamp",
        "order_timestamp",
        verdict.alias("verdict"),
    )


def rating_agreement(labelled_reviews: DataFrame) -> DataFrame:
    """Count sentiment labels per star rating and compute the share that match the rating's expected sentiment."""
    expected = (
        when(valid_rating() < 3, NEGATIVE)
        .when(valid_rating() == 3, NEUTRAL)
        .when(valid_rating() > 3, POSITIVE)
    )
    ratings = labelled_reviews.select(
        valid_rating().alias("stars"),
        "sentiment",
        (col("sentiment") == expected).alias("agrees"),
    )
    return ratings.groupBy("stars").agg(
        *(
            _count_sentiment(sentiment).alias(f"{sentiment}_count")
            for sentiment in SENTIMENTS
        ),
        count_if(isnull("sentiment")).alias("unlabelled_count"),
        avg(col("agrees").cast("int")).alias("agreement"),
    )


def weekly_sentiment_trend(
    labelled_reviews: DataFrame, prior_weeks: int = 4
) -> DataFrame:
    """Compare each restaurant's weekly share of negative reviews with that of the preceding ``prior_weeks`` weeks."""
    weekly_stats = (
        labelled_reviews.filter(all_not_null("restaurant_id", "review_timestamp"))
        .groupBy("restaurant_id", week_start("review_timestamp").alias("week_start"))
        .agg(
            count("sentiment").alias("review_count"),
            _count_sentiment(NEGATIVE).alias("negative"),
            avg(when(all_not_null("sentiment"), valid_rating())).alias("avg_rating"),
        )
        .filter(col("review_count") > 0)
    )
    prior_window = (
        Window.partitionBy("restaurant_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * prior_weeks, -1)
    )
    prior_reviews = F.sum("review_count").over(prior_window)
    return weekly_stats.select(
        "restaurant_id",
        "week_start",
        "review_count",
        (col("negative") / col("review_count")).alias("negative_share"),
        "avg_rating",
        zeroifnull(prior_reviews).alias("prior_reviews"),
        (F.sum("negative").over(prior_window) / prior_reviews).alias(
            "prior_negative_share"
        ),
    )


def sentiment_by_menu_item(labelled_reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate reviews by the order's restaurant and menu item, counting each review once per distinct item."""
    agg_exprs = {
        "review_count": count("*"),
        "positive_count": _count_sentiment(POSITIVE),
        "negative_count": _count_sentiment(NEGATIVE),
        "star_sum": F.sum(valid_rating()),
        "star_count": count(valid_rating()),
    }
    stats_by_order = labelled_reviews.groupBy("order_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    item_id = explode(array_distinct(array_compact("items.item_id")))
    return (
        orders.join(stats_by_order, "order_id")
        .select("restaurant_id", item_id.alias("item_id"), *agg_exprs)
        .groupBy("restaurant_id", "item_id")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        .withColumn("avg_rating", try_divide("star_sum", "star_count"))
        .drop("star_sum", "star_count")
    )


def complaint_terms(
    labelled_reviews: DataFrame, lexicon: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` negative terms in each restaurant's negative reviews, ranked by total weight."""
    negative_reviews = labelled_reviews.filter(
        all_not_null("restaurant_id") & (col("sentiment") == NEGATIVE)
    )
    review_tokens = negative_reviews.select(
        "restaurant_id", "review_id", explode(tokens("review_text")).alias("term")
    )
    term_stats = (
        lookup(review_tokens, lexicon.filter(col("weight") < 0), ["term"], "inner")
        .groupBy("restaurant_id", "term")
        .agg(
            count("*").alias("mentions"),
            count_distinct("review_id").alias("review_count"),
            F.sum("weight").alias("impact"),
        )
    )
    top_terms = top_n_per_key(
        term_stats, ["restaurant_id"], [asc("impact"), asc("term")], top_n
    )
    return top_terms.select(
        "restaurant_id", "position", "term", "mentions", "review_count", "impact"
    )


def restaurant_scorecard(
    orders: DataFrame, labelled_reviews: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Return one row of sales and review metrics for each restaurant present in any of the three inputs."""
    names = restaurants.groupBy("restaurant_id").agg(
        F.min("name").alias("restaurant_name")
    )
    customer_totals = orders.groupBy(*_CUSTOMER_RESTAURANT_KEY).agg(
        count("*").alias("orders"), F.sum("amount").alias("amount")
    )
    sales = customer_totals.groupBy("restaurant_id").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("amount").cast("double").alias("revenue"),
        count_if(all_not_null("customer_id") & (col("orders") > 1)).alias(
            "repeat_customers"
        ),
    )
    review_stats = labelled_reviews.groupBy("restaurant_id").agg(
        count("*").alias("review_count"),
        avg(valid_rating()).alias("avg_rating"),
        try_divide(
            _count_sentiment(POSITIVE) - _count_sentiment(NEGATIVE), count("sentiment")
        ).alias("net_sentiment"),
    )
    return (
        names.join(sales, "restaurant_id", "full")
        .join(review_stats, "restaurant_id", "full")
        .filter(all_not_null("restaurant_id"))
        .fillna(0, ["total_orders", "revenue", "repeat_customers", "review_count"])
    )


def reorder_after_review(
    labelled_reviews: DataFrame, orders: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute the reorder rate and average days to reorder after a review, per restaurant and sentiment.

    Joining each review to all orders for its customer and restaurant would be quadratic for a hot
    key. Instead, reviews and orders are unioned into one timeline and scanned once in reverse time order.
    """
    review_events = labelled_reviews.select(
        *_CUSTOMER_RESTAURANT_KEY,
        "order_id",
        unix_micros("review_timestamp").alias("time"),
        "sentiment",
    )
    order_events = orders.select(
        *_CUSTOMER_RESTAURANT_KEY,
        "order_id",
        unix_micros("order_timestamp").alias("time"),
    )
    timeline = union_by_name(
        [
            review_events.withColumn("is_order", lit(False)),
            order_events.withColumn("is_order", lit(True)),
        ]
    )
    regular_events, hot_key_events = split_hot_keys(
        timeline.filter(all_not_null(*_CUSTOMER_RESTAURANT_KEY, "time")),
        _CUSTOMER_RESTAURANT_KEY,
    )
    reviews = _reviews_with_next_order(regular_events, sliced=False)
    if hot_key_events is not None:
        reviews = reviews.unionByName(
            _reviews_with_next_order(hot_key_events, sliced=True)
        )
    days_to_reorder = when(
        col("next_time") <= col("time") + window_days * MICROS_PER_DAY,
        (col("next_time") - col("time")) / MICROS_PER_DAY,
    )
    return reviews.groupBy("restaurant_id", "sentiment").agg(
        count("*").alias("review_count"),
        count(days_to_reorder).alias("returned_count"),
        (count(days_to_reorder) / count("*")).alias("return_rate"),
        avg(days_to_reorder).alias("avg_days_to_return"),
    )


def _reviews_with_next_order(timeline: DataFrame, sliced: bool) -> DataFrame:
    """Return each review with the time of the first later order, excluding the reviewed order.

    Each order is first annotated with the time of the following order (``then``). Each review is then
    matched to its ``next`` order; if that is the reviewed order itself, its ``then`` is used instead.
    """
    shard = pmod(xxhash64("order_id", "sentiment"), _SHARDS_PER_INSTANT)
    timeline = timeline.withColumns({"backwards": -col("time"), "shard": shard})
    # Reviews sort first on timestamp ties, so an order with the same timestamp does not count as later.
    sort_cols = ["backwards", "is_order", "shard"]
    slice_exprs = (
        [floor(col("backwards") / MICROS_PER_MINUTE), struct(*sort_cols)]
        if sliced
        else []
    )

    def with_next_order_value(rows: DataFrame, name: str, value: Column) -> DataFrame:
        return with_preceding_aggregate(
            rows,
            name,
            LEAST,
            when(col("is_order"), value),
            _CUSTOMER_RESTAURANT_KEY,
            sort_cols,
            slice_exprs,
        )

    annotated = with_next_order_value(timeline, "then", col("time")).withColumn(
        "then", coalesce("then", lit(_MAX_TIME_SENTINEL))
    )
    if sliced:
        annotated = materialize(annotated)
    annotated = with_next_order_value(
        annotated, "next", struct("time", "then", "order_id")
    )
    next_time = when(
        col("next.order_id") == col("order_id"), col("next.then")
    ).otherwise(col("next.time"))
    return annotated.filter(~col("is_order")).select(
        "restaurant_id", "sentiment", "time", next_time.alias("next_time")
    )


def _count_sentiment(sentiment: str) -> Column:
    return count_if(col("sentiment") == sentiment)
