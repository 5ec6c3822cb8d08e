"""Lexicon-based sentiment labelling and per-restaurant sentiment summaries."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    elt,
    explode,
    lit,
    signum,
    when,
    zeroifnull,
)

from tiffin.functions.nulls import all_not_null
from tiffin.functions.text import content_hash, tokens
from tiffin.operators.keys import lookup, latest_per_key

POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS = ("positive", "neutral", "negative")

# Sort columns for deduplication: among rows with the same review id, the greatest is the latest version.
REVIEW_VERSION = (
    "review_timestamp",
    "review_text",
    "rating",
    "order_id",
    "customer_id",
    "restaurant_id",
)

# Lexicons with up to this many terms are inlined in the query plan; larger ones are joined.
MAX_INLINE_TERMS = 20_000

# A transform that adds a ``sentiment`` column to a DataFrame with a ``review_text`` column.
Labeller = Callable[[DataFrame], DataFrame]


def make_lexicon_labeller(
    lexicon: DataFrame, inline_terms: int = MAX_INLINE_TERMS
) -> Labeller:
    """Build a labeller that classifies text by the sign of its summed token weights in ``lexicon`` (term, weight).

    Text with no lexicon terms is neutral, and null text gets a null label. A lexicon of up to
    ``inline_terms`` terms is inlined to avoid a shuffle; a larger one is joined, with the same result.
    Streams are labelled per micro-batch.
    """
    entries = lexicon.select("term", "weight").take(inline_terms + 1)

    def label_reviews(reviews: DataFrame) -> DataFrame:
        if len(entries) <= inline_terms:
            scored = reviews.withColumn(
                "_score", _inline_score(col("review_text"), entries)
            )
        else:
            scored = _with_joined_score(reviews, lexicon)
        sentiment = elt(
            signum("_score").cast("int") + 2, lit(NEGATIVE), lit(NEUTRAL), lit(POSITIVE)
        )
        return scored.withColumn("sentiment", sentiment).drop("_score")

    return label_reviews


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest version of each review, so that edits and duplicates are counted once."""
    return latest_per_key(
        reviews.filter(all_not_null("review_id")),
        ["review_id"],
        REVIEW_VERSION,
        reviews.columns,
    )


def sentiment_by_restaurant(labelled_reviews: DataFrame) -> DataFrame:
    """Compute the count of non-null review ids and the average rating per restaurant and sentiment."""
    agg_exprs = count("review_id").alias("review_count"), avg("rating").alias(
        "avg_rating"
    )
    return labelled_reviews.groupBy("restaurant_id", "sentiment").agg(*agg_exprs)


def _inline_score(text: Column, entries: list[Row]) -> Column:
    """Sum token weights using one hash set per distinct weight, since map literal lookups are linear scans."""
    terms_by_weight = defaultdict(list)
    for term, weight in entries:
        if weight:
            terms_by_weight[weight].append(term)

    def add_token_weight(score: Column, token: Column) -> Column:
        matches = (
            when(token.isin(terms), weight) for weight, terms in terms_by_weight.items()
        )
        return score + coalesce(*matches, lit(0))

    return aggregate(tokens(text), lit(0.0), add_token_weight)


def _with_joined_score(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    reviews = reviews.withColumn("_text", content_hash("review_text"))
    distinct_texts = reviews.select("_text", "review_text").distinct()
    review_tokens = distinct_texts.select(
        "_text", explode(tokens("review_text")).alias("term")
    )
    scores = (
        lookup(review_tokens, lexicon, ["term"], "inner")
        .groupBy("_text")
        .agg(F.sum("weight").alias("_score"))
    )
    scored = lookup(reviews, scores, ["_text"])
    return scored.withColumn(
        "_score", when(all_not_null("_text"), zeroifnull("_score"))
    ).drop("_text")
