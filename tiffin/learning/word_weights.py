"""Term weights that measure association with high and low star ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count_if,
    explode,
    ln,
)

from tiffin.functions.nulls import all_not_null
from tiffin.functions.text import tokens
from tiffin.storage.scratch import materialize


def compute_term_weights(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Compute the smoothed log ratio of each term's relative document frequency in 4-5 star vs. 1-2 star reviews."""
    rated = reviews.filter(all_not_null("review_text") & col("rating").isin(1, 2, 4, 5))
    high = count_if(col("rating") > 3)
    low = count_if(col("rating") < 3)
    # Append an empty sentinel term to every review to compute the totals in the same pass.
    terms = explode(array_append(array_distinct(tokens("review_text")), "")).alias(
        "term"
    )
    counts = (
        rated.select("rating", terms)
        .groupBy("term")
        .agg(high.alias("high_reviews"), low.alias("low_reviews"))
    )
    counts = materialize(counts)
    base_ratio = (
        counts.filter(col("term") == "")
        .selectExpr("(low_reviews + 2) / (high_reviews + 2)")
        .scalar()
    )
    return (
        counts.filter(col("term") != "")
        .filter(col("high_reviews") + col("low_reviews") >= min_reviews)
        .withColumn(
            "learned_weight",
            ln((col("high_reviews") + 1) / (col("low_reviews") + 1) * base_ratio),
        )
    )


def join_lexicon_weights(weights: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add each term's ``lexicon_weight``. A null for a strongly weighted term indicates a gap in the lexicon."""
    return weights.join(
        lexicon.withColumnRenamed("weight", "lexicon_weight"), "term", "left"
    )
