"""Review queries: sentiment labelling and analysis by restaurant, menu item and customer."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.learning import classifier, word_weights
from tiffin.learning.language_model import (
    ModelLoader,
    ReviewModel,
    make_classifier_labeller,
    make_model_labeller,
)
from tiffin.learning.ratings import compute_adjusted_ratings
from tiffin.learning.topics import summarise_topics
from tiffin.operators import reviews
from tiffin.operators.keys import lookup
from tiffin.plans import jobs, stages
from tiffin.sources.dataset import Dataset, Source
from tiffin.storage import tables
from tiffin.storage.lakehouse import Lakehouse


def reviews_with_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Store every review with its lexicon-based sentiment label."""
    dataset = Dataset(spark, source)
    with Lakehouse.temporary(spark) as lake:
        stages.label_reviews(lake, dataset.reviews(), dataset.labeller())
        return lake.read(tables.REVIEWS_WITH_SENTIMENT)


def sentiment_by_restaurant(spark: SparkSession, source: Source) -> DataFrame:
    """Label and store the reviews, then store their count and mean rating per restaurant and sentiment."""
    dataset = Dataset(spark, source)
    with Lakehouse.temporary(spark) as lake:
        jobs.run_reviews(lake, dataset.reviews(), dataset.labeller())
        return lake.read(tables.SENTIMENT_BY_RESTAURANT).orderBy(
            "restaurant_id", "sentiment"
        )


def model_sentiment_labels(
    spark: SparkSession, source: Source, load_model: ModelLoader | None = None
) -> DataFrame:
    """Store every review with its sentiment label from a language model.

    If ``load_model`` is omitted, fall back to a classifier trained on the star ratings.
    """
    dataset = Dataset(spark, source)
    with Lakehouse.temporary(spark) as lake:
        if load_model:
            labeller = make_model_labeller(lake, "supplied", load_model)
        else:
            labeller = make_classifier_labeller(
                lake, classifier.train_from_ratings(lake, dataset.reviews())
            )
        stages.label_reviews(lake, dataset.reviews(), labeller)
        return lake.read(tables.REVIEWS_WITH_SENTIMENT)


def model_review_run(spark: SparkSession, source: Source) -> DataFrame:
    """Train and save a classifier, run the review job with it, and join each labelled review to its summary row."""
    dataset = Dataset(spark, source)
    with Lakehouse.temporary(spark) as lake:
        classifier.train_from_hand_labels(
            lake, dataset.current_reviews(), dataset.review_labels()
        )
        jobs.run_reviews(
            lake,
            dataset.reviews(),
            ReviewModel(classifier=classifier.MODEL_NAME).labeller(lake),
        )
        labelled_reviews = lake.read(tables.REVIEWS_WITH_SENTIMENT)
        summary = lake.read(tables.SENTIMENT_BY_RESTAURANT)
        return lookup(
            labelled_reviews, summary, ["restaurant_id", "sentiment"], match_nulls=True
        )


def sentiment_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Train a sentiment classifier on hand-labelled reviews and label every current review with the saved model."""
    dataset = Dataset(spark, source)
    with Lakehouse.temporary(spark) as lake:
        return classifier.classify_reviews(
            lake, dataset.current_reviews(), dataset.review_labels()
        )


def lexicon_from_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Learn term weights from star ratings and join them to the lexicon weights."""
    dataset = Dataset(spark, source)
    return word_weights.join_lexicon_weights(
        word_weights.compute_term_weights(dataset.current_reviews()), dataset.lexicon()
    )


def sentiment_rating_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure agreement between lexicon-based sentiment labels and star ratings."""
    dataset = Dataset(spark, source)
    return reviews.rating_agreement(dataset.reviews().transform(dataset.labeller()))


def review_order_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each review against the order it references and report the reason for any mismatch."""
    dataset = Dataset(spark, source)
    return reviews.validate_against_orders(
        dataset.reviews(),
        dataset.orders("customer_id", "restaurant_id", "order_timestamp"),
    )


def sentiment_weekly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each restaurant's weekly share of negative reviews with the previous four weeks."""
    return reviews.weekly_sentiment_trend(Dataset(spark, source).labelled_reviews())


def sentiment_by_menu_item(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute review sentiment to the menu items in the reviewed orders."""
    dataset = Dataset(spark, source)
    return reviews.sentiment_by_menu_item(
        dataset.labelled_reviews(), dataset.orders("restaurant_id", "items.item_id")
    )


def complaint_terms(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Return the highest-weighted terms in each restaurant's negative reviews."""
    dataset = Dataset(spark, source)
    return reviews.complaint_terms(dataset.labelled_reviews(), dataset.lexicon(), count)


def review_topics(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a topic model to the reviews and summarise sentiment per restaurant and topic."""
    dataset = Dataset(spark, source)
    with Lakehouse.temporary(spark) as lake:
        return summarise_topics(lake, dataset.current_reviews(), dataset.lexicon())


def restaurant_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per restaurant with orders, revenue, repeat customers, rating and sentiment."""
    dataset = Dataset(spark, source)
    orders = dataset.orders("restaurant_id", "customer_id", "amount")
    return reviews.restaurant_scorecard(
        orders, dataset.labelled_reviews(), dataset.restaurants()
    )


def reorder_after_review(spark: SparkSession, source: Source) -> DataFrame:
    """Measure whether customers reorder from a restaurant after a positive, neutral or negative review."""
    dataset = Dataset(spark, source)
    orders = dataset.orders("customer_id", "restaurant_id", "order_timestamp")
    return reviews.reorder_after_review(dataset.labelled_reviews(), orders)


def adjusted_restaurant_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Adjust restaurant ratings for reviewer bias and small sample sizes."""
    return compute_adjusted_ratings(Dataset(spark, source).current_reviews())
