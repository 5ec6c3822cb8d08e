"""Tests for models trained on reviews, evaluated on holdout labels or against a closed-form solution."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count, isnull, lit, upper, when

from tests.builders import lexicon, to_records, make_review, to_sorted_tuples
from tests.compare import query_statement
from tiffin.learning.classifier import CLASSIFIER_CONFUSION, classify_reviews
from tiffin.learning.topics import REVIEW_TOPICS, summarise_topics
from tiffin.queries import reviews
from tiffin.sources.dataset import Dataset


@pytest.mark.parametrize(
    ("folder", "accuracy"), [("medium", 0.72), ("large", 0.82)], indirect=["folder"]
)
def test_classifier_meets_holdout_accuracy_threshold(spark, lake, folder, accuracy):
    dataset = Dataset(spark, folder)
    predictions = to_records(
        classify_reviews(lake, dataset.current_reviews(), dataset.review_labels())
    )
    holdout_rows = [
        row for row in predictions if row["is_holdout"] and row["predicted"]
    ]
    assert (
        np.mean([row["predicted"] == row["hand_label"] for row in holdout_rows])
        >= accuracy
    )
    assert sum(
        row["review_count"] for row in to_records(lake.read(CLASSIFIER_CONFUSION))
    ) == len(holdout_rows)
    assert (lake.root / "models" / "sentiment_classifier").children()


def test_classifier_ignores_case_ratings_and_holdout_labels(spark, lake, awkward):
    reviews_df = Dataset(spark, awkward).current_reviews()
    labels_df = Dataset(spark, awkward).review_labels()
    predictions = to_sorted_tuples(
        classify_reviews(lake, reviews_df, labels_df),
        "review_id",
        "predicted",
        "confidence",
    )
    for (_, text), (_, predicted, confidence) in zip(
        to_sorted_tuples(reviews_df, "review_id", "review_text"),
        predictions,
        strict=True,
    ):
        if text is None:
            assert (predicted, confidence) == (None, None)
        else:
            assert predicted in ("positive", "negative") and 0.5 <= confidence <= 1

    perturbed_reviews_df = reviews_df.withColumns(
        {"review_text": upper("review_text"), "rating": lit(1)}
    )
    masked_labels_df = labels_df.withColumn(
        "hand_label", when(col("is_holdout"), "neutral").otherwise(col("hand_label"))
    )
    perturbed_predictions = to_sorted_tuples(
        classify_reviews(lake, perturbed_reviews_df, masked_labels_df),
        "review_id",
        "predicted",
        "confidence",
    )
    assert perturbed_predictions == [
        pytest.approx(prediction) for prediction in predictions
    ]


@pytest.mark.parametrize(
    ("is_holdout", "predicted"), [(False, "neutral"), (True, None)]
)
def test_classifier_handles_single_row_or_empty_training_set(
    spark, inbox, is_holdout, predicted
):
    label = {"review_id": "V1", "hand_label": "neutral", "is_holdout": is_holdout}
    inbox.deliver(
        reviews=[make_review("V1", "fine"), make_review("V2", "")],
        review_labels=[label],
    )
    assert (
        to_sorted_tuples(reviews.sentiment_classifier(spark, inbox.folder), "predicted")
        == [(predicted,)] * 2
    )


@pytest.mark.parametrize("folder", ["medium", "awkward"], indirect=True)
def test_adjusted_ratings_match_closed_form_ridge_solution(spark, folder):
    query = (
        "SELECT restaurant_id, customer_id, rating FROM sentiment_incremental "
        "WHERE restaurant_id IS NOT NULL AND customer_id IS NOT NULL AND rating BETWEEN 1 AND 5"
    )
    ratings_pdf = pd.DataFrame(query_statement(folder, "sentiment_incremental", query))
    design_matrix = pd.get_dummies(
        ratings_pdf[["restaurant_id", "customer_id"]], dtype=float
    )
    global_mean = ratings_pdf["rating"].mean()
    coefficients = np.linalg.solve(
        design_matrix.T @ design_matrix + 5 * np.eye(design_matrix.shape[1]),
        design_matrix.T @ (ratings_pdf["rating"] - global_mean),
    )
    effects = dict(zip(design_matrix.columns, coefficients))

    adjusted_ratings = {
        row.pop("restaurant_id"): row
        for row in to_records(reviews.adjusted_restaurant_ratings(spark, folder))
    }
    assert adjusted_ratings == {
        restaurant: {
            "review_count": len(ratings),
            "avg_rating": pytest.approx(ratings.mean()),
            "adjusted_rating": pytest.approx(
                global_mean + effects[f"restaurant_id_{restaurant}"], abs=2e-4
            ),
        }
        for restaurant, ratings in ratings_pdf.groupby("restaurant_id")["rating"]
    }


def test_topic_sentiment_is_scored_per_clause(spark, inbox):
    # Synthetic reviews.
    texts = [
        "Tasty soup, but rude courier.",
        "The food was cold",
        "Tasty meal! Rude delivery",
        "Soup",
        "So rude!",
    ]
    review_rows = [
        make_review(f"V{i}", text)
        for i, text in enumerate([*texts, "ミルカ", "", "?!", None])
    ]
    review_rows.append(make_review("V9", "Cold tea", restaurant_id=None))
    inbox.deliver(reviews=review_rows, lexicon=lexicon(tasty=2, rude=-2, cold=-1))
    topics_df = reviews.review_topics(spark, inbox.folder)
    assert to_sorted_tuples(
        topics_df,
        "restaurant_id",
        "topic",
        "positive_count",
        "neutral_count",
        "negative_count",
    ) == [
        (None, "drinks", 0, 0, 1),
        ("R1", "delivery", 0, 0, 2),
        ("R1", "food", 2, 1, 1),
        ("R1", "general", 0, 1, 1),
    ]


def test_topic_model_expands_seed_words_and_discovers_new_topics(inbox, lake):
    # Synthetic reviews.
    texts = [
        "The lentil soup was hot",
        "The lentil pilaf was hot",
        "The corier was late",
        "The kazoo was loud",
    ]
    texts += ["The courier was late"] * 10 + [
        "The car park was full",
        "Our car was towed",
    ] * 3
    inbox.deliver(reviews=[make_review(f"V{i}", text) for i, text in enumerate(texts)])
    summarise_topics(
        lake,
        inbox.data.reviews(),
        inbox.data.lexicon(),
        {"food": "soup", "delivery": "courier"},
    )
    assert dict(to_sorted_tuples(lake.read(REVIEW_TOPICS))) == {
        **dict.fromkeys(["soup", "lentil", "pilaf"], "food"),
        **dict.fromkeys(["courier", "corier"], "delivery"),
        **dict.fromkeys(["car", "park"], "car"),
    }


def test_review_job_labels_every_row_with_saved_classifier(spark, medium):
    dataset = Dataset(spark, medium)
    labelled_df = reviews.model_review_run(spark, medium)
    assert to_sorted_tuples(
        labelled_df, *dataset.reviews().columns
    ) == to_sorted_tuples(dataset.reviews())
    assert labelled_df.where(isnull("sentiment") != isnull("review_text")).isEmpty()
    counts_df = labelled_df.groupBy("restaurant_id", "sentiment", "review_count").agg(
        count("review_id").alias("rows")
    )
    assert counts_df.where("NOT rows <=> review_count").isEmpty()
    label_pairs = to_sorted_tuples(
        labelled_df.join(dataset.review_labels().where("is_holdout"), "review_id"),
        "sentiment",
        "hand_label",
    )
    assert (
        np.mean(
            [
                sentiment == hand_label
                for sentiment, hand_label in label_pairs
                if sentiment
            ]
        )
        >= 0.72
    )


def test_discovered_topics_include_food_service_and_delivery(spark, medium):
    assert {("food",), ("service",), ("delivery",)} <= set(
        to_sorted_tuples(reviews.review_topics(spark, medium), "topic")
    )


def test_placeholder_model_meets_accuracy_threshold_on_unseen_labels(spark, medium):
    dataset = Dataset(spark, medium)
    labelled_df = reviews.model_sentiment_labels(spark, medium)
    assert to_sorted_tuples(labelled_df.drop("sentiment")) == to_sorted_tuples(
        dataset.reviews()
    )
    label_pairs = to_sorted_tuples(
        labelled_df.join(dataset.review_labels(), "review_id"),
        "sentiment",
        "hand_label",
    )
    assert (
        np.mean(
            [
                sentiment == hand_label
                for sentiment, hand_label in label_pairs
                if sentiment
            ]
        )
        >= 0.65
    )
