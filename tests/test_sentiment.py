"""Tests for lexicon-based and model-based sentiment labelling. The review texts are synthetic."""

import pytest

from tests.builders import lexicon, local_path, make_review, to_sorted_tuples
from tests.compare import assert_matches_sql
from tiffin.learning.language_model import MODEL_ANSWERS, make_model_labeller
from tiffin.operators.sentiment import make_lexicon_labeller


def test_lexicon_label_matches_sign_of_summed_weights(inbox):
    expected_labels = {
        "GOOD, good... but bad": "neutral",
        "not good": "positive",
        "good2bad": "negative",
        "goodness": "neutral",
        "": "neutral",
        None: None,
    }
    inbox.deliver(
        lexicon=lexicon(good=1, bad=-2),
        reviews=[make_review("V1", text) for text in expected_labels],
    )
    labelled_df = inbox.data.reviews().transform(inbox.data.labeller())
    assert (
        dict(to_sorted_tuples(labelled_df, "review_text", "sentiment"))
        == expected_labels
    )


def test_lexicon_above_inline_limit_produces_same_labels(spark, awkward, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    labeller = make_lexicon_labeller(
        spark.read.parquet(f"{awkward}/lexicon.parquet"), inline_terms=3
    )
    assert_matches_sql(
        labeller(spark.read.parquet(f"{awkward}/reviews.parquet")),
        awkward,
        "reviews_with_sentiment",
    )


def test_inference_runs_once_per_model_and_distinct_untruncated_text(
    spark, inbox, lake
):
    inference_count = spark.sparkContext.accumulator(0)

    def load_model():
        def predict(texts):
            inference_count.add(len(texts))
            return [" Positive" if text.endswith("!") else "NEGATIVE" for text in texts]

        return predict

    texts = ["word " * 10_000 + "!", "meh", "meh", None]
    inbox.deliver(reviews=[make_review(f"V{i}", text) for i, text in enumerate(texts)])
    labelled_df = make_model_labeller(lake, "toy", load_model, texts_per_call=1)(
        inbox.data.reviews()
    )
    expected = [
        ("V0", "positive"),
        ("V1", "negative"),
        ("V2", "negative"),
        ("V3", None),
    ]
    assert to_sorted_tuples(labelled_df, "review_id", "sentiment") == expected
    assert labelled_df.count() == 4
    assert inference_count.value == 2

    inbox.deliver(reviews=[make_review("V4", "meh"), make_review("V5", "new!")])
    labelled_df = make_model_labeller(lake, "toy", load_model)(inbox.data.reviews())
    assert to_sorted_tuples(labelled_df, "review_id", "sentiment") == [
        *expected,
        ("V4", "negative"),
        ("V5", "positive"),
    ]
    assert inference_count.value == 3

    make_model_labeller(lake, "another toy", load_model)(inbox.data.reviews())
    assert inference_count.value == 6


def test_invalid_model_response_is_logged_and_yields_null_sentiment(
    inbox, lake, caplog
):
    inbox.deliver(
        reviews=[
            make_review("V1", "neutral"),
            make_review("V2", "I think it is Positive."),
            make_review("V3", ""),
        ]
    )
    labeller = make_model_labeller(
        lake, "echo", lambda: lambda texts: [text or None for text in texts]
    )
    labelled_df = labeller(inbox.data.reviews())
    assert to_sorted_tuples(labelled_df, "review_id", "sentiment") == [
        ("V1", "neutral"),
        ("V2", None),
        ("V3", None),
    ]
    assert "2 answers of echo are no label" in caplog.text
    assert ("I think it is Positive.", None) in to_sorted_tuples(
        lake.read(MODEL_ANSWERS.table), "answer", "sentiment"
    )


def test_retry_skips_inference_for_committed_responses(spark, inbox, lake):
    reviews_df = inbox.deliver(
        reviews=[make_review(f"V{i}", f"text {i}") for i in range(30)]
    ).data.reviews()
    cache_path = local_path(lake.folder(MODEL_ANSWERS.table).uri)
    inference_count = spark.sparkContext.accumulator(0)

    def fail_after_first_commit(texts):
        assert not list(cache_path.rglob("_SUCCESS")), "staged failure"
        return ["neutral"] * len(texts)

    def predict_and_count(texts):
        inference_count.add(len(texts))
        return ["neutral"] * len(texts)

    with pytest.raises(Exception, match="staged failure"):
        make_model_labeller(
            lake, "toy", lambda: fail_after_first_commit, texts_per_commit=10
        )(reviews_df)
    committed_count = lake.read(MODEL_ANSWERS.table).count()
    assert (
        to_sorted_tuples(
            make_model_labeller(lake, "toy", lambda: predict_and_count)(reviews_df),
            "sentiment",
        )
        == [("neutral",)] * 30
    )
    assert 0 < committed_count < 30 and inference_count.value == 30 - committed_count
