"""A sentiment classifier trained on hand-labelled reviews.

Uses naive Bayes over binary term features, which performs well on short texts and small training
sets (Wang and Manning, 2012) and needs no iterative optimisation. Terms are hashed into a fixed
number of features, so no term is dropped and the model stays small.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexer,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat_ws,
    count,
    lit,
    lower,
    upper,
    when,
)

from tiffin.functions.nulls import all_not_null
from tiffin.learning.training import save_model
from tiffin.operators.reviews import valid_rating
from tiffin.operators.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.scratch import ScratchTables
from tiffin.storage.tables import GOLD, Table

log = logging.getLogger(__name__)

MODEL_NAME = "sentiment_classifier"
CLASSIFIED_REVIEWS = Table(GOLD, "classified_reviews")
CLASSIFIER_CONFUSION = Table(GOLD, "classifier_confusion")

# A term is a symbol such as an emoji, or a word with its preceding negation, if any.
_TERM_PATTERN = r"(?:(?:not|no|never|nothing|[a-z]++['’]t) )?[\p{L}\p{M}]++|\p{So}"
# Prepended to every text so that at least one feature exists even if no review contains a word.
_START_TOKEN = "■"
_NUM_FEATURES = 2**18


def classify_reviews(
    lake: Lakehouse, reviews: DataFrame, hand_labels: DataFrame
) -> DataFrame:
    """Train and save a model on the non-holdout labelled reviews, then classify all reviews.

    The model uses only the review text. The holdout confusion matrix is written to a table, and
    the holdout accuracy is logged.
    """
    examples = reviews.select("review_id", "review_text").join(
        hand_labels, "review_id", "left"
    )
    if model_path := train_from_hand_labels(lake, reviews, hand_labels):
        scored = predict(model_path, examples)
    else:
        null_col = lit(None)
        scored = examples.withColumns(
            {
                "predicted": null_col.cast("string"),
                "confidence": null_col.cast("double"),
            }
        )
    classified = lake.replace(CLASSIFIED_REVIEWS, scored.drop("review_text"))
    _report_metrics(lake, classified)
    return classified


def train_from_hand_labels(
    lake: Lakehouse, reviews: DataFrame, hand_labels: DataFrame
) -> str | None:
    """Train and save a model on the non-holdout hand labels. Return its path, or ``None`` if there are no examples."""
    labelled = reviews.join(hand_labels.filter(~col("is_holdout")), "review_id")
    return _train_and_save(lake, MODEL_NAME, labelled, col("hand_label"))


def train_from_ratings(lake: Lakehouse, reviews: DataFrame) -> str | None:
    """Like ``train_from_hand_labels``, but label 1-2 stars as negative, 3 as neutral and 4-5 as positive."""
    label = (
        when(valid_rating() < 3, NEGATIVE)
        .when(valid_rating() == 3, NEUTRAL)
        .when(valid_rating() > 3, POSITIVE)
    )
    return _train_and_save(lake, "rating_classifier", reviews, label)


def predict(model_path: str, reviews: DataFrame) -> DataFrame:
    """Add a saved model's ``predicted`` label and its ``confidence``; both are null for null text."""
    scored = PipelineModel.load(model_path).transform(
        reviews.withColumn("text", _normalize_review_text())
    )
    outputs = {
        "predicted": col("predicted"),
        "confidence": array_max(vector_to_array("probability")),
    }
    masked_outputs = (
        when(all_not_null("review_text"), column).alias(name)
        for name, column in outputs.items()
    )
    return scored.select(*reviews.columns, *masked_outputs)


def _normalize_review_text() -> Column:
    # Uppercase first so that letters such as ß case-fold to the same text as their uppercase forms.
    return concat_ws(" ", lit(_START_TOKEN), lower(upper("review_text")))


def _train_and_save(
    lake: Lakehouse, name: str, reviews: DataFrame, label: Column
) -> str | None:
    texts = (
        reviews.filter(all_not_null("review_text"))
        .select(_normalize_review_text().alias("text"), label.alias("given"))
        .dropna()
    )
    feature_stages = [
        RegexTokenizer(
            inputCol="text",
            outputCol="terms",
            pattern=_TERM_PATTERN,
            gaps=False,
            toLowercase=False,
        ),
        HashingTF(
            inputCol="terms", outputCol="hashed", numFeatures=_NUM_FEATURES, binary=True
        ),
    ]
    with ScratchTables() as scratch:
        examples = scratch.keep(
            PipelineModel(feature_stages).transform(texts).select("hashed", "given")
        )
        if examples.isEmpty():
            return None
        # Drop features that occur in no example; otherwise their smoothing would dominate a small training set.
        active_indices = (
            examples.select(Summarizer.max(col("hashed")))
            .first()[0]
            .toArray()
            .nonzero()[0]
        )
        slicer = VectorSlicer(
            inputCol="hashed", outputCol="features", indices=active_indices.tolist()
        )
        label_indexer = StringIndexer(
            inputCol="given", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(examples)
        nb_model = NaiveBayes().fit(slicer.transform(label_indexer.transform(examples)))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    return save_model(
        lake, name, PipelineModel([*feature_stages, slicer, nb_model, label_converter])
    )


def _report_metrics(lake: Lakehouse, classified: DataFrame) -> None:
    holdout = classified.filter(col("is_holdout") & all_not_null("predicted"))
    counts = holdout.groupBy("hand_label", "predicted").agg(
        count("*").alias("review_count")
    )
    correct_count = when(
        col("hand_label") == col("predicted"), col("review_count")
    ).otherwise(0)
    correct, total = (
        lake.replace(CLASSIFIER_CONFUSION, counts)
        .agg(F.sum(correct_count), F.sum("review_count"))
        .first()
    )
    if total:
        log.info(
            "Sentiment classifier: accuracy %.3f on %d held-out reviews",
            correct / total,
            total,
        )
