"""Sentiment labelling with a user-supplied model or a saved classifier."""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pkgutil import resolve_name

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, isnull, lit, when

from tiffin.functions.nulls import all_not_null
from tiffin.functions.text import content_hash, tidy_label
from tiffin.learning import classifier
from tiffin.learning.training import get_latest_model_path
from tiffin.operators.keys import lookup
from tiffin.operators.sentiment import SENTIMENTS, Labeller
from tiffin.session import cpu_bound_partition_count
from tiffin.storage.keyed import KeyedTable, MergeRule
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.scratch import ScratchTables
from tiffin.storage.tables import SILVER, Table

log = logging.getLogger(__name__)

# A model takes a batch of full texts and returns one label per text. Its loader runs on the executors.
Model = Callable[[Sequence[str]], Sequence[str | None]]
ModelLoader = Callable[[], Model]
# Takes ``text_digest`` and ``review_text``, and returns ``text_digest`` and ``answer``.
InferenceFn = Callable[[DataFrame], DataFrame]

TEXTS_PER_COMMIT = 20_000
_MAX_COMMITS = 64

# ``answer`` holds the raw model output. ``sentiment`` is set only if that is one of the three valid labels.
MODEL_ANSWERS = MergeRule(
    Table(SILVER, "model_answers"),
    schema="model STRING, text_digest BINARY, answer STRING, sentiment STRING",
    keys=("model", "text_digest"),
)


@dataclass(frozen=True)
class ReviewModel:
    """Configuration of the model that labels a pipeline's reviews instead of the lexicon.

    Attributes:
        loader: A ``ModelLoader``, as ``module:function``.
        classifier: Name of a saved classifier, as an alternative to ``loader``. Its latest version is used.
        version: Change this to invalidate the cached predictions of a loader's model.
        texts_per_call: Batch size for calls to a loader's model.
    """

    loader: str | None = None
    classifier: str | None = None
    version: str = "1"
    texts_per_call: int = 64

    def __post_init__(self) -> None:
        if (self.loader is None) == (self.classifier is None):
            raise ValueError("A review model needs either a loader or a classifier.")

    def labeller(self, lake: Lakehouse) -> Labeller:
        if self.classifier:
            return make_classifier_labeller(
                lake, get_latest_model_path(lake, self.classifier)
            )
        return make_model_labeller(
            lake,
            f"{self.loader}@{self.version}",
            resolve_name(self.loader),
            self.texts_per_call,
        )


def make_model_labeller(
    lake: Lakehouse,
    name: str,
    load_model: ModelLoader,
    texts_per_call: int = 64,
    texts_per_commit: int = TEXTS_PER_COMMIT,
) -> Labeller:
    """Return a labeller that runs inference once per distinct review text.

    Inference is slow, often billed and not always deterministic. Predictions are therefore cached under
    the model's ``name`` in commits of about ``texts_per_commit`` texts, and reused by later runs and
    retries. Use a new name to relabel everything. A prediction that matches none of the three labels,
    ignoring case and surrounding spaces, triggers a warning and leaves the review unlabelled.
    """

    def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = None
        for batch in batches:
            if model is None:
                model = load_model()
            for start in range(0, len(batch), texts_per_call):
                chunk = batch.iloc[start : start + texts_per_call]
                yield chunk[["text_digest"]].assign(
                    answer=pd.array(model(chunk["review_text"].tolist()), "string")
                )

    def infer(texts: DataFrame) -> DataFrame:
        return texts.mapInPandas(predict_batches, "text_digest BINARY, answer STRING")

    return _make_cached_labeller(lake, name, infer, texts_per_commit)


def make_classifier_labeller(lake: Lakehouse, model_path: str | None) -> Labeller:
    """Like ``make_model_labeller``, but use a saved classifier. All labels are null if ``model_path`` is ``None``."""
    if model_path is None:
        log.warning("No classifier has been saved yet, so the reviews get no label.")
        return lambda reviews: reviews.withColumn("sentiment", lit(None).cast("string"))

    def infer(texts: DataFrame) -> DataFrame:
        return classifier.predict(model_path, texts).select(
            "text_digest", col("predicted").alias("answer")
        )

    return _make_cached_labeller(
        lake,
        model_path,
        infer,
        TEXTS_PER_COMMIT * cpu_bound_partition_count(lake.spark),
    )


def _make_cached_labeller(
    lake: Lakehouse, name: str, infer: InferenceFn, texts_per_commit: int
) -> Labeller:
    cache = KeyedTable(lake, MODEL_ANSWERS)
    sentiment = when(tidy_label("answer").isin(*SENTIMENTS), tidy_label("answer"))

    def read_cached_labels() -> DataFrame:
        return (
            cache.read_unmerged()
            .where(col("model") == name)
            .select("text_digest", "sentiment")
        )

    def label_reviews(reviews: DataFrame) -> DataFrame:
        reviews = reviews.withColumn("text_digest", content_hash("review_text"))
        texts = (
            reviews.where(all_not_null("review_text"))
            .select("text_digest", "review_text")
            .distinct()
        )
        with ScratchTables() as scratch:
            uncached = scratch.keep(
                texts.join(read_cached_labels(), "text_digest", "left_anti")
            )
            commit_count = min(
                math.ceil(uncached.count() / texts_per_commit), _MAX_COMMITS
            )
            for bucket_id in range(commit_count):
                bucket = uncached.where(
                    crc32("text_digest") % commit_count == bucket_id
                )
                predictions = infer(
                    bucket.repartition(
                        cpu_bound_partition_count(lake.spark), "text_digest"
                    )
                ).withColumn("model", lit(name))
                cache.merge(
                    predictions.withColumn("sentiment", sentiment),
                    cache.next_batch_id(),
                )
        if commit_count and (
            invalid_count := read_cached_labels().where(isnull("sentiment")).count()
        ):
            log.warning(
                "%d answers of %s are no label; see %s.",
                invalid_count,
                name,
                lake.name(MODEL_ANSWERS.table),
            )
        return lookup(reviews, read_cached_labels(), ["text_digest"]).drop(
            "text_digest"
        )

    return label_reviews
