"""Language identification with averaged subword embeddings and a linear softmax classifier (Joulin et al., 2017).

Each text is represented by the mean embedding of its hashed character n-grams. The model is trained with
stochastic gradient descent on a bounded sample. A fifth of that sample is held out to calibrate the
probabilities and to choose the confidence threshold below which a prediction is rejected.
"""

import sys
import unicodedata
from dataclasses import dataclass, replace
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tiffin.llm.kernels.arrays import segment_sums, sizes_to_offsets, segment_ids, tally
from tiffin.llm.kernels.texts import decode_utf8
from tiffin.llm.sampling import sample_training_labels
from tiffin.llm.tasks import Columns, select_id_and_text, map_blocks, apply_text_udf

UNDETERMINED = "und"

_BUCKET_BITS = 18
_MAX_NGRAM_LENGTH = 4
# Multiplier for 32-bit Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_BYTES = 1 << 18
_CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class Subwords:
    """Hashed n-gram features for a batch of texts.

    Holds each text's distinct hash ``buckets``, their relative frequencies (``shares``) and its letter
    count (``letters``).
    """

    buckets: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray

    def of_text(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[text_index], self.offsets[text_index + 1])
        return self.buckets[span], self.shares[span]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size depends on the number of hash buckets, not on the corpus size.

    Logits are scaled by ``sharpness * letters / (letters + half_trust)``, since short texts give weak evidence.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0
    min_confidence: float = 0.5

    def logits(self, subwords: Subwords) -> np.ndarray:
        features = map(subwords.of_text, range(len(subwords.letters)))
        means = [
            weights @ self.embeddings.take(buckets, axis=0)
            for buckets, weights in features
        ]
        return np.einsum(
            "td,dl->tl",
            np.reshape(means, (-1, len(self.output))),
            self.output,
            dtype=np.float64,
        )

    def probabilities(self, logits: np.ndarray, letters: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * letters / np.maximum(letters + self.half_trust, 1))[
                :, None
            ]
        )


def fit_language_model(
    documents: DataFrame,
    max_rows: int = 5000,
    dimensions: int = 16,
    updates: int = 40_000,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Fit a classifier on the full ``text`` and ``lang`` label of at most ``max_rows`` documents.

    Rows with a null id, a null language or no letters are ignored. ``updates`` is the number of
    gradient steps. The rejection threshold is the lowest value, at least 0.5, at which the accepted
    calibration documents reach ``precision``. The result is independent of row order.
    """

    def extract_features(block: pa.RecordBatch) -> Columns:
        ngrams = extract_subwords(block["text"])
        lists = {
            key: pa.ListArray.from_arrays(ngrams.offsets, getattr(ngrams, key))
            for key in ("buckets", "shares")
        }
        return lists | {
            "doc_id": block["doc_id"],
            "lang": block["lang"],
            "letters": ngrams.letters,
        }

    sample = sample_training_labels(
        documents.select("doc_id", col("lang").cast("string")), "lang", max_rows
    )
    df = select_id_and_text(documents).join(broadcast(sample), "doc_id")
    df = df.groupBy("doc_id", "lang").agg(F.max("text").alias("text"))
    schema = "doc_id LONG, lang STRING, letters LONG, buckets ARRAY<INT>, shares ARRAY<FLOAT>"
    rows = (
        map_blocks(df, extract_features, schema, _BLOCK_BYTES)
        .filter(col("letters") > 0)
        .toArrow()
        .sort_by("doc_id")
    )

    buckets, freqs = (rows[name].combine_chunks() for name in ("buckets", "shares"))
    offsets = sizes_to_offsets(buckets.value_lengths().to_numpy())
    subwords = Subwords(
        buckets.flatten().to_numpy(),
        freqs.flatten().to_numpy(),
        offsets,
        rows["letters"].to_numpy(),
    )
    languages, labels = np.unique(rows["lang"].to_numpy(), return_inverse=True)

    # Hold out every fifth document per language for calibration, so rare languages always get training data first.
    is_holdout = np.zeros(len(labels), bool)
    for language in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == language)[
                _CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE
            ]
        ] = True

    rng = np.random.default_rng(seed)
    # Zero-initialise the embeddings so n-grams unseen in training do not favour any language.
    model = LanguageModel(
        tuple(languages),
        embeddings=np.zeros((1 << _BUCKET_BITS, dimensions), np.float32),
        output=rng.standard_normal((dimensions, len(languages)), np.float32),
    )
    if len(labels):
        _run_sgd(model, subwords, labels, np.flatnonzero(~is_holdout), updates, rng)
    if not is_holdout.any():
        return model
    logits = model.logits(subwords)
    return _calibrate(
        model,
        logits[is_holdout],
        subwords.letters[is_holdout],
        labels[is_holdout],
        precision,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``language``, ``confidence`` and ``accepted`` per row, including duplicate and null ids.

    ``language`` is the most probable language, with ties broken by name, and ``accepted`` is true if its
    calibrated ``confidence`` exceeds the model's threshold. Texts that are null or have no letters get
    ``und`` with confidence 0, as do all texts if the model has no languages.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        fitted = broadcast_model.value
        subwords = extract_subwords(texts)
        lang_probs = (
            fitted.probabilities(fitted.logits(subwords), subwords.letters)
            * (subwords.letters > 0)[:, None]
        )
        probabilities = np.pad(lang_probs, ((0, 0), (1, 0)))
        confidence = probabilities.max(axis=1)
        return {
            "language": pa.array([UNDETERMINED, *fitted.languages]).take(
                probabilities.argmax(axis=1)
            ),
            "confidence": confidence,
            "accepted": confidence > fitted.min_confidence,
        }

    schema = "language STRING, confidence DOUBLE, accepted BOOLEAN"
    prediction = apply_text_udf(documents.sparkSession, predict, schema, _BLOCK_BYTES)
    return (
        select_id_and_text(documents)
        .select("doc_id", prediction.alias("answer"))
        .select("doc_id", "answer.*")
    )


def extract_subwords(texts: pa.Array) -> Subwords:
    """Extract hashed character 2- to 4-grams from each word, lower-cased and padded with a space on both sides."""
    padded = [f" {(text or '').lower()} " for text in decode_utf8(texts)]
    sizes = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    categories = _unicode_categories()[code_points]
    in_word = (categories == ord("L")) | (categories == ord("M"))
    code_points = code_points * in_word
    text_bits = segment_ids(sizes).astype(np.uint32) << _BUCKET_BITS

    keys = []
    hashes = (code_points + 1) * _HASH_MULTIPLIER
    is_valid = in_word[:-1] | in_word[1:]
    for size in range(2, _MAX_NGRAM_LENGTH + 1):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + code_points[size - 1 :]
        ) * _HASH_MULTIPLIER
        keys.append(
            (text_bits[: len(hashes)] | hashes >> 32 - _BUCKET_BITS).compress(is_valid)
        )
        is_valid = is_valid[:-1] & in_word[size - 1 : -1]
    keys, counts = tally(np.concatenate(keys))
    offsets = np.searchsorted(
        keys >> _BUCKET_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    freqs = counts / np.repeat(segment_sums(counts, offsets), np.diff(offsets))
    letters = np.add.reduceat(
        categories == ord("L"), sizes_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return Subwords(
        (keys & (1 << _BUCKET_BITS) - 1).view(np.int32),
        freqs.astype(np.float32),
        offsets,
        letters,
    )


@cache
def _unicode_categories() -> np.ndarray:
    """Build a lookup table from each code point to the first letter of its Unicode category."""
    return np.array(
        [
            ord(unicodedata.category(chr(point))[0])
            for point in range(sys.maxunicode + 1)
        ],
        np.uint8,
    )


def _run_sgd(
    model: LanguageModel,
    subwords: Subwords,
    labels: np.ndarray,
    train_indices: np.ndarray,
    updates: int,
    rng: np.random.Generator,
) -> None:
    """Minimise log loss in place, using one random text per step and a learning rate that decays linearly to zero."""
    for index, lr in zip(
        rng.choice(train_indices, updates),
        np.linspace(1, 0, updates, endpoint=False).tolist(),
    ):
        buckets, weights = subwords.of_text(index)
        embeddings = model.embeddings.take(buckets, axis=0)
        mean = weights @ embeddings
        error = _softmax(mean @ model.output)
        error[labels[index]] -= 1
        model.embeddings[buckets] = embeddings - np.outer(
            weights, lr * (model.output @ error)
        )
        model.output[:] -= lr * np.outer(mean, error)


def _calibrate(
    model: LanguageModel,
    logits: np.ndarray,
    letters: np.ndarray,
    labels: np.ndarray,
    precision: float,
) -> LanguageModel:
    # Smooth the labels as in Platt scaling; otherwise a perfectly classified sample drives sharpness to infinity.
    alpha = 1 / (len(labels) + 2)
    targets = (labels[:, None] == np.arange(len(model.languages))) * (
        1 - alpha
    ) + alpha / len(model.languages)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.sum(
            targets
            * np.log(candidate.probabilities(logits, letters) + np.finfo(float).tiny)
        )

    grid = product(np.geomspace(0.1, 10, 31), (0, 5, 10, 20, 50, 100, 200))
    model = min(
        (
            replace(model, sharpness=sharpness, half_trust=damping)
            for sharpness, damping in grid
        ),
        key=log_loss,
    )

    confidence = model.probabilities(logits, letters).max(axis=1)
    correct = logits.argmax(axis=1) == labels
    thresholds = np.unique(
        np.maximum(np.append(confidence[~correct], 0), model.min_confidence)
    )
    valid_thresholds = (
        t
        for t in thresholds
        if correct[confidence > t].sum() >= precision * np.sum(confidence > t)
    )
    return replace(model, min_confidence=float(next(valid_thresholds)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return weights / weights.sum(axis=-1, keepdims=True)
