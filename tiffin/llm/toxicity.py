"""Toxicity scoring with two interpolated Kneser-Ney bigram models, one for toxic and one for ordinary text.

A text's evidence is its per-word log-likelihood ratio, which Platt scaling converts to a probability.
Most words are uninformative, and in a long text their sampling noise would outweigh the few
discriminative ones. Rare n-grams are therefore smoothed with counts shared by both classes:

- A word's *forms* are the word itself and its stems, which cover unseen inflections. A form becomes a vocabulary
  symbol if its frequency differs significantly between classes, or if it is a very common word. Each word maps to
  its most discriminative symbol, or to a single pooled out-of-vocabulary symbol if it has none. Both models share
  the word distribution within a symbol, so it cancels out and does not need to be stored.
- A bigram backs off to its class's continuation counts, and then to the continuation counts of both classes.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    shiftright,
    when,
)

from tiffin.llm.kernels.arrays import LOW_32_MASK, segment_sums, segment_ids, tally
from tiffin.llm.kernels.texts import ALPHANUMERIC, Texts, decode_utf8, slice_hashes
from tiffin.llm.sampling import sample_training_labels
from tiffin.llm.tasks import (
    BlockFunction,
    Columns,
    select_id_and_text,
    map_blocks,
    apply_text_udf,
)
from tiffin.storage.scratch import ScratchTables

TOXICITY_THRESHOLD = 0.5

_BORDER, _POOLED, _FIRST_FORM = 0, 1, 2
_STEM_BYTES = (8, 7, 6, 5, 4)
_DISCOUNT = 0.75
# Minimum G statistic (p < 0.0001) and between-class frequency ratio for a form to be discriminative.
_SIGNIFICANCE, _RATIO = 15.1, 8
# Minimum document frequency in each class for a word to count as common.
_COMMON_TEXTS = 2000
_BLOCK_BYTES = 2 << 20
_CLASSES = ("ordinary", "toxic")


class Vocabulary(NamedTuple):
    """Sorted hashes of the selected word forms, with the discriminative strength of each."""

    forms: np.ndarray
    strengths: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models, stored in arrays whose first axis is the class, and their Platt scaling parameters.

    A bigram's probability is its ``discounted`` probability plus its context's ``backoff`` weight times its
    word's ``continuation`` probability.
    """

    vocabulary: Vocabulary
    bigrams: np.ndarray
    discounted: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray
    slope: float = 0.0
    bias: float = 0.0

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(word | context) per class for bigrams encoded as ``context << 32 | word``."""
        discounted = np.pad(self.discounted, ((0, 0), (0, 1)))[
            :, _lookup_indices(self.bigrams, bigrams)
        ]
        return (
            discounted
            + self.backoff[:, bigrams >> 32]
            * self.continuation[:, bigrams & LOW_32_MASK]
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the per-word log-likelihood ratio of toxic to ordinary, or NaN for a text with no words."""
        bigrams, offsets = _encode_bigrams(texts, self.vocabulary)
        p_ordinary, p_toxic = self.probabilities(bigrams)
        word_counts = np.diff(offsets)
        return segment_sums(np.log(p_toxic / p_ordinary), offsets) / np.where(
            word_counts > 0, word_counts, np.nan
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        evidence = self.evidence(texts)
        return _sigmoid(
            np.where(np.isnan(evidence), -np.inf, self.slope * evidence + self.bias)
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 500_000,
    max_entries: int = 5_000_000,
) -> ToxicityModel:
    """Fit a model on the full text of up to ``max_rows`` documents with a ``toxic`` label of 1 or 0 in ``labels``.

    Counts are aggregated in Spark. To bound the model size, a form or bigram is stored only if it accounts for at
    least ``1 / max_entries`` of the total count; pruned counts go to the backoff. Rows with a null id or label are
    ignored. With no toxic examples every text scores 0; with only toxic ones, every text containing a word scores 1.
    """
    with ScratchTables() as scratch:
        binary_labels = labels.select(
            "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
        )
        sample = scratch.keep(sample_training_labels(binary_labels, "toxic", max_rows))
        labelled = (
            select_id_and_text(documents)
            .join(broadcast(sample), "doc_id")
            .select("text", "toxic")
        )
        # Deduplicate so that repeated texts do not count as independent observations.
        texts = scratch.keep(labelled.distinct())
        class_sizes = texts.agg(count_if(~col("toxic")), count_if("toxic")).first()

        vocabulary = _build_vocabulary(
            texts, [max(size, 1) for size in class_sizes], max_entries, scratch
        )
        model = _estimate_language_models(
            _count_bigrams(texts, vocabulary, scratch), vocabulary, max_entries
        )
        if not all(class_sizes):
            return replace(model, bias=np.inf if class_sizes[1] else -np.inf)
        calibration_data = texts.select(
            _apply_model_udf(texts, model, ToxicityModel.evidence).alias("evidence"),
            "toxic",
        ).dropna()
        calibration_data = calibration_data.toArrow().sort_by(
            [("evidence", "ascending"), ("toxic", "ascending")]
        )
    slope, bias = _fit_platt_scaling(
        calibration_data["evidence"].to_numpy(), calibration_data["toxic"].to_numpy()
    )
    return replace(model, slope=slope, bias=bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``toxicity`` score from 0 to 1 for every row, including duplicates and null ids.

    A text that is null or has no words scores 0.
    """
    score = _apply_model_udf(documents, model, ToxicityModel.scores)
    return select_id_and_text(documents).select("doc_id", score.alias("toxicity"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(
        _apply_model_udf(documents, model, ToxicityModel.scores) < threshold
    )


def _apply_model_udf(
    rows: DataFrame, model: ToxicityModel, score_fn: Callable[..., np.ndarray]
) -> Column:
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)

    def score_block(texts: pa.Array) -> Columns:
        return {"value": score_fn(broadcast_model.value, texts)}

    return apply_text_udf(rows.sparkSession, score_block, "value DOUBLE", _BLOCK_BYTES)[
        "value"
    ]


def _hash_word_forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a matrix of form hashes, the column index of each word occurrence, and the per-text offsets.

    The matrix has one column per distinct word. The first row holds the word's hash and the others its stem
    hashes, longest first. If a word is too short for a stem, the whole-word hash is used instead.
    """
    lowercased = pa.array(
        [text and text.lower() for text in decode_utf8(texts)], pa.large_string()
    )
    words = Texts.from_arrow(lowercased).words(ALPHANUMERIC)
    word_ids, vocabulary = words.encode()
    unique_words = Texts.from_arrow(vocabulary)
    starts = unique_words.offsets[:-1]
    lengths = np.diff(unique_words.offsets)
    # Word hashes are odd and stem hashes even, so a word never collides with an identically spelled stem.
    forms = np.tile(
        slice_hashes(unique_words.data, starts, lengths) | 1, (1 + len(_STEM_BYTES), 1)
    )
    for stems, stem_length in zip(forms[1:], _STEM_BYTES):
        eligible = np.flatnonzero(lengths >= stem_length)
        stems[eligible] = (
            slice_hashes(
                unique_words.data, starts[eligible], np.full(len(eligible), stem_length)
            )
            << 1
        )
    return forms.view(np.int64), word_ids, words.offsets


def _encode_bigrams(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return one bigram per word, packed as ``previous_symbol << 32 | symbol``, and the per-text offsets."""
    forms, word_ids, offsets = _hash_word_forms(texts)
    form_indices = _lookup_indices(vocabulary.forms, forms)
    strongest_indices = np.choose(
        np.append(vocabulary.strengths, -1)[form_indices].argmax(axis=0), form_indices
    )
    symbols = np.where(strongest_indices < 0, _POOLED, strongest_indices + _FIRST_FORM)[
        word_ids
    ]
    contexts = np.append(_BORDER, symbols)
    contexts[offsets] = _BORDER
    return contexts[:-1] << 32 | symbols, offsets


def _build_vocabulary(
    texts: DataFrame, class_sizes: list[int], max_entries: int, scratch: ScratchTables
) -> Vocabulary:
    """Select word forms by their per-class document frequency."""

    def count_block(block: pa.RecordBatch) -> Columns:
        forms, word_ids, offsets = _hash_word_forms(block["text"])
        unique_forms, form_ids = np.unique(forms, return_inverse=True)
        doc_word_pairs, _ = tally(segment_ids(np.diff(offsets)) << 32 | word_ids)
        doc_form_pairs, _ = tally(
            (
                doc_word_pairs & ~LOW_32_MASK
                | form_ids[:, doc_word_pairs & LOW_32_MASK]
            ).ravel()
        )
        return _count_by_class(
            unique_forms, doc_form_pairs & LOW_32_MASK, block, doc_form_pairs >> 32
        )

    counts = _aggregate_class_counts(texts, count_block, scratch)
    doc_freqs = [col(name) for name in _CLASSES]
    total = doc_freqs[0] + doc_freqs[1]
    rates = [count / size for count, size in zip(doc_freqs, class_sizes)]
    g_terms = [
        coalesce(n * log(rate * sum(class_sizes) / total), lit(0.0))
        for n, rate in zip(doc_freqs, rates)
    ]
    is_discriminative = (2 * (g_terms[0] + g_terms[1]) >= _SIGNIFICANCE) & (
        greatest(*rates) >= _RATIO * least(*rates)
    )
    is_common_word = (least(*doc_freqs) >= _COMMON_TEXTS) & (col("key") % 2 != 0)
    strength = F.abs(
        log(
            (doc_freqs[1] + 0.5)
            / (doc_freqs[0] + 0.5)
            * class_sizes[0]
            / class_sizes[1]
        )
    )
    selected = (
        _filter_frequent(counts, max_entries)
        .filter(is_discriminative | is_common_word)
        .select("key", strength)
        .toArrow()
        .sort_by("key")
    )
    return Vocabulary(*(column.to_numpy() for column in selected.columns))


def _count_bigrams(
    texts: DataFrame, vocabulary: Vocabulary, scratch: ScratchTables
) -> DataFrame:
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_block(block: pa.RecordBatch) -> Columns:
        bigrams, offsets = _encode_bigrams(block["text"], broadcast_vocabulary.value)
        unique_bigrams, _ = tally(bigrams)
        return _count_by_class(
            unique_bigrams,
            np.searchsorted(unique_bigrams, bigrams),
            block,
            segment_ids(np.diff(offsets)),
        )

    return _aggregate_class_counts(texts, count_block, scratch)


def _count_by_class(
    keys: np.ndarray, key_ids: np.ndarray, block: pa.RecordBatch, rows: np.ndarray
) -> Columns:
    is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[rows]
    counts = np.bincount(
        is_toxic * len(keys) + key_ids, minlength=2 * len(keys)
    ).reshape(2, -1)
    return {"key": keys, **dict(zip(_CLASSES, counts))}


def _aggregate_class_counts(
    texts: DataFrame, count_block: BlockFunction, scratch: ScratchTables
) -> DataFrame:
    partial_counts = map_blocks(
        texts, count_block, "key LONG, ordinary LONG, toxic LONG", _BLOCK_BYTES
    )
    return scratch.keep(
        partial_counts.groupBy("key").agg(
            *(F.sum(name).alias(name) for name in _CLASSES)
        )
    )


def _filter_frequent(counts: DataFrame, max_entries: int) -> DataFrame:
    """Keep rows with at least ``1 / max_entries`` of the total count, which leaves at most ``max_entries`` rows."""
    combined_count = col("ordinary") + col("toxic")
    return counts.filter(
        combined_count
        >= (counts.agg(F.sum(combined_count)).first()[0] or 0) / max_entries
    )


def _estimate_language_models(
    counts: DataFrame, vocabulary: Vocabulary, max_entries: int
) -> ToxicityModel:
    num_symbols = _FIRST_FORM + len(vocabulary.forms)

    def aggregate_by_symbol(symbol: Column, *aggregates: Column) -> np.ndarray:
        symbol_ids, *columns = counts.groupBy(symbol).agg(*aggregates).toArrow().columns
        table = np.zeros((len(aggregates), num_symbols))
        table[:, symbol_ids.to_numpy()] = [column.to_numpy() for column in columns]
        return table

    def interpolate(
        type_counts: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        discounted = np.maximum(type_counts - _DISCOUNT, 0) / np.maximum(
            type_counts.sum(axis=-1, keepdims=True), 1
        )
        return (
            discounted
            + (1 - discounted.sum(axis=-1, keepdims=True)) * lower_order_probs
        )

    context = shiftright("key", 32)
    word = col("key").bitwiseAND(LOW_32_MASK)

    def count_bigram_types(count: Column) -> Column:
        """Count distinct bigrams. The pooled symbol represents many words, so each occurrence is a new type."""
        return F.sum(
            when((context == _POOLED) | (word == _POOLED), count).otherwise(
                least(count, lit(1))
            )
        )

    ordinary, toxic = map(col, _CLASSES)
    context_totals = aggregate_by_symbol(context, F.sum(ordinary), F.sum(toxic))
    type_counts = aggregate_by_symbol(
        word, *map(count_bigram_types, (ordinary + toxic, ordinary, toxic))
    )
    continuation = interpolate(
        type_counts[1:], interpolate(type_counts[0], 1 / num_symbols)
    )

    frequent = _filter_frequent(counts, max_entries).toArrow().sort_by("key")
    bigrams = frequent["key"].to_numpy()
    bigram_counts = np.array([frequent[name].to_numpy() for name in _CLASSES])
    discounted = np.maximum(bigram_counts - _DISCOUNT, 0) / np.maximum(
        context_totals[:, bigrams >> 32], 1
    )
    backoff = 1 - np.array(
        [np.bincount(bigrams >> 32, probs, num_symbols) for probs in discounted]
    )
    return ToxicityModel(vocabulary, bigrams, discounted, backoff, continuation)


def _fit_platt_scaling(
    evidence: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit the sigmoid's slope and bias using Newton's method on the smoothed targets of Platt (1999)."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    inputs, weights = np.column_stack((evidence, np.ones(len(evidence)))), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        )

    for _ in range(50):
        scores = _sigmoid(inputs @ weights)
        hessian = (inputs.T * scores * (1 - scores)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - scores))
        weights = min(
            (weights + step * step_size for step_size in (0, 1, 1 / 4, 1 / 16, 1 / 64)),
            key=loss,
        )
    return float(weights[0]), float(weights[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _lookup_indices(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in the sorted ``table``, or -1 if it is missing."""
    indices = np.searchsorted(table, keys)
    return np.where(
        (indices < len(table)) & (np.append(table, 0)[indices] == keys), indices, -1
    )
