"""Test the language and toxicity classifiers on held-out rows. All text and toxic terms are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, desc, lit, when

from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_rows,
)
from tiffin.llm import queries
from tiffin.llm.language import fit_language_model, identify_languages
from tiffin.llm.sampling import sample_training_labels
from tiffin.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu"],
    "bb": ["sch", "ö", "ber", "tz"],
    "cc": ["да", "ко", "ри", "жу"],
}


def generate_language_text(language: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def generate_toxic_text(seed: int, num_words: int = 100) -> str:
    return f"{generate_text(seed, num_words // 2, 300)} grobnik{seed} you snarf {generate_text(seed + 10**6, num_words // 2, 300)}"


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id LONG, toxic INT").withColumn(
        "text", lit("unused")
    )


@pytest.fixture(scope="module")
def spoken(spark):
    rows = [
        (3 * seed + i, generate_language_text(lang, seed), lang)
        for seed in range(60)
        for i, lang in enumerate(SYLLABLES)
    ]
    rows += [
        (900, None, "dd"),
        (901, "123", "dd"),
        (902, "kalo", None),
        (None, "kalo", "dd"),
        rows[0],
    ]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")


@pytest.fixture(scope="module")
def language_model(spoken):
    return fit_language_model(spoken, updates=4000)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    documents = [
        (
            seed,
            (
                generate_toxic_text(seed)
                if seed % 8 == 0
                else generate_text(seed, 100, 300)
            ),
        )
        for seed in range(100, 500)
    ]
    labels = [(seed, int(seed % 8 == 0)) for seed in range(100, 500)]
    labels += [(None, 1), (1, 0), (2, None), (104, 1), (999, 1)]
    return fit_toxicity_model(
        make_documents_df(spark, documents + make_edge_case_documents()),
        make_labels_df(spark, labels),
    )


def test_sampling_respects_size_limit_and_keeps_rare_classes(spark):
    rows = [(doc_id, "rare" if doc_id < 10 else "usual") for doc_id in range(3000)] + [
        (0, "usual"),
        (1, "rare"),
    ]
    sample = collect_rows(
        sample_training_labels(
            spark.createDataFrame(rows, "doc_id LONG, lang STRING"), "lang", 300
        )
    )
    assert 250 <= len(sample) <= 300
    assert sorted(doc_id for doc_id, _ in sample if doc_id < 10) == list(range(1, 10))


def test_language_id_is_accurate_and_calibrated_on_holdout(spark, medium):
    docs_df = queries.read_table(spark, medium, "documents")
    eval_df = (
        queries.languages(spark, medium).filter("held_out").join(docs_df, "doc_id")
    )
    accuracy, confidence = eval_df.agg(
        avg((col("lang_pred") == col("lang")).cast("int")), avg("score")
    ).first()
    assert accuracy >= 0.97 and confidence == pytest.approx(accuracy, abs=0.03)


def test_language_id_uses_full_text_and_rejects_unknown_scripts(spark, language_model):
    mixed_text = (
        generate_language_text("aa", 900, 2000)
        + " "
        + generate_language_text("bb", 901, 30_000)
    )
    documents = [
        (1, mixed_text),
        (2, generate_language_text("cc", 902).upper()),
        (3, "東京"),
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, documents), language_model
    )
    accepted_language = when(col("accepted"), col("language"))
    assert_rows_equal(
        predictions_df.select("doc_id", accepted_language),
        [(1, "bb"), (2, "cc"), (3, None)],
    )


def test_language_is_undetermined_for_text_without_letters(spark, language_model):
    predictions = collect_rows(
        identify_languages(
            make_documents_df(spark, [*make_edge_case_documents(), (20, "12 ?! ́")]),
            language_model,
        )
    )
    assert (
        language_model.languages == ("aa", "bb", "cc")
        and len(predictions) == len(make_edge_case_documents()) + 1
    )
    undetermined = {row for row in predictions if row[1] == "und"}
    assert undetermined == {
        (doc_id, "und", 0.0, False) for doc_id in (1, 2, 3, None, 20)
    }
    assert all(0 <= confidence <= 1 for _, _, confidence, _ in predictions)


def test_language_model_is_independent_of_row_order(spoken, language_model):
    refit_model = fit_language_model(
        spoken.orderBy(desc("text")).repartition(5), updates=4000
    )
    assert np.array_equal(refit_model.embeddings, language_model.embeddings)


def test_language_id_handles_empty_input_and_training_data(
    spark, spoken, language_model
):
    assert_rows_equal(
        identify_languages(make_documents_df(spark, []), language_model), []
    )
    untrained_model = fit_language_model(spoken.limit(0))
    assert_rows_equal(
        identify_languages(make_documents_df(spark, [(1, "kalo")]), untrained_model),
        [(1, "und", 0.0, False)],
    )


def test_toxicity_recall_and_false_positive_rate_on_holdout(spark, large):
    eval_df = (
        queries.toxicity(spark, large)
        .filter("held_out")
        .join(queries.read_table(spark, large, "labels"), "doc_id")
    )
    flag_rate_by_label = dict(
        collect_rows(eval_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert flag_rate_by_label[1] >= 0.85 and flag_rate_by_label[0] <= 0.02


def test_toxicity_model_probabilities_are_positive_and_sum_to_one(toxicity_model):
    symbols = np.arange(toxicity_model.continuation.shape[1])
    for context in symbols:
        probabilities = toxicity_model.probabilities(context << 32 | symbols)
        assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(
            [1, 1]
        )


def test_drops_toxic_rows_regardless_of_case_or_inflection(spark, toxicity_model):
    toxic_docs = [
        (20, generate_toxic_text(7).upper()),
        (21, f"{generate_text(1, 20, 300)} grobniks"),
    ]
    toxic_docs += [
        (23, "snarf snarf snarf"),
        (22, generate_text(2, 3000) + " snarf you" * 200),
    ]
    docs_df = make_documents_df(spark, make_edge_case_documents() + toxic_docs)
    filtered_df = drop_toxic(docs_df, toxicity_model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text"), make_edge_case_documents())
    assert all(
        0 <= score <= 1
        for _, score in collect_rows(score_toxicity(docs_df, toxicity_model))
    )
    assert_rows_equal(score_toxicity(make_documents_df(spark, []), toxicity_model), [])


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_toxicity_model_handles_empty_or_single_class_labels(spark, labels, score):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, None)])
    model = fit_toxicity_model(docs_df, make_labels_df(spark, labels))
    assert_rows_equal(score_toxicity(docs_df, model), [(1, score), (2, 0.0)])
