"""Tests for byte-level and word-level substring deduplication against brute force."""

import random

import pytest

from tests.llm import plain
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
)
from tiffin.llm import queries, shards
from tiffin.llm.repeated_bytes import remove_repeated_bytes
from tiffin.llm.repeated_words import remove_repeated_words

parametrize_bytes_and_words = pytest.mark.parametrize(
    "operator, brute_force, size",
    [
        (remove_repeated_bytes, plain.without_repeated_bytes, 200),
        (remove_repeated_words, plain.without_repeated_words, 20),
    ],
    ids=["bytes", "words"],
)


def total_span_length(spans: list[tuple[int, int]]) -> int:
    return sum(end - start for start, end in spans)


@parametrize_bytes_and_words
@pytest.mark.parametrize(
    "documents",
    [make_edge_case_documents(), [], [(1, None)]],
    ids=["odd", "none", "null"],
)
def test_handles_edge_cases_and_empty_input(
    spark, operator, brute_force, size, documents
):
    assert_rows_equal(
        operator(make_documents_df(spark, documents)), brute_force(documents, size)
    )


@parametrize_bytes_and_words
@pytest.mark.parametrize("window, pieces_per_anchor", [(1, 1024), (11, 1024), (11, 2)])
def test_heavily_overlapping_texts_match_brute_force(
    spark, operator, brute_force, size, window, pieces_per_anchor
):
    rng = random.Random(window)
    separator = " " if operator is remove_repeated_words else ""
    documents = [
        (doc_id, separator.join(rng.choices("ab", k=rng.randrange(45))))
        for doc_id in range(60)
    ]
    documents += [(100 - doc_id, text) for doc_id, text in documents[:12]]
    deduplicated_df = operator(
        make_documents_df(spark, documents), window, pieces_per_anchor
    )
    assert_rows_equal(deduplicated_df, brute_force(documents, window))


@parametrize_bytes_and_words
def test_shared_passage_does_not_cause_shard_skew(
    spark, monkeypatch, operator, brute_force, size
):
    max_group_sizes = []
    original_map_groups = shards.map_groups

    def map_groups_spy(df, key, *args):
        max_group_sizes.append(
            df.groupBy(key).count().agg({"count": "max"}).first()[0] or 0
        )
        return original_map_groups(df, key, *args)

    monkeypatch.setattr(shards, "map_groups", map_groups_spy)
    documents = [
        (
            doc_id,
            f"{generate_text(doc_id, 45)} {generate_text(999, 55)} {generate_text(-doc_id - 500, 45)}",
        )
        for doc_id in range(200)
    ]
    documents += [(doc_id, documents[7][1]) for doc_id in range(200, 300)]
    assert_rows_equal(
        operator(make_documents_df(spark, documents), pieces_per_anchor=10),
        brute_force(documents, size),
    )
    assert len(max_group_sizes) > 1 and max(max_group_sizes) <= 10


def test_match_requires_min_length_within_single_document(spark):
    documents = [
        (1, "abcde"),
        (2, "fgh"),
        (3, "-cdefg-"),
        (4, "12345678"),
        (5, "x1234y345678"),
    ]
    deduplicated_df = remove_repeated_bytes(
        make_documents_df(spark, documents, partitions=1), 5
    ).select("doc_id", "kept")
    assert_rows_equal(
        deduplicated_df,
        [(1, b"abcde"), (2, b"fgh"), (3, b"-cdefg-"), (4, b"12"), (5, b"x1234y")],
    )


def test_keeps_first_occurrence_of_repeated_words(spark):
    documents = [(2, "x a b c y a b"), (1, "a\tb  c"), (3, "p q r p q r A b c")]
    deduplicated_df = remove_repeated_words(
        make_documents_df(spark, documents), 3
    ).select("doc_id", "text")
    assert_rows_equal(
        deduplicated_df, [(1, "a b c"), (2, "x y a b"), (3, "p q r A b c")]
    )


def test_distinct_texts_with_same_id_have_separate_spans(spark):
    documents = [(1, "abcdef"), (1, "uvwxyz"), (2, "-abcde")]
    assert_rows_equal(
        remove_repeated_bytes(make_documents_df(spark, documents), 5).select("kept"),
        [(b"f",), (b"uvwxyz",), (b"-",)],
    )


def test_repeated_bytes_report_matches_reference(spark, small):
    rows = plain.without_repeated_bytes(read_rows(small), 200)
    expected = [
        (
            doc_id,
            size,
            total_span_length(spans),
            len(spans),
            plain.sha256_hex(deduplicated),
        )
        for doc_id, size, spans, deduplicated in rows
    ]
    assert_rows_equal(queries.repeated_bytes(spark, small), expected)


def test_repeated_words_report_matches_reference(spark, medium):
    rows = plain.without_repeated_words(read_rows(medium), 20)
    expected = [
        (doc_id, size, total_span_length(spans), plain.sha256_hex(deduplicated))
        for doc_id, size, spans, deduplicated in rows
    ]
    assert_rows_equal(queries.repeated_words(spark, medium), expected)
