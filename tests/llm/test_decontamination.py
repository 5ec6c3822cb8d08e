"""Test benchmark decontamination against a brute-force reference implementation."""

import pytest

from tests.llm import plain
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
)
from tiffin.llm import queries
from tiffin.llm.decontamination import drop_contaminated, find_overlaps, remove_passages

# Synthetic items covering long and short text, duplicates, text with no words and a null id.
BENCHMARK_ITEMS = [
    (10, generate_text(1, 40).upper()),
    (9, generate_text(1, 12)),
    (9, generate_text(1, 12)),
    (9, "AB, ab; ab"),
    (100, "one"),
    (11, None),
    (12, "?!"),
    (None, generate_text(4, 15)),
    (13, generate_text(2, 9) + " absent"),
    (14, "straße 東京タワー"),
]


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "limits",
    [{}, {"shard_bytes": 900}, {"block_bytes": 200}],
    ids=["usual", "shards", "blocks"],
)
def test_overlaps_match_reference_on_edge_cases(spark, limits):
    overlaps_df = find_overlaps(
        make_documents_df(spark, make_edge_case_documents()),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        **limits,
    )
    assert_rows_equal(
        overlaps_df.drop("text_hash"),
        plain.overlaps(make_edge_case_documents(), BENCHMARK_ITEMS, 10),
    )


@pytest.mark.parametrize(
    "documents, items",
    [([], BENCHMARK_ITEMS), ([(1, "one"), (2, None)], [])],
    ids=["documents", "items"],
)
def test_handles_empty_tables(spark, documents, items):
    overlaps_df = find_overlaps(
        make_documents_df(spark, documents), make_benchmark_df(spark, items)
    )
    assert_rows_equal(
        overlaps_df.drop("text_hash"), plain.overlaps(documents, items, 10)
    )


def test_ngram_repeated_in_items_and_documents_yields_single_span(spark):
    documents = [(1, "ab " * 300_000), (2, "ab cd")]
    items = [(item_id, "ab " * 1000) for item_id in range(10, 100)]
    overlaps_df = find_overlaps(
        make_documents_df(spark, documents), make_benchmark_df(spark, items)
    )
    expected_item_ids = [str(item_id) for item_id, _ in items]
    assert_rows_equal(
        overlaps_df.drop("text_hash"),
        [(1, 300_000, [(0, 300_000)], expected_item_ids), (2, 2, [], [])],
    )


def test_removes_contaminated_passages_or_drops_documents(spark):
    rows = [
        (1, "Go: A b, c d! Then b c d."),
        (2, "x a b"),
        (3, "c d"),
        (None, "a b c"),
        (4, None),
        (1, "clean"),
    ]
    docs_df = make_documents_df(spark, rows, partitions=1)
    benchmark_df = make_benchmark_df(spark, [(1, "a b c d")])
    expected = [
        (1, "Go: ! Then ."),
        (2, "x a b"),
        (3, "c d"),
        (None, ""),
        (4, ""),
        (1, "clean"),
    ]
    assert_rows_equal(remove_passages(docs_df, benchmark_df, window=3), expected)
    filtered_df = drop_contaminated(docs_df, benchmark_df, window=3)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [(2, "x a b"), (3, "c d"), (4, None), (1, "clean")],
    )


def test_overlap_report_matches_reference(spark, medium):
    rows = plain.overlaps(
        read_rows(medium), read_rows(medium, "benchmark", ("item_id", "text")), 10
    )
    expected = [
        (
            doc_id,
            num_words,
            sum(end - start for start, end in spans),
            len(item_ids),
            plain.sha256_hex(",".join(item_ids)),
            bool(spans),
        )
        for doc_id, num_words, spans, item_ids in rows
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_overlap(spark, medium), expected)
