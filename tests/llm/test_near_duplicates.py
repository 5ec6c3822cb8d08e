"""Tests for near-duplicate clustering against an exact all-pairs comparison."""

import random

import pytest

from tests.llm import plain
from tests.llm.corpora import (
    assert_rows_equal,
    apply_random_edits,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
)
from tiffin.llm import near_duplicates, queries
from tiffin.llm.components import connected_components
from tiffin.llm.near_duplicates import (
    NearDuplicateRule,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tiffin.storage.scratch import ScratchTables


def make_borderline_documents() -> plain.Documents:
    """Build variants above and below the similarity threshold, plus an edit chain with dissimilar endpoints."""
    texts = [
        apply_random_edits(generate_text(group, 200), 1 + seed % 6, 100 * group + seed)
        for group in range(4)
        for seed in range(40)
    ]
    texts.append(generate_text(9, 200))
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], 4, step))
    random.Random(0).shuffle(texts)
    return list(enumerate(texts + texts[:30]))


@pytest.mark.parametrize(
    "documents", [make_edge_case_documents(), []], ids=["odd", "none"]
)
def test_handles_edge_cases_and_empty_input(spark, documents):
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, documents)),
        plain.cluster_duplicates(documents),
    )


def test_clusters_match_brute_force_near_threshold(spark):
    documents = make_borderline_documents()
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, documents)),
        plain.cluster_duplicates(documents),
    )


def test_clusters_are_unchanged_with_small_tiles_and_broadcast_disabled(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(near_duplicates, "BROADCAST_IDS", 0)
    documents = make_borderline_documents()
    rule = NearDuplicateRule(tile_bytes=15_000)
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, documents), rule),
        plain.cluster_duplicates(documents),
    )


def test_threshold_is_inclusive_and_shingles_are_weighted_by_frequency(spark):
    words = generate_text(1, 104).split()
    repeated_text = " la di da di dum" * 60
    documents = [
        (1, " ".join(words)),
        (2, " ".join(words[:84]).upper()),
        (3, " ".join(words[21:])),
    ]
    documents += [
        (4, generate_text(2, 10) + repeated_text),
        (5, generate_text(3, 10) + repeated_text),
    ]
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, documents)),
        [(1, 1), (2, 1), (3, 3), (4, 4), (5, 4)],
    )


def test_verification_input_stays_linear_for_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    tile_row_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    duplicate_docs = [
        (doc_id, apply_random_edits(generate_text(1, 300), 1, doc_id))
        for doc_id in range(600)
    ]
    shared_passage_docs = [
        (doc_id, f"{generate_text(2, 70)} {generate_text(doc_id, 30)}")
        for doc_id in range(600, 1200)
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, duplicate_docs + shared_passage_docs),
        NearDuplicateRule(tile_bytes=50_000),
    )
    assert_rows_equal(
        clusters_df,
        [(doc_id, doc_id if doc_id >= 600 else 0) for doc_id in range(1200)],
    )
    assert sum(tile_row_counts) <= 2 * 1200


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (7, text),
        (3, apply_random_edits(text, 1, 0)),
        (8, other_text),
        (8, other_text),
        (None, text),
        (None, text),
        (9, None),
        (10, ""),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "place"),
        [(doc_id, "place") for doc_id in (3, 8, None, None, 9)],
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((400, node) for node in range(200, 400)),
        (500, 500),
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    expected_roots = plain.components({node for edge in edges for node in edge}, edges)
    with ScratchTables() as scratch:
        components_df = connected_components(
            spark.createDataFrame(edges, "a LONG, b LONG"), scratch
        )
        assert_rows_equal(
            components_df,
            [(node, root) for node, root in expected_roots.items() if node != root],
        )


def test_near_duplicates_report_matches_reference(spark, small):
    assert_rows_equal(
        queries.near_duplicates(spark, small),
        plain.cluster_duplicates(read_rows(small)),
    )
