"""Tests for nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from tests.llm.corpora import assert_rows_equal, collect_rows, read_rows
from tiffin.llm import queries
from tiffin.llm.neighbours import nearest_neighbours


def table(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id LONG, embedding ARRAY<FLOAT>")
    return df.selectExpr(
        "*", "'x' AS bucket", "'x' AS query_id", "'x' AS score", "'x' AS floor"
    )


def validate_and_compute_recall(
    neighbours_df, vectors, query_stride: int, k: int = 20
) -> float:
    """Assert that scores are exact and ranked in descending order, then return the mean recall@k."""
    ids = np.array([vec_id for vec_id, _ in vectors])
    matrix = np.array([embedding for _, embedding in vectors], np.float32).astype(float)
    rows = sorted(collect_rows(neighbours_df))
    recalls = []
    for query_idx in np.flatnonzero(ids % query_stride == 0):
        scores = {
            vec_id: score
            for vec_id, score in zip(ids, matrix @ matrix[query_idx])
            if vec_id != ids[query_idx]
        }
        _, ranks, neighbours, actual_scores = zip(
            *(row for row in rows if row[0] == ids[query_idx])
        )
        assert ranks == tuple(range(1, k + 1)) and list(actual_scores) == sorted(
            actual_scores, reverse=True
        )
        assert actual_scores == pytest.approx(
            [scores[vec_id] for vec_id in neighbours], rel=1e-12
        )
        recalls.append(
            len(set(neighbours) & set(sorted(scores, key=scores.get)[-k:])) / k
        )
    return float(np.mean(recalls))


def test_neighbours_report_meets_recall_target(spark, large):
    assert (
        validate_and_compute_recall(
            queries.neighbours(spark, large),
            read_rows(large, "embeddings", ("vec_id", "embedding")),
            20,
        )
        >= 0.93
    )


@pytest.mark.parametrize("spread_of_lengths", [0, 0.5])
def test_recall_with_multiple_polytopes_and_skewed_data(spark, spread_of_lengths):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((30, 12))[
        rng.integers(0, 30, 1500)
    ] + 0.4 * rng.standard_normal((1500, 12))
    matrix[::3] = matrix[0] + 0.01 * rng.standard_normal((500, 12))
    matrix *= rng.lognormal(0, spread_of_lengths, (1500, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    vectors = list(enumerate(matrix.tolist()))
    neighbours_df = nearest_neighbours(
        table(spark, vectors), table(spark, vectors[::10]), bucket_rows=16
    )
    assert validate_and_compute_recall(neighbours_df, vectors, 10) >= 0.93


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0]),
        (3, [2.0]),
        (4, [-1.0, 0.0, 7.0]),
        (2, [0.0, 1.0]),
    ]
    invalid_rows = [(6, None), (7, []), (8, [0.0, 0.0]), (9, [1.0, None])]
    invalid_rows += [(10, [math.nan]), (11, [-math.inf]), (None, [1.0])]
    neighbours_df = nearest_neighbours(
        table(spark, valid_rows + invalid_rows),
        table(spark, [valid_rows[0], valid_rows[0], *invalid_rows]),
    )
    assert_rows_equal(
        neighbours_df, [(1, 1, 3, 2.0), (1, 2, 5, 2.0), (1, 3, 2, 0.0), (1, 4, 4, -1.0)]
    )


def test_equal_vectors_rank_by_id_across_tiles(spark):
    vectors = [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(100)]
    neighbours_df = nearest_neighbours(
        table(spark, vectors), table(spark, vectors[1:2]), k=3, bucket_rows=8
    )
    assert_rows_equal(neighbours_df.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


@pytest.mark.parametrize("stored_rows, asking_rows", [(0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_without_candidates_or_queries(
    spark, stored_rows, asking_rows
):
    row = [(1, [1.0])]
    assert_rows_equal(
        nearest_neighbours(
            table(spark, row * stored_rows), table(spark, row * asking_rows)
        ),
        [],
    )
