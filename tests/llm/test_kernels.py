"""Tests for the task-level kernels against brute-force reference implementations."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpora import apply_random_edits, generate_text
from tiffin.llm.kernels.cross_polytope import CrossPolytopeTables, hadamard_transform
from tiffin.llm.kernels.fm_index import MatchIndex, PhraseIndex, shard_symbols
from tiffin.llm.kernels.probminhash import (
    Shingles,
    compute_signatures,
    similarity,
    similarity_bounds,
)
from tiffin.llm.kernels.suffixes import compute_lcp_array, doubling_sort, two_stage_sort
from tiffin.llm.kernels.texts import NOT_SPACE, Texts

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
word_lists = st.lists(st.lists(st.integers(0, 3), max_size=25), min_size=1, max_size=6)
repetitive_texts = st.lists(st.sampled_from("abc"), max_size=30).map(" ".join)


def make_shard(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return shard_symbols(
        np.array(sum(texts, []), np.int32), np.array([len(text) for text in texts])
    )


def find_occurrences(sequence: list[int], phrase: list[int]) -> list[int]:
    return [
        pos
        for pos, window in enumerate(plain.sliding_windows(sequence, len(phrase)))
        if window == phrase
    ]


@hypothesis_settings
@given(st.lists(st.none() | st.text(" \nab\x00é", max_size=40), max_size=6))
def test_words_respect_text_boundaries_and_hash_consistently(texts):
    words = Texts.from_arrow(pa.array(["before", *texts], pa.string())[1:]).words(
        NOT_SPACE
    )
    expected = [(text or "").encode().split() for text in texts]
    assert words.joined().to_pylist() == [
        b" ".join(text_words) for text_words in expected
    ]
    pairs = set(zip(sum(expected, []), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@hypothesis_settings
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=80).map(bytes),
    st.integers(1, 90),
)
def test_two_stage_sort_and_lcp_array(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = two_stage_sort(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected


def test_doubling_sort_handles_shard_too_long_for_packed_keys():
    symbols = np.append(np.random.default_rng(0).integers(1, 256, 2_200_000), 0)
    text = symbols.astype(np.uint8).tobytes()
    suffix_array = doubling_sort(symbols)
    assert len(np.unique(suffix_array)) == len(text)
    assert all(
        text[i : i + 12] < text[j : j + 12]
        for i, j in zip(suffix_array[::50], suffix_array[1::50])
    )


@hypothesis_settings
@given(word_lists, word_lists, st.integers(1, 9))
def test_backward_search_locates_every_occurrence(texts, phrases, sample_rate):
    symbols, _ = make_shard([*texts, [3]])
    words, offsets = make_shard([[*phrase[:3], 1] for phrase in phrases])
    index = PhraseIndex(symbols, sample_rate)
    for start, end, low, high in zip(
        offsets, offsets[1:] - 1, *index.search(words, offsets[:-1], offsets[1:] - 1)
    ):
        assert sorted(index.locate(np.arange(low, high))) == find_occurrences(
            symbols.tolist(), words[start:end].tolist()
        )


@hypothesis_settings
@given(word_lists, word_lists, st.integers(1, 2))
def test_matching_statistics(indexed_texts, query_texts, min_count):
    symbols, _ = make_shard([*indexed_texts, [3]])
    words, offsets = make_shard(query_texts + indexed_texts)
    min_counts = np.full(len(offsets) - 1, min_count)
    lengths, _ = MatchIndex(symbols, 25).matching_statistics(
        words, offsets[:-1], offsets[1:] - 1, min_counts
    )
    for start, end in zip(offsets, offsets[1:] - 1):
        text = words[start:end].tolist()
        for pos in range(len(text)):
            length = lengths[start + pos]
            assert (
                len(find_occurrences(symbols.tolist(), text[pos : pos + length]))
                >= min_count
            )
            assert (
                pos + length == len(text)
                or len(find_occurrences(symbols.tolist(), text[pos : pos + length + 1]))
                < min_count
            )


@hypothesis_settings
@given(repetitive_texts, repetitive_texts)
def test_exact_similarity_and_upper_bound(text_a, text_b):
    shingles = Shingles.of(pa.array([text_a, text_b]), 2)
    expected = plain.probability_jaccard(
        plain.count_shingles(text_a, 2), plain.count_shingles(text_b, 2)
    )
    assert similarity(shingles, 0, 1) == pytest.approx(expected)
    assert similarity_bounds(shingles, shingles)[0, 1] >= expected - 1e-12


@pytest.mark.parametrize(
    "one, other",
    [
        (generate_text(1, 3000), apply_random_edits(generate_text(1, 3000), 60, 2)),
        (
            generate_text(1, 40) + " a b c d e" * 30,
            generate_text(2, 40) + " a b c d e" * 6,
        ),
        ("a b c d e f", "a b c d e"),
    ],
    ids=["long", "weighted", "short"],
)
def test_signature_match_rate_approximates_probability_jaccard(one, other):
    signature_a, signature_b = compute_signatures(
        Shingles.of(pa.array([one, other]), 5), 8192
    )
    expected = plain.probability_jaccard(
        plain.count_shingles(one), plain.count_shingles(other)
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [generate_text(1, 5000), "", generate_text(2, 30)]
    individual_signatures = [
        compute_signatures(Shingles.of(pa.array([text]), 5), 160)[0] for text in texts
    ]
    assert np.array_equal(
        compute_signatures(Shingles.of(pa.array(texts), 5), 160), individual_signatures
    )


def test_hadamard_transform_is_orthogonal():
    matrix = hadamard_transform(np.eye(32))
    assert np.allclose(matrix @ matrix.T, np.eye(32)) and np.allclose(
        np.abs(matrix), 32**-0.5
    )


def test_multiprobe_starts_at_primary_bucket_and_visits_each_bucket_once():
    lsh = CrossPolytopeTables(dimensions=10, tables=3, least_bits=8, seed=0)
    vectors = np.random.default_rng(0).standard_normal((5, 10))
    probes = lsh.buckets(vectors, 256)
    assert np.array_equal(probes[:, :, :1], lsh.buckets(vectors * 1e30))
    assert np.array_equal(probes[:, :, :7], lsh.buckets(vectors, 7))
    assert all(
        sorted(vector_probes.ravel()) == list(range(3 * 256))
        for vector_probes in probes
    )
