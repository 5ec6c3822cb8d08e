"""Tests for token counting and sequence packing against the tokenizers library."""

import json
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    make_edge_case_documents,
    collect_rows,
    read_rows,
)
from tiffin.llm import queries, tokenizer
from tiffin.llm.packing import (
    HarmonicPacker,
    _build_encoder,
    _encode_texts,
    pack_documents,
    build_training_sequences,
)
from tiffin.llm.queries import COUNTING_TOKENIZER, END_ID, PACKING_TOKENIZER
from tiffin.llm.token_counts import _build_token_counter, count_tokens
from tiffin.llm.tokenizer import ChunkCache, is_wordwise, read_tokenizer_definition

FRAGMENTS = [
    *"   \n\n\t.,!'aAsé1\xa0 \x1ćΣİªÿÀ",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    max_size=8,
)
hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


class ReferenceTokenizer:
    """A reference ``Tokenizer`` paired with a chunk cache built from the same tokenizer file."""

    def __init__(self, name: str, build_cache):
        self.definition = read_tokenizer_definition(name)
        self.cache = build_cache(self.definition)
        self._tokenizer = Tokenizer.from_str(self.definition)

    def ids(self, text: str | None) -> list[int]:
        return self._tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def counting() -> ReferenceTokenizer:
    return ReferenceTokenizer(COUNTING_TOKENIZER, _build_token_counter)


@pytest.fixture(scope="module")
def packing() -> ReferenceTokenizer:
    return ReferenceTokenizer(PACKING_TOKENIZER, _build_encoder)


def sequence_lengths(pieces_df) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    length_by_sequence = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(pieces_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == length_by_sequence[sequence_id] and length > 0
        length_by_sequence[sequence_id] += length
    return list(length_by_sequence.values())


@hypothesis_settings
@given(texts=edge_case_texts)
def test_chunked_counts_match_full_text_counts(counting, texts):
    counts, offsets = counting.cache.apply(pa.array(texts, pa.string()))
    actual = [
        sum(counts[start:end].to_pylist()) for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [len(counting.ids(text)) for text in texts]


@hypothesis_settings
@given(texts=edge_case_texts)
def test_chunked_encoding_matches_full_text_encoding(packing, texts):
    actual = _encode_texts(pa.array(texts, pa.string()), packing.cache)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
        packing.ids(text) for text in texts
    ]


def test_chunking_is_limited_to_supported_tokenizers(packing, counting):
    definition = json.loads(packing.definition)
    assert is_wordwise(definition) and is_wordwise(json.loads(counting.definition))
    assert not is_wordwise(definition | {"pre_tokenizer": None})
    assert not is_wordwise(definition | {"normalizer": {"type": "Strip"}})
    assert not is_wordwise(
        definition
        | {"added_tokens": [definition["added_tokens"][0] | {"content": "<a.b>"}]}
    )


def test_full_cache_does_not_affect_results(monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_BYTES", 50)
    cache = ChunkCache(len, pa.int64(), wordwise=True)
    for text in ("a bb ccc", "dddd bb a eeeee", "a bb ccc"):
        lengths, _ = cache.apply(pa.array([text]))
        assert sum(lengths.to_pylist()) == len(text)


@pytest.mark.parametrize(
    "documents", [make_edge_case_documents(), []], ids=["odd", "none"]
)
def test_count_tokens_handles_edge_cases_and_empty_input(spark, counting, documents):
    expected = [
        (doc_id, len((text or "").encode()), len(counting.ids(text)))
        for doc_id, text in documents
    ]
    assert_rows_equal(
        count_tokens(make_documents_df(spark, documents), COUNTING_TOKENIZER), expected
    )


def test_count_tokens_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents_df(spark, []), PACKING_TOKENIZER)


def test_token_counts_report_matches_reference(spark, counting, small):
    counts = [
        (doc_id, len(text.encode()), len(counting.ids(text)))
        for doc_id, text in read_rows(small)
    ]
    assert_rows_equal(
        queries.token_counts(spark, small), [(*row, row[2] > 1024) for row in counts]
    )


def test_packer_emits_sequence_at_piece_limit_for_size_class():
    packer = HarmonicPacker(capacity=12, max_padding=1)
    emitted = [
        sequence
        for size in (5, 4, 7, 4, 6, 3, 4, 26)
        for sequence in packer.add(size, bytes(4 * size))
    ]
    assert [[piece.length for piece in sequence] for sequence in emitted] == [
        [7],
        [5, 6],
        [4, 4, 4],
        [12],
        [12],
    ]
    assert [[piece.length for piece in sequence] for sequence in packer.finish()] == [
        [3, 2]
    ]


@pytest.mark.parametrize("capacity, max_padding", [(4096, 0.02), (100, 0), (100, 1)])
def test_packed_pieces_reconstruct_every_document(
    spark, packing, capacity, max_padding
):
    pieces_df = pack_documents(
        make_documents_df(spark, make_edge_case_documents()),
        PACKING_TOKENIZER,
        END_ID,
        capacity,
        max_padding,
    )
    assert max(sequence_lengths(pieces_df)) <= capacity
    actual = [
        (doc_id, doc_tokens, start + offset, token)
        for doc_id, doc_tokens, start, ids in collect_rows(
            pieces_df.select("doc_id", "doc_tokens", "start", "ids")
        )
        for offset, token in enumerate(np.frombuffer(ids, "<u4").tolist())
    ]
    documents = [
        (doc_id, [*packing.ids(text), END_ID])
        for doc_id, text in make_edge_case_documents()
    ]
    expected = [
        (doc_id, len(ids), pos, token)
        for doc_id, ids in documents
        for pos, token in enumerate(ids)
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


@pytest.mark.parametrize("text, padding", [("a b c", 0), ("a b c d", 11)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, packing, text, padding
):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, text)]), PACKING_TOKENIZER, END_ID, capacity=16
    )
    sequences_df = build_training_sequences(pieces_df, pad_id=0, capacity=16).drop(
        "sequence_id"
    )
    ids = [*packing.ids(text), END_ID]
    assert_rows_equal(sequences_df, [(len(ids), [0], ids + [0] * padding)])


def test_packing_handles_empty_input(spark):
    assert_rows_equal(
        build_training_sequences(
            pack_documents(make_documents_df(spark, []), PACKING_TOKENIZER, END_ID),
            pad_id=0,
        ),
        [],
    )


def test_packed_pieces_report_has_under_one_percent_padding(spark, medium):
    lengths = sequence_lengths(queries.packed_pieces(spark, medium))
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
