"""Deduplicate long word sequences in a corpus using FM-indexes, keeping the first occurrence.

``shards`` co-locates identical windows. Each shard builds a compressed index and streams its texts through
it using backward search. This yields matching statistics: the length of the longest phrase starting at each
position that also occurs elsewhere. Matches that meet the length threshold are reported as intervals.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.kernels.arrays import merge_spans, segment_ids_at
from tiffin.llm.kernels.fm_index import MatchIndex, shard_symbols
from tiffin.llm.kernels.texts import NOT_SPACE, Texts
from tiffin.llm.shards import (
    SEGMENTS_PER_ANCHOR,
    RepeatedWindows,
    Symbols,
    WindowSearch,
    mark_repeated_spans,
)
from tiffin.llm.tasks import Columns, flatten_span_lists, map_blocks, build_span_lists

_SHARD_BYTES = 2 << 20


def remove_repeated_words(
    documents: DataFrame,
    min_words: int = 20,
    pieces_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also starts earlier in the corpus.

    Corpus order is by document id, then by position within the document. Words are split on ASCII
    whitespace and compared exactly. Returns one row per input row: ``doc_id``, ``n_words``,
    ``spans`` (maximal removed word ranges, end exclusive) and ``text`` (the remaining words,
    joined by single spaces).

    Null text has no words. Rows with the same id and text tie, so they get the same result; different texts
    with the same id are ordered by hash. Rows with a null id are excluded from matching and keep their
    words. ``pieces_per_anchor`` limits shard size and does not affect the result.
    """
    ngram_sizes = sorted(
        {max(1, min_words * 2 // 5), max(1, min_words * 4 // 5), min_words}
    )
    search = partial(_find_repeated_windows, length=min_words)
    method = WindowSearch(
        min_words, ngram_sizes, _word_symbols, search, _SHARD_BYTES, pieces_per_anchor
    )
    schema = "doc_id LONG, n_words LONG, spans ARRAY<STRUCT<start: LONG, end: LONG>>, text STRING"
    return map_blocks(
        mark_repeated_spans(documents, method), _remove_repeated_spans, schema
    )


def _word_symbols(texts: Texts) -> Symbols:
    words = texts.words(NOT_SPACE)
    return Symbols(
        words.hashes(),
        words.offsets,
        lambda starts, ends: (words.starts[starts], words.ends[ends - 1]),
    )


def _find_repeated_windows(
    pieces: Texts, copies: np.ndarray, length: int
) -> RepeatedWindows:
    words = pieces.words(NOT_SPACE)
    symbols, offsets = shard_symbols(words.encode()[0], words.counts())
    index = MatchIndex(symbols, longest=int(words.counts().max()))

    # A phrase always matches itself, so require two matches unless its segment has multiple copies.
    match_lengths, rows = index.matching_statistics(
        symbols, offsets[:-1], offsets[1:] - 1, np.where(copies > 1, 1, 2)
    )
    repeated = np.flatnonzero(match_lengths >= length)
    is_first = np.zeros(len(repeated), bool)
    is_first[
        np.unique(index.phrase_numbers(rows[repeated], length), return_index=True)[1]
    ] = True
    segment_idx = segment_ids_at(offsets, repeated)
    return RepeatedWindows(segment_idx, repeated - offsets[segment_idx], is_first)


def _remove_repeated_spans(block: pa.RecordBatch) -> Columns:
    words = Texts.from_arrow(block["text"]).words(NOT_SPACE)
    rows, starts, ends = merge_spans(*flatten_span_lists(block["spans"]))
    return {
        "doc_id": block["doc_id"],
        "n_words": words.counts(),
        "spans": build_span_lists(rows, len(block), start=starts, end=ends),
        "text": words.without(
            words.offsets[rows] + starts, words.offsets[rows] + ends
        ).joined(),
    }
