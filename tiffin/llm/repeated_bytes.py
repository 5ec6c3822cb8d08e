"""Remove long byte substrings that occur more than once in a corpus, using suffix arrays.

``shards`` co-locates identical windows. Each shard's suffixes are ordered with a two-stage sort. Adjacent
suffixes whose longest common prefix (LCP) reaches the window length are occurrences of the same substring.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.kernels.arrays import merge_spans, segment_ids
from tiffin.llm.kernels.suffixes import compute_lcp_array, two_stage_sort
from tiffin.llm.kernels.texts import Texts
from tiffin.llm.shards import (
    SEGMENTS_PER_ANCHOR,
    RepeatedWindows,
    Symbols,
    WindowSearch,
    mark_repeated_spans,
)
from tiffin.llm.tasks import Columns, flatten_span_lists, map_blocks, build_span_lists

# The direct sort copies one window per compared suffix; shards are sized to keep those copies within this budget.
_SORT_BYTES = 48 << 20


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 200,
    pieces_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_length``-byte substring that also occurs at another position.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never
    cross document boundaries. Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (maximal removed
    ranges, end exclusive) and ``kept`` (the remaining bytes; removal may split a multi-byte character).

    Null text is treated as empty. Duplicate rows count as separate occurrences. Rows with a null id are excluded
    from matching and keep their text. ``pieces_per_anchor`` limits shard size and does not affect the result.
    """
    ngram_sizes = sorted(
        {max(1, min_length * 8 // 25), max(1, min_length * 4 // 5), min_length}
    )
    search = partial(_find_repeated_windows, length=min_length)
    method = WindowSearch(
        min_length,
        ngram_sizes,
        _byte_symbols,
        search,
        _SORT_BYTES // max(min_length, 50),
        pieces_per_anchor,
    )
    schema = "doc_id LONG, n_bytes LONG, spans ARRAY<STRUCT<start: LONG, end: LONG>>, kept BINARY"
    return map_blocks(
        mark_repeated_spans(documents, method), _remove_repeated_spans, schema
    )


def _byte_symbols(texts: Texts) -> Symbols:
    return Symbols(
        texts.byte_values(), texts.offsets, lambda starts, ends: (starts, ends)
    )


def _find_repeated_windows(
    pieces: Texts, copies: np.ndarray, length: int
) -> RepeatedWindows:
    data = pieces.byte_values()
    suffix_array = two_stage_sort(data, length)
    run_starts = np.flatnonzero(compute_lcp_array(data, suffix_array, length) < length)

    # Weight each suffix by its segment's copy count, or by zero if its window crosses the segment boundary.
    segment_idx = segment_ids(np.diff(pieces.offsets))
    weights = copies[segment_idx] * (
        np.arange(len(data)) + length <= pieces.offsets[segment_idx + 1]
    )
    counts = np.empty_like(weights)
    counts[suffix_array] = np.repeat(
        np.add.reduceat(weights[suffix_array], run_starts),
        np.diff(run_starts, append=len(data)),
    )

    repeated = np.flatnonzero((counts > 1) & (weights > 0))
    return RepeatedWindows(
        segment_idx[repeated],
        repeated - pieces.offsets[segment_idx[repeated]],
        np.zeros(len(repeated), bool),
    )


def _remove_repeated_spans(block: pa.RecordBatch) -> Columns:
    texts = Texts.from_arrow(block["text"])
    rows, starts, ends = merge_spans(*flatten_span_lists(block["spans"]))
    return {
        "doc_id": block["doc_id"],
        "n_bytes": np.diff(texts.offsets),
        "spans": build_span_lists(rows, len(block), start=starts, end=ends),
        "kept": texts.without(
            texts.offsets[rows] + starts, texts.offsets[rows] + ends
        ).to_arrow(),
    }
