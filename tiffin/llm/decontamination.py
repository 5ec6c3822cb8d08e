"""Detect and remove benchmark contamination in training documents.

Each task builds an FM-index over one shard of its documents at a time, looks up every window of the
benchmark by backward search, locates the occurrences from sampled suffix positions and merges them
into spans. The search does not shuffle the documents.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
A window is ``window`` consecutive words of an item; a shorter item with at least one word is a single window.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tiffin.llm.kernels.arrays import (
    LOW_32_MASK,
    merge_spans,
    segment_ids_at,
    segment_ids,
    concat_ranges,
    tally,
)
from tiffin.llm.kernels.fm_index import FIRST_WORD, PhraseIndex, shard_symbols
from tiffin.llm.kernels.texts import ALPHANUMERIC, Texts, Words
from tiffin.llm.tasks import (
    Columns,
    flatten_span_lists,
    select_id_and_text,
    map_batches,
    map_blocks,
    build_span_lists,
)
from tiffin.storage.scratch import ScratchTables, materialize

SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 16 << 20

_OVERLAPS_SCHEMA = "doc_id LONG, text_hash LONG, n_words LONG, spans ARRAY<STRUCT<start: LONG, end: LONG>>, item_ids ARRAY<STRING>"


@dataclass(frozen=True)
class _Windows:
    """Window ``i`` is ``words[starts[i]:ends[i]]`` of item ``items[i]``; ``words`` holds vocabulary indices."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find each document's overlaps with a benchmark that has ``item_id`` and ``text`` columns.

    Returns one row per input row, including duplicates and null IDs: ``doc_id``, ``text_hash`` (``xxhash64`` of
    the text), ``n_words``, ``spans`` (merged word ranges, end exclusive) and ``item_ids`` (distinct, sorted
    as strings). Null texts have no words. Items with a null ID produce spans but are omitted from ``item_ids``.

    Each broadcast covers at most about ``block_bytes`` of the benchmark. A larger benchmark is split into
    blocks, each requiring one pass over the documents.
    """
    texts = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    benchmark_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_blocks = math.ceil(benchmark_bytes / block_bytes)
    if num_blocks <= 1:
        return _search_benchmark_block(texts, items, window, shard_bytes)

    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    with ScratchTables() as scratch:
        block_results = [
            scratch.keep(
                _search_benchmark_block(
                    texts, items.filter(block_id == i), window, shard_bytes
                )
            )
            for i in range(num_blocks)
        ]
        return materialize(_merge_block_results(block_results))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    return _join_contaminated_keys(
        documents,
        _get_contaminated_keys(find_overlaps(documents, benchmark, window)),
        xxhash64("text"),
        "left_anti",
    )


def remove_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``doc_id`` and ``text`` for every row, with contaminated spans removed.

    Each span is removed from its first word to its last. All other bytes are preserved; null texts become empty.
    """

    def remove_spans(block: pa.RecordBatch) -> Columns:
        texts = Texts.from_arrow(block["text"])
        words = texts.words(ALPHANUMERIC)
        rows, starts, ends = flatten_span_lists(block["spans"])
        word_offsets = words.offsets[rows]
        cleaned = texts.without(
            words.starts[word_offsets + starts], words.ends[word_offsets + ends - 1]
        )
        return {"doc_id": block["doc_id"], "text": cleaned.to_arrow()}

    hits = _get_contaminated_keys(find_overlaps(documents, benchmark, window))
    joined = _join_contaminated_keys(
        select_id_and_text(documents), hits, xxhash64("text"), "left"
    )
    return map_blocks(
        joined.select("rows.doc_id", "text", "spans"),
        remove_spans,
        "doc_id LONG, text STRING",
    )


def _search_benchmark_block(
    texts: DataFrame, items: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    broadcast_windows = texts.sparkSession.sparkContext.broadcast(
        _build_windows(items.toArrow(), window)
    )
    overlaps = map_blocks(
        texts,
        lambda shard: _search_shard(shard, broadcast_windows.value),
        _OVERLAPS_SCHEMA,
        shard_bytes,
    )
    return overlaps.withColumn(
        "item_ids", sort_array(array_distinct(array_compact("item_ids")))
    )


def _tokenize(texts: pa.Array) -> Words:
    return Texts.from_arrow(texts).lower().words(ALPHANUMERIC)


def _build_windows(items: pa.Table, window: int) -> _Windows:
    words = _tokenize(items["text"].combine_chunks())
    word_ids, vocabulary = words.encode()
    lengths = np.minimum(words.counts(), window)
    window_counts = np.where(lengths > 0, words.counts() - lengths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    item_indices = segment_ids(window_counts)
    return _Windows(
        vocabulary,
        word_ids,
        starts,
        starts + lengths[item_indices],
        item_indices,
        items["item_id"].combine_chunks(),
    )


def _search_shard(shard: pa.RecordBatch, windows: _Windows) -> Columns:
    words = _tokenize(shard["text"])
    word_ids, vocabulary = words.encode()
    symbols, offsets = shard_symbols(word_ids, words.counts())
    index = PhraseIndex(symbols)

    word_to_symbol = (
        pc.index_in(windows.vocabulary, vocabulary).fill_null(-1).to_numpy()
        + FIRST_WORD
    )
    low, high = index.search(
        word_to_symbol[windows.words], windows.starts, windows.ends
    )
    # Deduplicate windows by (first row, length) so each phrase is located once, even if many items contain it.
    matched = np.flatnonzero(low < high)
    lengths = (windows.ends - windows.starts)[matched]
    _, unique_indices, window_to_phrase = np.unique(
        low[matched] << 32 | lengths, return_index=True, return_inverse=True
    )
    low = low[matched[unique_indices]]
    high = high[matched[unique_indices]]
    lengths = lengths[unique_indices]

    hit_phrase = segment_ids(high - low)
    rows, hit_row = np.unique(concat_ranges(low, high - low), return_inverse=True)
    positions = index.locate(rows)[hit_row]
    hit_text = segment_ids_at(offsets, positions)
    hit_start = positions - offsets[hit_text]

    span_text, starts, ends = merge_spans(
        hit_text, hit_start, hit_start + lengths[hit_phrase]
    )
    text_item_pairs = _join_packed_pairs(
        hit_text << 32 | hit_phrase, window_to_phrase << 32 | windows.items[matched]
    )
    pair_offsets = np.searchsorted(text_item_pairs >> 32, np.arange(len(shard) + 1))
    return {
        "doc_id": shard["doc_id"],
        "text_hash": shard["text_hash"],
        "n_words": words.counts(),
        "spans": build_span_lists(span_text, len(shard), start=starts, end=ends),
        "item_ids": pa.ListArray.from_arrays(
            pair_offsets, windows.item_ids.take(text_item_pairs & LOW_32_MASK)
        ),
    }


def _join_packed_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join pairs ``a << 32 | b`` and ``b << 32 | c`` on ``b``, returning distinct ``a << 32 | c`` in ascending order."""
    left, right = tally(left)[0], tally(right)[0]
    starts, ends = (
        np.searchsorted(right >> 32, left & LOW_32_MASK, side)
        for side in ("left", "right")
    )
    return tally(
        np.repeat(left & ~LOW_32_MASK, ends - starts)
        | right[concat_ranges(starts, ends - starts)] & LOW_32_MASK
    )[0]


def _get_contaminated_keys(overlaps: DataFrame) -> DataFrame:
    """Return one row per contaminated ``(doc_id, text_hash)`` key."""
    return overlaps.filter(size("spans") > 0).drop("n_words").distinct()


def _join_contaminated_keys(
    rows: DataFrame, hits: DataFrame, text_hash: Column, how: str
) -> DataFrame:
    join_condition = col("rows.doc_id").eqNullSafe(col("hits.doc_id")) & (
        text_hash == col("hits.text_hash")
    )
    return rows.alias("rows").join(hits.alias("hits"), join_condition, how)


def _merge_block_results(block_results: list[DataFrame]) -> DataFrame:
    """Merge the overlaps found for each benchmark block over the same documents."""

    def merge_batch_spans(batch: pa.RecordBatch) -> Columns:
        rows, starts, ends = merge_spans(*flatten_span_lists(batch["spans"]))
        spans = build_span_lists(rows, len(batch), start=starts, end=ends)
        return dict(zip(batch.column_names, batch.columns), spans=spans)

    hits = (
        reduce(DataFrame.unionByName, map(_get_contaminated_keys, block_results))
        .groupBy("doc_id", "text_hash")
        .agg(
            flatten(collect_list("spans")).alias("spans"),
            sort_array(array_distinct(flatten(collect_list("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    joined = _join_contaminated_keys(
        block_results[0].drop("spans", "item_ids"), hits, col("rows.text_hash"), "left"
    )
    item_ids = coalesce("item_ids", array()).alias("item_ids")
    return map_batches(
        joined.select("rows.*", "spans", item_ids),
        lambda batches: map(merge_batch_spans, batches),
        _OVERLAPS_SCHEMA,
    )
