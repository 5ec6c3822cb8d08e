"""Partition a corpus into small shards so that identical text windows are always co-located.

With random partitioning, a per-shard index would miss duplicates in other shards. Instead, each window is
keyed by its *anchor* (minimizer): the minimum hash of its n-grams, which depends only on the window's content.
Consecutive windows with the same anchor form a *segment*, and segments are partitioned by anchor.

- A segment whose anchor occurs only once in the corpus has no duplicates, so its text is never sent to a shard.
- Identical segments are combined before the shuffle and indexed once, with their count in ``copies``.
- An anchor can still be a hot key with many distinct segments, for example at the boundary of a passage shared
  by many documents. These segments are repartitioned as standalone texts using longer n-grams. In the final
  round the n-gram is the whole window, so each anchor has a single segment. Nothing is capped or dropped.

A text is identified by ``LOCATION_COLUMNS``: its document id, a hash that distinguishes rows with the
same id, and the offset of its first symbol in the document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    struct,
)
from xxhash import xxh3_128_digest

from tiffin.llm.kernels.arrays import (
    ngram_hashes,
    sizes_to_offsets,
    segment_ids_at,
    concat_ranges,
    find_runs,
    sliding_minima,
)
from tiffin.llm.kernels.texts import Texts
from tiffin.llm.tasks import (
    Columns,
    flatten_span_lists,
    select_id_and_text,
    map_blocks,
    map_groups,
)
from tiffin.operators.keys import lookup
from tiffin.storage.scratch import ScratchTables, materialize

SEGMENTS_PER_ANCHOR = 1024

_DOCUMENT_KEY = ["doc_id", "text_hash"]
LOCATION_COLUMNS = [*_DOCUMENT_KEY, "start"]
_LOCATION_SCHEMA = "doc_id LONG, text_hash INT, start INT"
# Small enough for the hash arrays to fit in the CPU cache.
_ANCHOR_BLOCK_BYTES = 1 << 18


class Symbols(NamedTuple):
    """A ragged array of symbols for a batch of texts, with a function mapping symbol ranges to byte ranges."""

    values: np.ndarray
    offsets: np.ndarray
    byte_ranges: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class RepeatedWindows(NamedTuple):
    """A shard's repeated windows in ascending order: segment index, offset in the segment and first-occurrence flag.

    A window flagged as ``leading`` is retained in the first copy of its segment.
    """

    pieces: np.ndarray
    positions: np.ndarray
    leading: np.ndarray


@dataclass(frozen=True)
class WindowSearch:
    """Window definition and per-shard search strategy.

    ``search`` receives a shard's distinct segments, ordered by first occurrence, and their copy counts.
    ``grams`` lists the n-gram size for each round and must end with ``window``.
    """

    window: int
    grams: Sequence[int]
    symbols: Callable[[Texts], Symbols]
    search: Callable[[Texts, np.ndarray], RepeatedWindows]
    shard_bytes: int
    pieces_per_anchor: int = SEGMENTS_PER_ANCHOR


def mark_repeated_spans(documents: DataFrame, method: WindowSearch) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``spans`` (unmerged symbol ranges covered by repeated windows) for every row.

    Rows with a null id are excluded from matching and have no spans.
    """
    if method.window < 1:
        raise ValueError("A window needs at least one symbol.")
    texts = select_id_and_text(documents).withColumn("text_hash", F.hash("text"))
    full_texts = texts.filter(col("doc_id").isNotNull()).withColumns(
        {"start": lit(0), "copies": lit(1).cast("long")}
    )
    with ScratchTables() as scratch:
        repeated = _find_repeated_runs(
            full_texts, method, method.grams, scratch
        ).filter(~col("leading"))
        span = struct(
            col("first").alias("start"), (col("last") + method.window).alias("end")
        )
        spans = materialize(
            repeated.groupBy(_DOCUMENT_KEY).agg(collect_list(span).alias("spans"))
        )
    return texts.join(spans, _DOCUMENT_KEY, "left").select("doc_id", "text", "spans")


def _find_repeated_runs(
    texts: DataFrame,
    method: WindowSearch,
    ngram_sizes: Sequence[int],
    scratch: ScratchTables,
) -> DataFrame:
    """Return runs of repeated windows: the text's ``LOCATION_COLUMNS``, ``first`` and ``last`` offsets, and ``leading``."""
    segments = _find_candidate_segments(texts, method, ngram_sizes[0], scratch)
    location = struct(*_DOCUMENT_KEY, (col("start") + col("skip")).alias("start"))
    deduped = scratch.keep(
        segments.groupBy("anchor", "digest", "text").agg(
            F.sum("copies").alias("copies"), F.min(location).alias("place")
        )
    )
    shard_rows = deduped.select("anchor", "text", "copies", "place.*")

    hot_anchors = (
        deduped.groupBy("anchor")
        .count()
        .filter(col("count") > method.pieces_per_anchor)
        .select("anchor")
    )
    if (
        len(ngram_sizes) > 1
        and not (hot_anchors := scratch.keep(hot_anchors)).isEmpty()
    ):
        skewed_segments = scratch.keep(
            shard_rows.join(hot_anchors, "anchor", "left_semi").drop("anchor")
        )
        matches = _search_shards(
            shard_rows.join(hot_anchors, "anchor", "left_anti"), method
        )
        matches = matches.unionByName(
            _find_repeated_runs(skewed_segments, method, ngram_sizes[1:], scratch)
        )
    else:
        matches = _search_shards(shard_rows, method)

    matches_by_digest = deduped.select("digest", "place", "place.*").join(
        scratch.keep(matches), LOCATION_COLUMNS
    )
    shift = location["start"] - col("place.start")
    return segments.join(matches_by_digest.drop(*LOCATION_COLUMNS), "digest").select(
        *LOCATION_COLUMNS,
        (col("first") + shift).alias("first"),
        (col("last") + shift).alias("last"),
        (col("leading") & (location == col("place"))).alias("leading"),
    )


def _find_candidate_segments(
    texts: DataFrame, method: WindowSearch, gram: int, scratch: ScratchTables
) -> DataFrame:
    """Return segments that may contain duplicates. Each starts ``skip`` symbols into the text at ``LOCATION_COLUMNS``."""
    bounds_schema = f"{_LOCATION_SCHEMA}, anchor LONG, skip INT, byte_start INT, byte_count INT, recurs BOOLEAN"
    bounds = scratch.keep(
        map_blocks(
            texts,
            partial(_split_into_segments, method=method, gram=gram),
            bounds_schema,
            _ANCHOR_BLOCK_BYTES,
        )
    )
    shared_anchors = (
        bounds.groupBy("anchor")
        .agg(((count("*") > 1) | bool_or("recurs")).alias("shared"))
        .filter("shared")
    )
    bounds_agg = collect_set(
        struct("anchor", "skip", "byte_start", "byte_count")
    ).alias("cuts")
    candidates = scratch.keep(
        lookup(bounds, shared_anchors, ["anchor"], "left_semi")
        .groupBy(LOCATION_COLUMNS)
        .agg(bounds_agg)
    )
    scratch.release(bounds)
    segment_schema = f"{_LOCATION_SCHEMA}, copies LONG, anchor LONG, skip INT, digest BINARY, text BINARY"
    return scratch.keep(
        map_blocks(
            texts.join(candidates, LOCATION_COLUMNS),
            _extract_segments,
            segment_schema,
            _ANCHOR_BLOCK_BYTES,
        )
    )


def _split_into_segments(
    block: pa.RecordBatch, method: WindowSearch, gram: int
) -> Columns:
    """Compute segment boundaries. ``recurs`` flags segments that may contain duplicates even if their anchor is unique."""
    texts = Texts.from_arrow(block["text"])
    symbols = method.symbols(texts)
    ngrams_per_window = method.window - gram + 1
    hashes = ngram_hashes(symbols.values, gram)
    anchors = sliding_minima(hashes, ngrams_per_window)

    starts = np.union1d(
        find_runs(anchors)[0], symbols.offsets[symbols.offsets < len(anchors)]
    )
    rows = segment_ids_at(symbols.offsets, starts)
    ends = np.minimum(
        np.append(starts[1:], len(anchors)),
        symbols.offsets[rows + 1] - method.window + 1,
    )
    # Periodic text can have the same anchor indefinitely, so split long runs.
    split_counts = -(-np.maximum(ends - starts, 0) // ngrams_per_window)
    rows, ends = np.repeat(rows, split_counts), np.repeat(ends, split_counts)
    starts = np.repeat(starts, split_counts) + ngrams_per_window * concat_ranges(
        0, split_counts
    )
    ends = np.minimum(ends, starts + ngrams_per_window)

    byte_starts, byte_ends = symbols.byte_ranges(starts, ends - 1 + method.window)
    return {name: block[name].take(rows) for name in LOCATION_COLUMNS} | {
        "anchor": anchors[starts].view(np.int64),
        "skip": starts - symbols.offsets[rows],
        "byte_start": byte_starts - texts.offsets[rows],
        "byte_count": byte_ends - byte_starts,
        "recurs": (block["copies"].to_numpy()[rows] > 1)
        | _may_be_periodic(hashes, starts, ends),
    }


def _may_be_periodic(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Flag segments in which two of the windows starting in ``start:end`` may be identical.

    Every window in a segment contains the last window's first n-gram. If two windows are identical, that
    n-gram repeats at an offset equal to the distance between them.
    """
    lag_counts = ends - 1 - starts
    matches = np.flatnonzero(
        hashes[concat_ranges(ends, lag_counts)]
        == np.repeat(hashes[ends - 1], lag_counts)
    )
    return (
        np.bincount(
            segment_ids_at(sizes_to_offsets(lag_counts), matches), minlength=len(starts)
        )
        > 0
    )


def _extract_segments(block: pa.RecordBatch) -> Columns:
    texts = Texts.from_arrow(block["text"])
    rows, anchors, symbol_offsets, byte_starts, byte_counts = flatten_span_lists(
        block["cuts"]
    )
    # Adjacent segments overlap, so keeping them together improves compression.
    order = np.argsort(starts := texts.offsets[rows] + byte_starts)
    segments = [
        texts.data[start : start + size]
        for start, size in zip(starts[order].tolist(), byte_counts[order].tolist())
    ]
    return {name: block[name].take(rows) for name in (*LOCATION_COLUMNS, "copies")} | {
        "anchor": anchors[order],
        "skip": symbol_offsets[order],
        "digest": list(map(xxh3_128_digest, segments)),
        "text": segments,
    }


def _search_shards(shard_rows: DataFrame, method: WindowSearch) -> DataFrame:
    def search_shard(shard: pa.RecordBatch) -> Columns:
        shard = shard.sort_by([(name, "ascending") for name in LOCATION_COLUMNS])
        segment_idx, positions, is_first = method.search(
            Texts.from_arrow(shard["text"]), shard["copies"].to_numpy()
        )
        run_starts, run_lengths = find_runs(
            segment_idx, positions - np.arange(len(positions)), is_first
        )
        first_positions = (
            shard["start"].to_numpy()[segment_idx[run_starts]] + positions[run_starts]
        )
        matches = {
            "first": first_positions,
            "last": first_positions + run_lengths - 1,
            "leading": is_first[run_starts],
        }
        return {
            name: shard[name].take(segment_idx[run_starts]) for name in LOCATION_COLUMNS
        } | matches

    match_schema = f"{_LOCATION_SCHEMA}, first INT, last INT, leading BOOLEAN"
    return map_groups(
        shard_rows, "anchor", search_shard, match_schema, method.shard_bytes
    )
