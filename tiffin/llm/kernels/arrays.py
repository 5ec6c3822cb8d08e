"""Hashing, grouping and ragged-array helpers.

A ragged array is a flat array with ``offsets``: segment ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

LOW_32_MASK = (1 << 32) - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element of a ragged array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the ID of the segment containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment; empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements that are equal on all keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    starts, counts = find_runs(values)
    return values[starts], counts


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each row and return them in ascending order."""
    starts = np.sort(rows << 32 | starts)
    ends = np.sort(rows << 32 | ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.concatenate((starts[:1], starts[gaps + 1]))
    ends = np.concatenate((ends[gaps], ends[-1:]))
    return starts >> 32, starts & LOW_32_MASK, ends & LOW_32_MASK


def ngram_hashes(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` consecutive symbols."""
    hashes = symbols.astype(np.uint64)
    for step in _doubling_steps(ngram_size):
        combined = hashes[:-step] * (mix64(np.full(1, step, np.uint64)) | 1)
        combined += hashes[step:]
        hashes = combined
    return mix64(hashes)


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(window_size: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``window_size`` by repeatedly combining it with a shifted copy."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        yield step
        width += step
