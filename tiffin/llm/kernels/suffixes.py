"""Suffix array and longest common prefix (LCP) array construction."""

import numpy as np

from tiffin.llm.kernels.arrays import sizes_to_offsets, concat_ranges, find_runs


def two_stage_sort(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of a non-empty byte array by at least their first ``depth`` bytes.

    Uses the two-stage sort of Itoh and Tanaka (1999). Only S-type suffixes (those smaller than their
    successors) are sorted directly; they fill the end of their first byte's bucket. Every other suffix
    sorts after its successor, so its position is induced in one scan over the buckets.
    """
    run_starts, run_sizes = find_runs(data)
    is_s_type = np.repeat(
        np.append(data[run_starts[:-1]] < data[run_starts[1:]], False), run_sizes
    )
    s_suffixes = _direct_sort(data, np.flatnonzero(is_s_type), depth)
    has_l_predecessor = np.append(False, ~is_s_type)

    bucket_offsets = sizes_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    suffix_array = np.empty(len(data), np.int64)
    next_free = bucket_offsets[:-1].copy()
    suffix_array[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes

    def induce_from(suffixes: np.ndarray) -> None:
        induced = suffixes.compress(has_l_predecessor[suffixes]) - 1
        if not len(induced):
            return
        first_bytes = data[induced]
        bucket_counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(next_free, bucket_counts)] = induced[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += bucket_counts

    induce_from(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_end := next_free[byte]):
            induce_from(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce_from(suffix_array[scan_start : bucket_offsets[byte + 1]])
    return suffix_array


def _direct_sort(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, breaking ties by descending position so shorter ones come first.

    A fast presort on the leading bytes, packed into integers, leaves the strings nearly ordered for the merge sort.
    """
    position_bits = len(data).bit_length()
    key_bytes = min(depth, (64 - position_bits) // 8)
    position_mask = np.uint64((1 << position_bits) - 1)
    padded = np.pad(data, (0, depth + 8))
    keys = (
        np.ndarray(len(data), ">u8", padded, strides=(1,))[suffixes]
        >> 64 - 8 * key_bytes
    )
    suffixes = (
        ~np.sort(keys << position_bits | ~suffixes.view(np.uint64) & position_mask)
        & position_mask
    ).view(np.int64)
    prefixes = np.ndarray(len(data), f"V{depth}", padded, strides=(1,))[suffixes]
    return suffixes[np.argsort(prefixes, kind="stable")]


def doubling_sort(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of small non-negative integers that ends in a unique sentinel.

    Uses prefix doubling: each round doubles the compared length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = sizes_to_offsets(np.bincount(symbols))[symbols]
    bits, step = size.bit_length(), 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] << bits | ranks.take(suffixes + step, mode="clip")
        if 3 * bits < 64:
            # Sorting keys packed with their suffix positions is several times faster than argsort.
            packed = np.sort(keys << bits | suffixes)
            keys = packed >> bits
            suffixes = packed & (1 << bits) - 1
        else:
            key_order = np.argsort(keys)
            keys = keys[key_order]
            suffixes = suffixes[key_order]
        starts, sizes = find_runs(keys)
        suffix_array[tied] = suffixes
        ranks[suffixes] = np.repeat(tied[starts], sizes)
        tied = tied[concat_ranges(starts[sizes > 1], sizes[sizes > 1])]
        step *= 2
    return suffix_array


def compute_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Compute each suffix array row's common prefix length with the previous row, capped at ``limit``.

    If two adjacent suffixes start with the same symbol and their successors are also adjacent, their LCP is one
    more than their successors'. Only the pair at the end of each such chain is compared, eight bytes at a time.
    """
    size = len(symbols)
    previous_suffix = np.empty(size, np.int64)
    previous_suffix[suffix_array] = np.append(size, suffix_array[:-1])
    is_chained = (np.diff(previous_suffix) == 1) & (
        symbols[:-1] == symbols.take(previous_suffix[:-1], mode="clip")
    )
    chain_ends = np.flatnonzero(np.append(~is_chained, True))

    match_ends = chain_ends.copy()
    active = np.arange(len(chain_ends))
    positions = chain_ends
    previous_positions = previous_suffix[chain_ends]
    step = 8 // symbols.itemsize
    chunks = np.ndarray(
        size + limit + 1,
        "<u8",
        np.pad(symbols, (0, limit + step)),
        strides=(symbols.itemsize,),
    ).copy()
    for _ in range(0, limit, step):
        difference = chunks[positions] ^ chunks[previous_positions]
        equal_bits = np.bitwise_count(~difference & difference - 1)
        match_ends[active] = positions + equal_bits // (8 * symbols.itemsize)
        matched = np.flatnonzero(equal_bits == 64)
        if not len(matched):
            break
        active = active[matched]
        positions = positions[matched] + step
        previous_positions = previous_positions[matched] + step
    # Clamp each match to the end of the shorter suffix so padding is not counted.
    match_ends = np.minimum(
        match_ends, size - np.maximum(previous_suffix[chain_ends] - chain_ends, 0)
    )
    lengths = np.repeat(match_ends, np.diff(chain_ends, prepend=-1)) - np.arange(size)
    return np.minimum(lengths, limit).astype(np.min_scalar_type(limit))[suffix_array]
