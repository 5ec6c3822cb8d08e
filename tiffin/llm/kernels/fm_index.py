"""A word-level FM-index for one shard. All operations are vectorised over arrays of queries.

A *row* is an index into the suffix array, and the occurrences of a phrase are the rows ``low:high``.
"""

import numpy as np

from tiffin.llm.kernels.arrays import sizes_to_offsets, segment_ids, find_runs
from tiffin.llm.kernels.suffixes import compute_lcp_array, doubling_sort

END, SEPARATOR, FIRST_WORD = 0, 1, 2

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


def shard_symbols(
    word_ids: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one symbol sequence, with a separator after each text, and their offsets in it."""
    offsets = sizes_to_offsets(word_counts + 1)
    symbols = np.full(offsets[-1] + 1, SEPARATOR, np.int32)
    symbols[np.arange(len(word_ids)) + segment_ids(word_counts)] = word_ids + FIRST_WORD
    symbols[-1] = END
    return symbols, offsets


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & _LOW_BIT_MASKS[positions & 63]
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 != 0


class WaveletTree:
    """A wavelet tree in wavelet matrix layout: one bit vector per level, with all left children before right children."""

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        symbols = symbols.astype(np.min_scalar_type(len(counts) - 1))
        self._levels: list[tuple[int, BitVector, int]] = []
        for level in reversed(range((len(counts) - 1).bit_length())):
            is_right = symbols & (1 << level) != 0
            left_symbols = symbols.compress(~is_right)
            self._levels.append((1 << level, BitVector(is_right), len(left_symbols)))
            symbols = np.concatenate((left_symbols, symbols.compress(is_right)))
        leaf_starts, _ = find_runs(symbols)
        self._leaf_shift = sizes_to_offsets(counts)
        self._leaf_shift[symbols[leaf_starts]] -= leaf_starts

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position, plus all occurrences of smaller symbols."""
        for mask, bits, num_zeros in self._levels:
            ones = bits.rank(positions)
            positions = np.where(symbols & mask, num_zeros + ones, positions - ones)
        return positions + self._leaf_shift[symbols]

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return the ``sorted_rank`` of the symbol at each position (the LF mapping)."""
        symbols = np.zeros_like(positions)
        for mask, bits, num_zeros in self._levels:
            ones = bits.rank(positions)
            is_right = bits.at(positions)
            positions = np.where(is_right, num_zeros + ones, positions - ones)
            symbols += is_right * mask
        return positions + self._leaf_shift[symbols]


class PhraseIndex:
    """An FM-index for phrase search, with the suffix array sampled at every ``sample_rate``-th text position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        suffix_array = doubling_sort(symbols)
        is_sampled = suffix_array % sample_rate == 0
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._size = len(suffix_array)

    def search(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Find the row interval ``low:high`` of each phrase ``words[start:end]`` by backward search.

        Values below ``FIRST_WORD`` denote words missing from the shard's vocabulary.
        """
        rows = np.repeat([[0], [self._size]], len(starts), axis=1)
        active = np.flatnonzero(starts < ends)
        match_length = 0
        while len(active):
            match_length += 1
            symbols = words[ends[active] - match_length]
            rows[:, active] = self._preceding.sorted_rank(symbols, rows[:, active]) * (
                symbols >= FIRST_WORD
            )
            active = active[
                (rows[0, active] < rows[1, active])
                & (starts[active] < ends[active] - match_length)
            ]
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_place(rows[~is_sampled])
            steps = steps + 1
        return positions


class MatchIndex:
    """Computes matching statistics (Ohlebusch et al., 2010) for texts of up to ``longest`` words.

    Instead of the suffix array, it stores the longest common prefix (LCP) array as the leaves of a range-minimum tree.
    """

    def __init__(self, symbols: np.ndarray, longest: int):
        suffix_array = doubling_sort(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._size = len(suffix_array)
        self._first_leaf = 1 << self._size.bit_length()
        levels = [
            np.pad(
                compute_lcp_array(symbols, suffix_array, longest),
                (0, self._first_leaf - self._size),
            )
        ]
        while len(levels[0]) > 1:
            levels.insert(0, np.minimum(levels[0][::2], levels[0][1::2]))
        self._minima = np.concatenate((levels[0], *levels))

    def matching_statistics(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        min_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute matching statistics for all texts ``words[start:end]`` in one batched backward search.

        For each position, return the length and first row of the longest phrase that starts there
        and occurs at least as often as its text's entry in ``min_counts``.
        """
        lengths, first_rows = np.zeros((2, len(words)), np.int64)
        rows = np.repeat([[0], [self._size]], len(starts), axis=1)
        positions = ends - 1
        match_lengths = np.zeros(len(starts), np.int64)
        while len(active := np.flatnonzero(positions >= starts)):
            positions = positions[active]
            match_lengths = match_lengths[active]
            starts = starts[active]
            min_counts = min_counts[active]
            rows = rows.take(active, axis=1)
            extended = self._preceding.sorted_rank(words[positions], rows)
            can_extend = extended[1] - extended[0] >= min_counts
            must_shorten = ~can_extend & (match_lengths > 0)
            rows = np.where(can_extend, extended, rows)
            match_lengths = match_lengths + can_extend
            rows[:, must_shorten], match_lengths[must_shorten] = self._shorten(
                rows[:, must_shorten]
            )
            lengths[positions], first_rows[positions] = match_lengths, rows[0]
            positions = positions - ~must_shorten
        return lengths, first_rows

    def phrase_numbers(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Return a phrase ID per row; IDs are equal if and only if the rows share their first ``length`` words."""
        return BitVector(self._minima[self._first_leaf :] < length).rank(rows + 1)

    def _shorten(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row interval and length of each phrase's longest prefix that occurs more often than the phrase."""
        lengths = self._minima[self._first_leaf + rows].max(axis=0)
        parent_intervals = np.repeat([[0], [self._size]], len(lengths), axis=1)
        non_empty = lengths > 0
        for side, direction in enumerate((-1, 1)):
            parent_intervals[side, non_empty] = self._nearest_below(
                rows[side, non_empty], lengths[non_empty], direction
            )
        return parent_intervals, lengths

    def _nearest_below(
        self, rows: np.ndarray, bounds: np.ndarray, direction: int
    ) -> np.ndarray:
        """Search from each row (inclusive) in ``direction`` for the first row whose LCP value is below its bound."""
        nodes = rows + self._first_leaf
        near_child = int(direction < 0)
        active = np.arange(len(nodes))
        while len(active := active[self._minima[nodes[active]] >= bounds[active]]):
            adjacent = nodes[active] + direction
            nodes[active] = adjacent >> (adjacent & 1 == near_child)
        active = np.arange(len(nodes))
        while len(active := active[nodes[active] < self._first_leaf]):
            children = 2 * nodes[active] + near_child
            nodes[active] = children + direction * (
                self._minima[children] >= bounds[active]
            )
        return nodes - self._first_leaf
