"""Weighted shingles, ProbMinHash signatures (Ertl, 2020) and exact probability Jaccard similarity.

For weights ``x`` and ``y``, the similarity is the sum, over the shared shingles ``i``, of
``1 / sum_j max(x_j / x_i, y_j / y_i)``. It equals the standard Jaccard similarity when no shingle repeats.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tiffin.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    LOW_32_MASK,
    ngram_hashes,
    segment_sums,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    tally,
)
from tiffin.llm.kernels.texts import NOT_SPACE, Texts

# Shingle hashes are truncated so the text's index within its block fits in the same 64-bit key.
_HASH_BITS = 48
_MAX_BURST_LENGTH = 64
_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Shingles:
    """Each text's distinct shingles, sorted by ascending hash and weighted by occurrence count."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> Self:
        """Build ``size``-word shingles, splitting on whitespace and lowercasing A-Z. A shorter text yields one shingle."""
        words = Texts.from_arrow(texts).lower().words(NOT_SPACE)
        padded_counts = np.maximum(words.counts(), size)
        starts = sizes_to_offsets(padded_counts)[:-1]
        shingle_counts = padded_counts - size + 1
        padded = np.zeros(padded_counts.sum(), np.uint64)
        padded[concat_ranges(starts, words.counts())] = words.hashes()
        hashes = (
            ngram_hashes(padded, size)[concat_ranges(starts, shingle_counts)]
            >> 64 - _HASH_BITS
        )
        keys, weights = tally(
            segment_ids(shingle_counts).view(np.uint64) << _HASH_BITS | hashes
        )
        offsets = np.searchsorted(
            keys >> _HASH_BITS, np.arange(len(texts) + 1, dtype=np.uint64)
        )
        return cls(keys & (1 << _HASH_BITS) - 1, weights, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, text_indices: np.ndarray) -> "Shingles":
        sizes = self.offsets[text_indices + 1] - self.offsets[text_indices]
        shingle_indices = concat_ranges(self.offsets[text_indices], sizes)
        return Shingles(
            self.hashes[shingle_indices],
            self.weights[shingle_indices],
            sizes_to_offsets(sizes),
        )

    def texts(self) -> np.ndarray:
        """Return the text index of each shingle."""
        return segment_ids(np.diff(self.offsets))

    def shares(self) -> np.ndarray:
        """Return the shingle weights, normalized to sum to one per text."""
        return self.weights / segment_sums(self.weights, self.offsets)[self.texts()]


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute one signature per text. Two texts match in a register with probability equal to their similarity.

    Each shingle seeds a Poisson process whose rate is its weight. Every arrival is assigned to a random register,
    which stores the shingle with the earliest arrival. Sampling stops for a shingle once its latest arrival is
    later than those in all registers, so most shingles of a long text need only one draw.
    """
    # Pack the arrival time's float bits into the upper 32 bits so the integer minimum is the earliest arrival.
    registers = np.full(len(shingles) * num_registers, np.iinfo(np.uint64).max)
    seeds = mix64(shingles.hashes)
    text_indices = shingles.texts()
    inverse_weights = (1 / shingles.weights).astype(np.float32)
    elapsed = np.zeros(len(seeds), np.float32)
    num_draws = 0
    while len(seeds):
        burst_length = min(max(1, num_draws // 2), _MAX_BURST_LENGTH)
        random_bits = mix64(
            seeds
            + np.arange(num_draws + 1, num_draws + burst_length + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_RATIO_64
        )
        interarrival_times = -np.log(
            ((random_bits >> 32) + 1).astype(np.float32) * np.float32(2**-32)
        )
        unit_times = elapsed + np.cumsum(interarrival_times, axis=0)
        arrivals = (
            np.abs(unit_times * inverse_weights).view(np.uint32).astype(np.uint64) << 32
            | seeds & LOW_32_MASK
        )
        register_indices = text_indices * num_registers + (
            (random_bits & LOW_32_MASK) * num_registers >> 32
        ).view(np.int64)
        np.minimum.at(registers, register_indices.ravel(), arrivals.ravel())

        active = np.flatnonzero(
            arrivals[-1]
            < registers.reshape(-1, num_registers).max(axis=1)[text_indices]
        )
        seeds = seeds[active]
        text_indices = text_indices[active]
        inverse_weights = inverse_weights[active]
        elapsed = unit_times[-1][active]
        num_draws += burst_length
    return (registers & LOW_32_MASK).reshape(-1, num_registers)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute an LSH key for each band of each signature, salted by register index so keys differ across bands."""
    salted_hashes = mix64(
        signatures | np.arange(signatures.shape[1], dtype=np.uint64) << 32
    )
    return (
        salted_hashes.reshape(len(salted_hashes), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def similarity(shingles: Shingles, left_index: int, right_index: int) -> float:
    """Compute the exact similarity of two texts. Sorting shingles by ``x / y`` reduces the inner sums to prefix sums."""
    left, right = (
        slice(*shingles.offsets[index : index + 2])
        for index in (left_index, right_index)
    )
    positions = np.searchsorted(shingles.hashes[right], shingles.hashes[left])
    is_shared = (
        shingles.hashes[right].take(positions, mode="clip") == shingles.hashes[left]
    )
    x = shingles.weights[left][is_shared]
    y = shingles.weights[right][positions[is_shared]]
    ratio_order = np.argsort(x / y, kind="stable")
    x, y = x[ratio_order], y[ratio_order]
    y_prefix_sums = shingles.weights[right].sum() - y.sum() + np.cumsum(y)
    x_suffix_sums = shingles.weights[left].sum() - np.cumsum(x)
    return float(np.sum(1 / (y_prefix_sums / y + x_suffix_sums / x)))


def similarity_bounds(left: Shingles, right: Shingles) -> np.ndarray:
    """Compute a similarity upper bound for every pair of left and right texts, exact when no shingle repeats.

    Treating all shared shingles as one can only increase the similarity. If they make up fractions ``s`` and ``t``
    of the two texts' weights, the bound is ``1 / (1 / s + 1 / t - 1)``. Matrix products give those fractions.
    """
    shared_hashes = np.intersect1d(
        tally(left.hashes)[0], tally(right.hashes)[0], assume_unique=True
    )
    left_matrix = _ShingleWeightMatrix(left, shared_hashes)
    right_matrix = _ShingleWeightMatrix(right, shared_hashes)
    s, t = np.zeros((2, len(left), len(right)))
    for start in range(0, len(shared_hashes), _COLUMNS_PER_PRODUCT):
        end = min(start + _COLUMNS_PER_PRODUCT, len(shared_hashes))
        x = left_matrix.dense(start, end)
        y = right_matrix.dense(start, end)
        s += x @ np.sign(y).T
        t += np.sign(x) @ y.T
    return np.divide(s * t, s + t - s * t, out=np.zeros_like(s), where=s > 0)


class _ShingleWeightMatrix:
    """A sparse matrix of normalized shingle weights, with one row per text and one column per hash in ``chosen``."""

    def __init__(self, shingles: Shingles, chosen: np.ndarray):
        columns = np.searchsorted(chosen, shingles.hashes)
        matched = np.flatnonzero(
            np.append(chosen, np.uint64(1 << _HASH_BITS))[columns] == shingles.hashes
        )
        matched = matched[np.argsort(columns[matched], kind="stable")]
        self._rows = shingles.texts()[matched]
        self._columns = columns[matched]
        self._shares = shingles.shares()[matched]
        self._height = len(shingles)

    def dense(self, start: int, end: int) -> np.ndarray:
        entries = slice(*np.searchsorted(self._columns, (start, end)))
        matrix = np.zeros((self._height, end - start))
        matrix[self._rows[entries], self._columns[entries] - start] = self._shares[
            entries
        ]
        return matrix
