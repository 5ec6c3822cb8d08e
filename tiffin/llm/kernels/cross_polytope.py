"""Multiprobe cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

import numpy as np

from tiffin.llm.kernels.arrays import segment_ids, concat_ranges

_ROTATION_ROUNDS = 3
_MIN_WIDTH = 16
_TRIAL_PAIRS = 256


class CrossPolytopeTables:
    """``tables`` independent hash functions with ``2 ** bits`` buckets each; bucket IDs are unique across tables.

    A vector is rotated by three rounds of random sign flips and a Hadamard transform, then hashed to the nearest
    signed axis. Each table concatenates several such hashes; the last polytope uses only as many axes as needed.
    """

    def __init__(self, dimensions: int, tables: int, least_bits: int, seed: int):
        self.dimensions = dimensions
        self.tables = tables
        self._seed = seed
        self._width = max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        self.bits = max(least_bits, self._width.bit_length())
        full_polytopes, remaining_bits = divmod(self.bits, self._width.bit_length())
        self._axes = [self._width] * full_polytopes + (
            [1 << remaining_bits - 1] if remaining_bits else []
        )
        shape = (len(self._axes), _ROTATION_ROUNDS, self._width, 1, tables)
        self._signs = np.random.default_rng(seed).choice(
            np.array([-1, 1], np.float32), shape
        )

    def buckets(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the ``num_probes`` buckets most likely to hold neighbours, per vector and table, its own bucket first."""
        directions = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        columns = np.pad(directions.T, ((0, self._width - self.dimensions), (0, 0)))[
            :, :, None
        ]
        buckets = np.broadcast_to(
            np.arange(self.tables)[:, None], (len(vectors), self.tables, 1)
        )
        bucket_scores = np.zeros(buckets.shape, np.float32)
        for num_axes, rotation_signs in zip(self._axes, self._signs):
            rotated = columns
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs)
            # Weight each polytope by its size: a neighbour's coordinate on its own axis is the maximum of 2 * num_axes values.
            projections = (
                np.moveaxis(
                    np.concatenate((rotated[:num_axes], -rotated[:num_axes])), 0, -1
                )
                * np.log(2 * num_axes) ** 0.5
            )
            vertices, vertex_scores = _top_k(projections, num_probes)
            # Prune candidates: the combination of the i-th and j-th best is outranked by i * j - 1 others.
            pair_counts = np.minimum(
                num_probes // np.arange(1, buckets.shape[-1] + 1), vertices.shape[-1]
            )
            bucket_indices = segment_ids(pair_counts)
            vertex_indices = concat_ranges(0, pair_counts)
            top_indices, bucket_scores = _top_k(
                bucket_scores[..., bucket_indices] + vertex_scores[..., vertex_indices],
                num_probes,
            )
            buckets = np.take_along_axis(
                buckets[..., bucket_indices] * 2 * num_axes
                + vertices[..., vertex_indices],
                top_indices,
                -1,
            )
        return buckets

    def probes_for(
        self, cosines: np.ndarray, recall: float, max_probes: int
    ) -> np.ndarray:
        """Estimate the probes per table needed to reach ``recall`` at each cosine similarity.

        The estimate uses random pairs, so it is data-independent. Returns 0 where ``max_probes`` is insufficient.
        """
        rng = np.random.default_rng(self._seed + 1)
        queries, orthogonal = (
            _l2_normalize(rng.standard_normal((_TRIAL_PAIRS, self.dimensions)))
            for _ in range(2)
        )
        orthogonal = _l2_normalize(
            orthogonal - queries * np.sum(queries * orthogonal, axis=1, keepdims=True)
        )
        probed_buckets = self.buckets(queries, max_probes)
        probe_counts = []
        for cosine in cosines:
            neighbour_buckets = self.buckets(
                cosine * queries + np.sqrt(1 - cosine**2) * orthogonal
            )
            miss_rates = (
                1 - np.cumsum(np.mean(probed_buckets == neighbour_buckets, axis=(0, 1)))
            ) ** self.tables
            probe_counts.append(
                np.argmax(miss_rates <= 1 - recall) + 1
                if miss_rates[-1] <= 1 - recall
                else 0
            )
        return np.array(probe_counts)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    shape, num_blocks = values.shape, 1
    while num_blocks < shape[0]:
        upper, lower = np.moveaxis(values.reshape(num_blocks, 2, -1), 1, 0)
        values = np.stack((upper + lower, upper - lower), axis=1)
        num_blocks = 2 * num_blocks
    return values.reshape(shape) * shape[0] ** -0.5


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` largest elements along the last axis, in descending order."""
    indices = (
        values.argmax(axis=-1, keepdims=True)
        if k == 1
        else np.argsort(-values, kind="stable")[..., :k]
    )
    return indices, np.take_along_axis(values, indices, -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )
