"""Multiprobe cross-polytope locality-sensitive hashing (LSH; Andoni et al., 2015).

Each hash applies a pseudo-random rotation (three rounds of sign flips and a fast Hadamard
transform) to a unit vector and returns the nearest signed axis. A bucket id concatenates one or
more such hashes. The last may use fewer axes, so the bucket count can be any power of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_ROTATION_ROUNDS = 3


class CrossPolytopeTables:
    """A set of ``tables`` independent LSH functions, each with at least ``min_buckets`` buckets."""

    def __init__(
        self, dimension: int, tables: int, min_buckets: int, seed: int = 42
    ) -> None:
        self.tables = tables
        self._padded = 1 << (dimension - 1).bit_length()
        self._axes, self.buckets = [self._padded], 2 * self._padded
        while self.buckets < min_buckets:
            required_vertices = 1 << (-(-min_buckets // self.buckets) - 1).bit_length()
            self._axes.append(min(self._padded, required_vertices // 2))
            self.buckets *= 2 * self._axes[-1]
        shape = (tables, len(self._axes), _ROTATION_ROUNDS, self._padded, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probes(
        self, vectors: np.ndarray, n_probes: int, tables: range | None = None
    ) -> np.ndarray:
        """Return the top ``n_probes`` bucket ids as an array of shape (vector, table, probe).

        The first probe is the vector's own bucket. Bucket ids are global across all tables, even
        when only a subset of ``tables`` is requested. Vertices are ranked by the gap between the
        vector's projection onto them and its maximum projection, smallest first.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        normalised = np.zeros((self._padded, len(vectors)), np.float32)
        normalised[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        table_probes = []
        for table in tables or range(self.tables):
            costs = np.zeros((len(vectors), 1))
            buckets = np.full((len(vectors), 1), table)
            for projections in self._projections(normalised, table):
                gaps = projections.max(axis=1, keepdims=True) - projections
                vertex_costs, vertices = _select_lowest_costs(gaps**2, n_probes)
                combined = costs[:, :, None] + vertex_costs[:, None, :]
                costs, indices = _select_lowest_costs(
                    combined.reshape(len(vectors), -1), n_probes
                )
                combined = (
                    buckets[:, :, None] * projections.shape[1] + vertices[:, None, :]
                )
                buckets = np.take_along_axis(
                    combined.reshape(len(vectors), -1), indices, axis=1
                )
            table_probes.append(buckets)
        return np.stack(table_probes, axis=1)

    def _projections(
        self, unit_vectors: np.ndarray, table: int
    ) -> Iterator[np.ndarray]:
        """Yield the rotated vectors' projections onto the signed axes of each hash in a table."""
        for n_axes, signs_by_round in zip(self._axes, self._signs[table]):
            rotated = unit_vectors
            for signs in signs_by_round:
                rotated = hadamard_transform(rotated * signs)
            yield np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    result, stride = columns * len(columns) ** -0.5, 1
    while stride < len(columns):
        pairs = result.reshape(-1, 2, stride, columns.shape[1])
        result = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride *= 2
    return result.reshape(columns.shape)


def _select_lowest_costs(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if k == 1:
        indices = costs.argmin(axis=1, keepdims=True)
    else:
        indices = np.argsort(costs, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(costs, indices, axis=1), indices
