"""Regression tree nodes: bootstrap sampling, histogram aggregation and split finding."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import repeat
from math import exp, factorial, prod
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit the rows, nodes and bin combinations aggregated at once so that they fit in the CPU cache.
_ROWS_PER_BATCH = 65_536
_NODES_AT_ONCE = 128
_MAX_JOINT_CELLS = 4096
# Maps 16 random bits to a row's bootstrap weight, which is Poisson distributed with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([exp(-1) / factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


class Branch(NamedTuple):
    """The rows of a tree's bootstrap sample that follow ``path``: steps of (feature, bin, above).

    ``sample`` is the bootstrap seed, an odd number. The root is ``node`` 1, with children 2 and 3.
    """

    path: tuple[tuple[int, int, bool], ...]
    tree: int
    sample: int
    node: int = 1

    def child(self, feature: int, split_bin: int, above: bool) -> Branch:
        path = (*self.path, (feature, split_bin, above))
        return self._replace(path=path, node=2 * self.node + above)


class Splitter:
    """Histogram-based split finder, given each feature's upper bin ``edges`` and split constraints.

    A histogram has one cell per bin of each feature, holding the row count (real part) and the
    target sum (imaginary part). A final cell holds the sum of squared targets.
    """

    def __init__(
        self, edges: np.ndarray, max_depth: int, min_leaf_rows: int, min_gain: float
    ):
        self.edges, self.max_depth = edges, max_depth
        self.min_leaf_rows = min_leaf_rows
        self.min_gain = min_gain
        self._widths = (1 + (edges[:, :-1] != np.inf).sum(axis=1)).tolist()
        self._starts = np.cumsum([0, *self._widths])
        self._features = np.arange(len(edges)).repeat(self._widths)
        self._bins = np.concatenate([np.arange(width) for width in self._widths])
        self.cells = len(self._bins) + 1

    def histograms(
        self,
        seeds: Sequence[int],
        columns: np.ndarray,
        targets: np.ndarray,
        hashes: np.ndarray,
    ) -> np.ndarray:
        """Build one histogram per bootstrap seed over the same rows, whose bins are in ``columns``.

        Large batches use joint histograms, so that one addition covers several features.
        """
        sums = np.zeros((len(seeds), self.cells), complex)
        for start in range(0, len(targets), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            feature_groups = list(self._combined(columns[:, batch]))
            row_stats = 1 + 1j * targets[batch]
            squares = targets[batch] ** 2
            for histogram, seed in zip(sums, seeds):
                weights = compute_bootstrap_weights(seed, hashes[batch]).astype(float)
                weighted_stats = row_stats * weights
                histogram[-1] += (squares * weights).sum()
                for offset, shape, codes in feature_groups:
                    if len(shape) == 1:
                        np.add.at(histogram[offset:], codes, weighted_stats)
                        continue
                    joint = np.zeros(prod(shape), complex)
                    np.add.at(joint, codes, weighted_stats)
                    for width in shape:
                        by_bin = joint.reshape(width, -1)
                        histogram[offset : offset + width] += by_bin.sum(axis=1)
                        offset, joint = offset + width, by_bin.sum(axis=0)
        return sums

    def split(
        self, branch: Branch, histogram: np.ndarray
    ) -> tuple[tuple, list[Branch]]:
        """Return a branch's node table record and its children, if any, smaller child first."""
        (record,), split_idx, cells, right_is_smaller = self._split_all(
            branch.tree, len(branch.path), np.array([branch.node]), histogram[None]
        )
        if not len(split_idx):
            return record, []
        best_split = int(self._features[cells[0]]), int(self._bins[cells[0]])
        sides = (True, False) if right_is_smaller[0] else (False, True)
        return record, [branch.child(*best_split, side) for side in sides]

    def subtree(
        self, root: Branch, bins: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple]:
        """Yield every node of the subtree at ``root``, given all its rows and bootstrap weights.

        Nodes at the same depth are split in batches; a row's slot is its node's index in the batch.
        """
        columns = np.ascontiguousarray(bins.T)
        num_rows = len(targets)
        weighted_stats = weights * (1 + 1j * targets)
        squares = weights * targets**2

        def build_histograms(
            row_idx: np.ndarray, slots: np.ndarray, num_nodes: int
        ) -> np.ndarray:
            sums = np.zeros(num_nodes * self.cells, complex)
            offsets = slots * self.cells
            selected_stats = weighted_stats.take(row_idx)
            for start, column in zip(
                self._starts.tolist(), columns.take(row_idx, axis=1)
            ):
                np.add.at(sums[start:], offsets + column, selected_stats)
            sums[self.cells - 1 :: self.cells] = np.bincount(
                slots, squares.take(row_idx), num_nodes
            )
            return sums.reshape(num_nodes, -1)

        row_idx = np.flatnonzero(weights > 0)
        slots = np.zeros_like(row_idx)
        stack = [
            (
                len(root.path),
                np.array([root.node]),
                build_histograms(row_idx, slots, 1),
                row_idx,
                slots,
            )
        ]
        while stack:
            depth, nodes, hists, row_idx, slots = stack.pop()
            records, split_idx, cells, right_is_smaller = self._split_all(
                root.tree, depth, nodes, hists
            )
            yield from records
            if not len(split_idx):
                continue
            if len(split_idx) < len(nodes):
                slot_map = np.full(len(nodes), -1)
                slot_map[split_idx] = np.arange(len(split_idx))
                slots = slot_map.take(slots)
                row_idx, slots = _filter_arrays(slots >= 0, row_idx, slots)
            row_bins = columns.take(
                (self._features[cells] * num_rows).take(slots) + row_idx
            )
            split_bins = self._bins[cells].astype(columns.dtype).take(slots)
            in_smaller = (row_bins > split_bins) == right_is_smaller.take(slots)
            smaller_rows = _filter_arrays(in_smaller, row_idx, slots)
            smaller_hists = build_histograms(*smaller_rows, len(split_idx))
            smaller = (2 * nodes[split_idx] + right_is_smaller, smaller_hists)
            larger = (
                2 * nodes[split_idx] + ~right_is_smaller,
                hists[split_idx] - smaller_hists,
            )
            if 2 * len(split_idx) <= _NODES_AT_ONCE:
                children = map(np.concatenate, zip(larger, smaller))
                stack.append(
                    (depth + 1, *children, row_idx, slots + len(split_idx) * in_smaller)
                )
            else:
                larger_rows = _filter_arrays(~in_smaller, row_idx, slots)
                stack += [
                    (depth + 1, *larger, *larger_rows),
                    (depth + 1, *smaller, *smaller_rows),
                ]

    def _split_all(
        self, tree: int, depth: int, nodes: np.ndarray, histograms: np.ndarray
    ) -> tuple:
        """Return the node table records and, for each node that is split: its index in ``nodes``,
        the last cell of its left (lower) child, and whether its right (upper) child is smaller.
        """
        totals = histograms[:, : self._widths[0]].sum(axis=1)
        eligible = np.flatnonzero(
            (totals.real >= 2 * self.min_leaf_rows) & (depth < self.max_depth)
        )
        left = histograms[eligible, :-1]
        parent = totals[eligible, None]
        # Each feature's cells sum to the node total, so subtracting it resets the cumulative sum.
        left[:, self._starts[1:-1]] -= parent
        left.cumsum(axis=1, out=left)
        left_count = left.real.copy()
        right_count = parent.real - left.real
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = left.imag / left_count - (parent.imag - left.imag) / right_count
            gains = left_count * right_count * (mean_diff / parent.real) ** 2
        gains[np.minimum(left_count, right_count) < self.min_leaf_rows] = 0
        cells = gains.argmax(axis=1)
        gains = gains.max(axis=1)
        accepted = np.flatnonzero((gains > 0) & (gains >= self.min_gain))
        split_idx = eligible[accepted]
        cells = cells[accepted]
        features = self._features[cells]
        split_fields = np.full((3, len(nodes)), None)
        split_fields[0, split_idx], split_fields[2, split_idx] = (
            features,
            gains[accepted],
        )
        split_fields[1, split_idx] = self.edges[features, self._bins[cells]]
        fields = (
            nodes,
            totals.real,
            totals.imag,
            histograms[:, -1].real,
            *split_fields,
        )
        records = zip(repeat(tree), *(field.tolist() for field in fields))
        return (
            records,
            split_idx,
            cells,
            right_count[accepted, cells] < left_count[accepted, cells],
        )

    def _combined(
        self, columns: np.ndarray
    ) -> Iterator[tuple[int, list[int], np.ndarray]]:
        """Group adjacent features; yield each group's cell offset, widths and joint bin codes."""
        max_cells = min(columns.shape[1] // 4, _MAX_JOINT_CELLS)
        start = 0
        while start < len(columns):
            codes = columns[start].astype(np.intp)
            end = start + 1
            while (
                end < len(columns) and prod(self._widths[start : end + 1]) <= max_cells
            ):
                codes *= self._widths[end]
                codes += columns[end]
                end += 1
            yield int(self._starts[start]), self._widths[start:end], codes
            start = end


def compute_bootstrap_weights(seed: int, hashes: np.ndarray) -> np.ndarray:
    """Return how many times each row occurs in a bootstrap sample, based on its hash."""
    bits = hashes * np.uint64(seed)
    bits >>= np.uint64(48)
    return _POISSON_LOOKUP.take(bits.view(np.int64))


def partition_rows_by_path(
    paths: Sequence[tuple], columns: np.ndarray, targets: np.ndarray, hashes: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each path with matching rows, yield its index and their columns, targets and hashes.

    Each path reuses the prefix it shares with the previous one, so sorted paths are fastest.
    """
    bins = columns.T.copy()
    row_stack = [np.arange(len(targets))]
    previous_path = ()
    for path_idx, path in enumerate(paths):
        while previous_path[: len(row_stack) - 1] != path[: len(row_stack) - 1]:
            row_stack.pop()
        for feature, split_bin, above in path[len(row_stack) - 1 :]:
            mask = (columns[feature].take(row_stack[-1]) > split_bin) == above
            row_stack.append(row_stack[-1].compress(mask))
        row_idx, previous_path = row_stack[-1], path
        if len(row_idx):
            yield path_idx, bins.take(row_idx, axis=0).T.copy(), targets.take(
                row_idx
            ), hashes.take(row_idx)


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [array.take(indices) for array in arrays]
