"""Best-fit decreasing bin packing within a partition, with a lower bound to check optimality."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items longest first into the fullest bin that fits; return their bins and offsets."""
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"Lengths must be from 1 to {capacity}.")
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    sizes = lengths.tolist()
    # Bit n of ``free_space_mask`` is set when ``bins_by_free_space[n]`` is non-empty.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    n_bins = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[item]
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bins[item] = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bins[item], n_bins = capacity, n_bins, n_bins + 1
        offsets[item] = capacity - free_space
        bins_by_free_space[free_space - size].append(bins[item])
        free_space_mask |= 1 << free_space - size
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def compute_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins using dual-feasible functions.

    A dual-feasible function (Fekete and Schepers, 2001) transforms item sizes so that any set that
    fits in a bin still fits, so the transformed total gives a lower bound. This evaluates the
    identity and staircase functions of 1 to 20 steps, each composed with every threshold: items
    below it count as zero, and items leaving less free space than it count as a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    functions = [sizes]
    for steps in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        functions.append(np.where(remainder == 0, sizes * steps, quotient * capacity))
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    bound = 0
    n_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    for mapped_sizes in functions:
        prefix_sums = np.cumsum(mapped_sizes * counts)
        medium_total = prefix_sums[capacity - thresholds] - prefix_sums[thresholds - 1]
        bound = max(
            bound,
            int((n_large_items - (-medium_total // mapped_sizes[capacity])).max()),
        )
    return bound
