"""Build the suffix array and longest common prefix (LCP) array for one shard of bytes."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.arrays import sliding_uint64

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_BYTES = (1 << 21) - 1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix, in byte order (Larsson and Sadakane, 2007).

    Uses prefix doubling. Suffixes are ranked by their first few symbols. Each pass then breaks
    ties by the rank of the suffix ``depth`` positions ahead, which doubles the depth.
    Suffixes that already have a unique rank are skipped.
    """
    size, bits = len(text), len(text).bit_length()
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes, not {size}.")
    keys, depth = _pack_leading_symbols(text, 63 - bits)
    slots = suffixes = np.arange(size)
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    while len(slots):
        keys <<= bits
        keys |= suffixes
        keys.sort()
        suffix_array[slots] = suffixes = keys & ((1 << bits) - 1)
        keys >>= bits
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = new_ranks = np.maximum.accumulate(
            (slots + 1) * is_boundary[:-1]
        )
        unsorted = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = new_ranks[unsorted] << bits | ranks.take(suffixes + depth, mode="clip")
        depth *= 2
    return suffix_array


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with its predecessor in ``suffix_array`` (Kasai et al., 2001).

    In text order, the end offset of a suffix's match with its predecessor never decreases. When
    the suffix and its predecessor both advance by one byte, the previous match is reused, so bytes
    are compared only at the remaining positions.
    """
    size = len(text)
    previous = np.empty(size, np.int64)
    previous[suffix_array] = np.concatenate([[size], suffix_array])[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = np.diff(previous) == 1
    is_reducible[1:] &= text[:-1] == text.take(previous[:-1], mode="clip")
    irreducible = np.flatnonzero(~is_reducible)
    match_end = np.zeros(size, np.int64)
    match_end[irreducible] = irreducible + _compute_match_lengths(
        text, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_end)[suffix_array] - suffix_array


def _pack_leading_symbols(text: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols per suffix as fit in ``bits``, using the shard's alphabet."""
    codes = np.cumsum(np.bincount(text, minlength=256) > 0)
    base, depth = max(2, int(codes[-1]) + 1), 1
    while base ** (depth + 1) <= 1 << bits:
        depth += 1
    symbols = np.concatenate([codes[text], np.zeros(depth, np.int64)])
    keys = np.zeros(len(text), np.int64)
    for offset in range(depth):
        keys *= base
        keys += symbols[offset : offset + len(text)]
    return keys, depth


def _compute_match_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    chunks = sliding_uint64(text)
    max_lengths = len(text) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        difference = chunks[left[active] + offset] ^ chunks[right[active] + offset]
        trailing_zeros = np.bitwise_count(~difference & (difference - np.uint64(1)))
        lengths[active] += trailing_zeros >> 3
        offset += 8
        active = active[(difference == 0) & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)
