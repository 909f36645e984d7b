"""NumPy helpers for vectorised processing of a block of texts as one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 constants, all of which are odd.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)


def get_binary_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer (zero-copy) and zero-based offsets of an array of non-null values."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offsets; the inverse of ``get_binary_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def runs(values: np.ndarray) -> Iterator[slice]:
    """Return an iterator with one slice per run of equal values."""
    bounds = [*find_run_starts(values).tolist(), len(values)]
    return map(slice, bounds, bounds[1:])


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of ``ngram_size`` symbols. The high bits are the best distributed."""
    hashes, window_size = symbols.astype(np.uint64), 1
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        combined = hashes[:-step] * np.uint64(
            pow(int(GOLDEN_GAMMA), window_size, 1 << 64)
        )
        combined += hashes[step:]
        hashes, window_size = combined, window_size + step
    hashes *= GOLDEN_GAMMA
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def find_word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of the maximal runs of word bytes, split at ``offsets``."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    return starts, np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span, regardless of its length."""
    chunks = sliding_uint64(data)
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    hashes += sizes.astype(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_tail_chunks)
    offset = 8 * concat_ranges(1, n_tail_chunks)
    tails = (
        chunks[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span] - offset, 8)]
    )
    tails = mix64(mix64(tails) + offset.astype(np.uint64))
    hashes[long_spans] += np.add.reduceat(tails, sizes_to_offsets(n_tail_chunks)[:-1])
    return hashes
