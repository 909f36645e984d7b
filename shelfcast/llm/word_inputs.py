"""Input features for the toxicity network: words, their bytes, and log-odds evidence.

Labels are scarce and toxic words are rare, so embeddings learned from scratch would mostly overfit
the training texts. Each word therefore also gets *evidence* features: the log odds, estimated from
the labelled texts, of the word itself and of its most predictive character n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    get_binary_buffers,
    hash_ngrams,
    sizes_to_offsets,
    concat_ranges,
    hash_spans,
    find_word_spans,
)

FEATURE_BITS = 22
NGRAM_SIZES = range(4, 9)
EVIDENCE_CHANNELS = 3

_SPACE = ord(" ")
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])
_MIN_LOG_ODDS = 0.25
_MAX_COUNT_PER_TEXT = 4
_CLEAN_PSEUDOCOUNT = 3


class TokenizedTexts(NamedTuple):
    """Texts encoded as one flat ``sequence`` of indexes into their vocabulary.

    ``spelling`` holds each distinct word's space-padded UTF-8 bytes, with offsets in ``bounds``.
    """

    sequence: np.ndarray
    per_text: np.ndarray
    hashes: np.ndarray
    spelling: np.ndarray
    bounds: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase valid UTF-8 texts and split them on whitespace and punctuation."""
    data, offsets = get_binary_buffers(pc.utf8_lower(texts))
    starts, sizes = find_word_spans(_word_byte_mask(data), offsets)
    encoded = pa.array(hash_spans(data, starts, sizes)).dictionary_encode()
    sequence = encoded.indices.to_numpy()
    occurrence = np.zeros(len(encoded.dictionary), np.int64)
    occurrence[sequence] = np.arange(len(sequence))
    word_offsets = sizes_to_offsets(sizes[occurrence] + 2)
    word_bytes = data.take(
        concat_ranges(starts[occurrence] - 1, sizes[occurrence] + 2), mode="clip"
    )
    word_bytes[word_offsets[:-1]] = word_bytes[word_offsets[1:] - 1] = _SPACE
    word_counts = np.diff(np.searchsorted(starts, offsets))
    return TokenizedTexts(
        sequence, word_counts, encoded.dictionary.to_numpy(), word_bytes, word_offsets
    )


def windows(words: TokenizedTexts, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word indexes of shape (step, window), padded with -1, and each text's window count.

    Windows overlap by half and start half a window early, so every word appears in exactly two.
    """
    stride = window_size // 2
    counts = -(-words.per_text // stride) + 1
    padded = np.full((counts.sum() + 1) * stride, -1, np.int32)
    padded[
        concat_ranges((sizes_to_offsets(counts)[:-1] + 1) * stride, words.per_text)
    ] = words.sequence
    return (
        np.lib.stride_tricks.sliding_window_view(padded, 2 * stride)[::stride].T,
        counts,
    )


def compute_word_evidence(words: TokenizedTexts, table: np.ndarray) -> np.ndarray:
    """Return each distinct word's evidence, its max n-gram evidence, and the mean per-size max."""
    ngram_max = np.stack(
        [
            np.maximum.reduceat(table[slots], words.bounds[:-1])
            for slots in _iter_ngram_slots(words)
        ]
    )
    return np.stack(
        [
            table[_hashes_to_slots(words.hashes)],
            ngram_max.max(axis=0),
            ngram_max.mean(axis=0),
        ],
        axis=1,
    )


def build_evidence_tables(
    texts: Sequence[TokenizedTexts], labels: np.ndarray, folds: np.ndarray
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each fold with its out-of-fold evidence table, then ``None`` with the full-data table.

    This avoids target leakage: as at inference time, a text's evidence excludes its own label.
    """
    toxic_features = [
        (fold, _features(text))
        for text, label, fold in zip(texts, labels, folds)
        if label
    ]
    clean_by_fold = {
        fold: np.zeros(1 << FEATURE_BITS, np.uint8)
        for fold in np.unique(folds).tolist()
    }
    for text, label, fold in zip(texts, labels, folds):
        if not label:
            slots, counts = _features(text)
            clean_by_fold[fold][slots] += np.minimum(
                counts, 255 - clean_by_fold[fold][slots]
            )
    for held_out in [*clean_by_fold, None]:
        clean_counts = np.full(1 << FEATURE_BITS, _CLEAN_PSEUDOCOUNT, np.float32)
        for fold, counts in clean_by_fold.items():
            clean_counts += counts * (fold != held_out)
        yield held_out, _compute_log_odds(
            [features for fold, features in toxic_features if fold != held_out],
            clean_counts,
        )


def compute_minhash(text: TokenizedTexts) -> int:
    """Return a MinHash of word trigrams; near-duplicates usually share the same value."""
    hashes = text.hashes[text.sequence]
    return int(hash_ngrams(hashes, min(3, len(hashes))).max(initial=0))


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    in_word = _IS_WORD_BYTE[data]
    # U+0080 to U+00BF and U+2000 to U+203F cover the common non-ASCII spaces, quotes and dashes.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    in_word[two_byte_starts[:, None] + np.arange(2)] = False
    in_word[three_byte_starts[:, None] + np.arange(3)] = False
    return in_word


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def _iter_ngram_slots(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the slot at every byte offset, or 0 if it overruns the word."""
    remaining_bytes = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(words.spelling)
    )
    padded = np.concatenate([words.spelling, np.zeros(NGRAM_SIZES[-1], np.uint8)])
    hashes = np.zeros(len(remaining_bytes), np.uint64)
    for size in range(1, NGRAM_SIZES[-1] + 1):
        hashes += padded[size - 1 : size - 1 + len(remaining_bytes)]
        hashes *= GOLDEN_GAMMA
        if size in NGRAM_SIZES:
            yield _hashes_to_slots(hashes) * (remaining_bytes >= size)


def _features(text: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's word and n-gram slots with their capped counts over its distinct words."""
    slots = np.concatenate(
        [_hashes_to_slots(text.hashes), *_iter_ngram_slots(text)]
    ).astype(np.int32)
    slots, counts = np.unique(slots[slots > 0], return_counts=True)
    return slots, np.minimum(counts, _MAX_COUNT_PER_TEXT).astype(np.uint8)


def _compute_log_odds(
    toxic_features: list[tuple[np.ndarray, np.ndarray]], clean_counts: np.ndarray
) -> np.ndarray:
    """Estimate each feature's log odds in two passes over the toxic texts.

    The second pass weights each count by the feature's odds relative to the text's most predictive
    feature. This discounts rare words that only co-occur with toxic terms by chance.
    """
    odds = np.zeros_like(clean_counts)
    for slots, counts in toxic_features:
        odds[slots] += counts
    odds /= clean_counts
    weighted_odds = np.zeros_like(clean_counts)
    for slots, counts in toxic_features:
        weighted_odds[slots] += (
            counts * np.minimum(1, 2 * odds[slots] / odds[slots].max(initial=1)) ** 2
        )
    weighted_odds /= clean_counts
    weighted_odds[weighted_odds < _MIN_LOG_ODDS] = 0
    return np.log1p(weighted_odds, out=weighted_odds)
