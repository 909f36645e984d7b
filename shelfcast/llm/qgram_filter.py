"""Approximate passage matching using a q-gram filter followed by banded alignment.

If a passage of ``m`` characters matches with at most ``k`` edits, the matched text shares at least
``m - q + 1 - k * q`` of its q-grams (Jokinen and Ukkonen, 1991), all within ``k + 1`` adjacent
diagonals. Diagonals are grouped into bins of ``k + 1``, and any two adjacent bins form a band, so
bands overlap and one of them contains all those q-grams (Rasmussen et al., 2006). The filter
therefore has no false negatives, and the alignment removes all false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import (
    hash_ngrams,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_run_starts,
)

MAX_INDEX_CHARS = (1 << 24) - 1

_POSITION_BITS = MAX_INDEX_CHARS.bit_length()
_HITS_AT_ONCE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 1 << 12
_SPACE = ord(" ")


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds that define an approximate match of an item.

    Items are split into passages of ``passage_chars`` starting every ``stride`` characters; the
    last is aligned to the end of the item. A shorter item forms a single passage, but items under
    ``min_chars`` are skipped because they would match by chance. ``edit_rate`` sets a passage's edit
    budget, which is reduced if it would guarantee fewer than ``q`` shared q-grams.
    """

    passage_chars: int = 80
    stride: int = 16
    edit_rate: float = 0.1
    q: int = 8
    min_chars: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.q <= self.min_chars <= self.passage_chars and self.stride > 0):
            raise ValueError(
                "Expected 0 < q <= min_chars <= passage_chars and a positive stride."
            )

    def edits(self, length: np.ndarray) -> np.ndarray:
        max_edits = np.maximum(0, (length - 2 * self.q + 1) // self.q)
        return np.minimum(
            np.floor(length * self.edit_rate + 1e-9).astype(np.int64), max_edits
        )

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        return length - self.q + 1 - self.q * self.edits(length)


class NormalisedTexts(NamedTuple):
    """Concatenated code points, per-text offsets, and each code point's original position."""

    symbols: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray


def build_folding_table() -> np.ndarray:
    """Map Basic Multilingual Plane alphanumerics to lowercase and its other characters to spaces."""
    folded = (
        ord(char.lower()[0]) if char.isalnum() else _SPACE
        for char in map(chr, range(65536))
    )
    return np.fromiter(folded, np.uint32)


def normalise(texts: Sequence[str], folding_table: np.ndarray) -> NormalisedTexts:
    """Apply the folding table, strip leading spaces and collapse other runs of spaces to one."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), "<u4")
    offsets = sizes_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
    symbols = folding_table.take(code_points, mode="clip")
    np.copyto(symbols, code_points, where=code_points >= len(folding_table))
    in_word = symbols != _SPACE
    after_word = np.concatenate([[False], in_word])
    after_word[offsets] = False
    source_positions = np.flatnonzero(in_word | after_word[:-1])
    return NormalisedTexts(
        symbols[source_positions],
        np.searchsorted(source_positions, offsets),
        source_positions,
    )


class PassageIndex:
    """An inverted index of item q-grams that can be matched against any number of texts."""

    def __init__(self, items: NormalisedTexts, tolerance: MatchTolerance) -> None:
        if len(items.symbols) > MAX_INDEX_CHARS:
            raise ValueError(f"An index holds at most {MAX_INDEX_CHARS} characters.")
        self._tolerance = tolerance
        self._symbols = items.symbols
        self._starts = items.offsets[:-1]
        sizes = np.diff(items.offsets)
        sizes[sizes > 0] -= items.symbols[items.offsets[1:][sizes > 0] - 1] == _SPACE
        self._sizes = sizes
        self._lengths = np.minimum(sizes, tolerance.passage_chars)
        self._needed = tolerance.shared_grams(self._lengths)
        self._cell = int(tolerance.edits(np.int64(tolerance.passage_chars))) + 1

        num_qgrams = np.where(sizes >= tolerance.min_chars, sizes - tolerance.q + 1, 0)
        positions = concat_ranges(self._starts, num_qgrams)
        hashes = hash_ngrams(items.symbols, tolerance.q)[positions]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = positions[order]
        self._items = np.repeat(np.arange(len(sizes)), num_qgrams)[order]
        slot_bits = min(_POSITION_BITS, len(positions).bit_length() + 4)
        self._shift = np.uint64(64 - slot_bits)
        posting_counts = np.bincount(
            (self._hashes >> self._shift).view(np.int64), None, 1 << slot_bits
        )
        self._occupied = posting_counts > 0
        self._first = sizes_to_offsets(posting_counts).astype(np.int32)

    def occurrences(self, texts: NormalisedTexts) -> Iterator[np.ndarray]:
        """Yield arrays with rows (text, item, start, stop, edits) and one column per match.

        ``stop`` is the end of the best alignment in ``texts.symbols`` and ``start`` is one passage
        length before it. The same passage may be reported by two adjacent bands.
        """
        for positions, postings in self._hits(texts.symbols):
            candidates = self._passages(
                *self._bands(texts.offsets, positions, postings)
            )
            for start in range(0, candidates.shape[1], _ALIGNMENT_BATCH_SIZE):
                yield self._verify(
                    texts, candidates[:, start : start + _ALIGNMENT_BATCH_SIZE]
                )

    def _hits(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions and postings of shared q-grams, in chunks overlapping by one alignment."""
        hashes = hash_ngrams(symbols, self._tolerance.q)
        slots = (hashes >> self._shift).view(np.int64)
        positions = np.flatnonzero(self._occupied[slots])
        posting_starts = self._first[slots[positions]]
        counts = self._first[slots[positions] + 1] - posting_starts
        overlap = self._tolerance.passage_chars + self._cell
        for chunk in chunk_by_size(counts, _HITS_AT_ONCE):
            window = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + overlap),
            )
            hit_positions = np.repeat(positions[window], counts[window])
            postings = concat_ranges(posting_starts[window], counts[window])
            match_idx = np.flatnonzero(hashes[hit_positions] == self._hashes[postings])
            if len(match_idx):
                yield hit_positions[match_idx], postings[match_idx]

    def _bands(
        self, offsets: np.ndarray, place: np.ndarray, postings: np.ndarray
    ) -> tuple:
        """Return the bands where a whole item meets the hit threshold, with the hit positions."""
        item_positions = self._places[postings]
        item = self._items[postings]
        diagonal_bin = (place - item_positions + len(self._symbols)) // self._cell
        keys = item * (diagonal_bin.max() + 2) + diagonal_bin
        order = np.argsort(keys)
        keys = keys[order]
        starts = find_run_starts(keys)
        threshold_idx = starts + self._needed[item[order[starts]]] - 1
        in_band = keys.take(threshold_idx, mode="clip") <= keys[starts] + 1
        starts = starts[in_band & (threshold_idx < len(keys))]
        sizes = np.searchsorted(keys, keys[starts] + 1, "right") - starts

        # A diagonal can cross text boundaries, so split each band by text.
        hits = order[concat_ranges(starts, sizes)]
        text = np.searchsorted(offsets, place[hits], "right") - 1
        band_text_keys = np.repeat(np.arange(len(starts)), sizes) * len(offsets) + text
        band_keys, band = np.unique(band_text_keys, return_inverse=True)
        first_hits = order[starts[band_keys // len(offsets)]]
        diagonal = diagonal_bin[first_hits] * self._cell - len(self._symbols)
        hit_keys = np.sort(band << _POSITION_BITS | item_positions[hits])
        return band_keys % len(offsets), item[first_hits], diagonal, hit_keys

    def _passages(
        self,
        text: np.ndarray,
        item: np.ndarray,
        diagonal: np.ndarray,
        hit_keys: np.ndarray,
    ) -> np.ndarray:
        """Return rows (text, item, passage start, diagonal) for passages meeting the q-gram bound."""
        stride = self._tolerance.stride
        num_qgrams = self._lengths[item] - self._tolerance.q + 1
        band_offsets = np.searchsorted(
            hit_keys, np.arange(len(item) + 1) << _POSITION_BITS
        )
        min_position = (hit_keys[band_offsets[:-1]] & MAX_INDEX_CHARS) - self._starts[
            item
        ]
        max_position = (
            hit_keys[band_offsets[1:] - 1] & MAX_INDEX_CHARS
        ) - self._starts[item]
        last_start = self._sizes[item] - self._lengths[item]
        first_passage = -(-np.maximum(0, min_position - num_qgrams + 1) // stride)
        counts = -(-np.minimum(max_position, last_start) // stride) - first_passage + 1

        band = np.repeat(np.arange(len(item)), counts)
        start = np.minimum(
            concat_ranges(first_passage, counts) * stride, last_start[band]
        )
        start += self._starts[item[band]]
        start_keys = band << _POSITION_BITS | start
        num_shared = np.searchsorted(
            hit_keys, start_keys + num_qgrams[band]
        ) - np.searchsorted(hit_keys, start_keys)
        candidates = np.stack([text[band], item[band], start, diagonal[band]])
        return candidates[:, num_shared >= self._needed[item[band]]]

    def _verify(self, texts: NormalisedTexts, candidates: np.ndarray) -> np.ndarray:
        """Verify a batch of candidates by aligning each in its band widened by the edit budget."""
        text, item, start, diagonal = candidates
        band_width = 3 * self._cell - 1
        num_rows = self._tolerance.passage_chars
        length = self._lengths[item]
        region_start = start + diagonal - self._cell + 1
        positions = region_start + np.arange(num_rows + band_width)[:, None]
        text_start = texts.offsets[text]
        text_end = texts.offsets[text + 1]
        regions = texts.symbols.take(positions, mode="clip") * (
            (positions >= text_start) & (positions < text_end)
        )
        passages = self._symbols.take(start + np.arange(num_rows)[:, None], mode="clip")
        max_edits = self._tolerance.edits(length)
        edits, stop = banded_distances(passages, length, regions, max_edits)
        stop = np.clip(region_start + stop, text_start + 1, text_end)
        matches = np.stack(
            [text, item, np.maximum(stop - length, text_start), stop, edits]
        )
        return matches[:, edits <= max_edits]


def banded_distances(
    passages: np.ndarray,
    lengths: np.ndarray,
    regions: np.ndarray,
    max_edits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edit distance and end position of each passage's best match within its region.

    Each column is one passage-region pair. The band width is ``len(regions) - len(passages)``. An
    alignment that exceeds ``max_edits`` is pruned and reported with a distance above that limit.
    """
    band_width = len(regions) - len(passages)
    edits = max_edits + 1
    stops = np.zeros(len(lengths), np.int64)
    active, costs = np.arange(len(lengths)), np.zeros(
        (band_width, len(lengths)), np.int16
    )
    for row in range(lengths.max()):
        next_costs = costs + (regions[row : row + band_width] != passages[row])
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        costs = next_costs
        for power in range(int(max_edits.max()).bit_length()):
            gap = 1 << power
            np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
        finished = np.flatnonzero(lengths[active] == row + 1)
        edits[active[finished]] = costs[:, finished].min(axis=0)
        stops[active[finished]] = costs[:, finished].argmin(axis=0) + row + 1
        if row % 16 == 15:
            within_budget = np.flatnonzero(costs.min(axis=0) <= max_edits[active])
            active, costs, regions, passages = (
                array.take(within_budget, axis=-1)
                for array in (active, costs, regions, passages)
            )
    return edits, stops
