"""Count unigram tokenizer tokens using dynamic programming over a trie of pre-tokens.

Text is split on whitespace and each word is prefixed with the word-start marker. A word's token
count is the length of its most probable segmentation into vocabulary pieces (Kudo, 2018). The best
score of a prefix doesn't depend on what follows it, so the distinct pre-tokens of each block of
texts are inserted into a trie, the forward score is computed once per node, and the counts at the
terminal nodes are summed per text. No shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.arrays import sizes_to_offsets
from shelfcast.llm.documents import map_blocks, text

WORD_START = "▁"

_BYTE_FALLBACK_PENALTY = 10.0
_CHARACTER_BITS = 21
_UTF8_LIMITS = [0, 0x80, 0x800, 0x10000]
# Early merges are mostly absorbed by later ones, so they are rarer than their rank suggests.
_RANK_OFFSET = 1000


def read_vocabulary(model_file: str) -> dict[str, float]:
    """Load the pieces of a SentencePiece model with their log probabilities.

    A unigram model stores these directly. A BPE model stores only integer merge ranks, so its
    pieces are assigned probabilities by rank using the Zipf-Mandelbrot law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in reserved_checks)
    ]
    scores = [model.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        ranks = range(_RANK_OFFSET, _RANK_OFFSET + len(ids))
        total = sum(1 / rank for rank in ranks)
        scores = [-math.log(rank * total) for rank in ranks]
    return dict(zip(model.id_to_piece(ids), scores))


def iter_trie_levels(
    characters: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Build a trie of the non-empty pre-tokens delimited by ``bounds``, one level at a time.

    For each level, yields the nodes' parents and characters, the pre-tokens that end at that
    level, and their terminal nodes.
    """
    active, depth = np.arange(len(bounds) - 1), 0
    nodes = np.zeros(len(active), np.int64)
    while len(active):
        edge_keys = nodes << _CHARACTER_BITS | characters[bounds[active] + depth]
        edges, nodes = np.unique(edge_keys, return_inverse=True)
        depth += 1
        is_terminal = bounds[active] + depth == bounds[active + 1]
        yield *np.divmod(edges, 1 << _CHARACTER_BITS), active[is_terminal], nodes[
            is_terminal
        ]
        active = active[~is_terminal]
        nodes = nodes[~is_terminal]


class UnigramCounter:
    """Counts tokens per word. Ties between segmentations are broken by fewest tokens.

    An out-of-vocabulary character falls back to its UTF-8 bytes, each less probable than any piece.
    """

    def __init__(self, vocabulary: Mapping[str, float]) -> None:
        # Each state is a prefix of some piece; 0 is the empty prefix and -1 is the dead state.
        prefixes = sorted(
            {piece[:end] for piece in vocabulary for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        edges = [
            states[prefix[:-1]] << _CHARACTER_BITS | ord(prefix[-1])
            for prefix in prefixes[1:]
        ]
        bigrams = {
            ord(prefix[-2]) << _CHARACTER_BITS | ord(prefix[-1])
            for prefix in states
            if prefix[1:]
        }
        self._steps = np.sort([-1, *edges])
        self._targets = np.argsort([-1, *edges])
        self._pairs = pa.array(sorted(bigrams), pa.int64())
        self._scores = np.array(
            [vocabulary.get(prefix, -np.inf) for prefix in [*prefixes, None]]
        )
        self._byte_score = (
            min(vocabulary.values(), default=0.0) - _BYTE_FALLBACK_PENALTY
        )

    def count(self, words: list[str]) -> np.ndarray:
        """Return the token count of each word.

        No token can span a character bigram that appears in no piece. Words are split into
        pre-tokens at those bigrams, which keeps the trie shallow without changing the counts.
        """
        encoded = WORD_START.join(["", *words]).encode("utf-32-le")
        characters = np.frombuffer(encoded, "<u4").astype(np.int64)
        word_bounds = sizes_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        bigrams = pa.array(characters[:-1] << _CHARACTER_BITS | characters[1:])
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = ~pc.is_in(bigrams, self._pairs).to_numpy(
            zero_copy_only=False
        )
        is_boundary[word_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        cumulative_counts = sizes_to_offsets(self._terminal_counts(characters, bounds))
        return np.diff(cumulative_counts[np.searchsorted(bounds, word_bounds)])

    def _terminal_counts(
        self, characters: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each pre-token, using a Viterbi pass over the trie.

        Row k of the working arrays tracks the piece that starts k characters before a node:
        its state, and the forward score and token count of its start node.
        """
        terminal_counts = np.zeros(len(bounds) - 1, np.int64)
        states, scores, counts = (
            np.zeros((1, 1), dtype) for dtype in (np.int64, float, np.int32)
        )
        for parents, symbols, pretoken_ids, terminals in iter_trie_levels(
            characters, bounds
        ):
            states = self._advance(states[:, parents], symbols)
            max_prefix_len = (
                np.flatnonzero((states >= 0).any(axis=1)).max(initial=0) + 1
            )
            states = states[:max_prefix_len]
            scores = scores[:max_prefix_len, parents]
            counts = counts[:max_prefix_len, parents]

            num_bytes = np.searchsorted(_UTF8_LIMITS, symbols, "right").astype(np.int32)
            path_scores = np.vstack(
                [
                    scores + self._scores[states],
                    scores[0] + num_bytes * self._byte_score,
                ]
            )
            path_counts = np.vstack([counts + 1, counts[0] + num_bytes])
            best_scores = path_scores.max(axis=0)
            best_counts = np.where(
                path_scores == best_scores, path_counts, path_counts.max()
            ).min(axis=0)
            terminal_counts[pretoken_ids] = best_counts[terminals]
            states = np.vstack([np.zeros_like(parents), states])
            scores = np.vstack([best_scores, scores])
            counts = np.vstack([best_counts, counts])
        return terminal_counts

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        active = np.nonzero(states >= 0)
        edges = states[active] << _CHARACTER_BITS | symbols[active[1]]
        indices = np.searchsorted(self._steps, edges, "right") - 1
        states[active] = np.where(
            self._steps[indices] == edges, self._targets[indices], -1
        )
        return states


def count_tokens(documents: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_words``, ``n_tokens`` and ``tokens_per_word`` per row.

    ``vocabulary`` maps pieces to log probabilities. Null, empty and blank texts have zero tokens
    and a null ratio; long texts and words are not truncated. Rows are processed independently, a
    null ``doc_id`` is preserved, and empty input returns no rows.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.octet_length(text()).cast("bigint").alias("n_bytes"),
        F.make_valid_utf8(text()).alias("text"),
    )
    counts = map_blocks(
        texts,
        partial(_count_block, UnigramCounter(vocabulary)),
        "doc_id bigint, n_bytes bigint, n_words bigint, n_tokens bigint",
    )
    return counts.withColumn("tokens_per_word", F.try_divide("n_tokens", "n_words"))


def _count_block(counter: UnigramCounter, block: pa.RecordBatch) -> dict:
    words = pc.utf8_split_whitespace(block["text"])
    encoded = words.flatten().dictionary_encode()
    bounds = words.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty word, which must not be counted.
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    counts = (
        counter.count(encoded.dictionary.to_numpy(zero_copy_only=False).tolist())
        * is_word
    )
    totals = {
        name: np.diff(sizes_to_offsets(per_word[encoded.indices.to_numpy()])[bounds])
        for name, per_word in {"n_words": is_word, "n_tokens": counts}.items()
    }
    return {"doc_id": block["doc_id"], "n_bytes": block["n_bytes"], **totals}
