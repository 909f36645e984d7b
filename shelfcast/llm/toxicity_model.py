"""Training and batch inference for the toxicity network.

Each word is represented by a word embedding, the mean of its byte embeddings, and log-odds evidence
features. A bidirectional GRU with attention computes a logit per window. A text's odds are a power
of the summed odds of its top-k windows. As a result, one toxic passage flags a text of any length,
length alone never does, and document-level labels are sufficient for training.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import sizes_to_offsets, concat_ranges
from shelfcast.llm.recurrent import (
    Adam,
    Weights,
    backward,
    forward,
    init_weights,
    sigmoid,
)
from shelfcast.llm.word_inputs import (
    EVIDENCE_CHANNELS,
    FEATURE_BITS,
    TokenizedTexts,
    build_evidence_tables,
    tokenize_words,
    compute_minhash,
    windows,
    compute_word_evidence,
)

WINDOW_WORDS = 32
HIDDEN = 8
EMBEDDING = 4
WORD_BUCKETS = 1 << 14
TRAINING_STEPS = 240

_POOLED_WINDOWS = 8
_POOLING_EXPONENT = 3
_LABEL_NOISE_RATE = 0.01
_NUM_FOLDS = 8
_TEXTS_PER_STEP = {0: 15, 1: 5}
_LEARNING_RATE = 0.03
_EMBEDDING_LEARNING_RATE = 0.05
_WINDOW_BATCH_SIZE = 512
_TRAINING_WINDOWS = 24


@dataclass(frozen=True)
class ToxicityModel:
    """The network's weights and the non-zero entries of the evidence table."""

    weights: Weights
    evidence_slots: np.ndarray
    evidence: np.ndarray

    def scorer(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Build a function returning each text's score and the word offset of its most toxic window."""
        evidence_table = np.zeros(1 << FEATURE_BITS, np.float32)
        evidence_table[self.evidence_slots] = self.evidence

        def score(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            words = tokenize_words(texts)
            vectors = _build_word_vectors(
                self.weights, words, compute_word_evidence(words, evidence_table)
            )
            indexes, window_counts = windows(words, WINDOW_WORDS)
            logits = np.empty(indexes.shape[1])
            for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
                batch = slice(start, start + _WINDOW_BATCH_SIZE)
                logits[batch] = forward(
                    self.weights, _gather_inputs(vectors, indexes[:, batch])
                )[0]
            text_logits, top_windows, _ = _pool_window_logits(
                self.weights, logits, window_counts
            )
            scores = sigmoid(text_logits) * (words.per_text > 0)
            return scores, np.maximum(0, top_windows - 1) * (WINDOW_WORDS // 2)

        return score


def fit(
    texts: Sequence[str],
    labels: Sequence[int],
    steps: int = TRAINING_STEPS,
    seed: int = 42,
) -> ToxicityModel:
    """Train on labelled texts after removing near-duplicates within each class.

    If either class is missing, training is skipped and the model classifies every text as non-toxic.
    """
    rng = np.random.default_rng(seed)
    weights = init_weights(2 * EMBEDDING + EVIDENCE_CHANNELS, HIDDEN, rng)
    weights["offset"] = np.float32([-2.5 * _POOLING_EXPONENT])
    optimiser = Adam(weights)
    weights["word"] = np.zeros((WORD_BUCKETS, EMBEDDING), np.float32)
    weights["byte"] = rng.normal(0, 0.1, (256, EMBEDDING)).astype(np.float32)
    if len(set(labels)) < 2:
        weights["offset"][:] = -100
        return ToxicityModel(weights, np.zeros(0, np.int32), np.zeros(0, np.float32))

    tokenized = (tokenize_words(pa.array([text], pa.string())) for text in texts)
    deduplicated = {
        (compute_minhash(words), label): words
        for words, label in zip(tokenized, labels)
    }
    examples, labels = list(deduplicated.values()), np.array(
        [label for _, label in deduplicated]
    )
    folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
    evidence = {}
    for fold, evidence_table in build_evidence_tables(examples, labels, folds):
        for index in np.flatnonzero(folds == fold):
            evidence[index] = compute_word_evidence(examples[index], evidence_table)

    indexes_by_label = {
        label: np.flatnonzero(labels == label) for label in _TEXTS_PER_STEP
    }
    for step in range(steps):
        batch_indexes = np.concatenate(
            [
                rng.choice(indexes_by_label[label], n)
                for label, n in _TEXTS_PER_STEP.items()
            ]
        )
        batch = [(examples[index], evidence[index]) for index in batch_indexes]
        _train_step(
            weights,
            optimiser,
            batch,
            labels[batch_indexes],
            min(1, 2 * (1 - step / steps)),
        )
    slots = np.flatnonzero(evidence_table).astype(np.int32)
    return ToxicityModel(weights, slots, evidence_table[slots])


def _build_word_vectors(
    weights: Weights, words: TokenizedTexts, evidence: np.ndarray
) -> np.ndarray:
    """Build one input vector per distinct word, plus a final zero vector for padding."""
    byte_embeddings = np.add.reduceat(
        weights["byte"].take(words.spelling, axis=0), words.bounds[:-1]
    )
    byte_embeddings /= np.diff(words.bounds)[:, None]
    vectors = np.zeros(
        (len(words.hashes) + 1, 2 * EMBEDDING + EVIDENCE_CHANNELS), np.float32
    )
    vectors[:-1] = np.hstack(
        [weights["word"][words.hashes % WORD_BUCKETS], byte_embeddings, evidence]
    )
    return vectors


def _gather_inputs(vectors: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    return vectors.take(indexes, axis=0).transpose(0, 2, 1)


def _pool_window_logits(
    weights: Weights, logits: np.ndarray, window_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's logit and top-scoring window index, and each window's pooling weight."""
    starts = sizes_to_offsets(window_counts)[:-1]
    ranked_windows = np.lexsort((-logits, np.repeat(starts, window_counts)))
    top_windows = ranked_windows[starts]
    odds = np.exp(logits - np.repeat(logits[top_windows], window_counts))
    odds[ranked_windows[concat_ranges(0, window_counts) >= _POOLED_WINDOWS]] = 0
    total_odds = np.add.reduceat(odds, starts)
    text_logits = (
        _POOLING_EXPONENT * (logits[top_windows] + np.log(total_odds))
        + weights["offset"]
    )
    return (
        text_logits,
        top_windows - starts,
        odds / np.repeat(total_odds, window_counts),
    )


def _train_step(
    weights: Weights,
    optimiser: Adam,
    batch: list[tuple[TokenizedTexts, np.ndarray]],
    labels: np.ndarray,
    lr_scale: float,
) -> None:
    """Take one gradient step on the cross-entropy loss, allowing for noise in the toxic labels.

    For long texts, only the windows with the strongest evidence are used.
    """
    selected_windows, inputs = [], []
    for words, evidence in batch:
        vectors, indexes = (
            _build_word_vectors(weights, words, evidence),
            windows(words, WINDOW_WORDS)[0],
        )
        max_evidence = vectors[:, -EVIDENCE_CHANNELS:].sum(axis=1)[indexes].max(axis=0)
        selected_windows.append(
            indexes[:, np.argsort(-max_evidence, kind="stable")[:_TRAINING_WINDOWS]]
        )
        inputs.append(_gather_inputs(vectors, selected_windows[-1]))
    window_counts = np.array([indexes.shape[1] for indexes in selected_windows])
    logits, trace = forward(weights, np.concatenate(inputs, axis=2), training=True)
    text_logits, _, pool_weights = _pool_window_logits(weights, logits, window_counts)
    scores = sigmoid(text_logits)
    label_confidence = np.where(labels, scores / (scores + _LABEL_NOISE_RATE), 1)
    errors = (label_confidence * (scores - labels) / len(labels)).astype(np.float32)
    grads, input_grads = backward(
        weights,
        trace,
        _POOLING_EXPONENT * np.repeat(errors, window_counts) * pool_weights,
    )
    optimiser.step(
        grads | {"offset": errors.sum(keepdims=True)}, lr_scale * _LEARNING_RATE
    )

    # Embeddings use plain SGD, so each word's update stays proportional to its gradient.
    grads_by_text = np.split(
        input_grads[:, : 2 * EMBEDDING], sizes_to_offsets(window_counts)[1:-1], axis=2
    )
    for (words, _), indexes, text_grads in zip(batch, selected_windows, grads_by_text):
        num_rows = len(words.hashes) + 1
        step_grads = text_grads.transpose(0, 2, 1).reshape(-1, 2 * EMBEDDING)
        updates = (
            lr_scale
            * _EMBEDDING_LEARNING_RATE
            * _sum_by_index(indexes.ravel() % num_rows, step_grads, num_rows)[:-1]
        )
        sizes = np.diff(words.bounds)
        byte_updates = np.repeat(updates[:, EMBEDDING:] / sizes[:, None], sizes, axis=0)
        np.subtract.at(
            weights["word"], words.hashes % WORD_BUCKETS, updates[:, :EMBEDDING]
        )
        weights["byte"] -= _sum_by_index(words.spelling, byte_updates, 256)


def _sum_by_index(indexes: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    return np.stack(
        [np.bincount(indexes, column, num_rows) for column in values.T], axis=1
    )
