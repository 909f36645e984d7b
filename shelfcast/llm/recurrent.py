"""A bidirectional GRU with attention pooling, and its gradients, in NumPy.

Inputs have shape (step, feature, window). Both directions are computed together along a leading
axis of size two, the second in reverse step order (Cho et al., 2014; Yang et al., 2016).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations saved by the forward pass for backpropagation."""

    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Gate rows are ordered update, reset, candidate."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def forward(
    weights: Weights, inputs: np.ndarray, training: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Return each window's logit and the cache. Gates are cached only when ``training``."""
    seq_len, _, batch_size = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
    steps = []
    for step in range(seq_len):
        input_proj = weights["input"] @ inputs[[step, -1 - step]]
        input_proj += weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
        )
        if training:
            steps.append(
                (state, update, reset, candidate, hidden_proj[:, -hidden_size:])
            )
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    scores = weights["attention"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,shw->hw", attention, states)
    return weights["output"] @ pooled, ForwardCache(
        inputs, steps, states, attention, pooled
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the loss gradients for the weights and the inputs."""
    hidden_size = weights["recurrent"].shape[2]
    d_attention = (weights["output"] @ cache.states) * d_logits
    d_scores = cache.attention * (
        d_attention - (cache.attention * d_attention).sum(axis=0)
    )
    d_states = weights["output"][:, None] * (cache.attention * d_logits)[:, None]
    d_states += weights["attention"][:, None] * d_scores[:, None]
    gradients = {
        name: np.zeros_like(weights[name]) for name in ("input", "recurrent", "bias")
    }
    gradients["output"] = cache.pooled @ d_logits
    gradients["attention"] = np.einsum("shw,sw->h", cache.states, d_scores)

    d_inputs, d_state = np.zeros_like(cache.inputs), 0
    for step in reversed(range(len(cache.steps))):
        prev_state, update, reset, candidate, hidden_proj = cache.steps[step]
        d_state = d_state + np.stack(
            [d_states[step, :hidden_size], d_states[-1 - step, hidden_size:]]
        )
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        gradients["input"] += d_input_proj @ cache.inputs[[step, -1 - step]].mT
        gradients["recurrent"] += d_hidden_proj @ prev_state.mT
        gradients["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_forward, d_reverse = weights["input"].mT @ d_input_proj
        d_inputs[step] += d_forward
        d_inputs[-1 - step] += d_reverse
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
    return gradients, d_inputs


class Adam:
    """Adam optimizer that updates weights in place (Kingma and Ba, 2015)."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient * gradient - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-6)
            )
