"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (steps, features, windows). The two directions are stacked and computed in one batched matmul.
"""

from __future__ import annotations

import numpy as np

from marketlake.llm.training import Weights, sigmoid, softmax


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": 0.5 * sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(hidden_size, 2 * hidden_size),
        "context": sample_normal(hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """Forward pass over a batch of windows. Computes `logits` and, if `traced`, saves activations for `gradients`."""

    def __init__(self, weights: Weights, inputs: np.ndarray, traced: bool = False):
        seq_len, _, batch_size = inputs.shape
        hidden_size = weights["recurrent"].shape[2]
        self._weights, self._trace = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)
        for step, state in enumerate(self._states[:-1]):
            x_proj = weights["input"] @ self._inputs[step] + weights["gate_bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, hidden_size:] + h_proj[:, hidden_size:])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                x_proj[:, :hidden_size] + reset * h_proj[:, :hidden_size]
            )
            self._states[step + 1] = candidate + update * (state - candidate)
            if traced:
                self._trace.append((update, reset, candidate, h_proj[:, :hidden_size]))

        self._both = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        self._keys = np.tanh(weights["attention"] @ self._both)
        self._shares = softmax(weights["context"] @ self._keys, axis=0)
        self._votes = weights["output"] @ self._both
        self._pooled = (self._shares * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient `d_logits` and return the weight and input gradients."""
        weights = self._weights
        hidden_size = self._states.shape[2]
        d_values = self._shares * d_logits
        d_scores = d_values * (self._votes - self._pooled)
        d_keys = weights["context"][:, None] * d_scores[:, None] * (1 - self._keys**2)
        d_concat = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"].T @ d_keys
        )
        d_states = np.stack(
            [d_concat[:, :hidden_size], d_concat[::-1, hidden_size:]], axis=1
        )

        update, reset, candidate, h_proj = map(np.stack, zip(*self._trace))
        candidate_deriv = (1 - update) * (1 - candidate**2)
        gate_derivs = [
            (self._states[:-1] - candidate) * update * (1 - update),
            candidate_deriv * h_proj * reset * (1 - reset),
        ]
        d_x_proj = np.stack([candidate_deriv, *gate_derivs], axis=2)
        d_h_proj = np.stack([candidate_deriv * reset, *gate_derivs], axis=2)
        for step in reversed(range(len(d_states))):
            d_h_proj[step] *= d_states[step][:, None]
            if step:
                d_prev_state = weights["recurrent"].swapaxes(1, 2) @ d_h_proj[
                    step
                ].reshape(2, 3 * hidden_size, -1)
                d_states[step - 1] += d_states[step] * update[step] + d_prev_state
        d_x_proj = (d_x_proj * d_states[:, :, None]).reshape(
            len(d_states), 2, 3 * hidden_size, -1
        )

        d_inputs = weights["input"].swapaxes(1, 2) @ d_x_proj
        gradients = {
            "input": _sum_outer_products(d_x_proj, self._inputs),
            "recurrent": _sum_outer_products(
                d_h_proj.reshape(d_x_proj.shape), self._states[:-1]
            ),
            "gate_bias": d_x_proj.sum(axis=0).sum(axis=2, keepdims=True),
            "attention": _sum_outer_products(d_keys, self._both),
            "context": _sum_outer_products(d_scores[:, None], self._keys)[0],
            "output": _sum_outer_products(d_values[:, None], self._both)[0],
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute outer products along the feature axes, summed over steps and windows."""
    return (left @ right.swapaxes(-1, -2)).sum(axis=0)
