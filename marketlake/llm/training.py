"""Shared training utilities for this package's small models: a loss, an optimizer and probability calibration."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)


def noisy_label_gradient(
    logits: np.ndarray, labels: np.ndarray, label_noise: float
) -> np.ndarray:
    """Return the log-loss gradient w.r.t. the logits, assuming each label flips with probability `label_noise` < 0.5.

    With nonzero noise, the gradient vanishes for a label that contradicts a confident prediction.
    """
    label_log_odds = np.where(labels, 1, -1) * (
        np.log((1 - label_noise) / label_noise) if label_noise else np.inf
    )
    return sigmoid(logits) - sigmoid(logits + label_log_odds.astype(logits.dtype))


class Adam:
    """Adam with decoupled weight decay (AdamW). Updates the given arrays in place."""

    def __init__(self, weights: Weights, decay: float = 0.0):
        self._weights = weights
        self._decay = decay
        self._steps = 0
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self._moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            self._weights[name] -= lr * (
                bias_correction * exp_avg / (np.sqrt(exp_avg_sq) + 1e-7)
                + self._decay * self._weights[name]
            )


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out scores to log odds.

    Uses damped Newton steps on Platt's soft targets.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + 1e-3 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(
            hessian, design_matrix.T @ (probs - targets)
        )
    return float(coefficients[0]), float(coefficients[1])
