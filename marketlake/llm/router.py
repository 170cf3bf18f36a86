"""Learn a vector space partitioning from a sample (based on Dong, Indyk, Razenshteyn and Wagner, ICLR 2020)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from marketlake.llm.training import Adam, Weights, softmax
from marketlake.llm.vectors import find_top_k_matches

_NEIGHBOURS = 10
_IMBALANCE = 0.1
_REFINEMENTS = 40
_HIDDEN = 128
_STEPS = 500
_BATCH_SIZE = 256


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors. A query's top matches by inner product do not depend on its norm."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def build_knn_graph(sample: np.ndarray) -> np.ndarray:
    """Build a k-NN graph in which row `i` holds the indices of vector `i`'s top matches by inner product."""
    indices = np.arange(len(sample))
    return find_top_k_matches(indices, sample, indices, sample, _NEIGHBOURS)[1].reshape(
        len(sample), -1
    )


def _bisect(points: np.ndarray, n_partitions: int) -> np.ndarray:
    """Assign points to equal-sized partitions by recursive bisection on the first principal component."""
    labels = np.zeros(len(points), int)
    if n_partitions > 1 and len(points):
        centred = points - points.mean(axis=0)
        order = np.argsort(
            centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable"
        )
        low, high = np.split(order, [len(points) * (n_partitions // 2) // n_partitions])
        labels[low] = _bisect(points[low], n_partitions // 2)
        labels[high] = n_partitions // 2 + _bisect(
            points[high], n_partitions - n_partitions // 2
        )
    return labels


def _votes(
    sources: np.ndarray, labels: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(
        sources * shape[1] + labels, minlength=shape[0] * shape[1]
    ).reshape(shape)


def _cumcount(groups: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its group."""
    order = np.argsort(groups, kind="stable")
    return (np.arange(len(groups)) - np.searchsorted(groups[order], groups[order]))[
        np.argsort(order)
    ]


def partition_graph(
    sample: np.ndarray, graph: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Return partition labels with a small edge cut, keeping each partition within 10% of the mean size.

    Starting from a recursive bisection, nodes move to the partition with the most of their neighbours, in descending
    order of gain and subject to the size limits. Only a random half may move per iteration, to prevent oscillation.
    """
    labels = _bisect(_normalize_vectors(sample), n_partitions)
    nodes = np.arange(len(sample))
    edge_tails = np.repeat(nodes, graph.shape[1])
    sources = np.concatenate([edge_tails, graph.ravel()])
    targets = np.concatenate([graph.ravel(), edge_tails])
    mean_size = len(sample) / n_partitions
    min_size = math.floor((1 - _IMBALANCE) * mean_size)
    max_size = math.ceil((1 + _IMBALANCE) * mean_size)
    for _ in range(_REFINEMENTS):
        votes = _votes(sources, labels[targets], (len(sample), n_partitions))
        sizes = np.bincount(labels, minlength=n_partitions)
        best_labels = np.where(sizes < max_size, votes, -1).argmax(axis=1)
        gains = votes[nodes, best_labels] - votes[nodes, labels]
        candidates = np.flatnonzero((gains > 0) & (rng.random(len(sample)) < 0.5))
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        old = labels[candidates]
        new = best_labels[candidates]
        can_move = (_cumcount(new) < max_size - sizes[new]) & (
            _cumcount(old) < sizes[old] - min_size
        )
        labels[candidates[can_move]] = new[can_move]
    return labels


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that predicts which partitions contain a vector's neighbours."""

    centre: np.ndarray
    spread: float
    weights: Weights

    @property
    def width(self) -> int:
        return len(self.centre)

    @property
    def parts(self) -> int:
        return len(self.weights["out_bias"])

    def _layers(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (_normalize_vectors(vectors) - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.weights["in"] + self.weights["in_bias"], 0)
        return inputs, hidden, hidden @ self.weights["out"] + self.weights["out_bias"]

    def most_probable(self, vectors: np.ndarray) -> np.ndarray:
        return self._layers(vectors)[2].argmax(axis=1)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self._layers(vectors)[2], axis=1, kind="stable")

    def _gradients(self, vectors: np.ndarray, targets: np.ndarray) -> Weights:
        inputs, hidden, logits = self._layers(vectors)
        d_logits = (softmax(logits, axis=1) - targets) / len(vectors)
        d_hidden = d_logits @ self.weights["out"].T * (hidden > 0)
        return {
            "out": hidden.T @ d_logits,
            "out_bias": d_logits.sum(0),
            "in": inputs.T @ d_hidden,
            "in_bias": d_hidden.sum(0),
        }


def fit_router(sample: np.ndarray, n_partitions: int, seed: int = 0) -> Router:
    """Partition the sample's k-NN graph and fit a router to predict the partitions of a vector and its neighbours."""
    rng = np.random.default_rng(seed)
    dim = sample.shape[1]
    weights = {
        "in": rng.normal(0, dim**-0.5, (dim, _HIDDEN)).astype(np.float32),
        "in_bias": np.zeros(_HIDDEN, np.float32),
        "out": np.zeros((_HIDDEN, n_partitions), np.float32),
        "out_bias": np.zeros(n_partitions, np.float32),
    }
    if n_partitions == 1:
        return Router(np.zeros(dim, np.float32), 1.0, weights)

    graph = build_knn_graph(sample)
    nodes = np.arange(len(sample))
    knn_labels = partition_graph(sample, graph, n_partitions, rng)[
        np.column_stack([nodes, graph])
    ]
    targets = (
        _votes(
            np.repeat(nodes, knn_labels.shape[1]),
            knn_labels.ravel(),
            (len(sample), n_partitions),
        )
        / knn_labels.shape[1]
    )
    centre = _normalize_vectors(sample).mean(axis=0)
    router = Router(
        centre, float((_normalize_vectors(sample) - centre).std()) or 1.0, weights
    )
    optimizer = Adam(weights, decay=0.5)
    for step in range(_STEPS):
        batch = rng.integers(len(sample), size=_BATCH_SIZE)
        optimizer.step(
            router._gradients(sample[batch], targets[batch].astype(np.float32)),
            0.01 * (1 - step / _STEPS),
        )
    return router
