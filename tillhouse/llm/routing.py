"""Learned routing of vectors to the partitions that contain their neighbours (Dong et al., 2020).

This module operates on the bounded sample used to fit a vector index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_IMBALANCE = 0.1
_NUM_SWEEPS = 30
_STEPS = 600
_BATCH_ROWS = 512
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts which partitions contain a vector's neighbours."""

    centre: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.bias)

    def likeliest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` partitions for each vector, in descending order of probability."""
        logits = (vectors - self.centre) @ self.weights + self.bias
        ranked_partitions = (
            logits.argmax(axis=1)[:, None]
            if k == 1
            else np.argsort(-logits, axis=1, kind="stable")
        )
        return ranked_partitions[:, :k].astype(np.int32)


def partition_graph(
    vectors: np.ndarray,
    edges: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Assign each vector to a partition, keeping the edge cut small. ``edges`` holds pairs of vector indices.

    Recursive bisection produces equal-sized initial partitions. Nodes then move to the partition containing most
    of their neighbours, highest gain first, as long as partition sizes stay within 10% of the mean.
    """
    labels = _bisect_recursively(vectors, num_partitions)
    sources, targets = np.concatenate([edges, edges[:, ::-1]]).T
    nodes = np.arange(len(vectors))
    mean_size = len(vectors) / num_partitions
    sizes = np.bincount(labels, minlength=num_partitions)
    for _ in range(_NUM_SWEEPS):
        votes = _count_votes(sources, labels[targets], len(vectors), num_partitions)
        preferred_labels = votes.argmax(axis=1)
        gains = votes[nodes, preferred_labels] - votes[nodes, labels]
        # Move a random subset; if all nodes moved at once, neighbours would just swap partitions.
        candidates = nodes[
            (preferred_labels != labels) & (rng.random(len(nodes)) < 0.5)
        ]
        for node in candidates[np.argsort(-gains[candidates], kind="stable")]:
            old, new = labels[node], preferred_labels[node]
            if sizes[new] + 1 <= mean_size * (1 + _MAX_IMBALANCE) and sizes[
                old
            ] - 1 >= mean_size * (1 - _MAX_IMBALANCE):
                labels[node], sizes[old], sizes[new] = (
                    new,
                    sizes[old] - 1,
                    sizes[new] + 1,
                )
    return labels


def train_router(
    vectors: np.ndarray,
    edges: np.ndarray,
    labels: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> Router:
    """Train a router with Adam to predict the partition distribution of each vector and its neighbours."""
    nodes = np.arange(len(vectors))
    votes = _count_votes(
        np.append(edges[:, 0], nodes),
        labels[np.append(edges[:, 1], nodes)],
        len(vectors),
        num_partitions,
    )
    centre = vectors.mean(axis=0)
    scale = (vectors - centre).std() or 1.0
    inputs = np.column_stack([(vectors - centre) / scale, np.ones(len(vectors))])
    weights, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], num_partitions)
    )
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(vectors), size=_BATCH_ROWS)
        logits = inputs[batch] @ weights
        errors = _normalise_rows(
            np.exp(logits - logits.max(axis=1, keepdims=True))
        ) - _normalise_rows(votes[batch])
        gradient = inputs[batch].T @ errors / _BATCH_ROWS
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * direction
    return Router(centre, weights[:-1] / scale, weights[-1])


def _bisect_recursively(vectors: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return balanced partition labels by recursively splitting on the first principal component."""
    labels = np.zeros(len(vectors), np.int64)
    if num_partitions > 1:
        centred = vectors - vectors.mean(axis=0)
        projections = centred @ centred[np.abs(centred).sum(axis=1).argmax()]
        for _ in range(8):
            projections = centred @ (
                centred.T @ (projections / (np.abs(projections).max() or 1.0))
            )
        left_partitions = num_partitions // 2
        left, right = np.split(
            np.argsort(projections, kind="stable"),
            [len(vectors) * left_partitions // num_partitions],
        )
        labels[left] = _bisect_recursively(vectors[left], left_partitions)
        labels[right] = left_partitions + _bisect_recursively(
            vectors[right], num_partitions - left_partitions
        )
    return labels


def _count_votes(
    nodes: np.ndarray, labels: np.ndarray, num_nodes: int, num_partitions: int
) -> np.ndarray:
    return np.bincount(
        nodes * num_partitions + labels, minlength=num_nodes * num_partitions
    ).reshape(num_nodes, num_partitions)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
