"""Learn a partition of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is partitioned into balanced cells with a small edge cut. A classifier then
learns which cells contain a point's neighbours, which extends the partition to the whole space.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

GRAPH_DEGREE = 12
IMBALANCE = 0.1

_ROW_BATCH_SIZE = 256
_FITTING_STEPS = 600


class Router(NamedTuple):
    """A softmax classifier that predicts the cells of a vector's neighbours from its direction."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's logit for every cell; higher means more likely."""
        return normalize_vectors(vectors) @ self.weights + self.bias

    def likeliest_first(self, vectors: np.ndarray) -> np.ndarray:
        """Return all cells for each vector in probe order, most likely first."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length without overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_router(sample: np.ndarray, num_cells: int, seed: int = 0) -> Router:
    """Partition the k-NN graph of `sample`, and fit a router to that partition."""
    points = normalize_vectors(sample).astype(np.float32)
    rng = np.random.default_rng(seed)
    graph = neighbour_graph(points)
    labels = balanced_partition(graph, _bisect(points, num_cells), rng)
    return _fit_softmax(points, labels[graph], num_cells, rng)


def neighbour_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including the point itself."""
    degree = min(GRAPH_DEGREE, len(points))
    graph = np.empty((len(points), degree), np.intp)
    for start in range(0, len(points), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        graph[batch] = np.argpartition(points[batch] @ points.T, -degree, axis=1)[
            :, -degree:
        ]
    return graph


def _bisect(points: np.ndarray, num_cells: int) -> np.ndarray:
    """Build a balanced initial partition by recursive bisection along the principal axis."""
    if num_cells == 1:
        return np.zeros(len(points), np.intp)
    centred = points - points.mean(axis=0)
    axis = centred[np.abs(centred).sum(axis=1).argmax()]
    for _ in range(10):
        axis = centred.T @ (centred @ axis)
        axis /= np.linalg.norm(axis) or 1
    half = num_cells // 2
    low, high = np.split(
        np.argsort(centred @ axis, kind="stable"), [len(points) * half // num_cells]
    )
    labels = np.empty(len(points), np.intp)
    labels[low], labels[high] = _bisect(points[low], half), half + _bisect(
        points[high], num_cells - half
    )
    return labels


def balanced_partition(
    graph: np.ndarray,
    initial_labels: np.ndarray,
    rng: np.random.Generator,
    num_steps: int = 30,
) -> np.ndarray:
    """Reduce the edge cut of `initial_labels`, keeping cells at most `IMBALANCE` above mean size.

    This is size-constrained label propagation. In each step, half of the points may move to the
    cell that most of their edges lead to. Moves are accepted by descending gain until it is full.
    """
    labels = initial_labels.copy()
    num_points = len(initial_labels)
    num_cells = initial_labels.max() + 1
    capacity = int(np.ceil((1 + IMBALANCE) * num_points / num_cells))
    sources = np.repeat(np.arange(num_points), graph.shape[1])
    edges = np.array([sources, graph.ravel()])[:, sources != graph.ravel()]
    src, dst = np.concatenate([edges, edges[::-1]], axis=1)
    for _ in range(num_steps):
        move_keys, votes = np.unique(src * num_cells + labels[dst], return_counts=True)
        point_idx, target = np.divmod(move_keys, num_cells)
        gain = (
            votes
            - np.bincount(src[labels[src] == labels[dst]], minlength=num_points)[
                point_idx
            ]
        )
        free_capacity = capacity - np.bincount(labels, minlength=num_cells)
        is_eligible = (
            (gain > 0)
            & (free_capacity[target] > 0)
            & (rng.random(num_points) < 0.5)[point_idx]
        )
        moves = np.flatnonzero(is_eligible)[
            np.argsort(-gain[is_eligible], kind="stable")
        ]
        moves = moves[np.sort(np.unique(point_idx[moves], return_index=True)[1])]
        moves = moves[rank_in_group(target[moves]) < free_capacity[target[moves]]]
        labels[point_idx[moves]] = target[moves]
    return labels


def rank_in_group(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank among equal values, in order of appearance."""
    order = np.argsort(groups, kind="stable")
    ranks = np.empty(len(groups), np.intp)
    ranks[order] = np.arange(len(groups)) - np.searchsorted(
        groups[order], groups[order]
    )
    return ranks


def _fit_softmax(
    points: np.ndarray, labels: np.ndarray, num_cells: int, rng: np.random.Generator
) -> Router:
    """Use Adam to minimise cross-entropy against the distribution of each point's `labels`."""
    mean = points.mean(axis=0)
    std = float((points - mean).std()) or 1.0
    inputs = np.column_stack([(points - mean) / std, np.ones(len(points), np.float32)])
    weights = np.zeros((inputs.shape[1], num_cells), np.float32)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(_FITTING_STEPS):
        batch = rng.integers(len(points), size=2 * _ROW_BATCH_SIZE)
        logits = inputs[batch] @ weights
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        for column in labels[batch].T:
            error[np.arange(len(batch)), column] -= 1 / labels.shape[1]
        gradient = inputs[batch].T @ error / len(batch)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            0.02
            * (1 - step / _FITTING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    coefficients = weights[:-1].astype(np.float64) / std
    return Router(coefficients, weights[-1] - mean @ coefficients)
