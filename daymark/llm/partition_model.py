"""Learn a space partition from a sample of unit vectors (Dong, Indyk, Razenshteyn and Wagner, ICLR 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A classifier is then trained to
predict which partitions contain a vector's neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Router:
    """Softmax regression from unit vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @staticmethod
    def fit(
        sample: np.ndarray,
        levels: int,
        num_neighbours: int = 10,
        seed: int = 0,
        steps: int = 400,
    ) -> Router:
        """Learn ``2 ** levels`` partitions, using the partitions of each point and its neighbours as soft labels."""
        rng = np.random.default_rng(seed)
        num_partitions = 1 << levels
        if not levels:
            return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
        graph = neighbour_graph(sample, num_neighbours)
        partition_ids = balanced_partition(graph, levels, rng)
        labels = np.column_stack([partition_ids, partition_ids[graph]])

        mean = sample.mean(axis=0)
        scale = 1 / max((sample - mean).std(), 1e-9)
        features = np.column_stack([(sample - mean) * scale, np.ones(len(sample))])
        weights, momentum = np.zeros((2, features.shape[1], num_partitions))
        for step in range(steps):
            batch_idx = rng.integers(len(sample), size=2 * _ROWS_PER_BATCH)
            logits = features[batch_idx] @ weights
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            np.subtract.at(
                error,
                (np.arange(len(batch_idx))[:, None], labels[batch_idx]),
                1 / labels.shape[1],
            )
            momentum = 0.9 * momentum + features[batch_idx].T @ error / len(batch_idx)
            weights -= (1 - step / steps) * momentum
        return Router(weights[:-1] * scale, weights[-1] - mean @ weights[:-1] * scale)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return (vectors @ self.weights + self.bias).argmax(axis=1)

    def route(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")


def neighbour_graph(sample: np.ndarray, num_neighbours: int) -> np.ndarray:
    """Return the indices of each row's nearest neighbours, excluding the row itself."""
    sample, num_neighbours, indices = (
        sample.astype(np.float32),
        min(num_neighbours, len(sample) - 1),
        [],
    )
    for start in range(0, len(sample), _ROWS_PER_BATCH):
        distance = -sample[start : start + _ROWS_PER_BATCH] @ sample.T
        np.fill_diagonal(distance[:, start:], np.inf)
        indices.extend(
            row.argpartition(num_neighbours)[:num_neighbours].copy() for row in distance
        )
    return np.array(indices)


def balanced_partition(
    graph: np.ndarray, levels: int, rng: np.random.Generator, iterations: int = 40
) -> np.ndarray:
    """Recursively bisect the graph ``levels`` times. Partition sizes differ by at most one node.

    Random values are diffused along the edges within each partition to approximate its spectral ordering, and the
    partition is split at their median. The final iterations refine the cut by replacing the values with side
    assignments, so that nodes with more neighbours across the cut swap sides.
    """
    num_nodes = len(graph)
    edges = np.array([np.repeat(np.arange(num_nodes), graph.shape[1]), graph.ravel()])
    edges = np.hstack([edges, edges[::-1]])
    partition_ids = np.zeros(num_nodes, np.int64)
    for _ in range(levels):
        src, dst = edges = edges[:, partition_ids[edges[0]] == partition_ids[edges[1]]]
        sizes = np.bincount(partition_ids)
        degrees = np.maximum(np.bincount(src, minlength=num_nodes), 1)
        median_rank = (np.cumsum(sizes) - sizes // 2)[partition_ids]
        values = rng.standard_normal(num_nodes)
        for iteration in range(iterations):
            values = values + 2 * np.bincount(src, values[dst], num_nodes) / degrees
            values -= (np.bincount(partition_ids, values) / np.maximum(sizes, 1))[
                partition_ids
            ]
            if iteration >= iterations * 3 // 4:
                side = np.argsort(np.lexsort((values, partition_ids))) >= median_rank
                values = side - 0.5
        partition_ids = 2 * partition_ids + side
    return partition_ids
