"""A balanced kd-tree with incremental nearest-neighbor search."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from cityvane.llm.arrays import concat_ranges

_LEAF_SIZE = 64
_FIRST_LEAVES, _FIRST_POINTS, _GROWTH = 16, 256, 8


def compute_tree_depth(num_points: int, leaf_size: int) -> int:
    """Return the depth needed for at most ``leaf_size`` points per leaf."""
    return (max(num_points - 1, 0) // leaf_size).bit_length()


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


class KdTree:
    """Partitions space into ``2 ** depth`` boxes, splitting each node at the median of its highest-variance axis."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth, self.leaves = depth, 1 << depth
        self._axes, self._cuts = np.zeros(self.leaves, int), np.zeros(self.leaves)
        low, high = (
            np.full((2 * self.leaves, points.shape[1]), bound)
            for bound in (-np.inf, np.inf)
        )
        node_points = {1: points}
        for node in range(1, self.leaves):
            subset = node_points.pop(node)
            left = 2 * node
            right = 2 * node + 1
            axis = self._axes[node] = subset.var(axis=0).argmax() if len(subset) else 0
            split = np.median(subset[:, axis]) if len(subset) else 0
            split = self._cuts[node] = np.clip(split, low[node, axis], high[node, axis])
            low[left : right + 1], high[left : right + 1] = low[node], high[node]
            high[left, axis] = low[right, axis] = split
            node_points[left], node_points[right] = (
                subset[subset[:, axis] <= split],
                subset[subset[:, axis] > split],
            )
        self._low, self._high = low[self.leaves :], high[self.leaves :]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] > self._cuts[nodes]
            )
        return nodes - self.leaves

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``point`` to each leaf's bounding box."""
        return _squared_norms(
            np.minimum(np.maximum(point, self._low), self._high) - point
        )


class PointIndex:
    """A kd-tree index that stores points contiguously by leaf."""

    def __init__(self, points: np.ndarray) -> None:
        self._tree = KdTree(points, compute_tree_depth(len(points), _LEAF_SIZE))
        leaf_ids = self._tree.leaf_of(points)
        self._rows = np.argsort(leaf_ids, kind="stable")
        self._points = points[self._rows]
        self._sizes = np.bincount(leaf_ids, minlength=self._tree.leaves)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield batches of row indices, their ascending squared distances, and a lower bound on later distances.

        Leaves are visited nearest first. A point is yielded only once it is closer than every unvisited leaf.
        """
        leaf_distances = self._tree.gaps(query)
        unvisited = np.argsort(leaf_distances)
        pending, distances = np.zeros(0, int), np.zeros(0)
        num_leaves = _FIRST_LEAVES
        batch_size = _FIRST_POINTS
        while len(unvisited):
            leaf_ids = unvisited[:num_leaves]
            unvisited = unvisited[num_leaves:]
            num_leaves = num_leaves * _GROWTH
            lower_bound = leaf_distances[unvisited[0]] if len(unvisited) else math.inf
            positions = concat_ranges(self._starts[leaf_ids], self._sizes[leaf_ids])
            distances = np.concatenate(
                [
                    distances,
                    _squared_norms(self._points.take(positions, axis=0) - query),
                ]
            )
            order = distances.argsort()
            pending = np.concatenate([pending, self._rows[positions]])[order]
            distances = distances[order]
            cutoff = distances.searchsorted(lower_bound)
            rows = pending[:cutoff]
            row_distances = distances[:cutoff]
            pending = pending[cutoff:]
            distances = distances[cutoff:]
            while len(rows) > batch_size:
                yield rows[:batch_size], row_distances[:batch_size], row_distances[
                    batch_size
                ]
                rows = rows[batch_size:]
                row_distances = row_distances[batch_size:]
                batch_size = batch_size * _GROWTH
            yield rows, row_distances, lower_bound
