"""A kd-tree over low-dimensional points, with incremental nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from candlestore.llm.arrays import lengths_to_offsets, concat_ranges
from candlestore.llm.vectors import squared_norms

_FIRST_BATCH = 128
_LARGEST_BATCH = 2_048


class KdSplits:
    """Median splits of a complete kd-tree, stored in heap order. The leaf bounding boxes cover the whole space."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self._axes = np.zeros(2**depth, np.int64)
        self._values = np.zeros(2**depth)
        lower = np.full((2 ** (depth + 1), points.shape[1]), -np.inf)
        upper, points_by_node = -lower, {1: points}
        for node in range(1, 2**depth):
            subset = points_by_node.pop(node)
            axis = np.argmax(subset.var(axis=0)) if len(subset) else 0
            value = (
                np.median(subset[:, axis])
                if len(subset)
                else np.clip(0.0, lower[node, axis], upper[node, axis])
            )
            self._axes[node], self._values[node] = axis, value
            left, right = children = [2 * node, 2 * node + 1]
            points_by_node[left], points_by_node[right] = (
                subset[subset[:, axis] <= value],
                subset[subset[:, axis] > value],
            )
            lower[children], upper[children] = lower[node], upper[node]
            upper[left, axis] = lower[right, axis] = value
        self._lower = lower[2**depth :]
        self._upper = upper[2**depth :]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] > self._values[nodes]
            )
        return nodes - 2**self.depth

    def leaf_distances(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        return squared_norms(point - np.clip(point, self._lower, self._upper))


class KdTree:
    """A kd-tree that stores each leaf's points contiguously."""

    def __init__(self, points: np.ndarray, leaf_size: int = 128):
        self._splits = KdSplits(points, ((len(points) - 1) // leaf_size).bit_length())
        leaves = self._splits.leaves_of(points)
        self._rows = np.argsort(leaves, kind="stable")
        self._points = points[self._rows]
        self._norms = squared_norms(self._points)
        self._sizes = np.bincount(leaves, minlength=2**self._splits.depth)
        self._starts = lengths_to_offsets(self._sizes)

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield growing batches of row indices and squared distances, in ascending order of distance.

        Leaves are visited nearest first, and a point is yielded once no unvisited leaf could contain a nearer one.
        """
        lower_bounds = self._splits.leaf_distances(point)
        leaves = np.argsort(lower_bounds)
        # Queue entries pack a float32 distance (high bits) and a row index (low bits), so they sort as single integers.
        queue = np.empty(0, np.int64)
        n_visited = 0
        batch_size = _FIRST_BATCH
        while n_visited < len(leaves):
            next_leaves = leaves[n_visited : 32 * n_visited + 4]
            n_visited += len(next_leaves)
            indices = concat_ranges(self._starts[next_leaves], self._sizes[next_leaves])
            distances = np.abs(
                self._norms[indices]
                - 2 * (self._points.take(indices, axis=0) @ point)
                + point @ point
            )
            queue = np.sort(
                np.concatenate([queue, _high_bits(distances) | self._rows[indices]])
            )
            n_ready = (
                np.searchsorted(queue, _high_bits(lower_bounds[leaves[n_visited]]))
                if n_visited < len(leaves)
                else len(queue)
            )
            while size := min(n_ready, batch_size):
                yield queue[:size] & 0xFFFFFFFF, (queue[:size] >> 32).astype(
                    np.int32
                ).view(np.float32)
                queue = queue[size:]
                n_ready = n_ready - size
                batch_size = min(4 * batch_size, _LARGEST_BATCH)


def _high_bits(distances: np.ndarray) -> np.ndarray:
    return distances.astype(np.float32).view(np.int32).astype(np.int64) << 32
