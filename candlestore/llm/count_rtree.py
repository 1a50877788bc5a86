"""Jaccard set-similarity join using an R-tree over count vectors (based on Zhang et al., 2020).

Each set's tokens are hashed into buckets, and the set is indexed as a vector of per-bucket token counts. Two sets
cannot share more tokens in a bucket than the smaller count, so the sum of element-wise minima is an upper bound on
their overlap. Using the upper corner of a node's bounding box gives a bound for every set in that subtree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

_FANOUT = 8
# The bound is tight at about one token per bucket. Beyond this, extra buckets cost more than they save.
_FEWEST_GROUPS, _MOST_GROUPS = 16, 512


@dataclass(frozen=True)
class _Node:
    """An R-tree node holding the bounding box and minimum set size of its members."""

    members: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    smallest: int
    children: list[_Node]


class SetLinker:
    """Finds similar pairs among sets, each given as an array of hashes in ascending order.

    `labels` maps each set to the smallest index in its connected component, and is updated by `link`.
    """

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self.labels = np.arange(len(sets))
        self.verified = 0
        self._sets, self._threshold = sets, threshold
        self._sizes = np.array([len(tokens) for tokens in sets])
        n_buckets = min(
            max(1 << int(self._sizes.mean()).bit_length(), _FEWEST_GROUPS), _MOST_GROUPS
        )
        self._points = np.array(
            [
                np.bincount(tokens & (n_buckets - 1), minlength=n_buckets)
                for tokens in sets
            ],
            np.int32,
        )

    def link(self, probes: np.ndarray, indexed: np.ndarray) -> None:
        """Connect each probe to all indexed sets that meet the similarity threshold.

        Pairs already in the same component are skipped, so a cluster of near-duplicates costs about one
        verification per member.
        """
        for pair in self.links(probes, indexed):
            low, high = sorted(self.labels[list(pair)])
            self.labels[self.labels == high] = low

    def links(
        self, probes: np.ndarray, indexed: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (probe, indexed set) pairs that meet the similarity threshold and are not yet connected."""
        if len(probes) and len(indexed):
            yield from self._search(self._pack(indexed), probes)

    def _pack(self, members: np.ndarray) -> _Node:
        """Bulk-load the tree top-down, splitting each bounding box along its widest dimension."""
        points = self._points[members]
        if len(members) == 1:
            return _Node(members, points[0], points[0], self._sizes[members[0]], [])
        lower = points.min(axis=0)
        upper = points.max(axis=0)
        ordered = members[
            np.argsort(points[:, np.argmax(upper - lower)], kind="stable")
        ]
        chunk_size = -(-len(members) // _FANOUT)
        children = [
            self._pack(ordered[start : start + chunk_size])
            for start in range(0, len(members), chunk_size)
        ]
        return _Node(members, lower, upper, self._sizes[members].min(), children)

    def _search(self, node: _Node, probes: np.ndarray) -> Iterator[tuple[int, int]]:
        labels = self.labels[node.members]
        if (labels == labels[0]).all():
            probes = probes[self.labels[probes] != labels[0]]
        if len(probes):
            probes = probes[self._may_link(node, probes)]
        if not len(probes):
            return
        for child in node.children:
            yield from self._search(child, probes)
        if not node.children:
            yield from self._verify(node.members[0], probes)

    def _may_link(self, node: _Node, probes: np.ndarray) -> np.ndarray:
        points = self._points[probes]
        max_overlap = np.minimum(points, node.upper).sum(axis=1)
        min_union = np.maximum(
            np.maximum(points, node.lower).sum(axis=1),
            self._sizes[probes] + node.smallest - max_overlap,
        )
        return self._similar(max_overlap, min_union)

    def _verify(self, member: int, probes: np.ndarray) -> Iterator[tuple[int, int]]:
        tokens = self._sets[member]
        for probe in probes.tolist():
            if self.labels[probe] != self.labels[member]:
                self.verified += 1
                probe_set = self._sets[probe]
                overlap = np.count_nonzero(
                    tokens.take(np.searchsorted(tokens, probe_set), mode="clip")
                    == probe_set
                )
                if self._similar(overlap, len(tokens) + len(probe_set) - overlap):
                    yield probe, member

    def _similar(self, overlap, union):
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )
