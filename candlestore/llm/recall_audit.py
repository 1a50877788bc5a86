"""Estimate edge recall for nodes outside the dense groups by brute-force search on a growing sample.

Dense groups are computed exactly, so including their members would mask the edges missed elsewhere. Isolated nodes
say nothing about recall, so the sample grows until it contains enough nodes with edges or covers the whole table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestore.llm.arrays import slice_by_weight
from candlestore.llm.neighbour_graph import NNDescent
from candlestore.llm.steps import checkpoint_step
from candlestore.llm.vectors import as_matrix, normalize_rows

# This many non-isolated nodes keep the standard error below 0.008 at a recall of 0.97.
_MIN_LINKED_NODES = 512
_PAIRS_PER_BATCH = 2**21
# Every task holds a sample block in memory, so cap block growth at roughly this many vector elements.
_BLOCK_VALUES = 2**22


class RecallAudit:
    """Estimate recall on a uniform sample drawn in hash-range blocks, starting at about `initial_sample_size` nodes."""

    def __init__(self, descent: NNDescent, initial_sample_size: int):
        self._descent = descent
        self._nodes = descent.points.count()
        self._block_nodes = max(initial_sample_size, 1)
        self._drawn = 0
        self._degrees = descent.points.selectExpr("node", "0L AS true_degree").limit(0)

    def recall(self, degrees_df: DataFrame, dense_nodes_df: DataFrame) -> float | None:
        """Return the mean ratio of `degree` to true degree, or None if no node outside `dense_nodes_df` has an edge."""
        while True:
            audit_df = self._degrees.join(dense_nodes_df, "node", "left_anti").join(
                degrees_df, "node", "left"
            )
            node_count, recall = audit_df.selectExpr(
                "count(*)", "avg(coalesce(degree, 0) / true_degree)"
            ).first()
            if node_count >= _MIN_LINKED_NODES or self._drawn >= self._nodes:
                return recall
            self._draw_block(dense_nodes_df)

    def _draw_block(self, dense_nodes_df: DataFrame) -> None:
        points_df = self._descent.points.select("node", "label", "vector")
        in_block = F.pmod(F.xxhash64("node"), self._nodes).between(
            self._drawn, self._drawn + self._block_nodes - 1
        )
        sample = (
            points_df.filter(in_block)
            .join(dense_nodes_df, "node", "left_anti")
            .toArrow()
        )
        if len(sample):
            self._degrees = checkpoint_step(
                self._degrees.unionByName(
                    _compute_exact_degrees(sample, points_df, self._descent)
                )
            )
        self._drawn += self._block_nodes
        self._block_nodes = max(
            self._block_nodes,
            min(4 * self._drawn, _BLOCK_VALUES // self._descent.dimensions),
        )


def _compute_exact_degrees(
    sample: pa.Table, points_df: DataFrame, descent: NNDescent
) -> DataFrame:
    """Compute the exact degree of each sampled node by brute force, omitting isolated nodes."""
    sample = sample.sort_by("label")
    dimensions = descent.dimensions
    threshold = descent.threshold
    nodes = sample["node"].to_numpy()
    labels = sample["label"].to_numpy()
    queries = normalize_rows(as_matrix(sample["vector"], dimensions))

    def count_neighbours(batches):
        degrees = np.zeros(len(nodes), np.int64)
        for batch in batches:
            batch_labels = batch["label"].to_numpy()
            for label in np.intersect1d(labels, batch_labels):
                query_rows = slice(
                    np.searchsorted(labels, label),
                    np.searchsorted(labels, label, side="right"),
                )
                candidates = batch.filter(batch_labels == label)
                for rows in slice_by_weight(
                    np.full(len(candidates), len(nodes[query_rows]) + dimensions),
                    _PAIRS_PER_BATCH,
                ):
                    chunk = candidates[rows]
                    is_edge = (
                        queries[query_rows]
                        @ normalize_rows(as_matrix(chunk["vector"], dimensions)).T
                        >= threshold
                    )
                    degrees[query_rows] += (
                        is_edge & (nodes[query_rows, None] != chunk["node"].to_numpy())
                    ).sum(axis=1)
        yield pa.record_batch(
            {"node": nodes[degrees > 0], "degree": degrees[degrees > 0]}
        )

    partial_degrees_df = points_df.mapInArrow(
        count_neighbours, "node long, degree long"
    )
    return partial_degrees_df.groupBy("node").agg(F.sum("degree").alias("true_degree"))
