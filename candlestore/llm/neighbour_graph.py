"""The NN-descent neighbour graph (Dong, Charikar and Li, 2011), stored as a table of directed edges.

Each edge (`src`, `dst`) has its `cosine` similarity and the step that added it (`born`). Each node keeps its top
neighbours. Its list is saturated when all of them are links, that is, meet the threshold; the list's capacity then
doubles. A node saturated at maximum capacity is flagged `crowded`: the descent skips it, and its links are counted
exactly later.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestore.llm.arrays import slice_by_weight, to_list_array, run_offsets
from candlestore.llm.steps import map_groups, checkpoint_step
from candlestore.llm.vectors import as_matrix, normalize_rows

_CANDIDATE_EDGE_SCHEMA = "src long, dst long, cosine double"
_CODE_BITS = 48
_CODES_PER_SEEDING = 4
_PAIRS_PER_BATCH = 2**18


@dataclass(frozen=True)
class NNDescent:
    """NN-descent steps that refine a graph over `points`, a materialized table of node, label and vector."""

    points: DataFrame
    dimensions: int
    threshold: float
    neighbours: int
    max_neighbours: int

    def seed_proposals(self, seed: int) -> DataFrame:
        """Generate candidate edges between nodes that sort close together by any of several hyperplane LSH codes."""
        dimensions = self.dimensions
        compare = self._comparer()
        group_size = 2 * self.max_neighbours
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (dimensions, _CODES_PER_SEEDING * _CODE_BITS)
        )

        @F.arrow_udf("array<long>")
        def compute_lsh_codes(vectors: pa.Array) -> pa.Array:
            sign_bits = (as_matrix(vectors, dimensions) @ hyperplanes > 0).reshape(
                -1, _CODE_BITS
            )
            return to_list_array(
                sign_bits @ (1 << np.arange(_CODE_BITS)),
                _CODES_PER_SEEDING * np.arange(len(vectors) + 1),
            )

        def compare_sorted_groups(batches):
            for batch in filter(len, batches):
                boundaries = run_offsets(
                    batch["order"].to_numpy(), batch["label"].to_numpy()
                )
                offsets = np.union1d(boundaries, np.arange(0, len(batch), group_size))
                yield from compare(
                    batch.append_column("fresh", pa.repeat(True, len(batch))), offsets
                )

        sort_keys = ("order", "label", "code", "node")
        hashed = self.points.select(
            "node",
            "label",
            "vector",
            F.posexplode(compute_lsh_codes("vector")).alias("order", "code"),
        )
        return (
            hashed.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(compare_sorted_groups, _CANDIDATE_EDGE_SCHEMA)
        )

    def local_join(self, graph: DataFrame, fresh_step: int) -> DataFrame:
        """Generate candidate edges between nodes that share a neighbour, in either edge direction.

        At least one of the two edges must have been added in `fresh_step`. For a high-degree node, only the nearest
        reverse neighbours are compared with each other; the rest still reach its neighbours through their own.
        """
        endpoints_expr = "inline(array(struct(src AS pivot, dst AS node), struct(dst AS pivot, src AS node)))"
        adjacency = graph.filter("NOT crowded").selectExpr(
            endpoints_expr, "cosine", f"born = {fresh_step} AS fresh"
        )
        rank = F.expr(
            "row_number() OVER (PARTITION BY pivot ORDER BY cosine DESC, node, fresh DESC)"
        )
        members = adjacency.withColumn("place", rank).filter(
            F.col("place") <= 2 * self.max_neighbours
        )
        members = members.groupBy("pivot", "node").agg(F.max("fresh").alias("fresh"))
        with_vectors = members.join(self.points.select("node", "vector"), "node")
        return map_groups(
            with_vectors, ["pivot"], self._comparer(), _CANDIDATE_EDGE_SCHEMA
        )

    def merge(
        self, graph: DataFrame | None, candidates: DataFrame, step: int
    ) -> DataFrame:
        """Merge candidate edges into the graph, keeping each node's top neighbours in a list sized to its link count.

        Links are ranked by hash rather than cosine, so that a tight clique cannot evict its links to outside nodes.
        """
        edges = candidates.withColumn("born", F.lit(step))
        edges = edges if graph is None else edges.unionByName(graph.drop("crowded"))
        is_link = f"cosine >= {self.threshold!r}d"
        rank_window = f"PARTITION BY src ORDER BY if({is_link}, 2, cosine) DESC, xxhash64(src, dst)"
        ranked = (
            edges.groupBy("src", "dst")
            .agg(F.max("cosine").alias("cosine"), F.min("born").alias("born"))
            .withColumn("place", F.expr(f"row_number() OVER ({rank_window})"))
            .filter(F.col("place") <= self.max_neighbours)
            .withColumn("links", F.expr(f"count_if({is_link}) OVER (PARTITION BY src)"))
        )
        doublings = f"if(links < {self.neighbours}, 0, 1 + floor(log2(links DIV {self.neighbours} + 0.5)))"
        top_edges = ranked.filter(
            f"place <= shiftleft({self.neighbours}, int({doublings}))"
        )
        return checkpoint_step(
            top_edges.selectExpr(
                "src",
                "dst",
                "cosine",
                "born",
                f"links = {self.max_neighbours} AS crowded",
            )
        )

    def _comparer(self):
        """Build a kernel that emits each node's links and nearest neighbours within its group as candidate edges."""
        dimensions = self.dimensions
        threshold = self.threshold
        top_k = max(1, self.neighbours // 4)

        def compare(batch: pa.RecordBatch, offsets: np.ndarray):
            nodes = batch["node"].to_numpy()
            is_fresh = batch["fresh"].to_numpy(zero_copy_only=False)
            vectors = normalize_rows(as_matrix(batch["vector"], dimensions))
            sizes = np.diff(offsets)
            for size in np.unique(sizes[sizes > 1]):
                starts = offsets[:-1][sizes == size]
                for chunk in slice_by_weight(
                    np.full(len(starts), size * size), _PAIRS_PER_BATCH
                ):
                    rows = starts[chunk, None] + np.arange(size)
                    cosines = vectors[rows] @ vectors[rows].transpose(0, 2, 1)
                    is_new = (
                        is_fresh[rows][:, :, None] | is_fresh[rows][:, None, :]
                    ) & ~np.eye(size, dtype=bool)
                    cutoffs = np.sort(np.where(is_new, cosines, -2), axis=2)[
                        :, :, -min(top_k, size), None
                    ]
                    group, src, dst = selected = np.nonzero(
                        is_new & (cosines >= np.minimum(cutoffs, threshold))
                    )
                    endpoints = {
                        "src": nodes[rows[group, src]],
                        "dst": nodes[rows[group, dst]],
                    }
                    yield pa.record_batch({**endpoints, "cosine": cosines[selected]})

        return compare
