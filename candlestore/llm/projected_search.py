"""Approximate maximum inner product search using stable projections and kd-trees (SRS; Sun et al., 2014).

An extra coordinate maps all vectors onto a sphere, where a larger inner product means a smaller distance. They are
then projected onto a few Gaussian directions. A squared projected distance is the true one times a chi-square variable.
Each query therefore verifies its projected neighbours nearest first, and stops at a projected distance that a vector
nearer than its current k-th best would fall within at the chosen confidence.

The top levels of the kd-tree are fitted on a sample and partition the space into cells; tasks build the rest over all
rows. A query searches its home cell, then any other cells that its stopping test does not prune. Large cells are split
into shards and their queries into blocks, so that the work per task is bounded regardless of skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestore.llm.arrays import to_list_array
from candlestore.llm.kd_tree import KdSplits, KdTree
from candlestore.llm.steps import sample_by_hash, checkpoint_step
from candlestore.llm.vectors import (
    SQUARED_NORM,
    as_matrix,
    squared_norms,
    normalize_rows,
    select_valid_vectors,
)

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLE_ROWS_PER_CELL = 8
# Added to a squared distance on the unit sphere, so that rounding error cannot exclude an exact tie.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Projection:
    """Gaussian directions, the maximum norm of the indexed vectors, and the stopping test's chi-square quantile."""

    directions: np.ndarray
    longest: float
    quantile: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        return as_matrix(vectors, len(self.directions) - 1)

    def of_rows(self, rows: np.ndarray) -> np.ndarray:
        scaled = rows / self.longest
        return (
            np.column_stack([scaled, np.sqrt(np.maximum(1 - squared_norms(scaled), 0))])
            @ self.directions
        )

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return normalize_rows(queries) @ self.directions[:-1]

    def reach(self, score: float, query_norm: float) -> float:
        """Return the squared projected distance beyond which a row is unlikely to score higher than `score`."""
        return self.quantile * (
            2 - 2 * score / (query_norm * self.longest) + _ROUNDING_TOLERANCE
        )


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    projections: int = 12,
    confidence: float = 0.95,
    sample_rows: int = 65_536,
    shard_rows: int = 16_384,
    block_queries: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Return the top k rows per query, excluding the query's own id: query_id, rank, vec_id and the exact score.

    Each true neighbour is found with a probability of at least `confidence`. Ties are broken by smallest id. Rows and
    queries are filtered by `select_valid_vectors`, shorter vectors are zero-padded, and other columns are ignored.
    `sample_rows` limits the size of the sample used to fit the cells.
    """
    spark = rows.sparkSession
    rows, queries = (
        checkpoint_step(select_valid_vectors(df, id_col, vector_col))
        for df in (rows, queries)
    )
    n_rows, dimensions, max_norm = rows.selectExpr(
        "count(*)", "max(size(vector))", f"sqrt(max({SQUARED_NORM}))"
    ).first()
    (query_dimensions,) = queries.selectExpr("max(size(vector))").first()
    if not (n_rows and query_dimensions):
        return spark.createDataFrame([], _RESULT_SCHEMA)
    directions = np.random.default_rng(seed).standard_normal(
        (max(dimensions, query_dimensions) + 1, projections)
    )
    projection = Projection(
        directions, max_norm, chi_square_quantile(confidence, projections)
    )
    cells = _fit_cells(
        rows,
        projection,
        min(n_rows / shard_rows, sample_rows / _SAMPLE_ROWS_PER_CELL),
        sample_rows,
    )

    @F.arrow_udf("long")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(cells.leaves_of(projection.of_rows(projection.matrix(vectors))))

    indexed_rows = checkpoint_step(rows.withColumn("cell", assign_cell("vector")))
    shard_counts = _count_parts_per_cell(indexed_rows, shard_rows, "shards")

    def search(query_df: DataFrame, home_only: bool) -> DataFrame:
        @F.arrow_udf("array<long>")
        def select_probe_cells(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            return _route_queries(
                projection.matrix(vectors),
                min_scores.to_numpy(),
                projection,
                cells,
                home_only,
            )

        probes = checkpoint_step(
            query_df.withColumn("cell", select_probe_cells("vector", "floor"))
        )
        probes = probes.withColumn("cell", F.explode("cell"))
        grid = shard_counts.join(
            _count_parts_per_cell(probes, block_queries, "blocks"), "cell"
        )
        # Small enough to broadcast: one row per cell, and there are fewer cells than sampled rows.
        grid = F.broadcast(checkpoint_step(grid))
        grouped_rows = _assign_tiles(indexed_rows, grid, "shard", "block")
        grouped_queries = _assign_tiles(probes, grid, "block", "shard")
        tiles = grouped_rows.cogroup(grouped_queries)
        return tiles.applyInArrow(
            lambda shard, block: _search_shard(shard, block, projection, k),
            _CANDIDATE_SCHEMA,
        )

    home_results = checkpoint_step(
        _select_top_k(search(queries.withColumn("floor", F.lit(-math.inf)), True), k)
    )
    min_scores = home_results.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    other_cell_results = search(
        queries.join(min_scores, "id", "left").fillna({"floor": -math.inf}), False
    )
    return _select_top_k(home_results.drop("rank").unionByName(other_cell_results), k)


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile by bisection on the closed-form CDF for even degrees of freedom."""
    if degrees < 2 or degrees % 2 or not 0 < probability < 1:
        raise ValueError(
            "needs an even number of projections and a confidence between 0 and 1"
        )
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        half_mid = (low + high) / 4
        tail = sum(
            math.exp(i * math.log(half_mid) - half_mid - math.lgamma(i + 1))
            for i in range(degrees // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail < probability else (low, 2 * half_mid)
        )
    return high


def _fit_cells(
    rows: DataFrame, projection: Projection, n_cells: float, sample_rows: int
) -> KdSplits:
    n_projections = projection.directions.shape[1]

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            projection.of_rows(projection.matrix(vectors)).ravel(),
            n_projections * np.arange(len(vectors) + 1),
        )

    sample = sample_by_hash(rows, "id", sample_rows).select(
        project("vector").alias("point")
    )
    return KdSplits(
        as_matrix(sample.toArrow()["point"], n_projections),
        (math.ceil(n_cells) - 1).bit_length(),
    )


def _count_parts_per_cell(df: DataFrame, part_size: int, output_col: str) -> DataFrame:
    return df.groupBy("cell").agg(F.ceil(F.count("*") / part_size).alias(output_col))


def _assign_tiles(df: DataFrame, grid: DataFrame, partition_col: str, replica_col: str):
    """Hash each row to one `partition_col` value in its cell, replicate it across `replica_col`, and group by tile."""
    tile_exprs = (
        f"pmod(xxhash64(id), {partition_col}s) AS {partition_col}",
        f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
    )
    return (
        df.join(grid, "cell")
        .selectExpr(*df.columns, *tile_exprs)
        .groupBy("cell", "shard", "block")
    )


def _route_queries(
    queries: np.ndarray,
    min_scores: np.ndarray,
    projection: Projection,
    cells: KdSplits,
    home_only: bool,
) -> pa.Array:
    """Return each query's home cell if `home_only`, else the other cells within its minimum score's search radius."""
    points = projection.of_queries(queries)
    home_cells = cells.leaves_of(points)
    if home_only:
        return to_list_array(home_cells, np.arange(len(home_cells) + 1))
    sq_radii = projection.reach(min_scores, np.sqrt(squared_norms(queries)))
    nearby_cells = (
        np.flatnonzero(cells.leaf_distances(point) <= sq_radius)
        for point, sq_radius in zip(points, sq_radii)
    )
    return pa.array(
        [
            cell_ids[cell_ids != home]
            for cell_ids, home in zip(nearby_cells, home_cells)
        ],
        pa.list_(pa.int64()),
    )


class _Shard:
    """A shard of vectors, indexed by a kd-tree over their projections."""

    def __init__(self, rows: pa.Table, projection: Projection):
        self._ids = rows["id"].to_numpy()
        self._vectors = projection.matrix(rows["vector"])
        self._projection, self._tree = projection, KdTree(
            projection.of_rows(self._vectors)
        )
        self._rough = (self._vectors / projection.longest).astype(np.float32)

    def search(
        self, query_id: int, query: np.ndarray, min_score: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k rows that score at least `min_score`."""
        ids = self._ids[:0]
        scores = np.empty(0)
        norm = math.sqrt(query @ query)
        unit_query = (query / norm).astype(np.float32)
        scale = norm * self._projection.longest
        for rows, distances in self._tree.nearest_first(
            self._projection.of_queries(query[None])[0]
        ):
            if distances[0] > self._projection.reach(min_score, norm):
                break
            # A float32 prefilter, with a margin for rounding error, prunes most candidates at a third of the cost.
            rows = rows[
                self._rough.take(rows, axis=0) @ unit_query
                >= min_score / scale - (len(query) + 2) * 2.0**-22
            ]
            if len(rows := rows[self._ids[rows] != query_id]):
                # Unlike a matrix product, einsum rounds identical rows identically regardless of their position.
                exact_scores = np.einsum("ij,j->i", self._vectors[rows], query)
                ids = np.append(ids, self._ids[rows[exact_scores >= min_score]])
                scores = np.append(scores, exact_scores[exact_scores >= min_score])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                min_score = scores[-1] if len(top_k) == k else min_score
        return ids, scores


def _search_shard(
    rows: pa.Table, block: pa.Table, projection: Projection, k: int
) -> pa.Table:
    """Return a shard's top k rows for each query in a block."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(rows) and len(block):
        shard = _Shard(rows, projection)
        queries = projection.matrix(block["vector"])
        for query_id, query, min_score in zip(
            block["id"].to_pylist(), queries, block["floor"].to_pylist()
        ):
            ids, scores = shard.search(query_id, query, min_score, k)
            results.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        F.col("rank") <= k
    )
