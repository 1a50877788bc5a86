"""Tests for nearest-neighbour search and embedding deduplication, validated against brute-force results."""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest

from candlestore.llm import dense_groups, queries
from candlestore.llm.embedding_dedup import LowRecallError, find_embedding_duplicates
from candlestore.llm.kd_tree import KdTree
from candlestore.llm.neighbour_graph import NNDescent
from candlestore.llm.projected_search import chi_square_quantile, nearest_neighbours
from tests.llm.support import (
    create_embeddings_df,
    to_sorted_tuples,
    reference_connected_components,
)
from tests.support import create_df

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
EDGES_SCHEMA = "src long, dst long, cosine double"


def make_gaussian_vectors(seed, *shape):
    return np.random.default_rng(seed).standard_normal(shape).astype(np.float32)


def compute_recall(results, vectors, query_ids, k):
    """Return recall@k after validating each query's result order, scores and row count."""
    hits, vectors = 0, vectors.astype(float)
    results_by_query = {
        query_id: list(rows)
        for query_id, rows in groupby(sorted(results), lambda row: row.query_id)
    }
    assert list(results_by_query) == list(query_ids)
    for query_id, rows in results_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        hits += len({row.vec_id for row in rows} & set(exact_top_k))
    return hits / (k * len(results_by_query))


def test_chi_square_quantiles():
    assert chi_square_quantile(0.95, 12) == pytest.approx(21.026, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * math.log(2))


def test_kd_tree_yields_each_point_once_in_distance_order():
    points = np.concatenate([make_gaussian_vectors(0, 2_000, 4), np.ones((700, 4))])
    indices, distances = map(
        np.concatenate,
        zip(*KdTree(points, leaf_size=16).nearest_first(points[5] + 0.1)),
    )
    assert (
        sorted(indices) == list(range(len(points))) and (np.diff(distances) >= 0).all()
    )
    assert distances == pytest.approx(
        ((points[indices] - points[5] - 0.1) ** 2).sum(axis=1)
    )


def test_sharded_search_handles_skewed_data_and_varying_norms(spark):
    vectors = (
        make_gaussian_vectors(0, 30, 16).repeat(40, axis=0)
        + 0.4 * make_gaussian_vectors(1, 1_200, 16)
    ) * (1 + make_gaussian_vectors(2, 1_200, 1) / 9)
    vectors[::3] = 2 * vectors[0]
    invalid_rows = [
        (2_000 + 20 * n, vector, 0) for n, vector in enumerate(INVALID_VECTORS)
    ] + [(None, 9 * vectors[0], 0)]
    embeddings_df = create_embeddings_df(
        spark,
        [(n, vector, None) for n, vector in enumerate(vectors)]
        + [(20, vectors[20], 0)]
        + invalid_rows,
    )
    results = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 20 = 0"),
        10,
        shard_rows=100,
        block_queries=8,
    ).collect()
    assert compute_recall(results, vectors, range(0, 1_200, 20), 10) >= 0.95
    assert [row.vec_id for row in sorted(results) if row.query_id == 0] == list(
        range(3, 33, 3)
    )


def test_search_with_few_or_no_candidates(spark):
    embeddings_df = create_embeddings_df(
        spark, [(0, [1.0, 2.0], 0), (1, [-3.0], 0), (2, [0.0, 1.0, 5.0], 0)]
    )
    assert sorted(
        nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id = 0"), 20
        ).collect()
    ) == [(0, 1, 2, 2), (0, 2, 1, -3)]
    assert (
        nearest_neighbours(create_embeddings_df(spark, []), embeddings_df, 20).collect()
        == []
    )


def test_search_query_on_sample_embeddings(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    results = queries.nearest_embeddings(spark, sample_dir).collect()
    assert compute_recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.9


def test_local_join_proposes_two_hop_neighbours_and_saturated_lists_grow(spark):
    points_df = create_df(
        spark,
        "node long, vector array<float>",
        [(1, [1, 0]), (2, [0, 1]), (3, [1, 0.01])],
    )
    nn_descent = NNDescent(
        points_df, dimensions=2, threshold=0.9, neighbours=2, max_neighbours=8
    )
    graph_df = nn_descent.merge(
        None, create_df(spark, EDGES_SCHEMA, [(1, 2, 0.0), (3, 2, 0.01)]), step=0
    )
    assert {
        (row.src, row.dst)
        for row in nn_descent.local_join(graph_df, fresh_step=0).collect()
    } == {(1, 3), (3, 1)}

    candidate_edges = [
        (degree, 100 + n, 0.95 if n < degree else 0.5)
        for degree in (0, 1, 2, 3, 4, 8, 11)
        for n in range(12)
    ]
    neighbour_counts = (
        nn_descent.merge(None, create_df(spark, EDGES_SCHEMA, candidate_edges), step=0)
        .groupBy("src", "crowded")
        .count()
        .collect()
    )
    assert [row[1:] for row in sorted(neighbour_counts)] == [
        (False, n) for n in (2, 2, 4, 4, 8)
    ] + [(True, 8)] * 2


def test_deduplication_matches_brute_force(spark):
    centres = make_gaussian_vectors(0, 700, 32)
    groups = [
        centres,
        centres[:40],
        centres[40:50].repeat(12, axis=0),
        centres[50:51].repeat(300, axis=0),
    ]
    vectors = np.concatenate(groups) + 0.06 * make_gaussian_vectors(1, 1_160, 32)
    vectors = np.concatenate(
        [vectors, vectors[3:4].repeat(50, axis=0), 4 * vectors[60:61]]
    )
    labels = np.arange(len(vectors)) % 7 // 5
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = reference_connected_components(np.argwhere(adjacency).tolist())
    expected = [
        (n, int(row.sum()), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, row in enumerate(adjacency)
    ]

    invalid_rows = [
        (5_000 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2)
    ] + [(n, vectors[0], None) for n in (-1, -2)]
    rows = [
        *zip(range(len(vectors)), vectors, labels.tolist()),
        (0, vectors[0], 0),
        (None, vectors[0], 0),
        *invalid_rows,
    ]
    expected += [
        expected[0],
        (None, 0, None, True),
        *((row[0], 0, row[0], True) for row in invalid_rows),
    ]
    results = find_embedding_duplicates(
        create_embeddings_df(spark, rows), 0.98, label_col="label", block_rows=64
    ).collect()
    assert (
        to_sorted_tuples(row[:4] for row in results) == to_sorted_tuples(expected)
        and results[0].recall == 1
    )


def test_dense_group_is_compared_only_with_boundary_vectors_without_losing_edges(
    spark, monkeypatch
):
    noise_scales = np.concatenate([np.full(900, 0.01), np.linspace(0.1, 0.2, 40)])[
        :, None
    ]
    vectors = (
        make_gaussian_vectors(0, 1, 32)
        + noise_scales * make_gaussian_vectors(1, 940, 32)
    ).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[::47]])
    tile_row_count = spark.sparkContext.accumulator(0)
    count_in_tiles = dense_groups._count_in_tiles

    def spy_count_in_tiles(batch, offsets, **kwargs):
        tile_row_count.add(len(batch))
        return count_in_tiles(batch, offsets, **kwargs)

    monkeypatch.setattr(dense_groups, "_count_in_tiles", spy_count_in_tiles)
    embeddings_df = create_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    results = sorted(
        find_embedding_duplicates(embeddings_df, 0.98, block_rows=32).collect()
    )
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    assert [row.n_links for row in results] == (
        (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1
    ).tolist()
    # Comparing all block pairs would replicate each vector 30 times.
    assert 0 < tile_row_count.value < 5 * len(vectors)


def make_vectors_at_angles(angles, seed: int, noise_scale=5e-4) -> np.ndarray:
    """Generate 32-dimensional vectors at the given angles in a seeded random plane, with noise orthogonal to it."""
    basis = np.linalg.qr(make_gaussian_vectors(seed, 32, 32))[0]
    return (
        np.column_stack(
            [
                np.cos(angles),
                np.sin(angles),
                noise_scale * make_gaussian_vectors(seed + 100, len(angles), 30),
            ]
        )
        @ basis
    )


def suppress_seed_candidates(monkeypatch, node_condition: str, seeds=range(16)) -> None:
    """For the given seeds, drop candidate edges with an endpoint matching the SQL condition, such as `< 2`."""
    original_seed_proposals = NNDescent.seed_proposals
    edge_filter = f"NOT (src {node_condition} OR dst {node_condition})"
    monkeypatch.setattr(
        NNDescent,
        "seed_proposals",
        lambda self, seed: original_seed_proposals(self, seed).filter(
            edge_filter if seed in seeds else "true"
        ),
    )


def test_single_edge_merges_two_dense_groups(spark):
    angles = [0.0] * 499 + [0.01, 0.205] + [0.215] * 499
    noise_scales = np.c_[[0.012] * 499 + [0, 0] + [0.012] * 499]
    rows = [
        (1_000 * k + n, vector, k)
        for k in range(4)
        for n, vector in enumerate(make_vectors_at_angles(angles, k, noise_scales))
    ]
    results = sorted(
        find_embedding_duplicates(
            create_embeddings_df(spark, rows), 0.98, label_col="label", block_rows=256
        ).collect()
    )
    assert [row.vec_id for row in results if row.kept] == [0, 1_000, 2_000, 3_000]
    assert [row.n_links for row in results] == (
        [499] * 499 + [500, 500] + [499] * 499
    ) * 4


def test_dense_group_expands_transitively_to_nodes_missing_from_neighbour_lists(
    spark, monkeypatch
):
    suppress_seed_candidates(monkeypatch, ">= 60")
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(
            make_vectors_at_angles([0.0] * 60 + [0.15, 0.3, 0.55], 0)
        )
    ]
    results = sorted(
        find_embedding_duplicates(
            create_embeddings_df(spark, rows), 0.98, max_seedings=1
        ).collect()
    )
    assert [row[1:3] for row in results] == [(60, 0)] * 60 + [(61, 0), (1, 0), (0, 62)]


def test_recall_audit_detects_missing_edges(spark, monkeypatch):
    monkeypatch.setattr(
        NNDescent,
        "seed_proposals",
        lambda self, seed: create_df(spark, EDGES_SCHEMA, []),
    )
    with pytest.raises(LowRecallError, match="0.0%"):
        find_embedding_duplicates(
            create_embeddings_df(spark, [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0)]),
            0.98,
            max_seedings=1,
        )


@pytest.mark.parametrize("dense_nodes", [0, 300])
def test_recall_audit_detects_missing_isolated_pair(spark, monkeypatch, dense_nodes):
    suppress_seed_candidates(monkeypatch, "< 2")
    vectors = np.concatenate(
        [
            make_vectors_at_angles([0.0, 0.1] + [2.0] * dense_nodes, 0),
            make_gaussian_vectors(1, 600, 32),
        ]
    )
    embeddings_df = create_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    with pytest.raises(LowRecallError, match="found 0.0%"):
        find_embedding_duplicates(
            embeddings_df,
            0.98,
            audit_nodes=2_048 if dense_nodes else 32,
            max_seedings=1,
        )


def test_seeding_repeats_while_new_edges_are_found(spark, monkeypatch):
    suppress_seed_candidates(monkeypatch, "< 4", seeds=[0])
    suppress_seed_candidates(monkeypatch, "< 2", seeds=[1])
    vectors = make_gaussian_vectors(0, 100, 32).repeat(
        2, axis=0
    ) + 0.01 * make_gaussian_vectors(1, 200, 32)
    result_df = find_embedding_duplicates(
        create_embeddings_df(
            spark, [(n, vector, 0) for n, vector in enumerate(vectors)]
        ),
        0.98,
    )
    assert result_df.filter("n_links = 1").count() == 200


def test_recall_is_null_without_edges_to_audit(spark):
    result_df = find_embedding_duplicates(
        create_embeddings_df(spark, [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0)]), 0.98
    )
    assert [row.recall for row in result_df.collect()] == [None, None] and dict(
        result_df.dtypes
    )["recall"] == "double"


def test_deduplication_handles_empty_input(spark):
    assert (
        find_embedding_duplicates(create_embeddings_df(spark, []), 0.98).collect() == []
    )
