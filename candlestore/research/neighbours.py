"""Find the historical bars, across all symbols, whose trend is most similar to each symbol's current trend.

This is a k-nearest-neighbour join that avoids a cross join. A k-d tree built from a bounded sample
partitions the feature space into cells. Each query first searches one nearby cell to get an upper
bound on its neighbour distance, then searches only the cells within that bound. Each task splits its
cell further into small leaves, so a query scans few state vectors even in a large cell. The sample
affects only search performance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from candlestore.functions.times import MINUTE
from candlestore.operators.cleaning import keep_last
from candlestore.operators.features import add_moving_averages
from candlestore.operators.frames import with_columns, materialize_lookup, summarize
from candlestore.operators.series import over_clause
from candlestore.research.signals import select_tradable_bars
from candlestore.schema import PERIODS
from candlestore.workspace import materialize

POINTS_PER_CELL = 4_096
POINTS_PER_LEAF = 128
# Cells with more points than this are salted and searched in parts.
POINTS_PER_TASK = 500_000
# Caps the sampled tree at 2^18 cells: 2 million sample points (80 MB) and 50 MB of node bounds to broadcast.
MAX_TREE_DEPTH = 18
SAMPLES_PER_CELL = 8
# State vectors equal at this precision (e.g. those of flat prices) are interchangeable as neighbours.
STATE_TOLERANCE = "1e-9"


def _to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns])


def _build_kd_tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a k-d tree by median splits on the highest-variance axis, as arrays where node i has children 2i and 2i + 1."""
    split_axes = np.zeros(2**depth, dtype=np.int8)
    thresholds = np.zeros(2**depth)
    stack = [(1, sample)]
    while stack:
        node, points = stack.pop()
        if node < 2 ** depth and len(points):
            split_axes[node] = axis = points.std(axis=0).argmax()
            thresholds[node] = np.median(points[:, axis])
            right_mask = points[:, axis] > thresholds[node]
            stack += [
                (2 * node, points[~right_mask]),
                (2 * node + 1, points[right_mask]),
            ]
    return split_axes, thresholds


def _assign_leaves(
    points: np.ndarray, split_axes: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    nodes = np.ones(len(points), dtype=np.int64)
    for _ in range(len(thresholds).bit_length() - 1):
        nodes = 2 * nodes + (
            points[np.arange(len(nodes)), split_axes[nodes]] > thresholds[nodes]
        )
    return nodes


def _select_candidates(
    states: DataFrame, feature_cols: Sequence[str], k: int
) -> DataFrame:
    """Select the candidate state vectors and assign each to a `cell`.

    Only the earliest `k` duplicates of a vector are kept, since they are eligible whenever a later one is.
    """
    count = states.count()
    depth = min(MAX_TREE_DEPTH, math.ceil(math.log2(max(count / POINTS_PER_CELL, 1))))
    sample_fraction = min(1.0, SAMPLES_PER_CELL * 2**depth / max(count, 1))
    sample = _to_matrix(
        states.select(*feature_cols).sample(sample_fraction, seed=0).toArrow(),
        feature_cols,
    )
    tree = states.sparkSession.sparkContext.broadcast(
        _build_kd_tree(np.unique(sample, axis=0), depth)
    )

    def add_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell",
                pa.array(_assign_leaves(_to_matrix(batch, feature_cols), *tree.value)),
            )

    dedup_window = over_clause(
        [f"rint({column} / {STATE_TOLERANCE})" for column in feature_cols],
        ["epoch", "symbol"],
    )
    candidates = (
        with_columns(states, copy=f"row_number() {dedup_window}")
        .filter(f"copy <= {k}")
        .drop("copy")
    )
    return materialize(
        candidates.mapInArrow(add_cell, f"{candidates.schema.toDDL()}, cell bigint")
    )


def _compute_node_bounds(
    candidates: DataFrame, feature_cols: Sequence[str], k: int
) -> dict[str, np.ndarray]:
    """Compute each node's bounding box and the earliest times a cell under it has one bar (`opens`) and `k` (`fills`)."""
    bounding_boxes = summarize(
        candidates,
        ["cell"],
        opens="min(epoch)",
        **{f"low_{column}": f"min({column})" for column in feature_cols},
        **{f"high_{column}": f"max({column})" for column in feature_cols},
    )
    ranked = with_columns(
        candidates, place=f"row_number() {over_clause(['cell'], ['epoch'])}"
    )
    kth_epochs = ranked.filter(f"place = {k}").selectExpr(
        "cell", "double(epoch) AS fills"
    )
    cell_bounds = (
        bounding_boxes.join(kth_epochs, "cell", "left")
        .fillna(math.inf, ["fills"])
        .toArrow()
    )

    cells = cell_bounds["cell"].to_numpy()
    node_bounds = {}
    for name, columns, reducer, identity in (
        ("low", [f"low_{column}" for column in feature_cols], np.minimum, math.inf),
        ("high", [f"high_{column}" for column in feature_cols], np.maximum, -math.inf),
        ("opens", ["opens"], np.minimum, math.inf),
        ("fills", ["fills"], np.minimum, math.inf),
    ):
        num_levels = int(cells.max(initial=1)).bit_length()
        node_bounds[name] = np.full((2**num_levels, len(columns)), identity)
        for level in range(num_levels):
            reducer.at(
                node_bounds[name], cells >> level, _to_matrix(cell_bounds, columns)
            )
    return node_bounds


def _select_search_cells(
    node_bounds: dict[str, np.ndarray],
    point: np.ndarray,
    max_epoch: int,
    max_distance: float | None,
) -> np.ndarray:
    """Return the cells within `max_distance` that have a bar at or before `max_epoch`.

    Without `max_distance`, return one nearby cell with at least k eligible bars or, if there is none,
    every cell with an eligible bar.
    """
    is_greedy = max_distance is None and node_bounds["fills"][1, 0] <= max_epoch
    radius = math.inf if max_distance is None else max_distance * (1 + 1e-12)
    frontier = np.array([1])
    while len(frontier) and 2 * frontier[0] < len(node_bounds["low"]):
        children = np.concatenate([2 * frontier, 2 * frontier + 1])
        children = children[
            node_bounds["fills" if is_greedy else "opens"][children, 0] <= max_epoch
        ]
        axis_distances = np.maximum(
            node_bounds["low"][children] - point, point - node_bounds["high"][children]
        ).clip(min=0)
        box_distances = np.linalg.norm(axis_distances, axis=1)
        frontier = children[
            [box_distances.argmin()] if is_greedy else box_distances <= radius
        ]
    return frontier


def _find_nearest_in_cell(
    queries: pa.Table, states: pa.Table, feature_cols: Sequence[str], k: int
) -> pa.Table:
    """Find each query's `k` nearest eligible neighbours in a cell, scanning leaves within the radius, nearest first."""
    query_indices = []
    match_indices = []
    distances = []
    if len(queries) and len(states):
        states = states.sort_by([("epoch", "ascending"), ("symbol", "ascending")])
        points = _to_matrix(states, feature_cols)
        epochs = states["epoch"].to_numpy()
        leaf_ids = _assign_leaves(
            points,
            *_build_kd_tree(points, (len(points) // POINTS_PER_LEAF).bit_length()),
        )
        leaf_order = np.argsort(leaf_ids)
        leaves = np.split(leaf_order, 1 + np.flatnonzero(np.diff(leaf_ids[leaf_order])))
        low, high = (
            np.array([reducer(points[leaf], axis=0) for leaf in leaves])
            for reducer in (np.min, np.max)
        )
        query_params = zip(
            _to_matrix(queries, feature_cols),
            queries["until"].to_pylist(),
            queries["bound"].to_pylist(),
        )
        for query_index, (point, max_epoch, max_distance) in enumerate(query_params):
            box_distances = np.linalg.norm(
                np.maximum(low - point, point - high).clip(min=0), axis=1
            )
            nearest, radius = [], math.inf if max_distance is None else max_distance
            for leaf in np.argsort(box_distances):
                if box_distances[leaf] > radius:
                    break
                rows = leaves[leaf][epochs[leaves[leaf]] <= max_epoch]
                leaf_matches = zip(
                    np.linalg.norm(points[rows] - point, axis=1).tolist(), rows.tolist()
                )
                nearest = sorted(
                    [*nearest, *(match for match in leaf_matches if match[0] <= radius)]
                )[:k]
                radius = nearest[-1][0] if len(nearest) == k else radius
            query_indices += [query_index] * len(nearest)
            distances += [distance for distance, _ in nearest]
            match_indices += [row for _, row in nearest]
    result = queries.select(["symbol", "until", *feature_cols]).take(
        pa.array(query_indices, pa.int64())
    )
    for name in ("symbol", "epoch"):
        result = result.append_column(
            f"match_{name}", states[name].take(pa.array(match_indices, pa.int64()))
        )
    return result.append_column("distance", pa.array(distances, pa.float64()))


def _search(
    queries: DataFrame,
    candidates: DataFrame,
    node_bounds: Broadcast,
    feature_cols: Sequence[str],
    k: int,
) -> DataFrame:
    """Find each query's `k` nearest eligible candidates in the cells selected by its distance `bound`."""

    def add_search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_params = zip(
                _to_matrix(batch, feature_cols),
                batch["until"].to_pylist(),
                batch["bound"].to_pylist(),
            )
            cells_per_query = [
                _select_search_cells(node_bounds.value, *query)
                for query in query_params
            ]
            yield batch.append_column(
                "cells", pa.array(cells_per_query, pa.list_(pa.int64()))
            )

    repartitioned = queries.repartition(
        queries.sparkSession.sparkContext.defaultParallelism, "symbol"
    )
    queries_with_cells = repartitioned.mapInArrow(
        add_search_cells, f"{queries.schema.toDDL()}, cells array<bigint>"
    )
    salt_counts = materialize_lookup(
        summarize(candidates, ["cell"], parts=f"ceil(count(*) / {POINTS_PER_TASK})")
    )
    probes = queries_with_cells.selectExpr(
        *queries.columns, "explode(cells) AS cell"
    ).join(salt_counts, "cell")
    probes = probes.selectExpr(
        *queries.columns, "cell", "explode(sequence(0, parts - 1)) AS part"
    )
    salted_candidates = with_columns(
        candidates.join(salt_counts, "cell"),
        part="pmod(xxhash64(symbol, epoch), parts)",
    )
    query_schema = queries.select("symbol", "until", *feature_cols).schema.toDDL()
    matches = (
        probes.groupBy("cell", "part")
        .cogroup(salted_candidates.groupBy("cell", "part"))
        .applyInArrow(
            lambda cell_queries, cell_states: _find_nearest_in_cell(
                cell_queries, cell_states, feature_cols, k
            ),
            f"{query_schema}, match_symbol string, match_epoch bigint, distance double",
        )
    )
    rank_window = over_clause(["symbol"], ["distance", "match_epoch", "match_symbol"])
    return with_columns(matches, place=f"row_number() {rank_window}").filter(
        f"place <= {k}"
    )


def find_similar_states(
    bars: DataFrame,
    k: int = 10,
    min_age_minutes: int = 200,
    periods: Sequence[int] = PERIODS,
) -> DataFrame:
    """For each symbol's latest bar, find the `k` nearest bars that are at least `min_age_minutes` older.

    A bar's state vector holds its normalized slopes in basis points, and distance is Euclidean.
    """
    feature_exprs = {f"x_{n}": f"1e4 * ma_slope_norm_{n}" for n in periods}
    feature_cols = list(feature_exprs)
    slopes = add_moving_averages(select_tradable_bars(bars), periods).filter(
        f"ma_slope_{periods[0]} IS NOT NULL"
    )
    states = materialize(
        with_columns(slopes, epoch="unix_seconds(ts)", **feature_exprs).select(
            "symbol", "epoch", *feature_cols
        )
    )
    candidates = _select_candidates(states, feature_cols, k)
    node_bounds = bars.sparkSession.sparkContext.broadcast(
        _compute_node_bounds(candidates, feature_cols, k)
    )

    query_cols = ["symbol", "until", *feature_cols]
    latest_states = with_columns(
        keep_last(states, ["symbol"], ["epoch"]),
        until=f"epoch - {min_age_minutes * MINUTE}",
    )
    initial_matches = _search(
        latest_states.selectExpr(*query_cols, "double(NULL) AS bound"),
        candidates,
        node_bounds,
        feature_cols,
        k,
    )
    bounded_queries = summarize(initial_matches, query_cols, bound="max(distance)")
    return _search(
        bounded_queries, candidates, node_bounds, feature_cols, k
    ).selectExpr(
        "symbol",
        "place",
        "match_symbol",
        "timestamp_seconds(match_epoch) AS match_ts",
        "distance",
    )
