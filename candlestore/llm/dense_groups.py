"""Exact similarity links for embedding groups too dense for neighbour lists, without materializing a row per pair.

A group's core is the nodes within half the threshold angle of its centre. By the triangle inequality all core pairs
are linked, so only pairs involving a non-core (rim) node are compared. Comparisons run in tiles, each made up of two
blocks of bounded size.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestore.llm.neighbour_graph import NNDescent
from candlestore.llm.steps import map_groups, checkpoint_step
from candlestore.llm.vectors import as_matrix, normalize_rows
from candlestore.operators.frames import with_columns, union_by_name, summarize

# Cosine tolerance that prevents rounding errors from classifying a rim node as core.
_CORE_MARGIN = 1e-9
# Angular tolerance that prevents rounding errors from excluding a node from a group's search radius.
_REACH_MARGIN = 1e-6


def find_external_links(
    targets: DataFrame, members: DataFrame, descent: NNDescent, block_rows: int
) -> DataFrame:
    """Return edges (`src`, `dst`) connecting each group to every external node linked to one of its `targets`.

    `targets` is a subset of `members`; both have `node` and `component` columns. By the triangle inequality, a linked
    node lies within the targets' radius plus the threshold angle of the group's representative node. Every node in
    that range is compared with all of the group's targets, so the result does not depend on neighbour list capacity.
    """
    points = descent.points.select("node", "label", "vector")
    kernel_args = {"dimensions": descent.dimensions, "threshold": descent.threshold}
    centres = points.toDF("component", "label", "centre")
    targets = targets.join(points.drop("label"), "node")
    cosines = targets.join(centres, "component").withColumn(
        "cosine", _cosine_with_centre(descent.dimensions)
    )
    radii = checkpoint_step(
        summarize(
            cosines, ["component"], radius="acos(greatest(-1d, least(1d, min(cosine))))"
        )
    )
    group_bounds = radii.join(
        centres.withColumnRenamed("centre", "vector"), "component"
    )
    assigned_points = with_columns(
        points.join(members, "node", "left"), component="coalesce(component, node)"
    )
    candidate_kernel = partial(_find_candidate_groups, **kernel_args)
    probes = _map_tiles(
        assigned_points,
        group_bounds,
        "label",
        block_rows,
        candidate_kernel,
        "node long, component long",
    )
    if probes.isEmpty():
        return probes.toDF("src", "dst")
    probes = probes.join(points.drop("label"), "node")
    link_kernel = partial(_link_to_nearest_members, **kernel_args)
    return _map_tiles(
        probes, targets, "component", block_rows, link_kernel, "src long, dst long"
    )


def count_dense_links(
    members: DataFrame, descent: NNDescent, block_rows: int
) -> DataFrame:
    """Return partial `degree` and `linked_rows` counts. Sum them by node and component for within-group totals."""
    member_vectors = members.join(
        descent.points.select("node", "copies", "vector"), "node"
    )
    flagged_members = checkpoint_step(_flag_core_members(member_vectors, descent))
    group_sizes = summarize(
        flagged_members,
        ["component"],
        core_nodes="count_if(in_core)",
        core_rows="sum(if(in_core, copies, 0))",
        core_blocks=f"ceil(count_if(in_core) / {block_rows})",
        rim_blocks=f"ceil(count_if(NOT in_core) / {block_rows})",
    )
    members_with_sizes = flagged_members.join(checkpoint_step(group_sizes), "component")
    core_counts = members_with_sizes.filter("in_core").selectExpr(
        "node",
        "component",
        "core_nodes - 1 AS degree",
        "core_rows - copies AS linked_rows",
    )
    block_expr = "if(in_core, rim_blocks, 0) + pmod(xxhash64(node), if(in_core, core_blocks, rim_blocks)) AS block"
    partner_expr = (
        "explode(sequence(0, rim_blocks + if(in_core, 0, core_blocks) - 1)) AS partner"
    )
    tiles = (
        members_with_sizes.filter("rim_blocks > 0")
        .selectExpr("component", "node", "copies", "vector", block_expr, partner_expr)
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )
    kernel = partial(
        _count_in_tiles, dimensions=descent.dimensions, threshold=descent.threshold
    )
    return core_counts.unionByName(
        map_groups(
            tiles, ["component", "low", "high"], kernel, core_counts.schema.toDDL()
        )
    )


def _map_tiles(
    probes: DataFrame,
    targets: DataFrame,
    key: str,
    block_rows: int,
    kernel,
    schema: str,
) -> DataFrame:
    """Apply `kernel` to tiles covering each same-key (probe, target) pair exactly once, and checkpoint the result."""
    combined = with_columns(probes, visiting="true").unionByName(
        with_columns(targets, visiting="false"), allowMissingColumns=True
    )
    side_filters = {"visitor": "visiting", "host": "NOT visiting"}
    block_counts = {
        f"{side}_blocks": f"ceil(count_if({predicate}) / {block_rows})"
        for side, predicate in side_filters.items()
    }
    tiles = combined.join(
        checkpoint_step(
            summarize(combined, [key], **block_counts).filter(
                "visitor_blocks > 0 AND host_blocks > 0"
            )
        ),
        key,
    )
    for side, predicate in side_filters.items():
        own_block = f"array(pmod(xxhash64(node, component), {side}_blocks))"
        all_blocks = f"sequence(0, {side}_blocks - 1)"
        tiles = tiles.selectExpr(
            "*", f"explode(if({predicate}, {own_block}, {all_blocks})) AS {side}_block"
        )
    return checkpoint_step(
        map_groups(tiles, [key, "visitor_block", "host_block"], kernel, schema)
    )


def _cosine_with_centre(dimensions: int) -> Column:
    @F.arrow_udf("double")
    def cosine(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        unit_vectors, unit_centres = (
            normalize_rows(as_matrix(array, dimensions)) for array in (vectors, centres)
        )
        return pa.array((unit_vectors * unit_centres).sum(axis=1))

    return cosine("vector", "centre")


def _flag_core_members(members: DataFrame, descent: NNDescent) -> DataFrame:
    """Add the `in_core` flag. Counts are correct for any centre; the mean direction is used to get a large core."""
    min_cosine = float(np.sqrt((1 + descent.threshold) / 2)) + _CORE_MARGIN
    members_with_scale = with_columns(
        members, scale="greatest(array_max(vector), -array_min(vector))"
    )
    coordinates = members_with_scale.selectExpr(
        "component", "scale", "posexplode(vector) AS (axis, value)"
    )
    axis_sums = summarize(
        coordinates, ["component", "axis"], total="sum(value / scale)"
    )
    centres = summarize(
        axis_sums,
        ["component"],
        centre="sort_array(collect_list(struct(axis, total))).total",
    )
    joined = members.join(checkpoint_step(centres), "component")
    return joined.withColumn(
        "in_core", _cosine_with_centre(descent.dimensions) >= min_cosine
    ).drop("centre")


def _count_in_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray, dimensions: int, threshold: float
):
    """Count each node's links to the other block in its tile, or within its own block for a single-block tile."""
    for tile in (batch[start:end] for start, end in pairwise(offsets)):
        vectors = normalize_rows(as_matrix(tile["vector"], dimensions))
        blocks, partners, copies = (
            tile[name].to_numpy() for name in ("block", "partner", "copies")
        )
        for block in np.unique(blocks):
            src = np.flatnonzero(blocks == block)
            dst = np.flatnonzero(partners == block)
            is_link = (vectors[src] @ vectors[dst].T >= threshold) & (
                src[:, None] != dst
            )
            counts = {
                "degree": is_link.sum(axis=1),
                "linked_rows": is_link @ copies[dst],
            }
            yield pa.record_batch(
                {
                    "node": tile["node"].take(src),
                    "component": tile["component"].take(src),
                    **counts,
                }
            )


def _find_candidate_groups(
    batch: pa.RecordBatch, offsets: np.ndarray, dimensions: int, threshold: float
):
    """Pair each probe with the other groups in its tile whose centres are close enough that a member could match."""
    for tile in (batch[start:end] for start, end in pairwise(offsets)):
        is_probe = tile["visiting"].to_numpy(zero_copy_only=False)
        probes = tile.filter(is_probe)
        groups = tile.filter(~is_probe)
        vectors = normalize_rows(as_matrix(tile["vector"], dimensions))
        max_angle = (
            groups["radius"].to_numpy()
            + np.arccos(np.clip(threshold, -1, 1))
            + _REACH_MARGIN
        )
        in_range = vectors[is_probe] @ vectors[~is_probe].T >= np.where(
            max_angle < np.pi, np.cos(max_angle), -2
        )
        is_external = (
            probes["component"].to_numpy()[:, None] != groups["component"].to_numpy()
        )
        probe_idx, group_idx = np.nonzero(in_range & is_external)
        yield pa.record_batch(
            {
                "node": probes["node"].take(probe_idx),
                "component": groups["component"].take(group_idx),
            }
        )


def _link_to_nearest_members(
    batch: pa.RecordBatch, offsets: np.ndarray, dimensions: int, threshold: float
):
    """Yield an edge from each probe to the nearest group member in its tile if their similarity meets the threshold."""
    for tile in (batch[start:end] for start, end in pairwise(offsets)):
        nodes = tile["node"].to_numpy()
        is_probe = tile["visiting"].to_numpy(zero_copy_only=False)
        if not is_probe.all():
            vectors = normalize_rows(as_matrix(tile["vector"], dimensions))
            cosines = vectors[is_probe] @ vectors[~is_probe].T
            has_link = cosines.max(axis=1) >= threshold
            nearest = nodes[~is_probe][cosines.argmax(axis=1)]
            yield pa.record_batch(
                {"src": nodes[is_probe][has_link], "dst": nearest[has_link]}
            )
