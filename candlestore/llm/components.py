"""Connected components of a large graph, by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestore.llm.steps import checkpoint_step

# Contract the graph until at most this many edges (16 MB) remain, then finish in a single task.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return each `node` in the edge list (`src`, `dst`) with its `component`, the smallest reachable node ID.

    Edges are treated as undirected. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    edges = checkpoint_step(edges.select("src", "dst").filter("src != dst"))
    if edges.count() <= edges_per_task:
        return checkpoint_step(
            edges.repartition(1).mapInArrow(
                _find_local_components, "node long, component long"
            )
        )

    # Map each node to the lowest-hashed of itself and its neighbours. Random order contracts even long paths quickly.
    adjacency = edges.selectExpr(
        "inline(array(struct(src AS node, dst AS other), struct(dst AS node, src AS other)))"
    )
    hub_expr = f"min(least(struct(xxhash64({seed}, node), node AS id), struct(xxhash64({seed}, other), other AS id))).id"
    hubs = checkpoint_step(adjacency.groupBy("node").agg(F.expr(hub_expr).alias("hub")))
    contracted = edges
    for endpoint in ("src", "dst"):
        contracted = (
            contracted.join(hubs.toDF(endpoint, "hub"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("hub", endpoint)
        )
    hub_roots = connected_components(
        contracted.distinct(), edges_per_task, seed + 1
    ).toDF("hub", "root")
    node_roots = hubs.join(hub_roots, "hub", "left").selectExpr(
        "node", "coalesce(root, hub) AS root"
    )
    component_ids = node_roots.groupBy("root").agg(F.min("node").alias("component"))
    return checkpoint_step(
        node_roots.join(checkpoint_step(component_ids), "root").select(
            "node", "component"
        )
    )


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components joined by the edges (`src`, `dst`). Each label is the smallest index in its component."""
    while np.any(labels_differ := labels[src] != labels[dst]):
        src, dst = src[labels_differ], dst[labels_differ]
        low = np.minimum(labels[src], labels[dst])
        high = np.maximum(labels[src], labels[dst])
        labels = labels.copy()
        np.minimum.at(labels, high, low)
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def _find_local_components(batches):
    edge_arrays = [np.column_stack([batch["src"], batch["dst"]]) for batch in batches]
    if edge_arrays:
        nodes, node_indexes = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        labels = merge_labels(np.arange(len(nodes)), *node_indexes.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
