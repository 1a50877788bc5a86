"""Near-duplicate detection for embeddings using NN-descent.

Identical vectors are deduplicated into one node. The neighbour graph (see `neighbour_graph`) is refined until it
converges, and edges at or above the threshold are kept as links. The descent is reseeded for as long as new seeds add
links. For components too dense for neighbour lists, links are found and counted exactly (see `dense_groups`).
Finally, recall is audited on the remaining nodes (see `recall_audit`), and seeding continues if it is too low.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestore.llm.components import connected_components
from candlestore.llm.dense_groups import count_dense_links, find_external_links
from candlestore.llm.neighbour_graph import NNDescent
from candlestore.llm.recall_audit import RecallAudit
from candlestore.llm.steps import named, checkpoint_and_clean_up, checkpoint_step
from candlestore.llm.vectors import select_valid_vectors
from candlestore.operators.frames import summarize

# NN-descent has converged when a step's new links make up at most this fraction of all links.
_CONVERGENCE_THRESHOLD = 0.005


class LowRecallError(RuntimeError):
    """Raised when audited recall is still below the minimum after the final seeding round."""


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    neighbours: int = 8,
    max_neighbours: int = 32,
    block_rows: int = 1_024,
    audit_nodes: int = 2_048,
    min_recall: float = 0.97,
    max_seedings: int = 16,
) -> DataFrame:
    """Find near-duplicate embeddings, returning vec_id, n_links, component_id, kept and recall for each input row.

    Two vectors are linked if their cosine similarity is at least `threshold` and, when `label_col` is set, their
    labels are equal and non-null. `component_id` is the smallest ID in the row's connected component.

    `recall` is the same in every row: the mean fraction of true links found for sampled nodes outside dense groups.
    The sample starts at about `audit_nodes` and grows until it contains enough linked nodes. If no node outside the
    dense groups has a link, recall cannot be measured and is null.

    Rows excluded by `select_valid_vectors` have no links and are kept. Rows with the same ID get the same result, and
    a null ID gets a null component. Shorter vectors are zero-padded. Other columns are ignored.
    """
    labelled = df.filter(named(label_col).isNotNull()) if label_col else df
    label_hash = F.xxhash64(named(label_col) if label_col else F.lit(0))
    dedup_key = F.struct("label", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))

    def find_duplicates() -> DataFrame:
        vectors = checkpoint_step(
            select_valid_vectors(
                labelled, id_col, vector_col, label=label_hash
            ).withColumn("content", dedup_key)
        )
        points = summarize(
            vectors,
            ["content", "label"],
            node="min(id)",
            copies="count(*)",
            vector="first(vector)",
        )
        points = checkpoint_step(points)
        dimensions = points.selectExpr("max(size(vector))").first()[0] or 1
        descent = NNDescent(points, dimensions, threshold, neighbours, max_neighbours)
        link_counts, recall = _run_nn_descent(
            descent,
            RecallAudit(descent, audit_nodes),
            block_rows,
            min_recall,
            max_seedings,
        )
        nodes = points.join(link_counts, "node", "left").selectExpr(
            "content",
            "copies - 1 + coalesce(linked_rows, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
        results = vectors.select("content", F.col("id").alias("vec_id")).join(
            nodes, "content"
        )
        return (
            df.select(named(id_col).cast("long").alias("vec_id"))
            .join(results, "vec_id", "left")
            .selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component, vec_id) AS component_id",
            )
            .withColumns(
                {
                    "kept": F.expr("vec_id <=> component_id"),
                    "recall": F.lit(recall).cast("double"),
                }
            )
        )

    return checkpoint_and_clean_up(df.sparkSession, find_duplicates)


def _run_nn_descent(
    descent: NNDescent,
    audit: RecallAudit,
    block_rows: int,
    min_recall: float,
    max_seedings: int,
) -> tuple[DataFrame, float | None]:
    """Return the link counts and recall of the first converged graph that passes the recall audit."""
    for graph in _iter_converged_graphs(descent, max_seedings):
        link_counts, dense_nodes = _count_links(graph, descent, block_rows)
        recall = audit.recall(link_counts, dense_nodes)
        if recall is None or recall >= min_recall:
            return link_counts, recall
    raise LowRecallError(
        f"found {recall:.1%} of the audited links; raise neighbours or max_seedings"
    )


def _iter_converged_graphs(
    descent: NNDescent, max_seedings: int
) -> Iterator[DataFrame]:
    """Yield the graph whenever reseeding adds no new links, and again after the final seeding round."""
    graph, steps = None, count()
    for seed in range(max_seedings):
        graph = descent.merge(graph, descent.seed_proposals(seed), step := next(steps))
        if seed and not _has_new_links(graph, descent, step):
            yield graph
        for step in steps:
            graph = descent.merge(graph, descent.local_join(graph, step - 1), step)
            links = graph.filter(
                (F.col("cosine") >= descent.threshold) & ~F.col("crowded")
            )
            new_count, total_count = links.selectExpr(
                f"count_if(born = {step})", "count(*)"
            ).first()
            if new_count <= _CONVERGENCE_THRESHOLD * total_count:
                break
    yield graph


def _has_new_links(graph: DataFrame, descent: NNDescent, step: int) -> bool:
    """Return whether `step` added any links.

    Links from `crowded` nodes or nodes adjacent to them are ignored, because the exact search finds those anyway.
    """
    links = graph.filter((F.col("cosine") >= descent.threshold) & ~F.col("crowded"))
    adjacent_nodes = links.join(
        graph.filter("crowded").selectExpr("src AS dst"), "dst", "left_semi"
    ).select("src")
    return (
        links.filter(F.col("born") == step)
        .join(adjacent_nodes, "src", "left_anti")
        .count()
        > 0
    )


def _count_links(
    graph: DataFrame, descent: NNDescent, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-node link counts and the members of the dense groups.

    Each linked node has its `component`, `degree` (neighbour count) and `linked_rows` (input rows they represent).
    """
    links = graph.filter(F.col("cosine") >= descent.threshold).select("src", "dst")
    sparse_nodes, dense_nodes = _split_components_by_density(links, graph)
    edges, frontier = links, dense_nodes
    # Nodes added to a dense group may introduce more links, so expand the frontier until each member is visited once.
    while (
        not frontier.isEmpty()
        and not (
            new_edges := find_external_links(frontier, dense_nodes, descent, block_rows)
        ).isEmpty()
    ):
        edges = edges.unionByName(new_edges)
        visited = dense_nodes
        sparse_nodes, dense_nodes = _split_components_by_density(edges, graph)
        frontier = checkpoint_step(dense_nodes.join(visited, "node", "left_anti"))

    adjacency = links.selectExpr(
        "inline(array(struct(src AS node, dst AS other), struct(dst AS node, src AS other)))"
    )
    sparse_counts = (
        adjacency.join(sparse_nodes, "node")
        .distinct()
        .join(descent.points.selectExpr("node AS other", "copies"), "other")
        .selectExpr("node", "component", "1L AS degree", "copies AS linked_rows")
    )
    partial_counts = sparse_counts.unionByName(
        count_dense_links(dense_nodes, descent, block_rows)
    )
    link_counts = summarize(
        partial_counts,
        ["node", "component"],
        degree="sum(degree)",
        linked_rows="sum(linked_rows)",
    )
    return checkpoint_step(link_counts), dense_nodes


def _split_components_by_density(
    links: DataFrame, graph: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return (sparse, dense) node-to-component assignments. A component is dense if it contains a `crowded` node."""
    components = connected_components(links)
    crowded_nodes = graph.filter("crowded").selectExpr("src AS node").distinct()
    dense_components = (
        components.join(crowded_nodes, "node")
        .selectExpr("component", "true AS dense")
        .distinct()
    )
    flagged_nodes = checkpoint_step(
        components.join(checkpoint_step(dense_components), "component", "left")
    )
    return flagged_nodes.filter("dense IS NULL").drop("dense"), flagged_nodes.filter(
        "dense"
    ).drop("dense")
