"""Exact clustering of near-duplicate documents by the Jaccard similarity of their word shingles.

Links (pairs that meet the threshold) are found with count-vector R-trees (see `count_rtree`). A corpus does not fit
in one tree, so the sets are first partitioned into small overlapping cells such that every link lies within a cell:

1. Prune documents with too many corpus-unique shingles to match. This is counted on a third of each set.
2. Deduplicate identical sets.
3. Apply prefix filtering: with shingles ordered rarest first, two similar sets share a shingle in both prefixes.
   Sets that share a prefix shingle are assigned to the cell of one of them, their leader. Common passages sort last
   and so form no cells.

A large cell is split into tiles, with the leader replicated to each. Members that a tile connects to the leader need
not be compared with each other. Only the remaining ones probe the trees of all the cell's tiles. Candidates are never
capped. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestore.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
)
from candlestore.llm.components import connected_components
from candlestore.llm.count_rtree import SetLinker
from candlestore.llm.shingles import shingle_sets
from candlestore.llm.steps import (
    map_groups,
    named,
    checkpoint_and_clean_up,
    checkpoint_step,
    sanitize_text,
    unique_column_name,
)
from candlestore.operators.frames import summarize

SHINGLE_WORDS = 5
THRESHOLD = 0.75
# Target average weight of a tile. A set's weight is its shingle count plus a fixed overhead for its R-tree point.
TILE_WEIGHT = 500_000
_POINT_WEIGHT = 256
_TILE_ID_EXPR = "pmod(xxhash64(set_id), tiles)"
# Step 1 samples an extra 1/_SLACK of the required overlap, so that a few shared lines do not prevent pruning.
_SLACK = 12


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = False,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the smallest id in the connected component) for each input row.

    Two documents are linked if their intersection is at least `threshold` times their union. `count_links` adds
    n_links, the number of other rows linked to each row; unlike clustering, this requires verifying every link.

    Texts that are null or have no words match nothing. Rows that share an id are treated as one document with all of
    their links. Rows with a null id are excluded from matching and get a null component. Other columns are ignored.
    """
    return _materialize_clusters(
        docs, id_col, text_col, threshold, shingle_words, count_links, tile_weight
    ).drop("variant")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the smallest-id document of each cluster and rows with a null id, deduplicated by id and text."""
    clusters = _materialize_clusters(
        docs, id_col, text_col, threshold, shingle_words, False, TILE_WEIGHT
    )
    join_keys = [id_col, unique_column_name(docs, "variant")]
    duplicates = (
        clusters.filter("doc_id != component_id")
        .select("doc_id", "variant")
        .toDF(*join_keys)
    )
    retained = docs.withColumn(join_keys[1], F.hash(sanitize_text(text_col))).join(
        duplicates.hint("merge"), join_keys, "left_anti"
    )
    return retained.dropDuplicates([*join_keys, text_col]).select(
        *map(named, docs.columns)
    )


def _materialize_clusters(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    threshold: float,
    shingle_words: int,
    count_links: bool,
    tile_weight: int,
) -> DataFrame:
    """Compute and checkpoint the clusters, including `variant`, a text hash that distinguishes rows sharing an id."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    ratio = Fraction(threshold).limit_denominator(10_000)
    text = sanitize_text(text_col)
    texts = docs.select(
        named(id_col).cast("long").alias("doc_id"),
        F.hash(text).alias("variant"),
        text.alias("text"),
    )
    return checkpoint_and_clean_up(
        docs.sparkSession,
        lambda: _compute_clusters(
            texts, ratio, shingle_words, count_links, tile_weight
        ),
    )


def _compute_clusters(
    texts: DataFrame,
    ratio: Fraction,
    shingle_words: int,
    count_links: bool,
    tile_weight: int,
) -> DataFrame:
    profiles = checkpoint_step(_build_shingle_profiles(texts, ratio, shingle_words))
    candidates = profiles.filter("digest IS NOT NULL")
    sets = summarize(
        candidates,
        ["digest"],
        doc_id="min(doc_id)",
        copies="count(*)",
        shingles="first(shingles)",
    )
    sets = checkpoint_step(
        sets.withColumns(
            {"size": F.size("shingles"), "set_id": F.monotonically_increasing_id()}
        )
    )
    cells = _assign_candidate_cells(sets, ratio)
    tiled_cells = cells.join(_count_tiles(cells, tile_weight, "tiles"), "leader")

    duplicate_edges = candidates.selectExpr("digest", "doc_id AS src").join(
        sets.selectExpr("digest", "doc_id AS dst"), "digest"
    )
    components = connected_components(
        duplicate_edges.drop("digest").unionByName(
            _link_cells(tiled_cells, sets, ratio, tile_weight)
        )
    )
    clustered = profiles.join(components, F.col("doc_id") == F.col("node"), "left")
    columns = [
        "doc_id",
        "variant",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
    ]
    if count_links:
        clustered = clustered.join(
            checkpoint_step(_count_links(tiled_cells, sets, ratio)), "digest", "left"
        )
        columns.append("coalesce(n_links, 0) AS n_links")
    return clustered.selectExpr(*columns)


def _min_overlap(sizes, ratio: Fraction):
    return -(-sizes * ratio.numerator // ratio.denominator)


def _sample_sizes(sizes: np.ndarray, ratio: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Return how many of each set's lowest hashes to sample, and how many any linked set's sample must share."""
    overlap = _min_overlap(sizes, ratio)
    return (
        np.minimum(sizes, sizes - overlap + 1 + overlap // _SLACK),
        1 + _min_overlap(overlap, ratio) // _SLACK,
    )


def _build_shingle_profiles(
    texts: DataFrame, ratio: Fraction, shingle_words: int
) -> DataFrame:
    """Return each row's shingle count, plus its set and digest unless it has too many unique shingles to match."""

    def iter_shingle_chunks(batches):
        for batch in batches:
            for chunk in (batch[rows] for rows in slice_by_bytes(batch["text"])):
                hashes, offsets = shingle_sets(chunk["text"], shingle_words)
                yield chunk, hashes, offsets, *_sample_sizes(np.diff(offsets), ratio)

    def sample_shingles(batches):
        for chunk, hashes, offsets, sample_sizes, _ in iter_shingle_chunks(batches):
            doc_keys = chunk.select(["doc_id", "variant"]).take(
                np.repeat(np.arange(len(chunk)), sample_sizes)
            )
            yield doc_keys.append_column(
                "shingle", pa.array(hashes[concat_ranges(offsets[:-1], sample_sizes)])
            )

    def build_profiles(batches):
        for chunk, hashes, offsets, sample_sizes, min_shared in iter_shingle_chunks(
            batches
        ):
            sizes = np.diff(offsets)
            has_id = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            is_candidate = has_id & (
                sample_sizes - chunk["own"].to_numpy() >= min_shared
            )
            digests = [None] * len(chunk)
            for row in np.flatnonzero(is_candidate):
                digests[row] = xxhash.xxh3_128_digest(
                    hashes[offsets[row] : offsets[row + 1]]
                )
            sets = to_list_array(
                hashes[np.repeat(is_candidate, sizes)],
                lengths_to_offsets(sizes * is_candidate),
            )
            profile_cols = {
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": sets,
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "variant": chunk["variant"], **profile_cols}
            )

    unique_counts = (
        texts.mapInArrow(sample_shingles, "doc_id long, variant int, shingle long")
        .groupBy("shingle")
        .agg(
            F.count("*").alias("uses"),
            F.max("doc_id").alias("doc_id"),
            F.max("variant").alias("variant"),
        )
        .filter("uses = 1")
        .groupBy("doc_id", "variant")
        .agg(F.count("*").alias("own"))
    )
    texts_with_counts = texts.join(
        checkpoint_step(unique_counts).hint("merge"), ["doc_id", "variant"], "left"
    ).fillna({"own": 0})
    schema = (
        "doc_id long, variant int, n_shingles long, digest binary, shingles array<long>"
    )
    return texts_with_counts.mapInArrow(build_profiles, schema)


def _assign_candidate_cells(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Assign sets to cells by prefix filtering, returning (`leader`, `set_id`) pairs with the set size.

    The first shingle shared by two linked sets is followed by the rest of their overlap. For threshold t, the overlap
    is at least t times the size of either set, and at least 2t / (1 + t) times the size of the smaller. A shingle
    therefore forms a block only if some set has it in the shorter prefix given by the second bound. Among those sets,
    the one with the lowest fraction of unique shingles is the block's leader.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = checkpoint_step(
        postings.groupBy("shingle").agg(F.count("*").alias("uses")).filter("uses > 1")
    )
    set_window = "PARTITION BY set_id ORDER BY uses DESC, shingle"
    ranked = postings.join(shared_shingles, "shingle").selectExpr(
        "shingle",
        "set_id",
        "bigint(size) AS size",
        f"bigint(row_number() OVER ({set_window})) AS from_end",
        f"size - count(*) OVER ({set_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS own",
    )
    numerator = ratio.numerator
    denominator = ratio.denominator
    prefixes = checkpoint_step(
        ranked.filter(f"from_end * {denominator} >= size * {numerator}")
    )
    in_short_prefix = f"from_end * {numerator + denominator} >= size * {2 * numerator}"
    leader_expr = f"min_by(set_id, if({in_short_prefix}, shiftleft(own * 1024 DIV size, 52) + pmod(xxhash64(set_id), {2**52}), NULL))"
    blocks = prefixes.groupBy("shingle").agg(
        F.expr(leader_expr).alias("leader"), F.count("*").alias("members")
    )
    leaders = checkpoint_step(blocks.filter("members > 1 AND leader IS NOT NULL"))
    return checkpoint_step(
        prefixes.join(leaders, "shingle").select("leader", "set_id", "size").distinct()
    )


def _count_tiles(members: DataFrame, tile_weight: int, output_col: str) -> DataFrame:
    return checkpoint_step(
        summarize(
            members,
            ["leader"],
            **{output_col: f"ceil(sum(size + {_POINT_WEIGHT}) / {tile_weight})"},
        )
    )


def _link_cells(
    tiled_cells: DataFrame, sets: DataFrame, ratio: Fraction, tile_weight: int
) -> DataFrame:
    """Return edges between doc ids that form the same connected components as all links within the cells."""

    def search_tiles(members: DataFrame, group_keys: list[str]) -> DataFrame:
        with_shingles = members.select(
            *group_keys, "set_id", "probes", "indexed", "tiles"
        ).join(sets.drop("digest"), "set_id")
        schema = "leader long, set_id long, size int, tiles long, src long, dst long, with_leader boolean"
        return map_groups(
            with_shingles, group_keys, partial(_link_tiles, ratio=ratio), schema
        )

    tile_expr = f"explode(if(set_id = leader, sequence(0, tiles - 1), array({_TILE_ID_EXPR}))) AS tile"
    local_edges = checkpoint_step(
        search_tiles(
            tiled_cells.selectExpr("*", tile_expr, "true AS probes", "true AS indexed"),
            ["leader", "tile"],
        )
    )
    unconnected = local_edges.filter("tiles > 1 AND NOT with_leader").select(
        "leader", "set_id", "size", "tiles"
    )
    if unconnected.isEmpty():
        return local_edges.select("src", "dst")

    batch_counts = _count_tiles(unconnected, tile_weight, "batches")
    probe_side = unconnected.join(batch_counts, "leader").selectExpr(
        "*",
        "explode(sequence(0, tiles - 1)) AS tile",
        "pmod(hash(set_id), batches) AS batch",
        "true AS probes",
    )
    index_side = tiled_cells.join(batch_counts, "leader").selectExpr(
        "*",
        f"{_TILE_ID_EXPR} AS tile",
        "explode(sequence(0, batches - 1)) AS batch",
        "false AS probes",
    )
    cross_tile_edges = search_tiles(
        probe_side.unionByName(index_side).withColumn("indexed", ~F.col("probes")),
        ["leader", "tile", "batch"],
    )
    return local_edges.unionByName(cross_tile_edges).select("src", "dst")


def _link_tiles(batch: pa.RecordBatch, offsets: np.ndarray, ratio: Fraction):
    """Yield an edge from each tile member to its component's first member, flagging components with the leader."""
    sets = _extract_shingle_sets(batch)
    is_probe, is_indexed = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("probes", "indexed")
    )
    roots = np.empty(len(batch), np.int64)
    for start, end in pairwise(offsets.tolist()):
        linker = SetLinker(sets[start:end], ratio)
        linker.link(
            np.flatnonzero(is_probe[start:end]), np.flatnonzero(is_indexed[start:end])
        )
        roots[start:end] = start + linker.labels
    with_leader = np.isin(
        roots, roots[batch["set_id"].to_numpy() == batch["leader"].to_numpy()]
    )
    member_cols = {name: batch[name] for name in ("leader", "set_id", "size", "tiles")}
    edge_cols = {"src": batch["doc_id"], "dst": batch["doc_id"].take(roots)}
    yield pa.record_batch({**member_cols, **edge_cols, "with_leader": with_leader})


def _count_links(tiled_cells: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Count the other rows with an identical or linked set per digest, comparing each tile pair in a cell once."""
    members = sets.join(
        summarize(tiled_cells, ["set_id"], leaders="collect_list(leader)"), "set_id"
    )
    tile_pairs = (
        tiled_cells.selectExpr(
            "leader",
            "set_id",
            f"{_TILE_ID_EXPR} AS tile",
            "explode(sequence(0, tiles - 1)) AS partner",
        )
        .selectExpr(
            "*", "least(tile, partner) AS low", "greatest(tile, partner) AS high"
        )
        .join(members, "set_id")
    )
    kernel = partial(_count_in_tiles, ratio=ratio)
    link_counts = map_groups(
        tile_pairs, ["leader", "low", "high"], kernel, "digest binary, n_links long"
    )
    return summarize(
        link_counts.union(sets.selectExpr("digest", "copies - 1")),
        ["digest"],
        n_links="sum(n_links)",
    )


def _count_in_tiles(batch: pa.RecordBatch, offsets: np.ndarray, ratio: Fraction):
    """Count links per tile pair. A link found in several cells counts only in the one with the smallest leader id."""
    sets = _extract_shingle_sets(batch)
    cells = list(map(set, batch["leaders"].to_pylist()))
    leaders, tiles, partners, copies = (
        batch[name].to_numpy() for name in ("leader", "tile", "partner", "copies")
    )
    counts = np.zeros(len(batch), np.int64)
    for start, end in pairwise(offsets.tolist()):
        linker = SetLinker(sets[start:end], ratio)
        for tile in np.unique(tiles[start:end]):
            join_sides = (
                np.flatnonzero(tile_ids[start:end] == tile)
                for tile_ids in (tiles, partners)
            )
            for probe, member in linker.links(*join_sides):
                if min(cells[start + probe] & cells[start + member]) == leaders[start]:
                    counts[start + probe] += copies[start + member]
    yield pa.record_batch({"digest": batch["digest"], "n_links": counts})


def _extract_shingle_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    hashes, offsets = flatten_lists(batch["shingles"])
    return [hashes[start:end] for start, end in pairwise(offsets.tolist())]
