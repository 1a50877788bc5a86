from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from candlestore.llm import queries
from candlestore.llm.components import connected_components
from candlestore.llm.count_rtree import SetLinker
from candlestore.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from candlestore.llm.shingles import shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    reference_connected_components,
)
from tests.support import create_df


def get_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_jaccard_join(rows):
    """Return each row's id, shingle count, connected component and degree by comparing all pairs."""
    sets = [
        (doc_id, {hash(shingle) for shingle in get_shingles(text)})
        for doc_id, text in rows
    ]
    candidates = [
        (i, tokens)
        for i, (doc_id, tokens) in enumerate(sets)
        if doc_id is not None and tokens
    ]
    edges = [
        (src, dst)
        for (src, src_tokens), (dst, dst_tokens) in combinations(candidates, 2)
        if 4 * min(len(src_tokens), len(dst_tokens))
        >= 3 * max(len(src_tokens), len(dst_tokens))
        and 7 * len(src_tokens & dst_tokens) >= 3 * (len(src_tokens) + len(dst_tokens))
    ]
    components = reference_connected_components(
        (sets[src][0], sets[dst][0]) for src, dst in edges
    )
    degrees = Counter(i for edge in edges for i in edge)
    return [
        (id_, len(tokens), components.get(id_, id_), degrees[i])
        for i, (id_, tokens) in enumerate(sets)
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def compute_shingle_hashes(texts):
    hashes, offsets = shingle_sets(pa.array(texts), 5)
    return np.split(hashes, offsets[1:-1])


def test_shingle_set_sizes_match_reference():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b c d e",
        "A b\x0bc\x0cd e f",
        "a a a a a a a a",
        "É é É é É é É",
        generate_text(1, 500),
    ]
    assert [len(tokens) for tokens in compute_shingle_hashes(texts)] == [
        len(get_shingles(text)) for text in texts
    ]


def test_linker_prunes_dissimilar_sets_and_verifies_each_near_duplicate_once():
    original = generate_text(1, 200)
    texts = [apply_random_edits(original, seed, 1) for seed in range(150)] + [
        generate_text(seed, 200) for seed in range(2, 152)
    ]
    linker = SetLinker(compute_shingle_hashes(texts), Fraction(3, 4))
    linker.link(np.arange(300), np.arange(300))
    assert linker.labels.tolist() == [0] * 150 + list(range(150, 300))
    assert linker.verified == 149


@pytest.mark.parametrize("tile_weight", [500_000, 3_000])
def test_clusters_match_brute_force(spark, tile_weight):
    words = [f"w{n}" for n in range(400)]
    template = generate_text(2, 70)
    texts = [
        apply_random_edits(generate_text(1, 150), seed, 1 + seed % 5)
        for seed in range(120)
    ]
    texts += [" ".join(words[i : i + 74]) for i in (*range(0, 200, 10), 201)]
    texts += [f"{template} {generate_text(100 + n, n)}" for n in range(5, 40)]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "Too  Short",
        "too\tshort",
        "too",
        "",
        generate_text(-4, 50),
    ]
    texts += [generate_text(3, 40)] * 30 + [
        generate_text(4, 40_000),
        apply_random_edits(generate_text(4, 40_000), 0, 500),
        generate_text(-2, 50),
        generate_text(-3, 50),
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    clusters = cluster_near_duplicates(
        create_documents_df(spark, rows), count_links=True, tile_weight=tile_weight
    )
    assert to_sorted_tuples(clusters.collect()) == to_sorted_tuples(
        brute_force_jaccard_join(rows)
    )


def test_keeps_one_document_per_cluster(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (2, apply_random_edits(text, 0, 1)),
        (2, apply_random_edits(text, 0, 1)),
        (7, None),
        (8, None),
        (None, text),
        (9, "own"),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(
        deduplicated.select("doc_id").collect()
    ) == to_sorted_tuples([(2,), (7,), (8,), (9,), (None,)])


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_connected_components_with_contraction_match_reference(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(60)] + [(500, n) for n in range(400, 460)]
    edges += [(rng.randrange(100, 200), rng.randrange(200, 300)) for _ in range(80)]
    edges_df = create_df(
        spark, "src long, dst long", [*edges, *edges[:5], (900, 900), (None, 3)]
    )
    assert dict(
        connected_components(edges_df, edges_per_task=20).collect()
    ) == reference_connected_components(edges)


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = to_sorted_tuples(
        row[:3]
        for row in brute_force_jaccard_join(load_sample_texts(sample_dir).items())
    )
    assert (
        to_sorted_tuples(queries.near_duplicate_documents(spark, sample_dir).collect())
        == expected
    )
