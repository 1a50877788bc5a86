"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "ids",
    "spans",
    "kept",
    "digest",
    "scans",
    "cut",
    "unique",
    "address",
    "size",
    "node",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "It's they'll  we've\n\n\n  don't,stop. a.b,c\r\n",
    "naïve ΟΔΟΣ İstanbul e\u0301 \u0301x 中文没有空格 😀😀\u00a0\u2003 \u3000end \x85 \x1c \x00 \ufeff",
    "<|endoftext|> and <|startoftext|> 12345678901234567890",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "vo", "ba", "ni", "ßo"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Return rows covering edge-case texts, a duplicate row, an id with two texts, null ids and min/max ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate_row = (first_id + 100, generate_text(-1, 60))
    shared_id = first_id + 101
    rows += [
        duplicate_row,
        duplicate_row,
        (shared_id, generate_text(-2, 50)),
        (shared_id, generate_text(-3, 50)),
    ]
    return rows + [
        (None, generate_text(-4, 50)),
        (None, None),
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns whose names collide with those the operators use."""
    docs = create_df(spark, "doc_id long, text string", rows).coalesce(num_partitions)
    return docs.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    data = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector, label)
        for vec_id, vector, label in rows
    ]
    df = create_df(
        spark, "vec_id long, embedding array<float>, label int", data
    ).coalesce(2)
    return df.withColumns(
        {
            name: F.lit("theirs")
            for name in (*CONFLICTING_COLUMNS, "id", "vector", "cell")
        }
    )


def load_sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def to_sorted_tuples(rows: Iterable) -> list:
    return sorted(map(tuple, rows), key=repr)


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if src not in components.get(dst, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
