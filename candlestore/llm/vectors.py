"""Helpers for validating embedding columns and converting them to matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestore.llm.arrays import flatten_lists
from candlestore.llm.steps import named

SQUARED_NORM = "aggregate(vector, 0d, (total, x) -> total + double(x) * x)"


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, **extra_cols: Column
) -> DataFrame:
    """Select `id`, `vector` and `extra_cols` from rows with a non-null id and a finite, non-zero vector norm.

    Deduplicates by id, keeping the row with the lexicographically greatest vector.
    """
    aliased_cols = [value.alias(name) for name, value in extra_cols.items()]
    valid = df.select(
        named(id_col).cast("long").alias("id"),
        named(vector_col).alias("vector"),
        *aliased_cols,
    ).filter(f"id IS NOT NULL AND {SQUARED_NORM} BETWEEN 1e-300d AND 1e300d")
    return (
        valid.groupBy("id")
        .agg(F.max(F.struct("vector", *extra_cols)).alias("row"))
        .select("id", "row.*")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector. Shorter vectors are zero-padded."""
    values, offsets = flatten_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    if len(values) == len(vectors) * dimensions:
        return values.astype(np.float64).reshape(len(vectors), dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("...j,...j->...", matrix, matrix)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.sqrt(squared_norms(matrix))[:, None]
