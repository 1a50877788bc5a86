"""Pipeline that turns raw documents into packed training sequences. Companion to the `candlestore.llm` subpackage.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the folder containing the input tables. All but the last
preserve the input columns and recompute `n_chars` if they modify the text. Null and empty texts pass through
unchanged and are packed as a single end-of-text token. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestore.llm.jaccard_join import drop_near_duplicates
from candlestore.llm.queries import (
    BYTE_RANKS,
    load,
    compute_piece_digests,
    build_toxicity_model,
)
from candlestore.llm.repeated_spans import remove_repeated_spans
from candlestore.llm.secret_scan import redact_secrets
from candlestore.llm.steps import checkpoint_step
from candlestore.llm.tokenizing import read_ranks, vocabulary_path
from candlestore.llm.toxicity import drop_toxic


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled subset of `docs`."""
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated span of at least 200 bytes, dropping documents that become empty as a result."""
    return _update_char_counts(remove_repeated_spans(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and random-looking strings with a placeholder."""
    return _update_char_counts(
        redact_secrets(docs, read_ranks(vocabulary_path(BYTE_RANKS)))
    )


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids."""
    return compute_piece_digests(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each result is written as Parquet and read by the next stage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
