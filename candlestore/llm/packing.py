"""Build training sequences by dataset decomposition (Pouransari et al., 2024).

Each document is split into pieces whose lengths are powers of two, and pieces are bucketed by length. Each piece is
its own sequence, so no sequence crosses a document boundary and a batch sampled from one bucket needs no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlestore.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from candlestore.llm.steps import named, sanitize_text
from candlestore.llm.tokenizing import token_ids

# Sequence id layout, from high bits to low: bucket, shard within the bucket, position within the shard.
# A single bucket may hold half of all tokens, so pieces are numbered per shard to avoid skew.
_SHARD_BITS = 20
_POSITION_BITS = 28


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    end_id: int,
    max_length: int = 1_024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per piece: doc_id, start, length, ids, doc_tokens, bucket (log2 of the length) and sequence_id.

    Each document's token ids end with `end_id`. They are split into pieces of `max_length`, then into one piece per
    set bit of the remaining length, longest first. Sequence ids are ordered by bucket and shuffled within each bucket,
    independently of the input's order or partitioning.

    A null or empty text yields one piece containing only `end_id`. Every row is packed, including those with a null or
    duplicate id. Other columns are ignored, and empty input yields no pieces.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")

    @F.arrow_udf(
        "array<struct<start: long, length: long, ids: array<int>, doc_tokens: long>>"
    )
    def decompose(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_split_documents(documents, max_length) for documents in batches)

    text = sanitize_text(text_col)
    ids = token_ids(docs.sparkSession, text, tokenizer, end_id)
    pieces = (
        docs.select(
            named(id_col).alias("doc_id"),
            F.xxhash64(text).alias("text_hash"),
            decompose(ids).alias("pieces"),
        )
        .selectExpr("doc_id", "text_hash", "inline_outer(pieces)")
        .withColumn("bucket", F.expr("bit_count(length - 1)"))
        .withColumn(
            "shard",
            F.expr(f"pmod(xxhash64(doc_id, text_hash, start), {2**_SHARD_BITS})"),
        )
    )
    position_expr = "row_number() OVER (PARTITION BY bucket, shard ORDER BY doc_id, text_hash, start) - 1"
    sequence_id_expr = f"shiftleft(shiftleft(bigint(bucket), {_SHARD_BITS}) + shard, {_POSITION_BITS}) + {position_expr}"
    return pieces.withColumn("sequence_id", F.expr(sequence_id_expr)).drop(
        "text_hash", "shard"
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed pieces to a new Parquet directory, partitioned by length so a trainer can sample per bucket."""
    pieces.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(path)


def _split_documents(documents: pa.Array, max_length: int) -> pa.Array:
    """Split each document into pieces by computing new offsets, without copying the token ids."""
    ids, offsets = flatten_lists(documents)
    sizes = np.diff(offsets)
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = np.column_stack(
        [sizes // max_length, sizes[:, None] & bucket_lengths[1:] > 0]
    )
    lengths = np.repeat(np.tile(bucket_lengths, len(sizes)), piece_counts.ravel())
    token_offsets = lengths_to_offsets(lengths)
    piece_offsets = lengths_to_offsets(piece_counts.sum(axis=1))
    doc_indices = offsets_to_row_indices(piece_offsets)
    fields = [
        token_offsets[:-1] - offsets[doc_indices],
        lengths,
        to_list_array(ids, token_offsets),
        sizes[doc_indices],
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "length", "ids", "doc_tokens"]),
        piece_offsets,
    )
