"""Distributed byte-level BPE encoding using overlapping chunks.

Matching the split pattern is the expensive, sequential part of encoding. To parallelize it, each text is split into
overlapping chunks that are pre-tokenized independently. A chunk's scan may start misaligned, but once it shares a
boundary with the previous scan, all later boundaries match. The scans are merged at these shared boundaries, and BPE
merges are applied to the resulting pre-tokens in rank order. A text that fits in one chunk skips the scan merge and shuffle.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestore.llm.arrays import (
    to_binary_array,
    slice_by_weight,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    slice_by_bytes,
)
from candlestore.llm.steps import named, sanitize_text, unique_column_name
from candlestore.llm.tokenizing import SPLIT_PATTERN, encode_words_cached

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
# Maximum pattern lookahead past the end of a match. Boundaries closer than this to a chunk's end are unreliable.
_LOOKAHEAD = 8


def encode_texts(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Encode each row's full text as token IDs in `ids_col`, replacing any existing column of that name.

    The IDs are independent of the chunk sizes. The pattern must match every character and contain no capture groups
    or lookbehind. Null or empty text yields no IDs, and duplicate rows are preserved. Set `decoded_col` to also
    return the decoded bytes, which is cheaper than calling `decode_to_bytes` afterwards.
    """
    split_regex = regex.compile(pattern)
    # This pattern matches the entire input, so tiktoken applies BPE merges without splitting the pre-token again.
    encoder = tiktoken.Encoding(
        "pieces", pat_str="(?s).+", mergeable_ranks=dict(ranks), special_tokens={}
    )
    # Workers reuse broadcast values across tasks, so the cache of encoded pre-tokens is reused too.
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast(
        (encoder, {}, _build_token_lookup(ranks))
    )

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        *encoder_and_cache, tokens_by_id = broadcast_state.value
        for texts, scans in batches:
            for row_slice in slice_by_bytes(texts):
                pretokens = [
                    merge_chunk_scans(split_regex, *row)
                    for row in zip(
                        texts[row_slice].to_pylist(), _scans_to_lists(scans[row_slice])
                    )
                ]
                token_ids = _merge_pieces(pretokens, *encoder_and_cache)
                decoded = (
                    _concat_token_bytes(token_ids, tokens_by_id)
                    if decoded_col
                    else pa.nulls(len(token_ids), pa.binary())
                )
                yield pa.StructArray.from_arrays(
                    [token_ids, decoded], ["ids", "decoded"]
                )

    text = sanitize_text(text_col)
    digest_col, scans_col, result_col = (
        unique_column_name(docs_df, name) for name in ("digest", "scans", "result")
    )
    is_long = F.length(text) > chunk_chars + overlap_chars
    # Salt the join key with the document ID to spread duplicate texts across tasks and avoid skew.
    join_key = F.concat(
        F.unhex(F.sha2(text, 256)), F.unhex(F.hex(F.xxhash64(named(id_col))))
    )
    long_df = docs_df.filter(is_long).withColumn(digest_col, join_key)
    distinct_df = long_df.select(
        F.col(digest_col).alias("digest"), text.alias("text")
    ).distinct()
    scans_df = _scan_chunks(distinct_df, split_regex, chunk_chars, overlap_chars).toDF(
        digest_col, scans_col
    )
    short_df = docs_df.filter(~is_long).withColumn(
        scans_col, F.lit(None).cast("array<array<int>>")
    )
    combined_df = short_df.unionByName(
        long_df.join(scans_df.hint("merge"), digest_col, "left").drop(digest_col)
    )
    encoded_df = combined_df.withColumn(
        result_col, encode_batches(text, scans_col)
    ).withColumn(ids_col, F.col(result_col)["ids"])
    return (
        encoded_df.withColumn(decoded_col, F.col(result_col)["decoded"])
        if decoded_col
        else encoded_df
    ).drop(scans_col, result_col)


def decode_to_bytes(
    spark: SparkSession, token_ids: Column, ranks: Mapping[bytes, int]
) -> Column:
    """Decode token IDs to raw bytes, which may not be valid UTF-8. Null yields empty bytes; unknown IDs raise an error."""
    broadcast_lookup = spark.sparkContext.broadcast(_build_token_lookup(ranks))

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slice_by_weight(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(), 2**20
            ):
                yield _concat_token_bytes(id_lists[row_slice], broadcast_lookup.value)

    return decode_batches(token_ids)


def scan_chunk(split_regex: regex.Pattern, chunk: str, start: int) -> list[int]:
    """Return the pre-token boundaries of a chunk at offset `start`, excluding any that later text could change."""
    boundaries = list(
        accumulate(
            map(len, split_regex.findall(chunk, concurrent=False)), initial=start
        )
    )
    return boundaries[
        : max(1, bisect_right(boundaries, start + len(chunk) - _LOOKAHEAD))
    ]


def merge_chunk_scans(
    split_regex: regex.Pattern, text: str, scans: Sequence[Sequence[int]]
) -> list[str]:
    """Split a text into pre-tokens by merging the boundaries of its chunk scans, given in ascending order.

    If two scans share no boundary, e.g. inside a pre-token longer than the overlap, matching resumes from the last
    confirmed boundary until it realigns with a later scan.
    """
    boundaries = [0]
    for scan in scans:
        while boundaries[-1] < scan[-1]:
            index = bisect_left(scan, boundaries[-1])
            if scan[index] == boundaries[-1]:
                boundaries.extend(scan[index + 1 :])
            else:
                boundaries.append(split_regex.match(text, boundaries[-1]).end())
    return [
        text[start:end] for start, end in pairwise(boundaries)
    ] + split_regex.findall(text, boundaries[-1], concurrent=False)


def _scan_chunks(
    texts_df: DataFrame,
    split_regex: regex.Pattern,
    chunk_chars: int,
    overlap_chars: int,
) -> DataFrame:
    """Scan each text's chunks in parallel across the cluster and collect their boundaries by digest."""

    def split_into_chunks(batches):
        for batch in batches:
            for digest, text_scalar in zip(batch["digest"], batch["text"]):
                text = text_scalar.as_py()
                starts = np.arange(0, len(text), chunk_chars)
                chunks = [
                    text[start : start + chunk_chars + overlap_chars]
                    for start in starts
                ]
                yield pa.record_batch(
                    {
                        "digest": pa.repeat(digest, len(starts)),
                        "start": starts,
                        "chunk": chunks,
                    }
                )

    @F.arrow_udf("array<int>")
    def find_boundaries(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for chunks, starts in batches:
            for row_slice in slice_by_bytes(chunks):
                boundaries = [
                    scan_chunk(split_regex, *row)
                    for row in zip(
                        chunks[row_slice].to_pylist(), starts[row_slice].to_pylist()
                    )
                ]
                yield pa.array(boundaries, pa.list_(pa.int32()))

    chunks_df = texts_df.mapInArrow(
        split_into_chunks, "digest binary, start long, chunk string"
    ).repartition("digest", "start")
    scans_df = chunks_df.select(
        "digest", find_boundaries("chunk", "start").alias("scan")
    )
    return scans_df.groupBy("digest").agg(F.sort_array(F.collect_list("scan")))


def _scans_to_lists(scans: pa.Array) -> list[list[list[int]]]:
    return [
        [scan.values.to_numpy().tolist() for scan in row.values] if row.is_valid else []
        for row in scans
    ]


def _merge_pieces(
    pretokens: list[list[str]], encoder: tiktoken.Encoding, cache: dict
) -> pa.Array:
    """Apply BPE merges to each text's pre-tokens and return the token IDs. Each distinct pre-token is encoded once."""

    def encode_words(words: list[str]):
        return (array("i", encoder.encode_ordinary(word)).tobytes() for word in words)

    token_ids, word_offsets = encode_words_cached(
        pa.array(list(chain.from_iterable(pretokens)), pa.string()), cache, encode_words
    )
    return to_list_array(
        token_ids, word_offsets[lengths_to_offsets([len(row) for row in pretokens])]
    )


def _build_token_lookup(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)], pa.binary()
    )


def _concat_token_bytes(id_lists: pa.Array, tokens_by_id: pa.Array) -> pa.Array:
    token_ids, offsets = flatten_lists(id_lists)
    tokens = tokens_by_id.take(token_ids)
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    data, token_offsets = flatten_bytes(tokens)
    return to_binary_array(data, token_offsets[offsets])
