"""Tests for sequence packing, token files and byte-level BPE, validated against library tokenization of full texts."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from candlestore.llm import queries, tokenizing
from candlestore.llm.byte_bpe import (
    decode_to_bytes,
    encode_texts,
    scan_chunk,
    merge_chunk_scans,
)
from candlestore.llm.elias_fano import EliasFano
from candlestore.llm.packing import pack_documents, write_buckets
from candlestore.llm.token_files import Shard, read_token_files, write_token_files
from tests.llm.support import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
)

SPLITTER = regex.compile(tokenizing.SPLIT_PATTERN)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "'",
    "'ll",
    "l",
    "s",
    "the",
    "e\u0301",
    *"ÉΣ7.,😀",
]
tricky_text = st.lists(
    st.sampled_from([*FRAGMENTS, *"ßü÷×", "a" * 40, " " * 30]), max_size=60
).map("".join)
ROWS = [
    *enumerate(generate_text(n, 13 * n) for n in range(12)),
    (50, generate_text(50, 50_000)),
    *make_edge_case_rows(),
]


def encode_with_end_token(tokenizer, text, end_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def byte_sizes(byte_tokenizer, word_tokenizer):
    assert tokenizing.token_sizes(word_tokenizer) is None
    return tokenizing.token_sizes(byte_tokenizer).copy()


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(tricky_text, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(
    byte_tokenizer, word_tokenizer, byte_sizes, texts
):
    for tokenizer, sizes in (
        (byte_tokenizer, byte_sizes),
        (byte_tokenizer, None),
        (word_tokenizer, None),
    ):
        encoded = tokenizing.encode_batch(
            pa.array(texts), tokenizer, {}, by_word=True, end_id=3, sizes=sizes
        )
        assert encoded.to_pylist() == [
            encode_with_end_token(tokenizer, text, 3) for text in texts
        ]


def test_word_cache_size_is_bounded(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 200)
    cache = {}
    for text in (generate_text(seed, 40) for seed in range(40)):
        encoded = tokenizing.encode_batch(
            pa.array([text]), byte_tokenizer, cache, by_word=True, end_id=0
        )
        assert (
            encoded.to_pylist() == [encode_with_end_token(byte_tokenizer, text, 0)]
            and len(cache["words"]) <= 240
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(
    spark, byte_tokenizer
):
    tokenizer = Tokenizer.from_str(byte_tokenizer.to_str())
    text = "one,two.\nthree"
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids = tokenizing.token_ids(spark, F.col("text"), tokenizer, 0)
    assert create_documents_df(spark, [(1, text)]).select(ids).first()[
        0
    ] == encode_with_end_token(tokenizer, text, 0)


def test_packing_splits_documents_into_power_of_two_sequences(
    spark, byte_tokenizer, tmp_path
):
    write_buckets(
        pack_documents(
            create_documents_df(spark, ROWS), byte_tokenizer, end_id=0, max_length=64
        ),
        f"{tmp_path}/out",
    )
    assert {partition_dir.name for partition_dir in tmp_path.glob("out/length=*")} == {
        f"length={2**n}" for n in range(7)
    }
    sequences = spark.read.parquet(f"{tmp_path}/out").orderBy("sequence_id").collect()
    expected = []
    for doc_id, text in ROWS:
        ids = encode_with_end_token(byte_tokenizer, text, 0)
        lengths = [64] * (len(ids) // 64) + [
            n for n in (32, 16, 8, 4, 2, 1) if len(ids) & n
        ]
        starts = accumulate(lengths, initial=0)
        expected += [
            (doc_id, start, n, ids[start : start + n], len(ids))
            for start, n in zip(starts, lengths)
        ]
    assert to_sorted_tuples(
        (seq.doc_id, seq.start, seq.length, seq.ids, seq.doc_tokens)
        for seq in sequences
    ) == to_sorted_tuples(expected)
    assert len({seq.sequence_id for seq in sequences}) == len(sequences)
    assert [2**seq.bucket for seq in sequences] == sorted(
        seq.length for seq in sequences
    )


def test_packing_handles_empty_input_and_rejects_invalid_max_length(
    spark, byte_tokenizer
):
    assert (
        pack_documents(
            create_documents_df(spark, []), byte_tokenizer, end_id=0
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            create_documents_df(spark, []), byte_tokenizer, end_id=0, max_length=1_000
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)), st.integers(1, 300))
def test_elias_fano_round_trip(values, repeats):
    values = sorted(values * repeats)
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_has_near_optimal_size_and_validates_input():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2_000, 50_000))
    encoded = EliasFano.encode(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < 2.3 + math.log2(
        offsets[-1] / len(offsets)
    )
    with pytest.raises(IndexError):
        encoded.select([50_000])
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_token_files_store_documents_sorted_by_id(
    spark, word_tokenizer, tmp_path, end_id
):
    output_dir = tmp_path / "my [tokens] 100%"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    total_tokens = write_token_files(
        create_documents_df(session, ROWS),
        str(output_dir),
        word_tokenizer,
        end_id=end_id,
        shard_tokens=400,
    )
    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    expected = [
        (doc_id, encode_with_end_token(word_tokenizer, text, end_id))
        for doc_id, text in ROWS
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in actual
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in ROWS), key=lambda id_: (id_ is None, id_ or 0)
    )
    assert [row.start for row in actual] + [total_tokens] == list(
        accumulate((len(row.ids) for row in actual), initial=0)
    )
    shards = [
        Shard.parse(np.memmap(file, mode="r"))
        for file in sorted(output_dir.glob("*.tokens"))
    ]
    assert [
        shard.document(n).tolist() for shard in shards for n in range(len(shard))
    ] == [row.ids for row in actual]


def test_write_token_files_handles_empty_input_and_rejects_overwrite(
    spark, word_tokenizer, tmp_path
):
    assert (
        write_token_files(
            create_documents_df(spark, []), f"{tmp_path}/out", word_tokenizer, end_id=1
        )
        == 0
    )
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, []), f"{tmp_path}/out", word_tokenizer, end_id=1
        )


@settings(deadline=None, max_examples=500)
@given(tricky_text, st.integers(1, 40), st.integers(0, 30))
def test_merged_chunk_scans_match_full_text_pretokenization(text, chunk_size, overlap):
    scans = [
        scan_chunk(SPLITTER, text[start : start + chunk_size + overlap], start)
        for start in range(0, len(text), chunk_size)
    ]
    assert merge_chunk_scans(SPLITTER, text, scans) == SPLITTER.findall(text)


def test_chunked_encoding_and_decoding(spark, ranks, encoding):
    rng = random.Random(0)
    fuzzed_rows = [
        (100 + n, "".join(rng.choices(FRAGMENTS, k=3 * n))) for n in range(200)
    ]
    rows = [
        *ROWS,
        *fuzzed_rows,
        (60, "a" * 3_000 + " " * 900 + "'ll" * 500),
        (61, generate_text(50, 50_000)),
    ]
    docs_df = create_documents_df(spark, rows)
    encoded_df = encode_texts(docs_df, ranks, chunk_chars=200, overlap_chars=30)
    assert encoded_df.columns == docs_df.columns
    actual = encoded_df.select(
        "doc_id", "ids", decode_to_bytes(spark, F.col("ids"), ranks), "digest", "scans"
    ).collect()
    expected = [
        (
            id_,
            encoding.encode_ordinary(text or ""),
            (text or "").encode(),
            "theirs",
            "theirs",
        )
        for id_, text in rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert encode_texts(create_documents_df(spark, []), ranks).collect() == []


def test_decoding_returns_raw_bytes_for_partial_utf8_character(spark, ranks):
    ids_col = F.explode(F.array(F.array(F.lit(ranks[b"\xc3"])), F.lit(None))).alias(
        "ids"
    )
    decoded_df = (
        spark.range(1)
        .select(ids_col)
        .select(decode_to_bytes(spark, F.col("ids"), ranks))
    )
    assert [row[0] for row in decoded_df.collect()] == [b"\xc3", b""]


def test_packing_query_on_sample_documents(spark, sample_dir, byte_tokenizer):
    texts = load_sample_texts(sample_dir)
    for doc_id, sequences in groupby(
        sorted(queries.packed_pieces(spark, sample_dir).collect()),
        lambda row: row.doc_id,
    ):
        ids = encode_with_end_token(byte_tokenizer, texts.pop(doc_id), 0)
        position = 0
        for seq in sequences:
            assert (seq.start, seq.doc_tokens, seq.offset) == (
                position,
                len(ids),
                0,
            ) and 1_024 % seq.length == 0
            assert seq.ids_crc32 == checksum(
                ids[position : (position := position + seq.length)]
            )
        assert position == len(ids)
    assert not texts


def test_token_file_query_on_sample_documents(spark, sample_dir, word_tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_texts(sample_dir).items()):
        ids = encode_with_end_token(word_tokenizer, text, 1)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert to_sorted_tuples(
        queries.stored_token_ids(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


def test_bpe_query_on_sample_documents(spark, sample_dir, encoding):
    def build_expected_row(doc_id, text):
        ids = encoding.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(x.encode()).hexdigest()
                for x in (" ".join(map(str, ids)), text)
            ),
        )

    expected = [
        build_expected_row(*row) for row in load_sample_texts(sample_dir).items()
    ]
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)
