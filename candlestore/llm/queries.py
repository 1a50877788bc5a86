"""Queries that take (spark, data_dir), run an operator with production settings and return one digest row per item."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestore.llm.arrays import flatten_lists
from candlestore.llm.byte_bpe import encode_texts
from candlestore.llm.chat_layouts import normalize_turns
from candlestore.llm.chat_template import ChatTemplate
from candlestore.llm.embedding_dedup import find_embedding_duplicates
from candlestore.llm.jaccard_join import cluster_near_duplicates
from candlestore.llm.packing import pack_documents
from candlestore.llm.projected_search import nearest_neighbours
from candlestore.llm.repeated_spans import find_repeated_spans
from candlestore.llm.token_files import map_token_files, write_token_files
from candlestore.llm.tokenizing import read_ranks, read_tokenizer, vocabulary_path
from candlestore.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from candlestore.workspace import create_scratch_folder

BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# Holdout set: a quarter of the documents, whose labels must not be used for training.
IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"
NEIGHBOURS, QUERY_EVERY = 20, 20
DUPLICATE_COSINE_THRESHOLD = 0.98


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compute_chat_digests(records: DataFrame) -> DataFrame:
    """Render chat records (conv_id, record) and return digests of the re-parsed turns and the loss span text."""
    template = ChatTemplate()
    chats = template.render(normalize_turns(records))
    parsed = chats.select(
        "conv_id",
        "layout",
        F.length("formatted").cast("long").alias("formatted_chars"),
        template.parse(F.col("formatted")).alias("turns"),
        template.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
        "layout",
    )


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, excluding the holdout set."""
    return train_toxicity(
        docs, load(docs.sparkSession, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = load(spark, data_dir, "documents")
    scored = score_toxicity(docs, build_toxicity_model(docs, data_dir))
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def compute_piece_digests(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return each piece with its token ids and checksum."""
    pieces = pack_documents(
        docs,
        read_tokenizer(vocabulary_path(BYTE_TOKENIZER)),
        end_id=0,
        max_length=1_024,
    )
    checksum = F.arrow_udf(_compute_checksums, "long")("ids").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "bucket",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document piece after packing, without its token ids."""
    return compute_piece_digests(load(spark, data_dir, "documents")).drop("ids")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset and checksum."""
    output_dir = f"{create_scratch_folder(spark, 'tokens')}/corpus"
    tokenizer = read_tokenizer(vocabulary_path(WORD_TOKENIZER))
    write_token_files(
        load(spark, data_dir, "documents"), output_dir, tokenizer, end_id=1
    )

    def compute_digests(documents: pa.RecordBatch) -> pa.RecordBatch:
        ids = documents["ids"]
        with_counts = documents.drop_columns("ids").append_column(
            "n_tokens", ids.value_lengths().cast(pa.int64())
        )
        return with_counts.append_column("ids_crc32", _compute_checksums(ids))

    return map_token_files(
        spark,
        output_dir,
        compute_digests,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    ranks = read_ranks(vocabulary_path(BYTE_RANKS))
    return encode_texts(
        load(spark, data_dir, "documents"), ranks, decoded_col="decoded"
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count within repeated 200-byte substrings, and a digest of the remaining text."""
    return find_repeated_spans(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, s) -> total + s.end - s.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return cluster_near_duplicates(load(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = load(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, at a cosine similarity threshold of 0.98."""
    return find_embedding_duplicates(
        load(spark, data_dir, "embeddings"),
        DUPLICATE_COSINE_THRESHOLD,
        label_col="label",
    )


def _compute_checksums(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of token ids, encoded as little-endian unsigned 32-bit integers."""
    ids, offsets = flatten_lists(lists)
    ids = ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.int64(),
    )
