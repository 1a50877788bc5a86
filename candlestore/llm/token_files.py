"""Store a corpus as one concatenated array of token ids, in binary shards with Elias-Fano document boundaries.

A shard file is little-endian and can be memory-mapped:

    header      magic, bytes per token id, the shard's token offset in its part, and the sizes of the next two sections
    ids         token ids as uint16, or uint32 for larger vocabularies
    boundaries  Elias-Fano encoding of the document start offsets and the shard's end offset
    doc ids     the first id as int64, then the Elias-Fano encoding of each id's delta from the first

A part is the output of one task. Reading the files in name order yields documents in ascending id order.
`manifest.json` is written last and records each part's shard count and starting token offset.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlestore.llm.arrays import (
    slice_by_weight,
    flatten_lists,
    to_list_array,
    slice_by_bytes,
)
from candlestore.llm.elias_fano import EliasFano
from candlestore.llm.steps import named, sanitize_text
from candlestore.llm.tokenizing import ENCODED_BYTES, make_encoder
from candlestore.storage import Storage

SHARD_TOKENS = 2**23
_MAGIC_BYTES = b"TOKENEF1"
_HEADER_FORMAT = "<8sQQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_FIRST_ID_FORMAT = "<q"
_FIRST_ID_BYTES = struct.calcsize(_FIRST_ID_FORMAT)
_TOKENS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file. Documents with a null id come last and have no entry in `id_distances`."""

    offset_in_part: int
    ids: np.ndarray
    boundaries: EliasFano
    first_doc_id: int
    id_distances: EliasFano

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def document(self, index: int) -> np.ndarray:
        """Return one document's token ids, located with two Elias-Fano select queries."""
        start, end = self.boundaries.select([index, index + 1])
        return self.ids[start:end]

    def doc_ids(self) -> pa.Array:
        non_null_ids = (
            self.id_distances.select(np.arange(self.id_distances.count)).view(np.int64)
            + self.first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
            ]
        )

    def sections(self) -> list:
        boundaries = self.boundaries.to_bytes()
        header = struct.pack(
            _HEADER_FORMAT,
            _MAGIC_BYTES,
            self.ids.itemsize,
            self.offset_in_part,
            len(self.ids),
            len(boundaries),
        )
        return [
            header,
            self.ids,
            boundaries,
            struct.pack(_FIRST_ID_FORMAT, self.first_doc_id),
            self.id_distances.to_bytes(),
        ]

    @classmethod
    def parse(cls, buffer) -> Shard:
        """Parse a shard as a view over a file's bytes or memory map."""
        buffer = memoryview(buffer)
        magic, bytes_per_id, offset_in_part, num_tokens, boundary_bytes = (
            struct.unpack_from(_HEADER_FORMAT, buffer)
        )
        if magic != _MAGIC_BYTES:
            raise ValueError("not a token shard")
        ids = np.frombuffer(buffer, f"<u{bytes_per_id}", num_tokens, _HEADER_BYTES)
        index = buffer[_HEADER_BYTES + ids.nbytes :]
        (first_doc_id,) = struct.unpack_from(_FIRST_ID_FORMAT, index, boundary_bytes)
        id_deltas = EliasFano.from_bytes(index[boundary_bytes + _FIRST_ID_BYTES :])
        return cls(
            offset_in_part,
            ids,
            EliasFano.from_bytes(index[:boundary_bytes]),
            first_doc_id,
            id_deltas,
        )


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    *,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> int:
    """Tokenize all documents into a new folder accessible to both Spark and pyarrow, and return the token count.

    Every row is written with `end_id` appended; null text is treated as empty. Null ids sort last, and rows with the
    same id are ordered by text hash. Other columns are ignored. Empty input produces only a manifest.
    Each shard is written to a temporary file and renamed when complete, and task retries are idempotent.
    """
    spark = docs_df.sparkSession
    storage = Storage(spark)
    if storage.exists(folder):
        raise FileExistsError(folder)
    uri = storage.arrow_address(folder)
    id_type = pa.list_(
        pa.uint16()
        if max(end_id, *tokenizer.get_vocab().values()) < 2**16
        else pa.uint32()
    )
    encode = make_encoder(spark, tokenizer, end_id)

    def encode_batches(batches):
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], ENCODED_BYTES):
                ids = encode(batch["text"][rows]).cast(id_type)
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "ids": ids})

    def write_partition(batches):
        filesystem, path = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        num_shards = 0
        num_tokens = 0
        for documents in _shard_batches(encode_batches(batches), shard_tokens):
            shard = _make_shard(documents, num_tokens)
            filesystem.create_dir(path)
            temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                for section in shard.sections():
                    stream.write(section)
            filesystem.move(
                temp_path, f"{path}/{_shard_name(partition_id, num_shards)}"
            )
            num_shards = num_shards + 1
            num_tokens = num_tokens + len(shard.ids)
        if num_shards:
            yield pa.record_batch(
                {"part": [partition_id], "shards": [num_shards], "tokens": [num_tokens]}
            )

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts_df = docs_df.select(
        named(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partition_stats = sorted_df.mapInArrow(
        write_partition, "part long, shards long, tokens long"
    ).collect()

    parts, total_tokens = [], 0
    for partition_id, num_shards, num_tokens in sorted(partition_stats):
        parts.append(
            {"part": partition_id, "shards": num_shards, "start": total_tokens}
        )
        total_tokens += num_tokens
    storage.publish_text(
        f"{folder}/manifest.json",
        json.dumps({"tokens": total_tokens, "end_id": end_id, "parts": parts}),
    )
    return total_tokens


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards as one row per document: `doc_id`, `start` (its global token offset) and `ids`."""
    return map_token_files(
        spark, folder, lambda batch: batch, "doc_id long, start long, ids array<int>"
    )


def map_token_files(
    spark: SparkSession,
    folder: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `transform` to document batches in the worker that reads them, to avoid copying all token ids to Spark."""
    storage = Storage(spark)
    uri = storage.arrow_address(folder)
    parts = json.loads(storage.read_text(f"{folder}/manifest.json"))["parts"]

    def read_parts(batches):
        filesystem, path = FileSystem.from_uri(uri)
        for part in (
            parts[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            for shard_index in range(part["shards"]):
                with filesystem.open_input_file(
                    f"{path}/{_shard_name(part['part'], shard_index)}"
                ) as file:
                    shard = Shard.parse(file.read_buffer())
                yield from map(transform, _iter_document_batches(shard, part["start"]))

    return spark.range(0, len(parts), numPartitions=max(len(parts), 1)).mapInArrow(
        read_parts, schema
    )


def _shard_name(partition_id: int, shard_index: int) -> str:
    return f"{partition_id:07d}-{shard_index:06d}.tokens"


def _shard_batches(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    """Group whole documents into tables of up to `shard_tokens` tokens, regardless of input batch boundaries."""
    pending = None
    for batch in filter(len, batches):
        pending = (
            pa.table(batch)
            if pending is None
            else pa.concat_tables([pending, pa.table(batch)])
        )
        *full_slices, remainder = slice_by_weight(
            pc.list_value_length(pending["ids"]).to_numpy(), shard_tokens
        )
        yield from (pending[rows] for rows in full_slices)
        pending = pending[remainder]
    if pending is not None:
        yield pending


def _make_shard(documents: pa.Table, offset_in_part: int) -> Shard:
    ids, offsets = flatten_lists(documents["ids"].combine_chunks())
    doc_ids = documents["doc_id"].drop_null().to_numpy()
    first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    id_deltas = EliasFano.encode((doc_ids - first_doc_id).view(np.uint64))
    little_endian_ids = ids.astype(f"<u{ids.itemsize}", copy=False)
    return Shard(
        offset_in_part,
        little_endian_ids,
        EliasFano.encode(offsets),
        first_doc_id,
        id_deltas,
    )


def _iter_document_batches(shard: Shard, part_start: int) -> Iterator[pa.RecordBatch]:
    offsets = shard.boundaries.select(np.arange(len(shard) + 1)).astype(np.int64)
    doc_ids = shard.doc_ids()
    for rows in slice_by_weight(np.diff(offsets), _TOKENS_PER_BATCH):
        batch_offsets = offsets[rows.start : rows.stop + 1]
        ids = to_list_array(
            shard.ids[batch_offsets[0] : batch_offsets[-1]].astype(np.int32),
            batch_offsets - batch_offsets[0],
        )
        starts = part_start + shard.offset_in_part + batch_offsets[:-1]
        yield pa.record_batch({"doc_id": doc_ids[rows], "start": starts, "ids": ids})
