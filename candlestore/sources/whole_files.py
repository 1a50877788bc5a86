"""Writers for outputs that must each be a single file at a user-specified path.

Spark sorts and writes the rows in parallel as numbered part files in a scratch directory. One task per output then
concatenates its parts into a temporary file next to the target and renames it, so readers never see a partial file.
"""

from __future__ import annotations

import posixpath
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession

from candlestore.storage import Storage
from candlestore.workspace import create_scratch_folder, write_lines, write_parquet

FILE_NO = "file_no"


def create_numbered_files_df(
    spark: SparkSession, **columns: Sequence[str]
) -> DataFrame:
    """Create a DataFrame with one row per file from the given string columns, adding a `file_no` index."""
    table = pa.table(
        {name: pa.array(values, pa.string()) for name, values in columns.items()}
    )
    return spark.createDataFrame(
        table.append_column(FILE_NO, pa.array(range(len(table)), pa.int64()))
    )


def write_text_files(
    lines_df: DataFrame, order_by: Column, paths: Sequence[str], header: str
) -> None:
    """Write one file per path, containing the header and the `raw_line` values whose `file_no` is the path's index."""

    def merge_parts(parts: Iterator, target) -> None:
        target.write(f"{header}\n".encode())
        for part in parts:
            shutil.copyfileobj(part, target)

    parts_dir = f"{create_scratch_folder(lines_df.sparkSession, 'parts')}/rows"
    write_lines(_partition_and_sort(lines_df, order_by), parts_dir, [FILE_NO])
    _assemble_files(lines_df.sparkSession, parts_dir, paths, merge_parts)


def write_parquet_files(
    df: DataFrame, order_by: Column, paths: Sequence[str], schema: pa.Schema
) -> None:
    """Write one Parquet file per path, like `write_text_files`, with column names, order and types from `schema`."""

    def merge_parts(parts: Iterator, target) -> None:
        with pq.ParquetWriter(target, schema) as writer:
            for part in parts:
                for batch in pq.ParquetFile(part).iter_batches():
                    writer.write_batch(batch.select(schema.names).cast(schema))

    parts_dir = f"{create_scratch_folder(df.sparkSession, 'parts')}/rows"
    write_parquet(_partition_and_sort(df, order_by), parts_dir, FILE_NO)
    _assemble_files(df.sparkSession, parts_dir, paths, merge_parts)


def _partition_and_sort(df: DataFrame, order_by: Column) -> DataFrame:
    return df.repartitionByRange(FILE_NO, order_by).sortWithinPartitions(
        FILE_NO, order_by
    )


def _assemble_files(
    spark: SparkSession, parts_dir: str, paths: Sequence[str], merge_parts: Callable
) -> None:
    storage = Storage(spark)
    parts_uri = storage.arrow_address(parts_dir)

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        source_fs, root = FileSystem.from_uri(parts_uri)
        for batch in batches:
            for file in batch.to_pylist():
                entries = source_fs.get_file_info(
                    FileSelector(
                        f"{root}/{FILE_NO}={file[FILE_NO]}", allow_not_found=True
                    )
                )
                parts = sorted(
                    (len(part.path), part.path)
                    for part in entries
                    if part.base_name.startswith("part-")
                )
                target_fs, path = FileSystem.from_uri(file["address"])
                target_fs.create_dir(posixpath.dirname(path))
                temp_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}.draft"
                with target_fs.open_output_stream(
                    temp_path, compression=None
                ) as target:
                    merge_parts(
                        (source_fs.open_input_file(part) for _, part in parts), target
                    )
                target_fs.move(temp_path, path)
            yield batch

    files_df = create_numbered_files_df(
        spark, address=[storage.arrow_address(path) for path in paths]
    )
    files_df.mapInArrow(assemble_partition, files_df.schema).write.format("noop").mode(
        "append"
    ).save()
