"""Archives read and written in place at user-supplied paths: one plain CSV file per symbol, with any file name."""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestore.operators.archive import ARCHIVE_LINE, format_amounts
from candlestore.operators.frames import broadcast_if_small, with_columns
from candlestore.schema import ARCHIVE_HEADER
from candlestore.sources.whole_files import create_numbered_files_df, write_text_files
from candlestore.storage import Storage

SPLIT_BYTES = 2**24


class ArchiveFiles:
    """Per-symbol CSV archives. `paths` maps each symbol to its file; a missing file is treated as an empty archive."""

    def __init__(self, spark: SparkSession, paths: Mapping[str, str]):
        if len(set(paths.values())) < len(paths):
            raise ValueError("two symbols cannot share a file")
        self.spark = spark
        self.paths = dict(paths)

    def among(self, rows: DataFrame) -> ArchiveFiles:
        """Return the archives for the symbols present in `rows`."""
        matched_rows = (
            self.symbols()
            .join(rows.select("symbol").distinct(), "symbol", "left_semi")
            .collect()
        )
        return ArchiveFiles(
            self.spark,
            {row.symbol: self.paths[row.symbol] for row in sorted(matched_rows)},
        )

    def symbols(self) -> DataFrame:
        return broadcast_if_small(
            create_numbered_files_df(self.spark, symbol=list(self.paths))
        )

    def read_lines(self) -> DataFrame:
        """Read all lines as `symbol`, `raw_line` and `line_id` (the line's starting byte offset).

        Bypasses Spark's text source, which skips files whose names start with a dot or an underscore.
        """
        storage, splits = Storage(self.spark), []
        for symbol, path in self.paths.items():
            size, address = (
                storage.size(path) if storage.exists(path) else 0
            ), storage.arrow_address(path)
            splits += [
                (symbol, address, start, start + SPLIT_BYTES)
                for start in range(0, size, SPLIT_BYTES)
            ]

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _read_split_lines(*splits[split_id])
                    for split_id in batch["id"].to_pylist()
                )

        num_tasks = self.spark.sparkContext.defaultParallelism + sum(
            start > 0 for _, _, start, _ in splits
        )
        split_ids_df = self.spark.range(
            0, len(splits), numPartitions=max(1, min(num_tasks, len(splits)))
        )
        return split_ids_df.mapInArrow(
            read_splits, "symbol string, line_id bigint, raw_line string"
        )

    def write_rows(self, rows: DataFrame) -> None:
        """Overwrite every file with its symbol's typed archive rows, as CSV with a header and the newest row first."""
        lines_df = with_columns(format_amounts(rows), raw_line=ARCHIVE_LINE).join(
            self.symbols(), "symbol"
        )
        write_text_files(
            lines_df, F.desc("unix"), list(self.paths.values()), ARCHIVE_HEADER
        )

    def restore_lines(self, lines: DataFrame) -> None:
        """Overwrite every file with a header and its symbol's raw lines, ordered by `line_id`."""
        output_df = lines.join(self.symbols(), "symbol")
        write_text_files(
            output_df, F.asc("line_id"), list(self.paths.values()), ARCHIVE_HEADER
        )


def _read_split_lines(
    symbol: str, address: str, start: int, end: int
) -> pa.RecordBatch:
    """Read the lines that begin within the byte range `[start, end)`."""
    filesystem, path = FileSystem.from_uri(address)
    lines = {}
    with io.BufferedReader(filesystem.open_input_file(path)) as stream:
        if start:
            stream.seek(start - 1)
            start += len(stream.readline()) - 1
        while start < end and (line := stream.readline()):
            lines[start] = line.removesuffix(b"\n").decode(
                "utf-8" if start else "utf-8-sig", errors="replace"
            )
            start += len(line)
    offsets = pa.array(lines.keys(), pa.int64())
    raw_lines = pa.array(lines.values(), pa.string())
    return pa.record_batch(
        {
            "symbol": pa.repeat(symbol, len(lines)),
            "line_id": offsets,
            "raw_line": raw_lines,
        }
    )
