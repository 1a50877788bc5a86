"""Input CSV files, each with its own header and a single symbol.

A file's symbol is the name of its parent folder, unless the caller specifies one. A *landing
folder* encodes the symbol and file name in the path, as `symbol=<symbol>/file=<name>/part-*`. This
layout supports any characters and lets a very large file arrive in consecutive parts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestore.operators.csv_lines import ALIASES, FILE_SERIES, resolve_headers
from candlestore.operators.frames import with_columns, union_by_name
from candlestore.operators.series import over_clause
from candlestore.sources.folder_names import encode_name, name_in_path, save_long_names
from candlestore.sources.text_files import index_splits, number_lines, scan_text
from candlestore.storage import Storage
from candlestore.workspace import checkpoint, write_lines

MAX_LINES_PER_FILE = 2**40
# Compressed part files are not splittable, so this limits how much of a restored file one task must read.
LINES_PER_PART = 200_000
# SQL expression that extracts the symbol from `path` for files outside a landing folder.
SYMBOL_OF_FOLDER = "split_part(path, '/', -2)"


class CsvFiles(NamedTuple):
    """CSV `lines` with their file metadata, and the files `rejected` for `missing` columns.

    Within a symbol, `line_order` sorts by the position of the file's pattern in the input list, then
    by file path, then by line number.
    """

    lines: DataFrame
    rejected: DataFrame


def expand_paths(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """Return the patterns to read from a list or comma-separated string of files, folders and globs.

    A glob may match nothing, but a literal path must exist, and at least one file must match overall.
    """
    items = re.split(r",(?![^{]*\})", paths) if isinstance(paths, str) else paths
    storage = Storage(spark)
    matched_patterns = []
    for pattern in dict.fromkeys(
        os.path.expanduser(item.strip()) for item in items if item.strip()
    ):
        if storage.has_match(pattern):
            matched_patterns.append(pattern)
        elif not re.search(r"[*?\[{]", pattern):
            raise FileNotFoundError(f"no such file: {pattern}")
    if not matched_patterns:
        raise FileNotFoundError(f"no file matches {paths!r}")
    return matched_patterns


def describe_scan(
    scan_df: DataFrame,
    symbol: str | None = None,
    aliases: Mapping[str, Sequence[str]] = ALIASES,
    symbol_rule: str = SYMBOL_OF_FOLDER,
) -> CsvFiles:
    """Resolve the symbol, name and header of each file in a scan of complete files."""
    splits_df = index_splits(
        scan_df, file="regexp_replace(path, '(/file=[^/]+)/[^/]+$', '$1')"
    )
    named_df = with_columns(
        splits_df.withColumn("symbol", F.lit(symbol).cast("string")),
        symbol=f"coalesce(symbol, {name_in_path('symbol')}, {symbol_rule})",
        file_path=f"coalesce({name_in_path('file')}, path)",
    )
    ranked_df = with_columns(
        named_df,
        split_rank=f"rank() {over_clause(['symbol'], ['file_rank', 'file_path', 'part_no', 'path'])}",
    )
    metadata_df = checkpoint(
        resolve_headers(ranked_df.drop("part_no"), "header", aliases)
    )
    lines_df = with_columns(
        number_lines(scan_df, metadata_df),
        line_order=f"split_rank * {MAX_LINES_PER_FILE} + line_no",
    )
    rejected_df = (
        metadata_df.filter("NOT accepted")
        .select("symbol", "file_path", "missing")
        .distinct()
    )
    return CsvFiles(lines_df.drop("file_rank", "split_rank", "missing"), rejected_df)


def read_csv_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    symbol: str | None = None,
    aliases: Mapping[str, Sequence[str]] = ALIASES,
    symbol_rule: str = SYMBOL_OF_FOLDER,
) -> CsvFiles:
    """Read files, folders and globs. A file matched by multiple patterns is read only once."""
    scans = [
        scan_text(spark, [pattern], rank)
        for rank, pattern in enumerate(expand_paths(spark, paths))
    ]
    return describe_scan(union_by_name(*scans), symbol, aliases, symbol_rule)


def write_landing_folder(
    lines: DataFrame, folder: str, extra_partition_columns: Sequence[str] = ()
) -> None:
    """Write a table of lines as gzip files in a new landing folder, optionally partitioned by other columns first."""
    encoded_df = with_columns(
        lines,
        symbol=encode_name("symbol"),
        file=encode_name("file_path"),
        piece=FILE_SERIES.block,
    )
    partition_columns = [*extra_partition_columns, "symbol", "file"]
    sorted_df = encoded_df.repartitionByRange(
        *partition_columns, "piece"
    ).sortWithinPartitions(*partition_columns, "line_no")
    write_lines(
        sorted_df,
        folder,
        partition_columns,
        compression="gzip",
        maxRecordsPerFile=LINES_PER_PART,
    )
    written_paths = Storage(lines.sparkSession).paths_below(
        folder, "/".join(f"{name}=*" for name in partition_columns)
    )
    save_long_names(lines, ["symbol", "file_path"], folder, written_paths)
