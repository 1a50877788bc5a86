"""Queries that ingest and clean raw candles, both end to end and as individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestore.operators import cleaning, csv_lines
from candlestore.operators.csv_lines import ALIASES, LINE_ORDER
from candlestore.operators.frames import explode_variants
from candlestore.plans.build import CsvInput, load_candles
from candlestore.queries.staging import candle_feed, stage_landing_folder, new_table
from candlestore.schema import AMOUNTS, BAR_KEY, VOLUMES
from candlestore.sources.csv_files import read_csv_files
from candlestore.sources.dataset import load_for_parsing, load_table
from candlestore.workspace import create_scratch_folder, write_parquet


def _load_described_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.add_field_positions(load_for_parsing(spark, data_dir, "csv_lines"))


def csv_resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's header fields to candle columns and report missing required columns."""
    return csv_lines.extract_file_headers(load_table(spark, data_dir, "csv_lines"))


def csv_clean_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into one typed, deduplicated table with each candle's source file and line number."""
    table = new_table(spark)
    table.replace(
        load_candles(spark, CsvInput([stage_landing_folder(spark, data_dir)]))
    )
    return table.read()


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every line dropped during a load to a quarantine folder, along with the reason."""
    folder = f"{create_scratch_folder(spark, 'quarantine')}/lines"
    dropped_lines = csv_lines.find_dropped_lines(_load_described_lines(spark, data_dir))
    write_parquet(dropped_lines, folder)
    return spark.read.schema(dropped_lines.schema).parquet(folder)


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, superseded and kept lines in each file."""
    return csv_lines.build_load_report(_load_described_lines(spark, data_dir))


def csv_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles with conflicting prices across input lines and report the version kept by deduplication."""
    return csv_lines.find_price_conflicts(_load_described_lines(spark, data_dir))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV lines, skipping headers. A file matched by multiple patterns is read only once."""
    folder = stage_landing_folder(spark, data_dir)
    lines = read_csv_files(spark, f"{folder}/symbol=*,{folder}").lines
    return lines.filter("line_no > 1").select("symbol", *LINE_ORDER, "raw_line")


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file and resolved candle column, with the column's field position."""
    columns = [
        {"column_name": f"'{name}'", "field_no": f"{name}_field"} for name in ALIASES
    ]
    return explode_variants(
        csv_resolve_headers(spark, data_dir), ["file_path"], columns
    ).filter("field_no IS NOT NULL")


def union_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the data lines of all files into a common schema of strings, with nulls for missing columns."""
    return csv_lines.extract_fields(_load_described_lines(spark, data_dir)).select(
        *LINE_ORDER, "symbol", *ALIASES
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each data line's fields to numbers. Unparseable values become null."""
    return csv_lines.coerce_numbers(union_files(spark, data_dir))


def normalize_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each data line's epoch (seconds or milliseconds) to seconds and derive its timestamp."""
    return cleaning.normalize_epoch(coerce_numeric(spark, data_dir)).select(
        *LINE_ORDER, "unix", "ts"
    )


def null_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinite values in the feed with null."""
    return cleaning.null_non_finite(candle_feed(spark, data_dir))


def fill_quote_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's volumes, imputing missing quote volume from close price and base volume."""
    return cleaning.fill_quote_volume(null_non_finite(spark, data_dir)).select(
        "arrival_id", "close", *VOLUMES
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feed rows that are missing the timestamp or any OHLC price."""
    return cleaning.drop_incomplete(null_non_finite(spark, data_dir))


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows whose timestamp is within the valid range."""
    return cleaning.keep_time_range(candle_feed(spark, data_dir)).select(
        "arrival_id", *BAR_KEY
    )


def dedupe_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the latest valid version of each candle."""
    return cleaning.clean_feed(candle_feed(spark, data_dir)).select(
        *BAR_KEY, "arrival_id", *AMOUNTS
    )
