"""Schemas and loaders for the raw tables in a data folder, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestore.sources.exchange import RESPONSE_SCHEMA
from candlestore.storage import Storage

_AMOUNTS = "open double, high double, low double, close double"
SCHEMAS = {
    "csv_lines": "symbol string, file_path string, line_no bigint, raw_line string",
    "stored_bars": (
        f"symbol string, ts timestamp, unix double, {_AMOUNTS}, vwap double, eth_volume double, usd_volume double, "
        "ma_200 double, ma_slope_200 double"
    ),
    "candle_feed": (
        f"arrival_id bigint, symbol string, received_at timestamp, ts timestamp, {_AMOUNTS}, "
        "eth_volume double, usd_volume double"
    ),
    "archive_lines": "line_id bigint, symbol string, raw_line string",
    "fetch_runs": "run_id bigint, symbol string, started_at timestamp, days_back bigint",
    "fetch_responses": RESPONSE_SCHEMA,
    "feature_lookups": "lookup_id bigint, symbol string, asked_at timestamp",
}

# Tables whose text is expensive to parse, mapped to their unique key columns.
_TEXT_TABLES = {
    "csv_lines": ("file_path", "line_no"),
    "archive_lines": ("line_id",),
    "fetch_responses": ("response_id",),
}
# Bytes of compressed text that justify a separate task, and the size below which Spark does not split a file.
_BYTES_PER_PARSE_TASK = 2**18
_SMALLEST_SPLIT_BYTES = 2**22


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a text table, repartitioning it for parallel parsing if it is too small to have one split per core."""
    df = load_table(spark, data_dir, name)
    size_bytes = Storage(spark).size(f"{data_dir}/{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _BYTES_PER_PARSE_TASK)
    return (
        df.repartition(num_tasks, *_TEXT_TABLES[name])
        if num_tasks > 1 + size_bytes // _SMALLEST_SPLIT_BYTES
        else df
    )
