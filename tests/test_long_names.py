"""Tests for symbols and paths of about 300 characters, which exceed filesystem name length limits."""

from __future__ import annotations

import json

import pytest

from candlestore.plans.fetch import apply_responses
from candlestore.queries import ingest, staging, streams
from candlestore.sources.dataset import SCHEMAS
from tests.support import T0, at, create_df, collect_sorted_rows

SYMBOLS = ["A", "*" * 90, "币" * 299 + "甲", "币" * 299 + "乙"]
PATHS = [f"{'目录/' * 99}{index}.csv" for index in range(8)]


@pytest.fixture(scope="module")
def long_names_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("long names")
    csv_lines = [
        (SYMBOLS[index % 4], path, line_no, raw_line)
        for index, path in enumerate(PATHS)
        for line_no, raw_line in enumerate(
            ["unix,open,high,low,close", f"{T0},1,1,1,{index}"], start=1
        )
    ]
    archive_lines = [
        (index, symbol, f"{T0},d,t,1,1,1,1,1,1") for index, symbol in enumerate(SYMBOLS)
    ]
    for name, rows in (("csv_lines", csv_lines), ("archive_lines", archive_lines)):
        create_df(spark, SCHEMAS[name], rows).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_batch_load_preserves_long_symbols_and_paths(spark, long_names_dir):
    actual = collect_sorted_rows(
        ingest.csv_clean_candles(spark, long_names_dir), "close", "symbol", "file_path"
    )
    assert actual == list(zip(range(4, 8), SYMBOLS, PATHS[4:]))


def test_stream_preserves_long_symbols(spark, long_names_dir):
    assert collect_sorted_rows(
        streams.stream_csv_bars(spark, long_names_dir), "close", "symbol"
    ) == list(zip(range(4, 8), SYMBOLS))


def test_archive_preserves_long_symbols_across_full_and_partial_rewrites(
    spark, long_names_dir
):
    archive = staging.stage_archive(spark, long_names_dir)
    for minute in (1, 2):
        response = (
            minute,
            1,
            SYMBOLS[2],
            0,
            0,
            at(0),
            json.dumps([[T0 + 60 * minute, 1, 1, 1, 1, 1]]),
            None,
        )
        apply_responses(
            archive, create_df(spark, SCHEMAS["fetch_responses"], [response])
        )
    assert dict(
        archive.read_written_rows().groupBy("symbol").count().collect()
    ) == dict(zip(SYMBOLS, [1, 1, 3, 1]))
