"""Tests for the Parquet and SQL table stores, which must behave consistently."""

from __future__ import annotations

import math
import sqlite3
from pathlib import Path

import pytest
from candlestore.operators.frames import BROADCAST_ROWS_CONF_KEY, with_columns
from candlestore.schema import feature_table_schema
from candlestore.session import scoped_settings
from candlestore.sources import table as parquet_table
from candlestore.sources.store import TimeRange, buckets_to_time_ranges
from candlestore.sources.table import Batch, PartitionLayout, ParquetTable
from candlestore.storage import ConcurrentWriteError, Storage, VersionLog
from tests.support import (
    T0,
    at,
    create_df,
    get_executed_plan,
    make_linear_bars,
    collect_sorted_rows,
)

ROW_SCHEMA = "symbol string, ts timestamp, close double, ma_200 double"
COLUMNS = ("symbol", "ts", "close", "ma_200")


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(
        spark,
        str(tmp_path / "odd [name] {1}"),
        layout=PartitionLayout(days=1, buckets=2),
    )


@pytest.fixture(params=["table", "sql_table"])
def store(request, spark):
    store = request.getfixturevalue(request.param)
    store.create(feature_table_schema())
    store.upsert_rows(
        create_df(spark, ROW_SCHEMA, [("A", at(0), 1, 10), ("A", at(1), 2, 20)])
    )
    return store


def test_adjacent_buckets_merge_into_time_ranges():
    assert buckets_to_time_ranges([7, 3, 4, 3], 10) == [
        TimeRange(30, 50),
        TimeRange(70, 80),
    ]


def test_upsert_rewrites_only_affected_partitions_and_preserves_old_snapshot(
    spark, table
):
    table.replace(make_linear_bars(spark, 0, 3 * 1_440))
    snapshot_df = table.read()
    with scoped_settings(spark, {BROADCAST_ROWS_CONF_KEY: "0"}):
        table.upsert_rows(
            with_columns(make_linear_bars(spark, 1_500, 1_501), close="0D")
        )
    assert (
        len(set(snapshot_df.inputFiles()) - set(table.read().inputFiles()))
        == len(table.obsolete_files())
        == 1
    )
    assert (
        snapshot_df.filter("close = 0").count(),
        table.read().filter("close = 0").count(),
    ) == (0, 1)
    assert table.read().count() == 3 * 1_440


def test_single_row_upsert_rewrites_one_file_in_partition(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), layout=PartitionLayout(file_rows=100))
    table.replace(
        with_columns(make_linear_bars(spark, 0, 1_000), symbol="string(close % 20)")
    )
    files_before = set(table.files())
    table.upsert_rows(make_linear_bars(spark, 6, 7, "7.0"))
    assert len(files_before) == 10 and len(files_before - set(table.files())) == 1
    assert (
        table.read_files(set(table.files()) - files_before).count(),
        table.read().count(),
    ) == (100, 1_000)


def test_upsert_supports_version_records_that_list_directories(spark, table):
    table.replace(make_linear_bars(spark, 0, 10))
    version_log = VersionLog(Storage(spark), f"{table.path}/_versions")
    version, record = version_log.latest()
    partition_dirs = {
        partition: [files[0].rpartition("/")[0]]
        for partition, files in record["partitions"].items()
    }
    version_log.publish(
        version + 1,
        record | {"layout": {"days": 1, "buckets": 2}, "partitions": partition_dirs},
    )
    table.upsert_rows(make_linear_bars(spark, 9, 11))
    assert collect_sorted_rows(table.read(), "close") == [
        (close,) for close in range(1, 12)
    ]


def test_latest_version_lookup_uses_few_existence_checks_and_no_listing(
    spark, tmp_path, monkeypatch
):
    for version in range(1, 1_001):
        (tmp_path / f"{version:012d}.json").write_text(str(version))
    storage, checked_paths = Storage(spark), []
    monkeypatch.setattr(
        storage,
        "exists",
        lambda path: checked_paths.append(path) or Path(path).exists(),
    )
    monkeypatch.delattr(Storage, "_matches")
    assert (
        VersionLog(storage, str(tmp_path)).latest() == (1_000, 1_000)
        and len(checked_paths) <= 20
    )


def test_upserting_recent_rows_does_not_rewrite_older_files_in_partition(spark, table):
    files_before = set(table.replace(make_linear_bars(spark, 0, 100)).inputFiles())
    table.upsert_rows(make_linear_bars(spark, 100, 110))
    table.upsert_rows(make_linear_bars(spark, 105, 120))
    table.upsert_columns(
        make_linear_bars(spark, 119, 121).select("symbol", "ts", "close")
    )
    assert files_before < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read(), "close") == [
        (close,) for close in range(1, 122)
    ]


def test_time_range_read_prunes_partitions_and_pushes_down_filter(spark, table):
    table.replace(make_linear_bars(spark, 0, 3 * 1_440))
    df = table.read([TimeRange(T0 + 2 * 86_400)]).select("close")
    assert len(df.inputFiles()) == 1
    assert "GreaterThanOrEqual(ts," in get_executed_plan(
        df
    ) and "struct<ts:timestamp,close:double>" in get_executed_plan(df)


def test_batch_append_is_idempotent_per_writer(spark, table):
    for batch in (
        Batch("first", 0),
        Batch("first", 1),
        Batch("first", 1),
        Batch("first", 0),
        Batch("second", 0),
    ):
        table.append(make_linear_bars(spark, 0, 2), batch)
    assert table.read().count() == 6


@pytest.mark.parametrize(
    "write",
    [ParquetTable.append, ParquetTable.upsert_rows, ParquetTable.upsert_columns],
)
def test_many_small_writes_are_compacted(spark, table, monkeypatch, write):
    monkeypatch.setattr(parquet_table, "MAX_WRITES_PER_PARTITION", 3)
    for minute in range(6):
        write(table, make_linear_bars(spark, minute, minute + 1))
    assert len(table.read().inputFiles()) <= 3
    assert collect_sorted_rows(table.read(), "close") == [
        (close,) for close in range(1, 7)
    ]


def test_upsert_rejects_column_type_change(spark, table):
    table.create(feature_table_schema())
    with pytest.raises(TypeError, match="close"):
        table.upsert_rows(with_columns(make_linear_bars(spark, 0, 1), close="'text'"))


def test_publishing_existing_version_raises_concurrent_write_error(spark, tmp_path):
    version_log = VersionLog(Storage(spark), str(tmp_path))
    version_log.publish(1, {"writer": "first"})
    with pytest.raises(ConcurrentWriteError):
        version_log.publish(1, {"writer": "second"})
    assert version_log.latest() == (1, {"writer": "first"})
