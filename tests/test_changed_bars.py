"""Tests for rebuilding the minute bars affected by a streaming micro-batch."""

from __future__ import annotations

from candlestore.operators.frames import with_columns
from candlestore.sources.table import ParquetTable
from candlestore.streaming.bars import _rebuild_changed_bars
from tests.support import at, get_executed_plan, make_linear_bars, collect_sorted_rows


def test_rebuilds_only_affected_minutes_with_single_shuffle(spark, tmp_path):
    log = ParquetTable(spark, str(tmp_path))
    candles_df = make_linear_bars(spark, 0, 6_000, step_seconds=30).drop("vwap")
    log.append(
        with_columns(
            candles_df.union(with_columns(candles_df, symbol="'B'")), arrival_id="1L"
        )
    )
    appended_batch = log.append(
        with_columns(
            candles_df.filter("close IN (2, 120, 2882)"), close="-1D", arrival_id="2L"
        )
    )
    bars_df = _rebuild_changed_bars(log, appended_batch, ["arrival_id"])
    assert get_executed_plan(bars_df).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(
        bars_df, "symbol", "ts", "open", "close", "eth_volume"
    ) == [("A", at(minute), 2 * minute + 1, -1, 2) for minute in (0, 59, 1_440)]
