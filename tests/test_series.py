"""Verify that block-partitioned operations match whole-series results for any block size."""

from __future__ import annotations

import random

import pytest

from candlestore.operators import series as ops
from candlestore.operators.frames import (
    BROADCAST_ROWS_CONF_KEY,
    with_columns,
    join_salted,
    summarize,
)
from candlestore.operators.series import BLOCK, SeriesSpec
from candlestore.session import scoped_settings
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    get_executed_plan,
    make_linear_bars,
    collect_sorted_rows,
)

WHOLE_SERIES_WINDOW = "OVER (PARTITION BY symbol ORDER BY ts {})"


@pytest.fixture(scope="module")
def rows(spark):
    """Return three series with bursts, long gaps and runs of nulls; one has a single row."""
    rng = random.Random(3)
    values = []
    for symbol, length in (("A", 400), ("B", 60), ("C", 1)):
        minute = -30_000_000
        for index in range(length):
            minute += rng.choice([1] * 8 + [7, 900_000])
            values.append(
                (symbol, at(minute), None if index % 50 < 20 else rng.randrange(-9, 99))
            )
    return create_df(
        spark, "symbol string, ts timestamp, x bigint", rng.sample(values, len(values))
    )


@pytest.fixture(params=[1, 16, 10**9], ids=lambda steps: f"blocks of {steps}")
def series(request) -> SeriesSpec:
    return SeriesSpec.by_time(block_steps=request.param)


@pytest.mark.parametrize("reach", [1, 37])
def test_lookback_spans_any_number_of_blocks(rows, series, reach):
    actual_df = ops.drop_lookback_rows(
        with_columns(
            ops.with_lookback_rows(rows, series, reach), back=series.lag("ts", reach)
        )
    )
    assert_same_rows(
        actual_df.drop(BLOCK),
        with_columns(rows, back=f"lag(ts, {reach}) {WHOLE_SERIES_WINDOW.format('')}"),
    )


def test_lag_on_reversed_series_matches_lead(rows, series):
    reversed_series = series.newest_first()
    actual_df = ops.drop_lookback_rows(
        with_columns(
            ops.with_lookback_rows(rows, reversed_series, 5),
            ahead=reversed_series.lag("ts", 5),
        )
    )
    assert_same_rows(
        actual_df.drop(BLOCK),
        with_columns(rows, ahead=f"lead(ts, 5) {WHOLE_SERIES_WINDOW.format('')}"),
    )


def test_row_index_is_contiguous_across_blocks(rows, series):
    index_expr = f"bigint(row_number() {WHOLE_SERIES_WINDOW.format('')} - 1)"
    expected_df = with_columns(
        rows, row_index=index_expr, series_rows="count(*) OVER (PARTITION BY symbol)"
    )
    assert_same_rows(ops.with_row_index(rows, series).drop(BLOCK), expected_df)


@pytest.mark.parametrize(
    ("scan", "plain"),
    [
        (ops.running_sum, f"sum(x) {WHOLE_SERIES_WINDOW.format('')}"),
        (ops.running_max, f"max(x) {WHOLE_SERIES_WINDOW.format('')}"),
        (ops.max_before, f"max(x) {WHOLE_SERIES_WINDOW.format(ops.BEFORE_CURRENT)}"),
    ],
    ids=["sum", "max", "max before"],
)
def test_running_aggregates_continue_across_blocks(rows, series, scan, plain):
    assert_same_rows(scan(rows, series, y="x").drop(BLOCK), with_columns(rows, y=plain))


def test_forward_fill_spans_all_null_blocks(rows, series):
    expected_df = with_columns(
        rows, x=f"last(x, true) {WHOLE_SERIES_WINDOW.format('')}"
    )
    assert_same_rows(ops.forward_fill(rows, series, "x").drop(BLOCK), expected_df)


def test_latest_rows_per_series(rows, series):
    expected_df = with_columns(
        rows, from_end=f"row_number() {WHOLE_SERIES_WINDOW.format('DESC')}"
    ).filter("from_end <= 25")
    assert_same_rows(ops.latest_rows_per_series(rows, series, 25), expected_df)


def test_series_works_without_partition_keys(spark):
    unkeyed_series = SeriesSpec.by_time(keys=(), block_steps=10)
    bars = make_linear_bars(spark, 0, 95).select("ts", "close")
    lagged_df = ops.drop_lookback_rows(
        with_columns(
            ops.with_lookback_rows(bars, unkeyed_series, 30),
            back=unkeyed_series.lag("close", 30),
        )
    )
    assert collect_sorted_rows(lagged_df, "close", "back") == [
        (i, i - 30 if i > 30 else None) for i in range(1, 96)
    ]


def test_rows_with_same_timestamp_are_split_into_blocks_by_size(spark):
    skewed_df = spark.range(4_000).selectExpr(
        "'A' AS symbol", "timestamp_seconds(0) AS ts", "id"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partitioned_df, series = ops.assign_blocks_by_size(
            skewed_df, ["symbol"], ["ts", "id"]
        )
    assert (
        max(
            size
            for (size,) in collect_sorted_rows(
                summarize(partitioned_df, [BLOCK], size="count(*)"), "size"
            )
        )
        < 1_000
    )
    assert collect_sorted_rows(
        ops.with_row_index(partitioned_df, series), "id", "row_index"
    ) == [(i, i) for i in range(4_000)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_per_series_table_above_row_threshold_is_not_broadcast(spark, rows, how):
    labels = create_df(
        spark, "symbol string, label int", [("A", 1), ("C", 3), ("Z", 9)]
    )
    with scoped_settings(spark, {BROADCAST_ROWS_CONF_KEY: "2"}):
        joined_df = ops.join_per_series(rows, labels, ops.MINUTE_BARS, how)
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert_same_rows(joined_df, rows.join(labels, "symbol", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    labels = create_df(spark, "x bigint, label int", [(x, x % 3) for x in range(50)])
    assert_same_rows(
        join_salted(rows, labels, ["x"], "ts", how), rows.join(labels, "x", how)
    )
