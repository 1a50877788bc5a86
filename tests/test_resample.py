from __future__ import annotations

import random

import pandas as pd
import pytest

from candlestore.operators.resample import (
    Frequency,
    last_prices,
    resample,
    resample_timeframes,
    trades_as_candles,
)
from tests.support import T0, at, create_df, make_linear_bars, collect_sorted_rows

TRADES_SCHEMA = (
    "symbol string, ts timestamp, trade_id bigint, price double, size double"
)


@pytest.fixture(scope="module")
def scattered(spark):
    rng = random.Random(9)
    minutes = [
        1_445,
        *rng.sample(range(1_446, 1_700), 60),
        *rng.sample(range(2_000, 1_200_000), 300),
    ]
    trades_df = create_df(
        spark,
        TRADES_SCHEMA,
        [("A", at(minute), 0, rng.uniform(1, 9), 1.0) for minute in minutes],
    )
    return trades_as_candles(trades_df).checkpoint()


@pytest.mark.parametrize(
    "frequency",
    "30s 5min 7min 1h30min 1D 3D W W-WED ME MS QE QS QE-JAN YE YS 2W 3W-WED 3ME 5MS 2QE 2QS 2YE".split(),
)
def test_buckets_and_labels_match_pandas(scattered, frequency):
    timestamps, closes = zip(*collect_sorted_rows(scattered, "ts", "close"))
    expected = (
        pd.Series(closes, pd.DatetimeIndex(timestamps))
        .resample(frequency)
        .ohlc()
        .dropna()
    )
    assert collect_sorted_rows(
        resample(scattered, frequency), "ts", "open", "high", "low", "close"
    ) == list(expected.itertuples())


def test_uneven_frequency_without_keys_is_anchored_to_start_of_first_day(spark):
    bars = resample(
        make_linear_bars(spark, 1_440, 1_455).drop("symbol"), "7min", keys=()
    )
    assert collect_sorted_rows(bars, "ts", "close") == [
        (at(1_440), 1_447),
        (at(1_447), 1_454),
        (at(1_454), 1_455),
    ]


@pytest.mark.parametrize(
    "frequency",
    ["500ms", "1500ms", "1us", "B", "bh", "BME", "-2W", "0min", "-5min", "often"],
)
def test_sub_second_business_and_invalid_frequencies_are_rejected(frequency):
    with pytest.raises(ValueError):
        Frequency.parse(frequency)


def test_timeframes_must_divide_a_day(spark):
    with pytest.raises(ValueError, match="divide a day"):
        resample_timeframes(make_linear_bars(spark, 0, 1), [5, 7])


def test_bars_from_trades(spark):
    trades = [
        ("A", at(0), 1, 9, 1),
        ("A", at(0), 2, 10, 3),
        ("A", at(0.5), 3, 20, 1),
        ("A", at(1), 4, 5, 0),
    ]
    invalid_trades = [
        (None, at(0), 5, 1, 1),
        ("A", None, 6, 1, 1),
        ("A", at(0), 7, float("nan"), 1),
    ]
    trades_df = create_df(spark, TRADES_SCHEMA, trades * 2 + invalid_trades)
    assert collect_sorted_rows(resample(trades_as_candles(trades_df))) == [
        ("A", at(0), T0 + 30, 10, 20, 10, 20, 14, 4, 50),
        ("A", at(1), T0 + 60, 5, 5, 5, 5, 5, 0, 0),
    ]
    assert collect_sorted_rows(last_prices(trades_df, 60)) == [(at(0), 20), (at(1), 5)]
