from __future__ import annotations

import math
import random
import re

import pytest

from candlestore.operators.archive import format_amounts
from candlestore.operators.csv_lines import parse_candle_versions, add_field_positions
from candlestore.operators.features import (
    add_features,
    add_moving_averages,
    add_period_features,
    select_table_columns,
)
from candlestore.operators.rolling import add_rolling_sums
from candlestore.operators.series import (
    MINUTE_BARS,
    SeriesSpec,
    drop_lookback_rows,
    with_lookback_rows,
)
from candlestore.session import scoped_settings
from candlestore.sources.dataset import load_table
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    get_executed_plan,
    make_linear_bars,
    collect_sorted_rows,
)

BARS_SCHEMA = (
    "symbol string, ts timestamp, close double, usd_volume double, vwap double"
)


def make_bars(spark, values):
    return create_df(
        spark,
        BARS_SCHEMA,
        [("A", at(minute), *row) for minute, row in enumerate(values)],
    )


def collect_column(df, name):
    return [value for _, value in collect_sorted_rows(df, "ts", name)]


def collect_rolling_sums(spark, values, period):
    df = with_lookback_rows(
        make_bars(spark, [(value, None, None) for value in values]), MINUTE_BARS, period
    )
    return collect_column(
        drop_lookback_rows(add_rolling_sums(df, MINUTE_BARS, [period], x="close")),
        f"x_sum_{period}",
    )


def test_features_match_worked_example(spark):
    bars = make_bars(
        spark,
        [
            (10, 100, 10),
            (14, 300, 14),
            (12, 0, 12),
            (0, 0, 0),
            (18, 0, 17),
            (21, 50, 21),
        ],
    )
    features = add_features(bars, [3]).toArrow().sort_by("ts").to_pydict()
    assert features["ma_3"] == pytest.approx([10, 12, 12, 26 / 3, 10, 13])
    assert features["ma_slope_3"] == pytest.approx([None, 2, 0, -10 / 3, 4 / 3, 3])
    assert features["ma_slope_of_slope_3"] == pytest.approx(
        [None, None, -2, -10 / 3, 14 / 3, 5 / 3]
    )
    assert features["ma_slope_norm_3"] == pytest.approx(
        [None, 1 / 7, 0, None, 2 / 27, 1 / 7]
    )
    assert features["vwap_3"] == [10, 13, 13, 14, 18, 21]
    assert features["slope"] == [None, 4, -2, -12, 18, 3]
    assert features["vwap_slope"] == [None, 4, -2, -12, 17, 4]
    assert collect_column(
        add_period_features(bars, [3], fallback="vwap"), "vwap_3"
    ) == [10, 13, 13, 14, 17, 21]


def test_feature_table_has_fixed_column_order(spark):
    columns = select_table_columns(add_features(make_linear_bars(spark, 0, 1))).columns
    assert len(columns) == 63
    assert columns[10:15] == [
        "moving_average",
        "slope",
        "vwap_slope",
        "ma_13",
        "ma_slope_13",
    ]
    assert columns[-1] == "vwap_slope_of_slope_norm_200"


def test_features_are_independent_of_block_size_and_partitioning(spark, awkward_dir):
    bars = load_table(spark, awkward_dir, "stored_bars")
    small_blocks_df = add_features(
        bars.repartition(7), series=SeriesSpec.by_time(block_steps=90).for_storing()
    )
    assert_same_rows(
        small_blocks_df,
        add_features(bars, series=SeriesSpec.by_time(block_steps=10**9)),
    )


def test_moving_averages_ignore_future_bars_and_other_symbols(spark):
    full_df = add_moving_averages(
        make_linear_bars(spark, 0, 700).union(make_linear_bars(spark, 100, 300, "B"))
    )
    assert_same_rows(
        full_df.filter("symbol = 'A' AND close <= 400"),
        add_moving_averages(make_linear_bars(spark, 0, 400)),
    )


def test_rolling_sums_keep_full_precision_at_end_of_long_block(spark):
    rng = random.Random(5)
    values = [rng.uniform(1e8, 1e9) for _ in range(5_000)] + [
        rng.uniform(1e-4, 1e-3) for _ in range(200)
    ]
    exact = [
        math.fsum(values[max(0, end - 13) : end]) for end in range(1, len(values) + 1)
    ]
    assert collect_rolling_sums(spark, values, 13) == pytest.approx(
        exact, rel=1e-14, abs=0
    )


def test_zeros_and_cancelling_values_sum_to_exactly_zero_regardless_of_prior_rows(
    spark,
):
    sums = collect_rolling_sums(
        spark, [1e7 / 3, 0.1, 0.7, 0.0, 0.0, 0.3, -0.3, None, None], 2
    )
    assert (sums[4], sums[6], sums[8]) == (0.0, 0.0, None)


def test_extreme_values_affect_only_their_own_window_frames(spark):
    sums = collect_rolling_sums(
        spark, [1.5e308, 1.0, 1.7e308, 9.99e37, math.nan, 0.1, 0.2, math.inf, 0.4], 2
    )
    assert sums == pytest.approx(
        [1.5e308, 1.5e308, 1.7e308, 1.7e308, 9.99e37, 0.1, 0.3, 0.2, 0.4],
        rel=1e-15,
        abs=0,
    )


@pytest.mark.parametrize("period", [1, 13, 200])
def test_rolling_sums_match_exact_sums_at_any_magnitude(spark, period):
    rng, values = random.Random(period), [1e38, *[100.0] * 300, 1e21]
    for _ in range(40):
        exponent = rng.uniform(-9, 299)
        values += [
            10 ** (exponent + rng.random()) for _ in range(rng.choice([1, 3, 250]))
        ]
    exact = [
        math.fsum(values[max(0, end - period) : end])
        for end in range(1, len(values) + 1)
    ]
    assert collect_rolling_sums(spark, values, period) == pytest.approx(
        exact, rel=1e-14, abs=0
    )


def test_plan_has_no_joins_python_udfs_or_per_period_windows(spark):
    bars = make_linear_bars(spark, 0, 10**6)
    single_period_plan, multi_period_plan = (
        get_executed_plan(add_features(bars, periods))
        for periods in ([13], [13, 21, 50, 100, 200, 900])
    )
    assert single_period_plan.count("Window [") == multi_period_plan.count("Window [")
    assert not re.search("Join|Python|Arrow", multi_period_plan)
    assert re.search(r"WindowGroupLimit .*Partial", multi_period_plan)


@pytest.mark.parametrize(
    ("table", "operator"),
    [
        ("stored_bars", add_features),
        ("stored_bars", format_amounts),
        ("csv_lines", lambda lines: parse_candle_versions(add_field_positions(lines))),
    ],
    ids=["features", "formatting", "parsing"],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, awkward_dir, capsys, table, operator
):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        operator(load_table(spark, awkward_dir, table)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )
