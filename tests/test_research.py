"""Compare research queries that have no SQL equivalent with brute-force NumPy and pandas implementations."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from candlestore.queries import research as queries
from candlestore.queries.shared_sql import (
    FEED_CTES,
    STORED_CTE,
    TRENDS_CTES,
    lag_sql,
    build_query,
)
from candlestore.research import as_known, models, regimes
from candlestore.schema import PERIODS
from candlestore.sources.dataset import SCHEMAS
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    get_executed_plan,
    make_linear_bars,
    collect_sorted_rows,
    run_sql,
)

SLOPE_COLUMNS = [f"norm_{n}" for n in PERIODS]
BARS_SCHEMA = "symbol string, ts timestamp, close double, usd_volume double"


def select(data_dir: str, ctes: str, query: str) -> pd.DataFrame:
    return run_sql(build_query(ctes, query), data_dir).to_pandas()


def collect(df, *sort_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)
    return pdf.assign(
        **{
            name: pdf[name].dt.tz_convert(None)
            for name in pdf.select_dtypes("datetimetz")
        }
    )


def examples_by_symbol(data_dir: str):
    for symbol, bars in select(
        data_dir, TRENDS_CTES, "SELECT * FROM trends ORDER BY symbol, ts"
    ).groupby("symbol"):
        bars = bars.assign(y=1e4 * np.log(bars.close.shift(-1) / bars.close))
        bars = bars[
            (bars.i > 0) & (bars.ts.shift(-1) - bars.ts == pd.Timedelta(minutes=1))
        ]
        design_matrix = np.column_stack(
            [np.ones(len(bars)), (1e4 * bars[SLOPE_COLUMNS]).clip(-5, 5)]
        )
        yield symbol, design_matrix, bars.y.to_numpy(), bars.ts


def fit_ridge(x, y, train, test):
    weights = np.linalg.lstsq(
        np.vstack([x[train], np.eye(6)[1:]]), np.append(y[train], np.zeros(5))
    )[0]
    return (
        weights,
        np.sqrt(np.mean((y[test] - x[test] @ weights) ** 2)),
        np.sqrt(np.mean(y[test] ** 2)),
    )


def assert_rows_approx_equal(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected) > 0
    for actual_row, expected_row in zip(actual, sorted(expected)):
        assert actual_row[0] == expected_row[0] and actual_row[1:] == pytest.approx(
            expected_row[1:], rel=1e-8, abs=1e-9
        )


def test_exponential_averages(spark, data_dir):
    bars = select(
        data_dir,
        STORED_CTE,
        "SELECT symbol, ts, close FROM stored WHERE close IS NOT NULL ORDER BY symbol, ts",
    )
    for n in PERIODS:
        ema_by_symbol, alpha = {}, 2 / (n + 1)
        values = []
        for symbol, close in zip(bars.symbol, bars.close):
            ema_by_symbol[symbol] = alpha * close + (1 - alpha) * ema_by_symbol.get(
                symbol, close
            )
            values.append(ema_by_symbol[symbol])
        bars[f"ema_{n}"] = values
    assert_same_rows(queries.exponential_averages(spark, data_dir), pa.table(bars))


def replay_averages(arrivals, period):
    """Replay ordered (id, symbol, ts, close) arrivals to compute moving averages.

    Return (first arrival ID, average as of that arrival, final average) for each symbol and timestamp.
    """
    closes, first_arrivals = defaultdict(dict), {}

    def compute_moving_average(symbol, end_ts):
        return np.mean(
            [
                closes[symbol][ts]
                for ts in sorted(ts for ts in closes[symbol] if ts <= end_ts)[-period:]
            ]
        )

    for arrival_id, symbol, ts, close in arrivals:
        closes[symbol][ts] = close
        if (symbol, ts) not in first_arrivals:
            first_arrivals[symbol, ts] = arrival_id, compute_moving_average(symbol, ts)
    return [
        (*first_arrival, compute_moving_average(*key))
        for key, first_arrival in first_arrivals.items()
    ]


def test_averages_as_known(spark, data_dir):
    query = (
        "SELECT DISTINCT arrival_id, symbol, epoch_us(ts), close FROM usable ORDER BY 1"
    )
    expected = replay_averages(
        select(data_dir, FEED_CTES, query).itertuples(index=False), 13
    )
    result = queries.features_as_known(spark, data_dir)
    assert_rows_approx_equal(
        collect_sorted_rows(result, "first_arrival_id", "known_ma_13", "final_ma_13"),
        expected,
    )


def test_averages_as_known_with_out_of_order_arrivals_and_frequently_revised_candle(
    spark,
):
    rng = random.Random(2)
    minutes = [
        rng.choice([50_000, rng.randrange(200) * 2_500, rng.randrange(200) * 2_500])
        for _ in range(900)
    ]
    arrivals = [
        (i, "A", at(minute), rng.uniform(1, 9)) for i, minute in enumerate(minutes)
    ]
    rows = [
        (i, symbol, at(0), ts, 1, 1, 1, close, 1, 1)
        for i, symbol, ts, close in arrivals
    ]
    feed = create_df(spark, SCHEMAS["candle_feed"], rows)
    result = collect_sorted_rows(
        as_known.averages_as_known(feed, 5),
        "first_arrival_id",
        "known_ma_5",
        "final_ma_5",
    )
    assert_rows_approx_equal(result, replay_averages(arrivals, 5))


def test_return_models(spark, data_dir):
    expected = []
    for symbol, x, y, _ in examples_by_symbol(data_dir):
        if len(y) >= 20:
            train = np.arange(len(y)) < len(y) - len(y) // 5
            weights, *errors = fit_ridge(x, y, train, ~train)
            expected.append((symbol, train.sum(), len(y) // 5, *weights, *errors))
    assert_rows_approx_equal(
        collect_sorted_rows(queries.learn_return_model(spark, data_dir)), expected
    )


def test_walk_forward_models(spark, data_dir):
    expected = []
    for symbol, x, y, _ in examples_by_symbol(data_dir):
        for test_fold in range(3, 10) if len(y) >= 50 else []:
            folds = 10 * np.arange(len(y)) // len(y)
            train = (test_fold - 3 <= folds) & (folds < test_fold)
            test = folds == test_fold
            expected.append(
                (
                    symbol,
                    test_fold,
                    train.sum(),
                    test.sum(),
                    *fit_ridge(x, y, train, test)[1:],
                )
            )
    assert_rows_approx_equal(
        collect_sorted_rows(queries.learn_walk_forward_model(spark, data_dir)), expected
    )


def test_direction_model_is_close_to_the_exact_optimum(spark, data_dir):
    _, xs, ys, timestamps = zip(*examples_by_symbol(data_dir))
    holdout = np.concatenate([np.arange(len(y)) >= len(y) - len(y) // 5 for y in ys])
    x, labels = np.vstack(xs), np.concatenate(ys) > 0
    weights = np.zeros(6)
    penalty = np.diag([0] + [0.01] * 5)
    x_train = x[~holdout]
    for _ in range(25):
        p = 1 / (1 + np.exp(-x_train @ weights))
        gradient = x_train.T @ (p - labels[~holdout]) / len(x_train) + penalty @ weights
        weights -= np.linalg.solve(
            (x_train.T * p * (1 - p)) @ x_train / len(x_train) + penalty, gradient
        )

    predictions = collect(
        queries.learn_direction_model(spark, data_dir), "symbol", "ts"
    )
    assert list(predictions.ts) == list(pd.concat(timestamps)[holdout]) and list(
        predictions.went_up
    ) == list(labels[holdout])
    assert predictions.p_up.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-x[holdout] @ weights)), abs=5e-4
    )


def test_direction_model_predicts_equal_probabilities_for_single_class_training_data(
    spark, tmp_path
):
    predictions = models.direction_model(
        make_linear_bars(spark, 0, 52), str(tmp_path / "model")
    )
    assert collect_sorted_rows(predictions, "went_up", "p_up") == [(True, 0.5)] * 10


def test_similar_states_are_exact_nearest_neighbors(spark, data_dir):
    states = select(
        data_dir, TRENDS_CTES, "SELECT * FROM trends WHERE i > 0"
    ).set_index(["symbol", "ts"], drop=False)
    actual = collect(queries.similar_market_states(spark, data_dir), "symbol", "place")
    assert not actual.duplicated(["symbol", "match_symbol", "match_ts"]).any()
    for _, latest_state in states[states.i == states.n - 1].iterrows():
        candidates = states[states.ts <= latest_state.ts - pd.Timedelta(minutes=200)]
        distances = (
            1e4
            * (
                (candidates[SLOPE_COLUMNS] - latest_state[SLOPE_COLUMNS].astype(float))
                ** 2
            ).sum(axis=1)
            ** 0.5
        )
        matches = actual[actual.symbol == latest_state.symbol]
        assert list(matches.place) == list(range(1, min(10, len(candidates)) + 1))
        assert list(matches.distance) == pytest.approx(
            list(distances.nsmallest(10)), abs=1e-7
        )
        expected_distances = [
            distances[match] for match in zip(matches.match_symbol, matches.match_ts)
        ]
        assert list(matches.distance) == pytest.approx(expected_distances, abs=1e-7)


def test_market_regimes_converge_and_outperform_volatility_quartiles(spark, data_dir):
    hourly_stats_sql = build_query(
        TRENDS_CTES,
        f"steps AS (SELECT * FROM trends QUALIFY ts = {lag_sql('ts')} + INTERVAL 1 MINUTE)",
        """SELECT symbol, date_trunc('hour', ts) AS hour_start, avg(log_return) AS trend,
            avg(abs(log_return)) AS volatility
        FROM steps GROUP BY 1, 2 HAVING count(*) >= 10""",
    )
    actual = collect(
        queries.learn_market_regimes(spark, data_dir),
        "volatility",
        "symbol",
        "hour_start",
    )
    assert_same_rows(
        pa.table(actual.drop(columns="regime")), run_sql(hourly_stats_sql, data_dir)
    )

    points = actual[["trend", "volatility"]].transform(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )
    centroids = points.groupby(actual.regime).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.volatility.is_monotonic_increasing
    )
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[actual.index, actual.regime]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    quartile_means = points.groupby(4 * actual.index // len(actual)).transform("mean")
    assert (
        assigned_sq_distances.sum() <= ((points - quartile_means) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("moving_hours", [0, 3])
def test_each_distinct_hour_gets_a_regime_when_most_have_constant_prices(
    spark, moving_hours
):
    rows = [
        (
            f"S{hour}",
            at(minute),
            math.exp(minute * 0.001 * max(moving_hours - hour, 0)),
            1,
        )
        for hour in range(30)
        for minute in range(12)
    ]
    actual = collect_sorted_rows(
        regimes.detect_market_regimes(create_df(spark, BARS_SCHEMA, rows)),
        "volatility",
        "regime",
    )
    assert [regime for _, regime in actual] == [0] * (30 - moving_hours) + list(
        range(1, moving_hours + 1)
    )


@pytest.mark.parametrize("query", [queries.backtest_equity, queries.ma_crossovers])
def test_running_totals_read_materialized_rows_without_recomputing_rolling_sums(
    spark, awkward_dir, query
):
    assert "_ma_sum" not in get_executed_plan(query(spark, awkward_dir))
