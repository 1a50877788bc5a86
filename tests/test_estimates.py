"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

import math

import pytest

from candlestore.operators.profiles import (
    DELAY_PERCENTS,
    SLOPE_PERCENTS,
    estimate_distinct_minutes,
)
from candlestore.queries import quality as queries
from candlestore.queries.shared_sql import (
    FEED_CTES,
    IN_TIME_RANGE,
    TRENDS_CTES,
    build_query,
    union_of,
)
from tests.support import make_linear_bars, collect_sorted_rows, run_sql


def assert_ranks_within_half_a_percent(estimates, exact, percentiles, tolerance):
    groups = {row[:-1]: sorted(row[-1]) for row in zip(*exact.to_pydict().values())}
    assert [row[:-2] for row in estimates] == sorted(
        (*key, percentile) for key in groups for percentile in percentiles
    )
    for *key, percentile, count, estimate in estimates:
        values = groups[tuple(key)]
        min_rank = max(math.floor((percentile / 100 - 0.005) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.005) * count) + 1, count)
        assert (
            count == len(values)
            and values[min_rank - 1] - tolerance
            <= estimate
            <= values[max_rank - 1] + tolerance
        )


def test_slope_quantiles(spark, data_dir):
    slopes_sql = union_of(
        "SELECT symbol, #, list(norm_#) FROM trends WHERE i > 0 GROUP BY 1"
    )
    estimates = collect_sorted_rows(queries.approx_feature_quantiles(spark, data_dir))
    assert_ranks_within_half_a_percent(
        estimates,
        run_sql(build_query(TRENDS_CTES, slopes_sql), data_dir),
        SLOPE_PERCENTS,
        1e-12,
    )


def test_arrival_delay_quantiles(spark, data_dir):
    delays_sql = f"""SELECT symbol, list((epoch_us(received_at) - epoch_us(ts)) / 1e6)
        FROM (SELECT DISTINCT * FROM feed WHERE {IN_TIME_RANGE}) GROUP BY 1"""
    exact = run_sql(build_query(FEED_CTES, delays_sql), data_dir)
    assert_ranks_within_half_a_percent(
        collect_sorted_rows(queries.approx_arrival_delay(spark, data_dir)),
        exact,
        DELAY_PERCENTS,
        0,
    )


def test_distinct_minutes(spark, data_dir):
    counts_sql = """SELECT coalesce(month, 'all'), count(*), count(DISTINCT (symbol, date_trunc('minute', ts))),
            count(DISTINCT symbol)
        FROM (SELECT *, strftime(ts, '%Y-%m') AS month FROM usable) GROUP BY ROLLUP (month) ORDER BY 1"""
    exact = zip(
        *run_sql(build_query(FEED_CTES, counts_sql), data_dir).to_pydict().values()
    )
    for actual, expected in zip(
        collect_sorted_rows(queries.approx_distinct_minutes(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.02
        )


def test_distinct_minutes_when_cardinality_exceeds_sketch_size(spark):
    bars = make_linear_bars(spark, 0, 500_000)
    (overall,) = collect_sorted_rows(
        estimate_distinct_minutes(bars.union(bars)).filter("span = 'all'")
    )
    assert overall == ("all", 1_000_000, pytest.approx(500_000, rel=0.02), 1)
