"""Distribution profiles of the features and the feed, using aggregates and sketches that combine map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlestore.functions.times import seconds_between, epoch_to_utc_date
from candlestore.operators.cleaning import IS_VALID_CANDLE, keep_time_range
from candlestore.operators.features import add_moving_averages
from candlestore.operators.frames import (
    with_columns,
    union_by_name,
    summarize,
    explode_variants,
)
from candlestore.schema import BAR_KEY, PERIODS

SLOPE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
DELAY_PERCENTS = (50, 90, 95, 99)
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000
# 2^16 HyperLogLog buckets give a standard error of 0.4 percent.
SKETCH_BITS = 16


def _quantile_sketch_expr(column: str, percentiles: Sequence[int]) -> str:
    """Build an aggregate expression for the non-null count and approximate percentiles of a column."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return f"struct(count({column}) AS size, percentile_approx({column}, array({fractions}), {QUANTILE_ACCURACY}) AS at)"


def _explode_quantiles(
    sketches: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    variants = [
        {
            "percent": percentile,
            "value_count": "sketch.size",
            "estimate": f"sketch.at[{index}]",
        }
        for index, percentile in enumerate(percentiles)
    ]
    return explode_variants(sketches, keys, variants).filter("value_count > 0")


def monthly_slope_profile(
    bars: DataFrame, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Compute summary statistics of the normalized slopes per symbol, UTC month and period."""
    month_expr = f"trunc({epoch_to_utc_date('unix_seconds(ts)')}, 'month')"
    features = with_columns(
        add_moving_averages(bars.select(*BAR_KEY, "close"), periods),
        month_start=month_expr,
    )
    return summarize(
        explode_variants(
            features,
            ["symbol", "month_start"],
            [{"period": n, "value": f"ma_slope_norm_{n}"} for n in periods],
        ),
        ["symbol", "month_start", "period"],
        value_count="count(value)",
        null_count="count_if(value IS NULL)",
        mean_value="avg(value)",
        std_value="stddev_pop(value)",
        min_value="min(value)",
        max_value="max(value)",
    )


def slope_quantiles(
    bars: DataFrame,
    periods: Sequence[int] = PERIODS,
    percentiles: Sequence[int] = SLOPE_PERCENTS,
) -> DataFrame:
    """Estimate quantiles of the normalized slopes over the bars with a positive close."""
    features = add_moving_averages(
        bars.filter("close > 0").select(*BAR_KEY, "close"), periods
    )
    sketches = summarize(
        features,
        ["symbol"],
        **{
            f"of_{n}": _quantile_sketch_expr(f"ma_slope_norm_{n}", percentiles)
            for n in periods
        },
    )
    by_period = explode_variants(
        sketches, ["symbol"], [{"period": n, "sketch": f"of_{n}"} for n in periods]
    )
    return _explode_quantiles(by_period, ["symbol", "period"], percentiles)


def arrival_delay_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = DELAY_PERCENTS
) -> DataFrame:
    """Estimate quantiles of the delay in seconds from candle start to arrival, counting each arrival once."""
    delay_expr = seconds_between("ts", "received_at")
    delays = keep_time_range(feed).selectExpr(
        "symbol", "arrival_id", f"{delay_expr} AS value"
    )
    sketches = summarize(
        delays.distinct(),
        ["symbol"],
        sketch=_quantile_sketch_expr("value", percentiles),
    )
    return _explode_quantiles(sketches, ["symbol"], percentiles)


def estimate_distinct_minutes(feed: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct minute bars and symbols, per UTC month and overall (`all`)."""
    month_expr = f"left(string({epoch_to_utc_date('unix_seconds(ts)')}), 7)"
    monthly = summarize(
        with_columns(feed.filter(IS_VALID_CANDLE), span=month_expr),
        ["span"],
        row_count="count(*)",
        bars=f"hll_sketch_agg(xxhash64(symbol, unix_seconds(ts) div 60), {SKETCH_BITS})",
        symbols=f"hll_sketch_agg(xxhash64(symbol), {SKETCH_BITS})",
    )
    overall = monthly.selectExpr(
        "'all' AS span",
        "coalesce(sum(row_count), 0) AS row_count",
        "hll_union_agg(bars) AS bars",
        "hll_union_agg(symbols) AS symbols",
    )
    estimates = {
        name: f"coalesce(hll_sketch_estimate({name}), 0)"
        for name in ("bars", "symbols")
    }
    return with_columns(union_by_name(monthly, overall), **estimates)
