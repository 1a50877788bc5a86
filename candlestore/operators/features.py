"""Trend features: moving averages and rolling VWAP, with their slopes and normalized slopes.

Window frames are row-based, not time-based, include the current row and are shorter at the start of a series.
No feature looks ahead, and existing feature columns in the input are overwritten.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from candlestore.functions.numbers import safe_divide
from candlestore.functions.times import floor_time
from candlestore.operators.frames import with_columns
from candlestore.operators.rolling import add_rolling_means, add_rolling_sums
from candlestore.operators.series import (
    BLOCK,
    IS_CONTEXT,
    MINUTE_BARS,
    SeriesSpec,
    drop_lookback_rows,
    with_lookback_rows,
)
from candlestore.schema import (
    AVERAGES,
    BAR_FEATURES,
    MEASURES,
    MOVING_AVERAGE_PERIOD,
    PERIODS,
    feature_table_schema,
    period_features,
    periods_of,
)


def required_history_rows(periods: Iterable[int] = PERIODS) -> int:
    """Return the number of lookback rows the features need: enough for the longest window frame at lag 2."""
    return max([*periods, MOVING_AVERAGE_PERIOD]) + 1


def _add_slopes(
    df: DataFrame, series: SeriesSpec, averages: Iterable[str], periods: Sequence[int]
) -> DataFrame:
    """Add the first and second differences of each average, both raw and normalized by close."""
    average_periods = [(average, n) for average in averages for n in periods]
    lags = {
        f"_{a}_{n}_lag{k}": series.lag(f"{a}_{n}", k)
        for a, n in average_periods
        for k in (1, 2)
    }
    slopes, normalized_slopes = {}, {}
    for average, n in average_periods:
        current = f"{average}_{n}"
        lag1 = f"_{average}_{n}_lag1"
        lag2 = f"_{average}_{n}_lag2"
        slopes[f"{average}_slope_{n}"] = f"{current} - {lag1}"
        slopes[f"{average}_slope_of_slope_{n}"] = (
            f"({current} - {lag1}) - ({lag1} - {lag2})"
        )
        for measure in ("slope", "slope_of_slope"):
            normalized_slopes[f"{average}_{measure}_norm_{n}"] = safe_divide(
                f"{average}_{measure}_{n}", "close"
            )
    return with_columns(
        with_columns(with_columns(df, **lags), **slopes), **normalized_slopes
    )


def _mean_close(period: int) -> str:
    return safe_divide(f"close_sum_{period}", f"close_count_{period}")


def _add_ma_and_vwap(
    df: DataFrame, series: SeriesSpec, periods: Sequence[int], fallback: str
) -> DataFrame:
    """Add `ma_N`, `vwap_N` and their underlying rolling sums."""
    window_sizes = [*periods, MOVING_AVERAGE_PERIOD]
    sums = add_rolling_sums(
        df,
        series,
        window_sizes,
        close="close",
        volume="usd_volume",
        turnover="close * usd_volume",
    )
    return with_columns(
        sums,
        **{f"ma_{n}": _mean_close(n) for n in periods},
        **{
            f"vwap_{n}": f"if(volume_sum_{n} > 0, turnover_sum_{n} / volume_sum_{n}, {fallback})"
            for n in periods
        },
    )


def _select_output(
    computed: DataFrame, source: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Select the source columns followed by the feature columns, and drop the lookback rows."""
    source_cols = [name for name in source.columns if name != IS_CONTEXT]
    return drop_lookback_rows(
        computed.selectExpr(
            *(f"`{name}`" for name in (*source_cols, *feature_cols, IS_CONTEXT))
        )
    )


def add_moving_averages(
    bars: DataFrame, periods: Sequence[int] = PERIODS, series: SeriesSpec = MINUTE_BARS
) -> DataFrame:
    """Add `ma_N`, the mean close of the latest N rows, with its four slope measures. Requires only `close`."""
    feature_cols = [f"ma{measure}_{n}" for n in periods for measure in MEASURES]
    source = bars.drop(*feature_cols)
    means = add_rolling_means(
        with_lookback_rows(source, series, max(periods) + 1),
        series,
        periods,
        ma="close",
    )
    return _select_output(
        _add_slopes(means, series, ["ma"], periods), source, feature_cols
    )


def add_period_features(
    bars: DataFrame,
    periods: Sequence[int] = PERIODS,
    series: SeriesSpec = MINUTE_BARS,
    fallback: str = "close",
) -> DataFrame:
    """Add the ten features for each period.

    `vwap_N` weights close prices by quote volume. If the window's total volume is not positive,
    it uses the current row's value of the `fallback` column.
    """
    source = bars.drop(*period_features(periods))
    other_features = [*BAR_FEATURES, *period_features(periods_of(source.columns))]
    with_averages = _add_ma_and_vwap(
        with_lookback_rows(
            source, series, required_history_rows(periods), other_features
        ),
        series,
        periods,
        fallback,
    )
    return _select_output(
        _add_slopes(with_averages, series, AVERAGES, periods),
        source,
        period_features(periods),
    )


def add_features_in_blocks(
    df: DataFrame, periods: Sequence[int], series: SeriesSpec
) -> DataFrame:
    """Compute the same features as `add_features` on complete blocks that already include their lookback rows."""
    with_averages = with_columns(
        _add_ma_and_vwap(df, series, periods, "close"),
        moving_average=_mean_close(MOVING_AVERAGE_PERIOD),
        _last_close=series.lag("close"),
        _last_vwap=series.lag("vwap"),
    )
    features = with_columns(
        _add_slopes(with_averages, series, AVERAGES, periods),
        slope="close - _last_close",
        vwap_slope="vwap - _last_vwap",
    )
    return _select_output(features, df, [*BAR_FEATURES, *period_features(periods)])


def add_features(
    bars: DataFrame, periods: Sequence[int] = PERIODS, series: SeriesSpec = MINUTE_BARS
) -> DataFrame:
    """Add all features: the 20-bar moving average, first differences of close and vwap, and the period features."""
    source = bars.drop(*BAR_FEATURES, *period_features(periods))
    return add_features_in_blocks(
        with_lookback_rows(source, series, required_history_rows(periods)),
        periods,
        series,
    ).drop(BLOCK)


def select_table_columns(
    features: DataFrame, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Select the feature table's columns in schema order, with `ts` truncated to whole seconds."""
    return with_columns(features, ts=floor_time("ts", 1)).select(
        *feature_table_schema(periods).names
    )
