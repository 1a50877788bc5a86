"""Feature serving: latest values, point-in-time lookups, multi-timeframe trends and chart data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlestore.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    shift_time,
)
from candlestore.operators.archive import parse_archive_lines
from candlestore.operators.features import (
    add_features,
    add_moving_averages,
    add_period_features,
    required_history_rows,
)
from candlestore.operators.frames import (
    with_columns,
    join_salted,
    materialize_lookup,
    union_by_name,
    summarize,
)
from candlestore.operators.refresh import select_blocks_before, compute_block_stats
from candlestore.operators.rolling import add_rolling_means
from candlestore.operators.series import (
    MINUTE_BARS,
    SeriesSpec,
    with_block_id,
    assign_blocks_by_size,
    forward_fill,
    join_per_series,
    latest_rows_per_series,
    drop_lookback_rows,
    with_lookback_rows,
)
from candlestore.schema import BAR_FEATURES, BAR_KEY, PERIODS, period_features
from candlestore.workspace import materialize

CHART_PERIODS = (50, 200)
CHART_COLUMNS = 1_600
TIMEFRAME_PERIOD = 13


def latest_features(bars: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Compute all features for each symbol's latest bar with a non-null close, using only the required history."""
    latest_times = summarize(
        bars.filter("close IS NOT NULL"), ["symbol"], newest="max(ts)"
    )
    inputs = join_per_series(
        bars.select(*BAR_KEY, "close", "vwap", "usd_volume"), latest_times, MINUTE_BARS
    )
    recent_bars = latest_rows_per_series(
        inputs.filter("ts <= newest"), MINUTE_BARS, required_history_rows(periods) + 1
    ).drop("from_end")
    features = add_features(recent_bars, periods).filter("ts = newest")
    return features.select(*BAR_KEY, "close", *BAR_FEATURES, *period_features(periods))


def as_of_join(
    probes: DataFrame, rows: DataFrame, series: SeriesSpec = MINUTE_BARS
) -> DataFrame:
    """Match each distinct series key and `ts` in `probes` to the latest row at or before it, as the struct `found`.

    Both inputs are unioned, sorted and forward-filled, which avoids the row explosion of a range join.
    """
    key_cols = [*series.keys, "ts"]
    timeline = union_by_name(
        rows.selectExpr(*key_cols, "struct(*) AS found", "false AS is_probe"),
        with_columns(probes.select(*key_cols).dropna().distinct(), is_probe="true"),
    )
    return (
        forward_fill(timeline, series.then_by("is_probe"), "found")
        .filter("is_probe")
        .select(*key_cols, "found")
    )


def point_in_time(
    lookups: DataFrame, bars: DataFrame, periods: Sequence[int] = CHART_PERIODS
) -> DataFrame:
    """Join each lookup (`lookup_id`, `symbol`, `asked_at`) to the features of the last bar closed by `asked_at`.

    Features are computed once, and only for the blocks that the lookups depend on.
    """
    average_cols = [f"{average}_{n}" for average in ("ma", "vwap") for n in periods]
    probes = with_columns(
        lookups, ts=shift_time(floor_time("asked_at", MINUTE), -MINUTE)
    )
    probe_keys = probes.select(*BAR_KEY).dropna()
    required_blocks = materialize_lookup(
        select_blocks_before(
            compute_block_stats(bars, MINUTE_BARS),
            probe_keys,
            MINUTE_BARS,
            max(periods),
        )
    )
    rows = with_block_id(
        bars.select(*BAR_KEY, "close", "usd_volume"), MINUTE_BARS
    ).join(required_blocks, MINUTE_BARS.block_key)
    matches = as_of_join(
        probe_keys,
        materialize(
            add_period_features(rows, periods).select(*BAR_KEY, "close", *average_cols)
        ),
    )
    return join_salted(probes, matches, BAR_KEY, "lookup_id", "left").selectExpr(
        *lookups.columns,
        "found.ts AS bar_ts",
        f"{seconds_between(shift_time('found.ts', MINUTE), 'asked_at')} AS age_seconds",
        *(f"found.{name}" for name in ("close", *average_cols)),
    )


def _previous_bar_trend(
    bars: DataFrame, prefix: str, width: int, period: int
) -> DataFrame:
    """For each non-empty bucket `<prefix>_start`, return the previous non-empty bucket's timestamp, moving average and slope."""
    series = SeriesSpec.by_time(step_seconds=width)
    resampled = summarize(
        with_columns(bars, start=floor_time("ts", width)),
        ["symbol", "start"],
        close="max_by(close, ts)",
    )
    rows = with_lookback_rows(
        resampled.withColumnRenamed("start", "ts"), series, period + 1
    )
    means = add_rolling_means(rows, series, [period], ma="close")
    ma_lag_1, ma_lag_2 = (series.lag(f"ma_{period}", offset) for offset in (1, 2))
    trend_exprs = {
        f"{prefix}_ts": series.lag("ts"),
        f"{prefix}_ma_{period}": ma_lag_1,
        f"{prefix}_ma_slope_{period}": f"{ma_lag_1} - {ma_lag_2}",
    }
    return drop_lookback_rows(with_columns(means, **trend_exprs)).selectExpr(
        "symbol", f"ts AS {prefix}_start", *trend_exprs
    )


def with_higher_timeframe_trends(
    bars: DataFrame, period: int = TIMEFRAME_PERIOD
) -> DataFrame:
    """Add hourly and daily trends to minute bars with a non-null close, using the last completed bars to avoid look-ahead."""
    priced_bars = bars.filter("close IS NOT NULL").select(*BAR_KEY, "close")
    hourly_trends = with_columns(
        _previous_bar_trend(priced_bars, "hour", HOUR, period),
        day_start=floor_time("hour_start", DAY),
    )
    trends = hourly_trends.join(
        _previous_bar_trend(priced_bars, "day", DAY, period), ["symbol", "day_start"]
    )
    minute_bars = with_columns(priced_bars, hour_start=floor_time("ts", HOUR))
    return minute_bars.join(trends, ["symbol", "hour_start"]).drop(
        "hour_start", "day_start"
    )


def chart_series(lines: DataFrame, periods: Sequence[int] = CHART_PERIODS) -> DataFrame:
    """Return the close and its moving averages for each archive line with a valid epoch, without cleaning or deduplication."""
    parsed = parse_archive_lines(lines, blank_prices_as_zero=False)
    points = parsed.selectExpr(
        "line_id", "symbol", "timestamp_seconds(unix) AS ts", "close"
    )
    # A timestamp can have any number of duplicates, so time ranges alone do not bound block size.
    rows, series = assign_blocks_by_size(points, ["symbol"], ["ts", "line_id"])
    return add_moving_averages(rows, periods, series).select(
        *points.columns, *(f"ma_{n}" for n in periods)
    )


def chart_envelope(
    bars: DataFrame,
    columns: int = CHART_COLUMNS,
    periods: Sequence[int] = CHART_PERIODS,
) -> DataFrame:
    """Downsample each symbol to at most `columns` equal-width time buckets, keeping each bucket's min and max close."""
    priced_bars = bars.filter("close IS NOT NULL").select(*BAR_KEY, "close")
    time_ranges = summarize(
        priced_bars,
        ["symbol"],
        born="unix_seconds(min(ts))",
        ended="unix_seconds(max(ts))",
    )
    bars_with_range = join_per_series(
        add_moving_averages(priced_bars, periods), time_ranges, MINUTE_BARS
    )
    return summarize(
        with_columns(
            bars_with_range,
            slot=f"int({columns} * (unix_seconds(ts) - born) div (ended - born + {MINUTE}))",
        ),
        ["symbol", "slot"],
        bars="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        min_close="min(close)",
        max_close="max(close)",
        last_close="max_by(close, ts)",
        **{f"ma_{n}": f"max_by(ma_{n}, ts)" for n in periods},
    )
