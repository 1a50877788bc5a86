"""Data quality checks on the stored one-minute table: rule violations, gaps, coverage, feature freshness and drift."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from candlestore.functions.times import DAY, MINUTE, shift_time, epoch_to_utc_date
from candlestore.operators.frames import with_columns, summarize, explode_variants
from candlestore.operators.rolling import add_rolling_means, add_rolling_sums
from candlestore.operators.series import (
    BLOCK,
    MINUTE_BARS,
    WHOLE,
    join_per_series,
    over_clause,
    drop_lookback_rows,
    with_lookback_rows,
)
from candlestore.schema import BAR_KEY, PERIODS, PRICES

# The column whose latest non-null row sets the feature watermark, and the refresh lookback in minutes.
WATERMARK_COLUMN = f"ma_{max(PERIODS)}"
DEFAULT_LOOKBACK = 2 * max(PERIODS)
# Relative tolerance for comparing moving averages.
DRIFT_TOLERANCE = "1e-9"
# A price is a spike if it deviates by more than this fraction from the median close over this many minutes.
SPIKE_SHARE, SPIKE_MINUTES = 0.25, 20

BAR_RULES = {
    "missing_price": " OR ".join(f"{price} IS NULL" for price in PRICES),
    "nonpositive_price": f"least({', '.join(PRICES)}) <= 0",
    "high_below_low": "high < low",
    "open_outside_range": "open > high OR open < low",
    "close_outside_range": "close > high OR close < low",
    "missing_volume": "eth_volume IS NULL OR usd_volume IS NULL",
    "negative_volume": "least(eth_volume, usd_volume) < 0",
}


def find_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule. A comparison with null is not a violation."""
    checks = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in BAR_RULES.items()
    )
    return bars.selectExpr(*BAR_KEY, f"explode(array({checks})) AS rule").filter(
        "rule IS NOT NULL"
    )


def find_gaps(bars: DataFrame) -> DataFrame:
    """Return the ranges of missing minutes between consecutive bars with a non-null close."""
    priced_bars = with_lookback_rows(
        bars.filter("close IS NOT NULL").select(*BAR_KEY, "close"), MINUTE_BARS, 1
    )
    pairs = drop_lookback_rows(
        with_columns(
            priced_bars,
            ts_before=MINUTE_BARS.lag("ts"),
            close_before=MINUTE_BARS.lag("close"),
        )
    )
    return pairs.selectExpr(
        "symbol",
        f"{shift_time('ts_before', MINUTE)} AS gap_start",
        f"{shift_time('ts', -MINUTE)} AS gap_end",
        f"(unix_seconds(ts) - unix_seconds(ts_before)) div {MINUTE} - 1 AS missing_minutes",
        "close_before",
        "close AS close_after",
    ).filter("missing_minutes > 0")


def compute_daily_coverage(bars: DataFrame) -> DataFrame:
    """Compute minute counts and coverage per UTC day from each symbol's first bar to its last, including empty days."""
    count_exprs = {
        "bars": "count(*)",
        "priced": "count(close)",
        "traded": "count_if(usd_volume > 0)",
        "featured": f"count({WATERMARK_COLUMN})",
    }
    with_day = with_columns(
        with_columns(bars, epoch="unix_seconds(ts)"), stored_day=f"floor(epoch / {DAY})"
    )
    daily_stats = summarize(
        with_day,
        ["symbol", "stored_day"],
        born="min(epoch)",
        ended="max(epoch)",
        **count_exprs,
    )
    # Each stored day also generates the rows for any empty days before the next stored day.
    day_ranges = with_columns(
        daily_stats,
        born=f"min(born) {over_clause(['symbol'], ['stored_day'], WHOLE)}",
        ended=f"max(ended) {over_clause(['symbol'], ['stored_day'], WHOLE)}",
        until_day=f"coalesce(lead(stored_day) {over_clause(['symbol'], ['stored_day'])} - 1, stored_day)",
    )
    calendar = day_ranges.selectExpr(
        "*", "explode(sequence(stored_day, until_day)) AS day"
    )
    report = calendar.selectExpr(
        "symbol",
        f"{epoch_to_utc_date(f'day * {DAY}')} AS utc_day",
        f"(least(ended, (day + 1) * {DAY} - {MINUTE}) - greatest(born, day * {DAY})) div {MINUTE} + 1 AS expected",
        *(f"if(day = stored_day, {name}, 0) AS {name}" for name in count_exprs),
    )
    return with_columns(report, coverage="priced / expected")


def compute_watermarks(
    bars: DataFrame,
    lookback_minutes: int = DEFAULT_LOOKBACK,
    column: str = WATERMARK_COLUMN,
) -> DataFrame:
    """Return each symbol's latest timestamp with features (`high_water`) and that minus the lookback (`refresh_from`)."""
    watermarks = summarize(
        bars, ["symbol"], high_water=f"max(ts) FILTER (WHERE {column} IS NOT NULL)"
    )
    return with_columns(
        watermarks, refresh_from=shift_time("high_water", -lookback_minutes * MINUTE)
    )


def compute_freshness(
    bars: DataFrame, lookback_minutes: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Report each symbol's watermark, lag, rows pending a refresh and rows missing features before the lookback."""
    with_watermarks = join_per_series(
        bars, compute_watermarks(bars, lookback_minutes), MINUTE_BARS
    )
    report = summarize(
        with_watermarks,
        ["symbol"],
        last_ts="max(ts)",
        high_water="max(high_water)",
        refresh_from="max(refresh_from)",
        pending_rows="count_if(high_water IS NULL OR ts > high_water)",
        unreachable_rows=f"count_if(ts < refresh_from AND {WATERMARK_COLUMN} IS NULL)",
    )
    with_latest_ts = report.withColumn("newest", bars.selectExpr("max(ts)").scalar())
    return with_columns(
        with_latest_ts,
        lag_minutes=f"(unix_seconds(newest) - unix_seconds(last_ts)) div {MINUTE}",
    ).drop("newest")


def compute_refresh_drift(
    bars: DataFrame,
    periods: Sequence[int] = PERIODS,
    lookback_minutes: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Measure the drift between a lookback-truncated refresh and a full recomputation, per symbol and period."""
    bounds = (
        compute_watermarks(bars, lookback_minutes)
        .filter("high_water IS NOT NULL")
        .drop("high_water")
    )
    with_lookback = with_lookback_rows(
        join_per_series(bars.select(*BAR_KEY, "close"), bounds, MINUTE_BARS),
        MINUTE_BARS,
        max(periods),
    )
    means = add_rolling_means(
        with_lookback,
        MINUTE_BARS,
        periods,
        whole="close",
        cut="if(ts >= refresh_from, close, NULL)",
    )
    refreshed = drop_lookback_rows(means).filter("ts >= refresh_from")
    pairs = explode_variants(
        refreshed,
        BAR_KEY,
        [{"period": n, "whole": f"whole_{n}", "cut": f"cut_{n}"} for n in periods],
    )
    has_drift = f"(whole IS NULL) != (cut IS NULL) OR abs(whole - cut) > {DRIFT_TOLERANCE} * abs(whole)"
    return summarize(
        with_columns(pairs, drifted=has_drift),
        ["symbol", "period"],
        refreshed_rows="count(*)",
        drifted_rows="count_if(drifted)",
        max_drift="coalesce(max(abs(whole - cut)) FILTER (WHERE drifted), 0D)",
        last_drift_ts="max(ts) FILTER (WHERE drifted)",
    )


def find_vwap_fallbacks(bars: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Find rolling windows without positive volume, where a build falls back to `close` and a truncated refresh to `vwap`."""
    with_lookback = with_lookback_rows(
        bars.select(*BAR_KEY, "close", "vwap", "usd_volume"), MINUTE_BARS, max(periods)
    )
    sums = drop_lookback_rows(
        add_rolling_sums(with_lookback, MINUTE_BARS, periods, volume="usd_volume")
    )
    by_period = explode_variants(
        sums,
        [*BAR_KEY, "close", "vwap"],
        [{"period": n, "volume": f"volume_sum_{n}"} for n in periods],
    )
    return by_period.filter("coalesce(volume, 0D) <= 0").selectExpr(
        *BAR_KEY,
        "period",
        "close AS build_value",
        "vwap AS refresh_value",
        "NOT close <=> vwap AS differs",
    )


def flag_spikes(
    bars: DataFrame, window_minutes: int = SPIKE_MINUTES, threshold: float = SPIKE_SHARE
) -> DataFrame:
    """Add `median_close` and a `spike` flag for bars with a price whose relative deviation from it exceeds `threshold`.

    The median uses the positive closes from `window_minutes` earlier through the current bar.
    """
    series = replace(MINUTE_BARS, order=("unix_seconds(ts)",))
    trailing_window = series.in_block(
        f"RANGE BETWEEN {window_minutes * MINUTE} PRECEDING AND CURRENT ROW"
    )
    closes = with_columns(
        with_lookback_rows(bars, series, window_minutes),
        _closes=f"collect_list(if(close > 0, close, NULL)) {trailing_window}",
    )
    median_expr = "(get(_closes, (size(_closes) - 1) >> 1) + get(_closes, size(_closes) >> 1)) / 2"
    medians = with_columns(
        with_columns(drop_lookback_rows(closes), _closes="sort_array(_closes)"),
        median_close=median_expr,
    )
    is_spike = " OR ".join(
        f"abs({price} - median_close) > {threshold!r}D * median_close"
        for price in PRICES
    )
    return with_columns(medians, spike=f"coalesce({is_spike}, false)").drop(
        "_closes", BLOCK
    )
