"""Trend signals computed on tradable bars (bars with a positive close)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlestore.functions.times import MINUTE, epoch_to_utc_date
from candlestore.operators.cleaning import keep_last
from candlestore.operators.features import add_moving_averages
from candlestore.operators.frames import with_columns, summarize, explode_variants
from candlestore.operators.rolling import add_rolling_means
from candlestore.operators.series import (
    BLOCK_STEPS,
    MINUTE_BARS,
    SeriesSpec,
    with_row_index,
    over_clause,
    drop_lookback_rows,
    running_sum,
    with_lookback_rows,
)
from candlestore.schema import BAR_KEY, PERIODS
from candlestore.workspace import materialize

HORIZON_MINUTES = (1, 5, 60)
# Split each series chronologically: 60% train, 20% validation, 20% holdout.
SPLIT_EXPR = """CASE
    WHEN 10 * row_index < 6 * series_rows THEN 'train'
    WHEN 10 * row_index < 8 * series_rows THEN 'validation'
    ELSE 'holdout'
END"""
IS_HOLDOUT = "row_index >= series_rows - series_rows div 5"
# Walk-forward validation splits a series into ten folds and trains on the three before each test fold.
FOLDS, TRAIN_FOLDS = 10, 3
FOLD_EXPR = f"int({FOLDS} * row_index div series_rows)"
TRAIN_FOLDS_WINDOW = over_clause(
    ["symbol"], ["test_block"], f"RANGE BETWEEN {TRAIN_FOLDS} PRECEDING AND 1 PRECEDING"
)


def select_tradable_bars(bars: DataFrame, *columns: str) -> DataFrame:
    return bars.filter("close > 0").select(*BAR_KEY, "close", *columns)


def is_above(left: str, right: str) -> str:
    """Return a SQL predicate for `left > right` on positive values, with a relative tolerance for rounding error."""
    return f"({left} > {right} * (1 + 1e-9))"


def compute_trend_features(
    bars: DataFrame, periods: Sequence[int], lags: int
) -> DataFrame:
    """Return tradable bars and lookback rows with `ma_N` and `log_return`, exact when lagged by up to `lags` rows."""
    lookback_df = with_lookback_rows(
        select_tradable_bars(bars), MINUTE_BARS, max(periods) + lags
    )
    returns_df = with_columns(
        lookback_df, log_return=f"ln(close / {MINUTE_BARS.lag('close')})"
    )
    return add_rolling_means(returns_df, MINUTE_BARS, periods, ma="close")


def chronological_split(bars: DataFrame) -> DataFrame:
    """Number each symbol's tradable bars and assign them to `train`, `validation` and `holdout` in time order."""
    indexed_df = with_row_index(select_tradable_bars(bars), MINUTE_BARS)
    return indexed_df.selectExpr(
        *BAR_KEY, "row_index AS bar_no", "close", f"{SPLIT_EXPR} AS split"
    )


def detect_crossovers(bars: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """Return each fast/slow moving average crossover and the number of bars the fast average stays on that side."""
    ma_columns = [f"ma_{fast}", f"ma_{slow}"]
    states_df = with_columns(
        compute_trend_features(bars, [fast, slow], lags=1), above=is_above(*ma_columns)
    )
    flagged_df = drop_lookback_rows(
        with_columns(
            states_df, crosses=f"coalesce(above != {MINUTE_BARS.lag('above')}, false)"
        )
    )
    materialized_df = materialize(
        flagged_df.select(*BAR_KEY, "close", *ma_columns, "above", "crosses")
    )
    regimes_df = running_sum(materialized_df, MINUTE_BARS, spell="int(crosses)").filter(
        "spell > 0"
    )
    return summarize(
        regimes_df,
        ["symbol", "spell"],
        ts="min(ts)",
        direction="if(bool_or(above), 'up', 'down')",
        **{name: f"min_by({name}, ts)" for name in ("close", *ma_columns)},
        bars_held="count(*)",
    ).drop("spell")


def rank_trend_leaders(bars: DataFrame, period: int = 50, top_n: int = 10) -> DataFrame:
    """Return the top symbols per UTC day by their last bar's normalized slope, breaking near ties by symbol."""
    slope_column = f"ma_slope_norm_{period}"
    slopes_df = add_moving_averages(select_tradable_bars(bars), [period]).filter(
        f"{slope_column} IS NOT NULL"
    )
    dated_df = slopes_df.selectExpr(
        f"{epoch_to_utc_date('unix_seconds(ts)')} AS utc_day",
        *BAR_KEY,
        "close",
        slope_column,
    )
    rank_window = over_clause(
        ["utc_day"], [f"round({slope_column}, 10) DESC", "symbol"]
    )
    ranked_df = with_columns(
        keep_last(dated_df, ["utc_day", "symbol"], ["ts"]),
        place=f"row_number() {rank_window}",
    )
    return ranked_df.filter(f"place <= {top_n}").select(
        "utc_day", "place", *BAR_KEY, "close", slope_column
    )


def slope_return_correlation(
    bars: DataFrame,
    periods: Sequence[int] = PERIODS,
    horizons: Sequence[int] = HORIZON_MINUTES,
) -> DataFrame:
    """Compute the Pearson correlation of each normalized slope with the forward log return at each horizon.

    A window within each block looks up the bar exactly one horizon (in minutes) earlier, avoiding a self-join.
    """
    series = SeriesSpec(
        ("symbol",), order=("minute",), block=f"minute div {BLOCK_STEPS}"
    )
    minutes_df = with_columns(
        select_tradable_bars(bars), minute=f"floor(unix_seconds(ts) / {MINUTE})"
    ).drop("ts")
    means_df = add_rolling_means(
        with_lookback_rows(minutes_df, series, max(periods) + max(horizons)),
        series,
        periods,
        ma="close",
    )
    slope_exprs = ", ".join(
        f"(ma_{n} - {series.lag(f'ma_{n}')}) / close AS slope_{n}" for n in periods
    )
    frame_template = "RANGE BETWEEN {0} PRECEDING AND {0} PRECEDING"
    lag_exprs = {
        f"past_{h}": f"first(state) {series.in_block(frame_template.format(h))}"
        for h in horizons
    }
    lagged_df = drop_lookback_rows(
        with_columns(
            with_columns(means_df, state=f"struct(close, {slope_exprs})"), **lag_exprs
        )
    )

    pairs_df = explode_variants(
        lagged_df,
        ["symbol", "close"],
        [{"horizon_minutes": h, "past": f"past_{h}"} for h in horizons],
    )
    returns_df = with_columns(
        pairs_df.filter(f"past.slope_{periods[0]} IS NOT NULL"),
        outcome="ln(close / past.close)",
    )
    moments_df = summarize(
        returns_df,
        ["symbol", "horizon_minutes"],
        pairs="count(*)",
        spread="stddev_pop(outcome)",
        **{f"spread_{n}": f"stddev_pop(past.slope_{n})" for n in periods},
        **{f"covariance_{n}": f"covar_pop(past.slope_{n}, outcome)" for n in periods},
    )
    is_defined = "pairs >= 3 AND least(spread, spread_{n}) >= 1e-12"
    corr_template = f"if({is_defined}, covariance_{{n}} / spread / spread_{{n}}, NULL)"
    corr_df = explode_variants(
        moments_df,
        moments_df.columns,
        [{"period": n, "correlation": corr_template.format(n=n)} for n in periods],
    )
    return corr_df.select("symbol", "period", "horizon_minutes", "pairs", "correlation")
