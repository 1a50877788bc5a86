"""Backtest a single portfolio that rebalances hourly into the symbols with the strongest uptrend.

Only hours with at least one bar are counted, so their number is bounded by the date range. A symbol is processed
only for the hours in which it has a bar or is held, which avoids a cross join of all symbols and all hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlestore.functions.times import HOUR, floor_time
from candlestore.operators.cleaning import keep_last
from candlestore.operators.features import add_moving_averages
from candlestore.operators.frames import (
    with_columns,
    materialize_lookup,
    union_by_name,
    summarize,
    explode_variants,
)
from candlestore.operators.series import (
    SeriesSpec,
    with_row_index,
    over_clause,
    drop_lookback_rows,
    running_max,
    running_sum,
    with_lookback_rows,
)
from candlestore.research.backtest import Execution
from candlestore.research.signals import select_tradable_bars
from candlestore.workspace import checkpoint, materialize

_HOURLY_SERIES = SeriesSpec.by_time(step_seconds=HOUR)
_GLOBAL_HOURLY_SERIES = SeriesSpec.by_time(keys=(), step_seconds=HOUR)


def backtest_rotation(
    bars: DataFrame,
    period: int = 200,
    max_positions: int = 10,
    execution: Execution = Execution(),
) -> DataFrame:
    """Compute hourly trades, exposure, turnover, net return, equity and drawdown.

    The portfolio holds up to `max_positions` equally weighted positions. A selected symbol is bought
    `execution.delay` hours later, counting only hours with bars, and earns the following hour's return.
    """
    scored = add_moving_averages(select_tradable_bars(bars), [period]).selectExpr(
        "symbol",
        "ts AS minute",
        f"{floor_time('ts', HOUR)} AS ts",
        "close",
        f"round(ma_slope_norm_{period}, 10) AS score",
    )
    hourly_closes = materialize(
        keep_last(scored, ["symbol", "ts"], ["minute"]).drop("minute")
    )
    hour_lookup = materialize_lookup(
        with_row_index(
            hourly_closes.select("ts").distinct(), _GLOBAL_HOURLY_SERIES
        ).selectExpr("ts", "row_index AS hour_no")
    )

    ranked = with_columns(
        hourly_closes.filter("score > 0"),
        place=f"row_number() {over_clause(['ts'], ['score DESC', 'symbol'])}",
    )
    top_symbols = ranked.filter(f"place <= {max_positions}").join(hour_lookup, "ts")
    position_variants = [
        {"hour_no": f"hour_no + {execution.delay + 1}", "held": 1, "was_held": 0},
        {"hour_no": f"hour_no + {execution.delay + 2}", "held": 0, "was_held": 1},
    ]
    returns = drop_lookback_rows(
        with_columns(
            with_lookback_rows(hourly_closes, _HOURLY_SERIES, 1),
            gain=f"close / {_HOURLY_SERIES.lag('close')} - 1",
        )
    )
    positions = summarize(
        union_by_name(
            explode_variants(top_symbols, ["symbol"], position_variants),
            returns.join(hour_lookup, "ts").select("symbol", "hour_no", "gain"),
        ),
        ["symbol", "hour_no"],
        **{name: f"coalesce(max({name}), 0)" for name in ("held", "was_held", "gain")},
    )
    hourly_metrics = summarize(
        positions,
        ["hour_no"],
        trades="count_if(held > was_held)",
        exposure=f"sum(held) / {max_positions}",
        turnover=f"sum(abs(held - was_held)) / {max_positions}",
        net_return=f"sum(held * gain - {execution.cost} * abs(held - was_held)) / {max_positions}",
    )
    equity_curve = checkpoint(
        running_sum(
            checkpoint(hourly_metrics.join(hour_lookup, "hour_no")),
            _GLOBAL_HOURLY_SERIES,
            equity="net_return",
        )
    )
    return running_max(equity_curve, _GLOBAL_HOURLY_SERIES, peak="equity").selectExpr(
        "ts AS hour_start",
        *hourly_metrics.columns[1:],
        "equity",
        "greatest(peak, 0D) - equity AS drawdown",
    )
