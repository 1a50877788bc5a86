"""DuckDB reference implementations of the `research` queries that can be expressed in SQL."""

from itertools import combinations

from candlestore.queries.shared_sql import (
    BY_TIME,
    PERIODS,
    TRENDS_CTES,
    latest,
    lag_sql,
    build_query,
    union_of,
)


def _returns_ctes(period_pairs, delays=(1,), costs=(10,)) -> str:
    """Build the CTEs for `returns`: each bar's position and net return per rule, delay and cost."""
    positions_sql = " UNION ALL ".join(
        f"""SELECT symbol, ts, close, i, n, log_return, {fast} AS fast, {slow} AS slow, {delay} AS delay,
            coalesce({lag_sql(f"(ma_{fast} > ma_{slow} * (1 + 1e-9))::INT", delay + 1)}, 0) AS position
        FROM trends"""
        for fast, slow in period_pairs
        for delay in delays
    )
    return f"""{TRENDS_CTES}, held AS ({positions_sql}),
    moves AS (
        SELECT *, position - lag(position, 1, 0) OVER (PARTITION BY symbol, fast, slow, delay ORDER BY ts) AS move
        FROM held),
    returns AS (
        SELECT *, position * coalesce(log_return, 0) - cost_bps / 10000 * abs(move) AS net_return
        FROM (SELECT *, unnest({list(costs)}) AS cost_bps FROM moves))"""


def _equity_curve_ctes(source: str) -> str:
    """Build the CTEs for `curves`: the source rows with equity and drawdown columns added."""
    strategy_window = (
        "OVER (PARTITION BY symbol, fast, slow, delay, cost_bps ORDER BY ts)"
    )
    return f"""equities AS (SELECT *, sum(net_return) {strategy_window} AS equity FROM {source}),
    curves AS (SELECT *, greatest(max(equity) {strategy_window}, 0) - equity AS drawdown FROM equities)"""


def _best_pair_cte(source: str, group_columns: str, score_column: str) -> str:
    """Build the CTEs for `chosen`: the best-scoring pair per group, breaking near-ties by shortest periods."""
    return f"""leading_rules AS (
        SELECT * FROM {source} QUALIFY {score_column} >= max({score_column}) OVER (PARTITION BY {group_columns}) - 1e-9),
    chosen AS (SELECT * FROM leading_rules QUALIFY row_number() OVER (PARTITION BY {group_columns} ORDER BY fast, slow) = 1)"""


_PERIOD_PAIRS = list(combinations(PERIODS, 2))
_SINGLE_RULE_CTES = _returns_ctes([(13, 50)])

CHRONOLOGICAL_SPLIT = build_query(
    TRENDS_CTES,
    """SELECT symbol, ts, i AS bar_no, close,
        CASE WHEN 10 * i < 6 * n THEN 'train' WHEN 10 * i < 8 * n THEN 'validation' ELSE 'holdout' END AS split
    FROM trends""",
)

MA_CROSSOVERS = build_query(
    TRENDS_CTES,
    "sides AS (SELECT *, ma_50 > ma_200 * (1 + 1e-9) AS above FROM trends)",
    f"crossings AS (SELECT * FROM sides QUALIFY above != {lag_sql('above')})",
    f"""SELECT symbol, ts, if(above, 'up', 'down') AS direction, close, ma_50, ma_200,
        coalesce(lead(i) OVER ({BY_TIME}), n) - i AS bars_held
    FROM crossings""",
)

TREND_LEADERS = build_query(
    TRENDS_CTES,
    "entries AS (SELECT * FROM trends QUALIFY ts = max(ts) OVER (PARTITION BY symbol, ts::DATE) AND i > 0)",
    """SELECT ts::DATE AS utc_day,
        row_number() OVER (PARTITION BY ts::DATE ORDER BY round(norm_50, 10) DESC, symbol)::INT AS place,
        symbol, ts, close, norm_50 AS ma_slope_norm_50
    FROM entries QUALIFY place <= 10""",
)

FEATURE_RETURN_CORRELATION = build_query(
    TRENDS_CTES,
    "asked AS (SELECT *, unnest([1, 5, 60]) AS horizon_minutes FROM trends WHERE i > 0)",
    """outcomes AS (
        SELECT a.*, ln(b.close / a.close) AS outcome
        FROM asked a JOIN trends b ON a.symbol = b.symbol AND b.ts = a.ts + to_minutes(horizon_minutes))""",
    union_of("""SELECT symbol, # AS period, horizon_minutes, count(*) AS pairs,
            CASE WHEN count(*) >= 3 AND stddev_pop(norm_#) >= 1e-12 AND stddev_pop(outcome) >= 1e-12
                THEN corr(norm_#, outcome) END AS correlation
        FROM outcomes GROUP BY 1, 3"""),
)

BACKTEST_EQUITY = build_query(
    _SINGLE_RULE_CTES,
    _equity_curve_ctes("returns"),
    "SELECT symbol, ts, position, net_return, equity, drawdown FROM curves",
)

BACKTEST_TRADES = build_query(
    _SINGLE_RULE_CTES,
    f"""linked AS (
        SELECT *, {lag_sql("ts")} AS ts_before, {lag_sql("close")} AS close_before,
            count(*) FILTER (move = 1) OVER ({BY_TIME}) AS trade_no
        FROM returns)""",
    """SELECT symbol, trade_no, min(ts_before) AS entry_ts, max(ts) AS exit_ts,
        first(close_before ORDER BY ts) AS entry_price, last(close ORDER BY ts) AS exit_price, count(*) AS bars_held,
        bool_or(i = n - 1) AS still_open, ln(exit_price / entry_price) - if(still_open, 0.001, 0.002) AS net_return
    FROM linked WHERE position = 1 GROUP BY 1, 2""",
)

BACKTEST_RULE_SWEEP = build_query(
    _returns_ctes(_PERIOD_PAIRS, delays=(1, 5), costs=(0, 10, 50)),
    _equity_curve_ctes("returns"),
    """SELECT symbol, fast, slow, delay, cost_bps, sum(net_return) AS net_return, max(drawdown) AS max_drawdown,
        count(*) FILTER (move = 1) AS trades, count(*) FILTER (move != 0) AS turnover, avg(position) AS exposure
    FROM curves GROUP BY ALL""",
)

HOLDOUT_EVALUATION = build_query(
    _returns_ctes(_PERIOD_PAIRS),
    """scores AS (
        SELECT symbol, fast, slow, sum(net_return) AS selection_return
        FROM returns WHERE i < n - n // 5 GROUP BY ALL)""",
    _best_pair_cte("scores", "symbol", "selection_return"),
    _equity_curve_ctes(
        "returns JOIN chosen USING (symbol, fast, slow) WHERE i >= n - n // 5"
    ),
    """SELECT symbol, fast, slow, selection_return, count(*) AS holdout_bars, sum(net_return) AS holdout_return,
        max(drawdown) AS max_drawdown
    FROM curves GROUP BY ALL""",
)

WALK_FORWARD_BACKTEST = build_query(
    _returns_ctes(_PERIOD_PAIRS),
    """uses AS (
        SELECT *, 10 * i // n AS fold, unnest(range(fold, fold + 4))::INT AS test_block FROM returns WHERE n >= 10)""",
    """scores AS (
        SELECT symbol, test_block, min(ts) FILTER (fold = test_block) AS test_start, fast, slow,
            sum(net_return) FILTER (fold < test_block) AS train_return,
            sum(net_return) FILTER (fold = test_block) AS test_return
        FROM uses WHERE test_block BETWEEN 3 AND 9 GROUP BY symbol, test_block, fast, slow)""",
    _best_pair_cte("scores", "symbol, test_block", "train_return"),
    "SELECT * FROM chosen",
)

REGIME_REPORT = build_query(
    _SINGLE_RULE_CTES,
    f"""conditions AS (
        SELECT symbol, ts, if(close > ma_200 * (1 + 1e-9), 'up', 'down') AS trend,
            if(avg(abs(log_return)) {latest(21)} - avg(abs(log_return)) {latest(200)} > 1e-12, 'high', 'low') AS swing
        FROM trends)""",
    f"known AS (SELECT symbol, ts, {lag_sql('trend')} AS trend, {lag_sql('swing')} AS volatility FROM conditions)",
    """SELECT symbol, trend, volatility, count(*) AS bars, sum(net_return) AS net_return, avg(position) AS exposure
    FROM returns JOIN known USING (symbol, ts) WHERE i >= 2 GROUP BY ALL""",
)

BACKTEST_PORTFOLIO = build_query(
    TRENDS_CTES,
    """lasts AS (
        SELECT symbol, date_trunc('hour', ts) AS hour_start, close, round(norm_200, 10) AS score FROM trends
        QUALIFY ts = max(ts) OVER (PARTITION BY symbol, hour_start))""",
    """picks AS (
        SELECT *, coalesce(score > 0, false)
            AND row_number() OVER (PARTITION BY hour_start ORDER BY score DESC NULLS LAST, symbol) <= 10 AS picked
        FROM lasts)""",
    """grid AS (
        SELECT symbol, hour_start, last_value(close IGNORE NULLS) OVER w AS price,
            coalesce(lag(picked, 2) OVER w, false)::INT AS held
        FROM (FROM (SELECT DISTINCT symbol FROM lasts), (SELECT DISTINCT hour_start FROM lasts))
            LEFT JOIN picks USING (symbol, hour_start)
        WINDOW w AS (PARTITION BY symbol ORDER BY hour_start))""",
    """steps AS (
        SELECT *, held - lag(held, 1, 0) OVER w AS move, if(held = 1, price / lag(price) OVER w - 1, 0) AS gain
        FROM grid WINDOW w AS (PARTITION BY symbol ORDER BY hour_start))""",
    """hours AS (
        SELECT hour_start, count_if(move > 0)::BIGINT AS trades, sum(held) / 10 AS exposure,
            sum(abs(move)) / 10 AS turnover, sum(gain) / 10 - 0.001 * turnover AS net_return
        FROM steps GROUP BY 1)""",
    "curve AS (SELECT *, sum(net_return) OVER (ORDER BY hour_start) AS equity FROM hours)",
    "SELECT *, greatest(max(equity) OVER (ORDER BY hour_start), 0) - equity AS drawdown FROM curve",
)
