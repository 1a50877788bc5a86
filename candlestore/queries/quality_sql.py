"""DuckDB SQL equivalents of the `quality` queries, excluding the approximate ones."""

from candlestore.queries.shared_sql import (
    HAS_PRICES,
    STORED_CTE,
    features,
    latest,
    lag_sql,
    build_query,
    union_of,
)

_VALIDATION_RULES = {
    "missing_price": f"NOT {HAS_PRICES}",
    "nonpositive_price": "open <= 0 OR high <= 0 OR low <= 0 OR close <= 0",
    "high_below_low": "high < low",
    "open_outside_range": "open > high OR open < low",
    "close_outside_range": "close > high OR close < low",
    "missing_volume": "eth_volume IS NULL OR usd_volume IS NULL",
    "negative_volume": "eth_volume < 0 OR usd_volume < 0",
}
_HIGH_WATER_CTES = f"""{STORED_CTE},
    marked AS (
        SELECT *, max(ts) FILTER (ma_200 IS NOT NULL) OVER (PARTITION BY symbol) AS high_water,
            high_water - INTERVAL 400 MINUTE AS refresh_from
        FROM stored)"""

VALIDATE_BARS = build_query(
    STORED_CTE,
    " UNION ALL ".join(
        f"SELECT symbol, ts, '{rule}' AS rule FROM stored WHERE {condition}"
        for rule, condition in _VALIDATION_RULES.items()
    ),
)

BAR_GAPS = build_query(
    STORED_CTE,
    f"""SELECT symbol, {lag_sql("ts")} + INTERVAL 1 MINUTE AS gap_start, ts - INTERVAL 1 MINUTE AS gap_end,
        date_diff('minute', gap_start, ts) AS missing_minutes, {lag_sql("close")} AS close_before, close AS close_after
    FROM stored WHERE close IS NOT NULL QUALIFY missing_minutes > 0""",
)

DAILY_COVERAGE = build_query(
    STORED_CTE,
    "lives AS (SELECT symbol, min(ts) AS born, max(ts) AS ended FROM stored GROUP BY 1)",
    """calendar AS (
        SELECT *, unnest(generate_series(born::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) AS midnight FROM lives)""",
    """SELECT c.symbol, midnight::DATE AS utc_day,
        date_diff('minute', greatest(born, midnight), least(ended, midnight + INTERVAL 1439 MINUTE)) + 1 AS expected,
        count(ts) AS bars, count(close) AS priced, count(*) FILTER (usd_volume > 0) AS traded,
        count(ma_200) AS featured, priced / expected AS coverage
    FROM calendar c LEFT JOIN stored s ON s.symbol = c.symbol AND ts::DATE = midnight::DATE
    GROUP BY c.symbol, midnight, born, ended""",
)

FEATURE_HIGH_WATER = build_query(
    _HIGH_WATER_CTES, "SELECT DISTINCT symbol, high_water, refresh_from FROM marked"
)

FEATURE_FRESHNESS = build_query(
    _HIGH_WATER_CTES,
    """SELECT symbol, max(ts) AS last_ts, high_water, refresh_from,
        count(*) FILTER (coalesce(ts > high_water, true)) AS pending_rows,
        count(*) FILTER (ts < refresh_from AND ma_200 IS NULL) AS unreachable_rows,
        date_diff('minute', max(ts), (SELECT max(ts) FROM stored)) AS lag_minutes
    FROM marked GROUP BY symbol, high_water, refresh_from""",
)

_MOVING_AVERAGE_TEMPLATE = (
    f"SELECT symbol, ts, # AS period, avg(close) {latest('#')} AS ma FROM marked"
)

REFRESH_DRIFT_AUDIT = build_query(
    _HIGH_WATER_CTES,
    f"whole AS ({union_of(_MOVING_AVERAGE_TEMPLATE)})",
    f"cut AS ({union_of(_MOVING_AVERAGE_TEMPLATE + ' WHERE ts >= refresh_from')})",
    """compared AS (
        SELECT symbol, ts, period, whole.ma AS a, cut.ma AS b,
            coalesce(abs(a - b) > 1e-9 * abs(a), a IS DISTINCT FROM b) AS drifted
        FROM cut JOIN whole USING (symbol, ts, period))""",
    """SELECT symbol, period, count(*) AS refreshed_rows, count(*) FILTER (drifted) AS drifted_rows,
        coalesce(max(abs(a - b)) FILTER (drifted), 0) AS max_drift, max(ts) FILTER (drifted) AS last_drift_ts
    FROM compared GROUP BY 1, 2""",
)

VWAP_FALLBACK_AUDIT = build_query(
    STORED_CTE,
    union_of(
        f"""SELECT symbol, ts, # AS period, close AS build_value, vwap AS refresh_value,
            close IS DISTINCT FROM vwap AS differs
        FROM stored QUALIFY coalesce(sum(usd_volume) {latest("#")}, 0) <= 0"""
    ),
)

FEATURE_PROFILE = build_query(
    STORED_CTE,
    features("stored"),
    union_of(
        """SELECT symbol, date_trunc('month', ts)::DATE AS month_start, # AS period, count(x) AS value_count,
            count(*) - count(x) AS null_count, avg(x) AS mean_value, stddev_pop(x) AS std_value,
            min(x) AS min_value, max(x) AS max_value
        FROM (SELECT symbol, ts, ma_slope_norm_# AS x FROM features) GROUP BY 1, 2"""
    ),
)
