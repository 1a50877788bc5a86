"""DuckDB reference implementations of the `store` queries."""

from candlestore.queries.shared_sql import (
    ALL_FEATURES,
    BAR_AGGREGATES,
    BASE_COLUMNS_SQL,
    BY_TIME,
    CSV_CANDLES_CTES,
    FEED_CANDLES_CTES,
    MERGED_CTE,
    MINUTE_BARS_CTE,
    BOUNDARY_REFRESH_CTES,
    STORED_CTE,
    feature_names,
    features,
    latest,
    build_query,
)

_IS_RECENT = "ts >= TIMESTAMP '2026-01-01'"
_FEED_AND_STORED_CTES = f"{FEED_CANDLES_CTES}, {MINUTE_BARS_CTE}, {STORED_CTE}"
_SELECT_FEATURE_TABLE = (
    f"SELECT symbol, ts, {BASE_COLUMNS_SQL}, {ALL_FEATURES} FROM features"
)

BUILD_FEATURES = build_query(
    CSV_CANDLES_CTES, MINUTE_BARS_CTE, features("bars"), _SELECT_FEATURE_TABLE
)

BUILD_INTO_STORED_TABLE = build_query(
    CSV_CANDLES_CTES,
    MINUTE_BARS_CTE,
    STORED_CTE,
    features("bars", [200]),
    """SELECT f.symbol, f.ts, f.close, f.usd_volume, f.ma_200, f.ma_slope_200,
        if(s.ts IS NULL, 'inserted', 'replaced') AS action
    FROM features f LEFT JOIN stored s ON (f.symbol, f.ts) = (s.symbol, s.ts)
    UNION ALL
    SELECT symbol, ts, close, usd_volume, ma_200, ma_slope_200, 'kept' FROM stored ANTI JOIN bars USING (symbol, ts)""",
)

BUILD_THEN_REFRESH = build_query(
    CSV_CANDLES_CTES,
    MINUTE_BARS_CTE,
    STORED_CTE,
    BOUNDARY_REFRESH_CTES,
    "SELECT symbol, ts, close, ma_200, ma_slope_200, refreshed FROM seam",
)

BUILD_RESUME = build_query(
    CSV_CANDLES_CTES,
    MINUTE_BARS_CTE,
    features("bars", [200]),
    "SELECT symbol, ts, close, usd_volume, ma_200 FROM features",
)

REFRESH_SINCE = build_query(
    STORED_CTE,
    features(f"stored WHERE {_IS_RECENT}", fallback="vwap"),
    f"SELECT symbol, ts, close, {feature_names()} FROM features",
)

REFRESH_EXACT = build_query(
    STORED_CTE,
    features("stored"),
    f"placed AS (SELECT symbol, ts, ma_200, row_number() OVER ({BY_TIME}) AS i FROM stored)",
    """due AS (
        SELECT symbol, ts FROM placed
        QUALIFY i >= coalesce(max(i) FILTER (ma_200 IS NOT NULL) OVER (PARTITION BY symbol) - 400, 0))""",
    f"SELECT symbol, ts, {ALL_FEATURES} FROM features SEMI JOIN due USING (symbol, ts)",
)

REFRESH_INCREMENTAL = build_query(
    STORED_CTE,
    """due AS (
        SELECT * FROM stored QUALIFY coalesce(
            ts >= max(ts) FILTER (ma_200 IS NOT NULL) OVER (PARTITION BY symbol) - INTERVAL 400 MINUTE, true))""",
    features("due", fallback="vwap"),
    f"SELECT symbol, ts, {feature_names()} FROM features",
)

ADOPT_SINGLE_INSTRUMENT_TABLES = build_query(
    STORED_CTE,
    f"""SELECT s.symbol, s.ts, s.close, s.usd_volume, if(f.ts IS NULL, s.ma_200, f.ma_200) AS ma_200,
        if(f.ts IS NULL, s.ma_slope_200, f.ma_slope_200) AS ma_slope_200, f.vwap_200, f.ts IS NOT NULL AS refreshed
    FROM stored s LEFT JOIN ({REFRESH_INCREMENTAL}) f ON s.symbol = f.symbol AND s.ts = f.ts""",
)

QUARANTINE_PRICE_SPIKES = build_query(
    STORED_CTE,
    f"""recent AS (
        SELECT *, list_sort(list(close) FILTER (close > 0) OVER (
            {BY_TIME} RANGE BETWEEN INTERVAL 20 MINUTE PRECEDING AND CURRENT ROW)) AS closes
        FROM stored)""",
    """judged AS (
        SELECT symbol, ts, close, (closes[(len(closes) + 1) // 2] + closes[len(closes) // 2 + 1]) / 2 AS median_close,
            coalesce(greatest(abs(open - median_close), abs(high - median_close), abs(low - median_close),
                abs(close - median_close)) > 0.25 * median_close, false) AS spike
        FROM recent)""",
    f"""SELECT *, avg(close) {latest(200)} AS ma_200 FROM judged WHERE NOT spike
    UNION ALL SELECT *, NULL FROM judged WHERE spike""",
)

LATE_CORRECTIONS_REFRESH = build_query(
    _FEED_AND_STORED_CTES,
    MERGED_CTE,
    features("merged", [200]),
    f"affected AS (SELECT symbol, ts, incoming FROM merged QUALIFY bool_or(incoming) {latest(202)})",
    """SELECT symbol, ts, incoming, close, ma_200, ma_slope_200, ma_slope_of_slope_200
    FROM features JOIN affected USING (symbol, ts)""",
)

ADD_FEATURE_PERIOD = build_query(
    STORED_CTE,
    features("stored", [1440]),
    f"SELECT symbol, ts, s.close, s.ma_200, {feature_names([1440])} FROM stored s JOIN features USING (symbol, ts)",
)

UPSERT_BARS = build_query(
    _FEED_AND_STORED_CTES,
    MERGED_CTE,
    f"SELECT symbol, ts, {BASE_COLUMNS_SQL}, ma_200, ma_slope_200 FROM merged",
)
UPSERT_ROWS = UPSERT_BARS

UPSERT_FEATURE_COLUMNS = build_query(
    _FEED_AND_STORED_CTES,
    features("bars", [200]),
    "news AS (SELECT symbol, ts, ma_200, ma_slope_200, true AS is_new FROM features)",
    f"""SELECT symbol, ts, {BASE_COLUMNS_SQL}, if(is_new, n.ma_200, s.ma_200) AS ma_200,
        if(is_new, n.ma_slope_200, s.ma_slope_200) AS ma_slope_200
    FROM stored s FULL JOIN news n USING (symbol, ts)""",
)

UPSERT_FEATURES = build_query(
    _FEED_AND_STORED_CTES,
    features("bars"),
    f"""result AS (
        SELECT * FROM (SELECT symbol, ts, {feature_names()} FROM features)
            LEFT JOIN (SELECT symbol, ts, {BASE_COLUMNS_SQL} FROM stored) USING (symbol, ts)
        UNION ALL BY NAME SELECT * FROM stored ANTI JOIN bars USING (symbol, ts))""",
    f"SELECT symbol, ts, {BASE_COLUMNS_SQL}, {feature_names()} FROM result",
)

SQL_TABLE_UPSERT = build_query(
    _FEED_AND_STORED_CTES,
    MERGED_CTE,
    f"SELECT symbol, ts, close, usd_volume, ma_200 FROM merged WHERE {_IS_RECENT}",
)

ENSURE_STORE = build_query(
    STORED_CTE,
    features("stored WHERE false"),
    f"SELECT symbol, ts, {BASE_COLUMNS_SQL}, {ALL_FEATURES} FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM features)",
)

SCAN_STORE = build_query(
    STORED_CTE,
    f"SELECT symbol, ts, close, vwap, usd_volume FROM stored WHERE {_IS_RECENT}",
)

WRITE_STORE = build_query(
    FEED_CANDLES_CTES,
    f"bars AS (SELECT symbol, time_bucket(INTERVAL 5 MINUTE, c.ts) AS ts, {BAR_AGGREGATES} FROM candles c GROUP BY 1, 2)",
    features("bars"),
    _SELECT_FEATURE_TABLE,
)
