"""DuckDB reference implementations of the `serving` queries."""

from candlestore.queries.shared_sql import (
    ALL_FEATURES,
    ARCHIVE_CTES,
    BY_TIME,
    STORED_CTE,
    expand_template,
    features,
    latest,
    number,
    lag_sql,
    build_query,
)

LATEST_FEATURE_SNAPSHOT = build_query(
    STORED_CTE,
    features("stored"),
    f"""SELECT symbol, ts, close, {ALL_FEATURES} FROM features
    WHERE close IS NOT NULL QUALIFY ts = max(ts) OVER (PARTITION BY symbol)""",
)

POINT_IN_TIME_FEATURES = build_query(
    STORED_CTE,
    features("stored", [50, 200]),
    "asked AS (SELECT * REPLACE (make_timestamp(epoch_us(asked_at)) AS asked_at) FROM feature_lookups)",
    "closed AS (SELECT *, ts + INTERVAL 1 MINUTE AS closed_at FROM features)",
    """SELECT lookup_id, a.symbol, asked_at, ts AS bar_ts,
        (epoch_us(asked_at) - epoch_us(closed_at)) / 1e6 AS age_seconds, close, ma_50, ma_200, vwap_50, vwap_200
    FROM asked a ASOF LEFT JOIN closed c ON a.symbol = c.symbol AND asked_at >= closed_at""",
)

MULTI_TIMEFRAME_FEATURES = build_query(
    STORED_CTE,
    "priced AS (SELECT symbol, ts, close FROM stored WHERE close IS NOT NULL)",
    expand_template(
        f"""#_bars AS (
            SELECT symbol, date_trunc('#', p.ts)::TIMESTAMP AS ts, last(close ORDER BY p.ts) AS close
            FROM priced p GROUP BY 1, 2),
        #_means AS (SELECT symbol, ts, avg(close) {latest(13)} AS ma FROM #_bars),
        #_trends AS (
            SELECT symbol, ts AS #_ts, ts + INTERVAL 1 # AS #_end, ma AS #_ma_13, ma - {lag_sql("ma")} AS #_ma_slope_13
            FROM #_means)""",
        ("hour", "day"),
    ),
    """SELECT p.*, hour_ts, hour_ma_13, hour_ma_slope_13, day_ts, day_ma_13, day_ma_slope_13
    FROM priced p ASOF LEFT JOIN hour_trends h ON p.symbol = h.symbol AND p.ts >= hour_end
        ASOF LEFT JOIN day_trends d ON p.symbol = d.symbol AND p.ts >= day_end""",
)

CHART_SERIES = build_query(
    ARCHIVE_CTES,
    f"""points AS (
        SELECT line_id, symbol, make_timestamp(unix * 1000000) AS ts, {number("f[7]")} AS close
        FROM archive_fields WHERE unix IS NOT NULL)""",
    "SELECT *, "
    + expand_template(
        f"avg(close) {latest('#', BY_TIME + ', line_id')} AS ma_#", (50, 200)
    )
    + " FROM points",
)

CHART_ENVELOPE = build_query(
    STORED_CTE,
    features("stored WHERE close IS NOT NULL", [50, 200]),
    "placed AS (SELECT *, date_diff('minute', min(ts) OVER (PARTITION BY symbol), ts) AS m FROM features)",
    "slotted AS (SELECT *, (1600 * m // (max(m) OVER (PARTITION BY symbol) + 1))::INT AS slot FROM placed)",
    """SELECT symbol, slot, count(*) AS bars, min(ts) AS first_ts, max(ts) AS last_ts, min(close) AS min_close,
        max(close) AS max_close, last(close ORDER BY ts) AS last_close, last(ma_50 ORDER BY ts) AS ma_50,
        last(ma_200 ORDER BY ts) AS ma_200
    FROM slotted GROUP BY 1, 2""",
)
