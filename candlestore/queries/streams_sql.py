"""DuckDB SQL queries that reproduce the final results of `streams`."""

from candlestore.queries.shared_sql import (
    CSV_CANDLES_CTES,
    FEED_CTES,
    FEED_CANDLES_CTES,
    HAS_PRICES,
    IN_TIME_RANGE,
    MINUTE_BARS_CTE,
    REPAIR_CTES,
    BOUNDARY_REFRESH_CTES,
    STORED_CTE,
    feature_names,
    features,
    lag_sql,
    build_query,
)

_ACCEPTED = f"""{FEED_CTES},
    accepted AS (
        SELECT *, NULL::DOUBLE AS vwap FROM (SELECT DISTINCT * FROM usable WHERE ts <= received_at)
        QUALIFY coalesce(ts > max(ts) OVER (
            PARTITION BY symbol ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
    {features("accepted")},
    live AS (SELECT f.*, arrival_id FROM features f JOIN accepted USING (symbol, ts))"""

STREAM_CSV_BARS = build_query(CSV_CANDLES_CTES, MINUTE_BARS_CTE, "SELECT * FROM bars")

STREAM_CLOSED_BARS = build_query(
    FEED_CTES,
    """candles AS (
        SELECT *, date_trunc('minute', ts) + INTERVAL 3 MINUTE AS deadline FROM usable
        WHERE received_at < deadline AND deadline <= (SELECT max(received_at) FROM feed)
        QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_id DESC) = 1)""",
    MINUTE_BARS_CTE,
    "SELECT * FROM bars",
)

STREAM_ARCHIVE_REPAIR = build_query(
    REPAIR_CTES,
    """SELECT symbol, unix, open, high, low, close, coalesce(eth_volume, 0) AS eth_volume,
        coalesce(usd_volume, 0) AS usd_volume, response_id
    FROM repaired""",
)

STREAM_ROLLING_FEATURES = build_query(
    _ACCEPTED, f"SELECT symbol, ts, arrival_id, close, {feature_names()} FROM live"
)

STREAM_CROSSOVER_ALERTS = build_query(
    _ACCEPTED,
    "sides AS (SELECT *, ma_50 - ma_200 > 1e-9 * abs(ma_200) AS above FROM live)",
    f"""SELECT symbol, ts, arrival_id, if(above, 'up', 'down') AS direction, ma_50, ma_200
    FROM sides QUALIFY above != {lag_sql("above")}""",
)

STREAM_FEATURE_UPKEEP = build_query(
    FEED_CANDLES_CTES,
    MINUTE_BARS_CTE,
    STORED_CTE,
    BOUNDARY_REFRESH_CTES,
    "SELECT symbol, ts, close, ma_200, ma_slope_200 FROM seam",
)

STREAM_LATEST_CANDLE = build_query(
    FEED_CTES,
    """SELECT symbol, ts, arrival_id, received_at, close FROM usable WHERE ts <= received_at
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, arrival_id DESC) = 1""",
)

STREAM_FEED_SESSIONS = build_query(
    FEED_CTES,
    "times AS (SELECT DISTINCT symbol, ts FROM usable)",
    f"pauses AS (SELECT *, (epoch_us(ts) - epoch_us({lag_sql('ts')})) / 1e6 AS pause FROM times)",
    "linked AS (SELECT *, count(*) FILTER (pause > 300) OVER (PARTITION BY symbol ORDER BY ts) AS run FROM pauses)",
    """SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS candles,
        first(pause ORDER BY ts) AS outage_seconds
    FROM linked GROUP BY symbol, run""",
)

STREAM_FEED_HEALTH = build_query(
    FEED_CTES,
    f"""arrived AS (
        SELECT *, count(*) AS copies, coalesce({HAS_PRICES} AND {IN_TIME_RANGE}, false) AS is_valid,
            (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay
        FROM feed GROUP BY ALL)""",
    """SELECT symbol, date_trunc('hour', received_at) AS hour_start, sum(copies)::BIGINT AS deliveries,
        count(*) AS arrivals, count(*) FILTER (NOT is_valid) AS invalid,
        count(*) FILTER (is_valid AND delay > 180) AS late,
        count(*) FILTER (is_valid AND coalesce(eth_volume, 0) = 0) AS no_volume,
        max(delay) FILTER (is_valid) AS max_delay_seconds
    FROM arrived GROUP BY 1, 2""",
)
