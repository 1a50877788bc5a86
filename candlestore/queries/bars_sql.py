"""DuckDB SQL equivalents of the `bars` queries."""

from candlestore.queries.shared_sql import (
    BAR_AGGREGATES,
    BY_TIME,
    FEED_CANDLES_CTES,
    MINUTE_BARS_CTE,
    STORED_CTE,
    build_query,
    union_of,
)

RESAMPLE_TIMEFRAMES = build_query(
    FEED_CANDLES_CTES,
    union_of(
        f"""SELECT symbol, # AS width_minutes, time_bucket(INTERVAL # MINUTE, c.ts) AS ts, {BAR_AGGREGATES},
            count(*) AS candles
        FROM candles c GROUP BY 1, 3""",
        (1, 5, 15, 60, 1440),
    ),
)

RESAMPLE_ODD_WIDTH = build_query(
    FEED_CANDLES_CTES,
    "anchored AS (SELECT *, date_trunc('day', min(ts) OVER (PARTITION BY symbol))::TIMESTAMP AS origin FROM candles)",
    f"""SELECT symbol, time_bucket(INTERVAL 7 MINUTE, c.ts, origin) AS ts, origin, {BAR_AGGREGATES}
    FROM anchored c GROUP BY 1, 2, 3""",
)

RESAMPLE_CALENDAR = build_query(
    FEED_CANDLES_CTES,
    union_of(
        f"""SELECT symbol, '#' AS unit, (date_trunc('#', c.ts) + INTERVAL '1 #')::DATE - 1 AS last_day, {BAR_AGGREGATES}
        FROM candles c GROUP BY 1, 3""",
        ("week", "month", "quarter", "year"),
    ),
)

RESAMPLE_CALENDAR_MULTIPLES = build_query(
    FEED_CANDLES_CTES,
    "anchored AS (SELECT *, min(ts) OVER (PARTITION BY symbol) AS born FROM candles)",
    " UNION ALL ".join(
        f"""SELECT symbol, '{width}' AS width,
            (date_trunc('{unit}', born) + INTERVAL '1 {unit}' * (1 + {count} * ceil(
                datediff('{unit}', date_trunc('{unit}', born), date_trunc('{unit}', c.ts)) / {count})::INT
            ))::DATE - 1 AS last_day, {BAR_AGGREGATES}
        FROM anchored c GROUP BY 1, 3"""
        for width, count, unit in (
            ("2W", 2, "week"),
            ("3ME", 3, "month"),
            ("2QE", 2, "quarter"),
            ("2YE", 2, "year"),
        )
    ),
)

RESAMPLE_OHLCV = build_query(FEED_CANDLES_CTES, MINUTE_BARS_CTE, "SELECT * FROM bars")

BAR_VWAP = build_query(
    FEED_CANDLES_CTES,
    f"hours AS (SELECT symbol, date_trunc('hour', c.ts) AS ts, {BAR_AGGREGATES} FROM candles c GROUP BY 1, 2)",
    "SELECT symbol, ts, vwap FROM hours",
)

SORT_BY_TIME = build_query(
    STORED_CTE,
    f"""SELECT symbol, ts, row_number() OVER ({BY_TIME}) AS oldest_first,
        row_number() OVER ({BY_TIME} DESC) AS newest_first
    FROM stored""",
)
