"""DuckDB SQL equivalents of the `features` queries."""

from candlestore.queries.shared_sql import (
    ALL_FEATURES,
    BASE_COLUMNS_SQL,
    FEED_CANDLES_CTES,
    MINUTE_BARS_CTE,
    STORED_CTE,
    expand_template,
    features,
    build_query,
)


def _stored_features_sql(columns: str, fallback: str = "close") -> str:
    return build_query(
        STORED_CTE,
        features("stored", fallback=fallback),
        f"SELECT symbol, ts, {columns} FROM features",
    )


MOVING_AVERAGE = _stored_features_sql("moving_average")
CLOSE_SLOPE = _stored_features_sql("slope")
BAR_VWAP_SLOPE = _stored_features_sql("vwap_slope")

MA = _stored_features_sql(expand_template("ma_#"))
MA_SLOPE = _stored_features_sql(expand_template("ma_slope_#"))
MA_SLOPE_OF_SLOPE = _stored_features_sql(expand_template("ma_slope_of_slope_#"))
MA_SLOPE_NORM = _stored_features_sql(expand_template("ma_slope_norm_#"))
MA_SLOPE_OF_SLOPE_NORM = _stored_features_sql(
    expand_template("ma_slope_of_slope_norm_#")
)

ROLLING_VWAP = _stored_features_sql(expand_template("vwap_#"))
ROLLING_VWAP_REFRESH = _stored_features_sql(expand_template("vwap_#"), fallback="vwap")
VWAP_SLOPE = _stored_features_sql(expand_template("vwap_slope_#"))
VWAP_SLOPE_OF_SLOPE = _stored_features_sql(expand_template("vwap_slope_of_slope_#"))
VWAP_SLOPE_NORM = _stored_features_sql(expand_template("vwap_slope_norm_#"))
VWAP_SLOPE_OF_SLOPE_NORM = _stored_features_sql(
    expand_template("vwap_slope_of_slope_norm_#")
)

SAFE_DIVIDE = build_query(
    STORED_CTE,
    """SELECT symbol, ts, (high - low) / nullif(close, 0) AS relative_range,
        usd_volume / nullif(eth_volume, 0) AS implied_price
    FROM stored""",
)

PROJECT_STORE = build_query(
    FEED_CANDLES_CTES,
    MINUTE_BARS_CTE,
    features("bars"),
    f"SELECT symbol, ts, {BASE_COLUMNS_SQL}, {ALL_FEATURES} FROM features",
)
