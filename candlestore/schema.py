"""Column names, schemas and constants for the candle archive and the feature table."""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Window sizes, in bars, for the per-period features and the `moving_average` column.
PERIODS = (13, 21, 50, 100, 200)
MOVING_AVERAGE_PERIOD = 20

# Inclusive bounds for valid candle timestamps, in epoch seconds: 2015-01-01 to 2035-01-01 UTC.
EARLIEST_EPOCH = 1_420_070_400
LATEST_EPOCH = 2_051_222_400

BAR_KEY = ("symbol", "ts")
PRICES = ("open", "high", "low", "close")
# Base volume and quote volume, regardless of the instrument.
VOLUMES = ("eth_volume", "usd_volume")
AMOUNTS = (*PRICES, *VOLUMES)
BASE_COLUMNS = ("unix", *PRICES, "vwap", *VOLUMES)

# Standalone features, followed by the averages and measures computed for every period.
BAR_FEATURES = ("moving_average", "slope", "vwap_slope")
AVERAGES = ("ma", "vwap")
MEASURES = ("", "_slope", "_slope_of_slope", "_slope_norm", "_slope_of_slope_norm")

# Column name overrides for single-instrument tables, which have no symbol column.
SINGLE_SYMBOL_NAMES = {
    "ts": "timestamp",
    "eth_volume": "ETH_volume",
    "usd_volume": "USD_volume",
    "vwap_slope": "VWAP_slope",
}

# Spark passes timestamps to Arrow UDFs in the session time zone, but only accepts UTC in their output.
ARROW_TIME = pa.timestamp("us", "UTC")

# Header row of an archive file.
ARCHIVE_HEADER = "unix,date,time,open,high,low,close,ETH_volume,USD_volume"


def period_features(periods: Iterable[int] = PERIODS) -> list[str]:
    """Return the ten feature column names for each period, in table order."""
    return [
        f"{average}{measure}_{n}"
        for n in periods
        for average in AVERAGES
        for measure in MEASURES
    ]


def periods_of(columns: Iterable[str]) -> tuple[int, ...]:
    """Infer a table's feature periods from its `ma_N` column names."""
    return tuple(
        int(match[1]) for name in columns if (match := re.fullmatch(r"ma_(\d+)", name))
    )


def bar_schema(*features: str) -> StructType:
    """Build a schema with the key and base columns, followed by the given features."""
    key_fields = [
        StructField("symbol", StringType()),
        StructField("ts", TimestampType()),
    ]
    return StructType(
        key_fields
        + [StructField(name, DoubleType()) for name in (*BASE_COLUMNS, *features)]
    )


def feature_table_schema(periods: Iterable[int] = PERIODS) -> StructType:
    return bar_schema(*BAR_FEATURES, *period_features(periods))
