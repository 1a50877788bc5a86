"""Clean raw candles: enforce finite values and plausible timestamps, and deduplicate by symbol and timestamp."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from candlestore.functions.numbers import all_finite, finite_or_null
from candlestore.functions.times import (
    normalize_epoch_seconds,
    timestamp_to_epoch,
    in_time_range,
    epoch_to_timestamp,
)
from candlestore.operators.frames import with_columns, summarize
from candlestore.schema import (
    AMOUNTS,
    BAR_KEY,
    EARLIEST_EPOCH,
    LATEST_EPOCH,
    PRICES,
    VOLUMES,
)

# Signs and high/low ordering are deliberately not checked here; see `quality.find_rule_violations`.
IS_VALID_CANDLE = f"{all_finite(PRICES)} AND {in_time_range('ts')}"


def null_non_finite(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN and infinity with null. Applies to every double column by default."""
    if columns is None:
        columns = [field.name for field in df.schema if field.dataType == DoubleType()]
    return with_columns(df, **{name: finite_or_null(f"`{name}`") for name in columns})


def normalize_epoch(candles: DataFrame) -> DataFrame:
    """Normalize `unix` to seconds, detecting seconds or milliseconds per row, and add the timestamp `ts`."""
    return with_columns(
        with_columns(candles, unix=normalize_epoch_seconds("unix")),
        ts=epoch_to_timestamp("unix"),
    )


def fill_quote_volume(candles: DataFrame) -> DataFrame:
    """Estimate missing quote volume as close times base volume. Zero values are left unchanged."""
    return with_columns(
        candles,
        usd_volume=f"coalesce(usd_volume, {finite_or_null('close * eth_volume')})",
    )


def drop_incomplete(candles: DataFrame) -> DataFrame:
    """Keep candles that have a timestamp and four finite prices."""
    return candles.filter(f"ts IS NOT NULL AND {all_finite(PRICES)}")


def keep_time_range(
    candles: DataFrame, earliest: float = EARLIEST_EPOCH, latest: float = LATEST_EPOCH
) -> DataFrame:
    """Keep candles between two epochs, both inclusive. This also removes microsecond epochs."""
    return candles.filter(in_time_range("ts", earliest, latest))


def filter_valid_candles(candles: DataFrame) -> DataFrame:
    """Keep candles with four finite prices and an in-range timestamp, and sanitize their volumes."""
    return fill_quote_volume(
        null_non_finite(keep_time_range(drop_incomplete(candles)), VOLUMES)
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    """Keep one row per key, using an aggregation so that duplicates are reduced before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Aggregating per column keeps numeric values in a hash aggregate; a struct would force a sort.
        deduplicated = summarize(
            df,
            keys,
            **{name: f"{agg_func}_by(`{name}`, {order_by[0]})" for name in value_cols},
        )
        return deduplicated.select(*df.columns)
    fields = ", ".join(f"`{name}`" for name in dict.fromkeys([*order_by, *value_cols]))
    deduplicated = summarize(df, keys, _row=f"{agg_func}(struct({fields}))")
    return deduplicated.selectExpr(
        *(f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns)
    )


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key, ordered by `order_by`. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order_by, "max")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by `order_by`. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order_by, "min")


def select_feed_versions(feed: DataFrame) -> DataFrame:
    """Return the valid rows of a candle feed with the columns needed for resampling, plus `arrival_id`."""
    return filter_valid_candles(feed).selectExpr(
        *BAR_KEY, f"{timestamp_to_epoch('ts')} AS unix", *AMOUNTS, "arrival_id"
    )


def clean_feed(feed: DataFrame) -> DataFrame:
    """Return the latest valid version of each candle. An invalid revision never supersedes a valid one."""
    return keep_last(select_feed_versions(feed), BAR_KEY, ["arrival_id"])
