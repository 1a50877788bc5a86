"""Queries that each recompute one feature family over the stored bars. Catalyst prunes the other families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestore.functions import numbers
from candlestore.operators.features import (
    add_features,
    add_moving_averages,
    add_period_features,
    select_table_columns,
)
from candlestore.queries.staging import load_feed_bars, stored_bars
from candlestore.schema import BAR_KEY, PERIODS


def _bar_feature(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return add_features(stored_bars(spark, data_dir), periods=()).select(*BAR_KEY, name)


def _ma_family(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    return add_moving_averages(stored_bars(spark, data_dir)).select(
        *BAR_KEY, *(f"{family}_{n}" for n in PERIODS)
    )


def _vwap_family(
    spark: SparkSession, data_dir: str, family: str, fallback: str = "close"
) -> DataFrame:
    features = add_period_features(stored_bars(spark, data_dir), fallback=fallback)
    return features.select(*BAR_KEY, *(f"{family}_{n}" for n in PERIODS))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average of the close price."""
    return _bar_feature(spark, data_dir, "moving_average")


def close_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in close price from the previous bar."""
    return _bar_feature(spark, data_dir, "slope")


def bar_vwap_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in per-bar VWAP from the previous bar."""
    return _bar_feature(spark, data_dir, "vwap_slope")


def ma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average of the close price for each period."""
    return _ma_family(spark, data_dir, "ma")


def ma_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each moving average from the previous bar."""
    return _ma_family(spark, data_dir, "ma_slope")


def ma_slope_of_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each moving average's slope."""
    return _ma_family(spark, data_dir, "ma_slope_of_slope")


def ma_slope_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each moving average's slope, normalized by the close price."""
    return _ma_family(spark, data_dir, "ma_slope_norm")


def ma_slope_of_slope_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each moving average's slope, normalized by the close price."""
    return _ma_family(spark, data_dir, "ma_slope_of_slope_norm")


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted close for each period, falling back to close when the window has no volume."""
    return _vwap_family(spark, data_dir, "vwap")


def rolling_vwap_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling VWAP as a truncated refresh does, falling back to per-bar VWAP when there is no volume."""
    return _vwap_family(spark, data_dir, "vwap", fallback="vwap")


def vwap_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each rolling VWAP from the previous bar."""
    return _vwap_family(spark, data_dir, "vwap_slope")


def vwap_slope_of_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each rolling VWAP's slope."""
    return _vwap_family(spark, data_dir, "vwap_slope_of_slope")


def vwap_slope_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rolling VWAP's slope, normalized by the close price."""
    return _vwap_family(spark, data_dir, "vwap_slope_norm")


def vwap_slope_of_slope_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each rolling VWAP's slope, normalized by the close price."""
    return _vwap_family(spark, data_dir, "vwap_slope_of_slope_norm")


def safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's range relative to close and its volume-implied price. Division by zero returns null."""
    return stored_bars(spark, data_dir).selectExpr(
        *BAR_KEY,
        f"{numbers.safe_divide('high - low', 'close')} AS relative_range",
        f"{numbers.safe_divide('usd_volume', 'eth_volume')} AS implied_price",
    )


def project_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all features to the feed's minute bars and select the feature table's columns in schema order."""
    return select_table_columns(add_features(load_feed_bars(spark, data_dir)))
