"""Data quality audits and profiling queries for the stored table and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestore.operators import profiles, quality
from candlestore.queries.staging import candle_feed, stored_bars


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule violations that a build does not reject, such as invalid prices and negative volumes."""
    return quality.find_rule_violations(stored_bars(spark, data_dir))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of missing minutes, which row-based window frames silently ignore."""
    return quality.find_gaps(stored_bars(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily coverage for each symbol between its first and last stored bar."""
    return quality.compute_daily_coverage(stored_bars(spark, data_dir))


def feature_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's feature high-water mark and refresh start time."""
    return quality.compute_watermarks(stored_bars(spark, data_dir))


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of rows pending refresh and the data lag for each symbol."""
    return quality.compute_freshness(stored_bars(spark, data_dir))


def refresh_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure moving average drift between a truncated refresh and a full recomputation."""
    return quality.compute_refresh_drift(stored_bars(spark, data_dir))


def vwap_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rolling VWAP windows with no volume and flag where the build and truncated refresh fallbacks differ."""
    return quality.find_vwap_fallbacks(stored_bars(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics of the normalized slopes to detect missing values and distribution shifts."""
    return profiles.monthly_slope_profile(stored_bars(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the normalized slopes to help set signal thresholds."""
    return profiles.slope_quantiles(stored_bars(spark, data_dir))


def approx_distinct_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bars and symbols in the feed before running a build."""
    return profiles.estimate_distinct_minutes(candle_feed(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of candle arrival delay to help set deadlines."""
    return profiles.arrival_delay_quantiles(candle_feed(spark, data_dir))
