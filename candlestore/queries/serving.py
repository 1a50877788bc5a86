"""Feature serving queries: snapshots, lookups and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestore.operators import serving
from candlestore.queries.staging import stored_bars
from candlestore.sources.dataset import load_for_parsing, load_table


def latest_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest features for each symbol."""
    return serving.latest_features(stored_bars(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of the latest closed bar as of each lookup's timestamp."""
    return serving.point_in_time(
        load_table(spark, data_dir, "feature_lookups"), stored_bars(spark, data_dir)
    )


def multi_timeframe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each minute bar with the trends of the last completed hour and day."""
    return serving.with_higher_timeframe_trends(stored_bars(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart series (close and its 50- and 200-row moving averages) from raw archive lines."""
    return serving.chart_series(load_for_parsing(spark, data_dir, "archive_lines"))


def chart_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's full history to the chart width, preserving the min and max per bucket."""
    return serving.chart_envelope(stored_bars(spark, data_dir))
