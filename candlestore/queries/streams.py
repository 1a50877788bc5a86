"""Queries that run the streaming jobs by replaying the logged tables.

Each replay delivers its input in several batches and restarts the job from its checkpoint for each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestore.operators.archive import parse_latest_archive_rows
from candlestore.queries.staging import candle_feed, stage_feature_table
from candlestore.schema import BAR_KEY
from candlestore.sources.dataset import load_for_parsing, load_table
from candlestore.streaming.archive import ArchiveRepair
from candlestore.streaming.bars import FinalizedBars, CsvBars, FeatureUpdater
from candlestore.streaming.inbox import replay_files, replay_rows
from candlestore.streaming.job import StreamJob
from candlestore.streaming.live import CrossoverAlerts, RollingFeatures
from candlestore.streaming.monitors import FeedHealth, FeedSessions, LatestCandles
from candlestore.workspace import create_scratch_folder


def _replay_feed(job: StreamJob, data_dir: str) -> None:
    replay_rows(job, candle_feed(job.spark, data_dir), "arrival_id")


def stream_csv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update minute bars incrementally as CSV files arrive in the input directory."""
    job = CsvBars(spark, create_scratch_folder(spark, "csv-bars"))
    replay_files(job, load_table(spark, data_dir, "csv_lines"))
    return job.bars.read()


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each minute bar once, two minutes after its window ends."""
    job = FinalizedBars(spark, create_scratch_folder(spark, "closed-bars"))
    _replay_feed(job, data_dir)
    return job.bars.read()


def stream_archive_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and extend the archive as exchange responses arrive."""
    archive_df = parse_latest_archive_rows(
        load_for_parsing(spark, data_dir, "archive_lines")
    )
    job = ArchiveRepair(
        spark, create_scratch_folder(spark, "archive-repair"), archive_df
    )
    replay_rows(
        job, load_for_parsing(spark, data_dir, "fetch_responses"), "response_id"
    )
    return job.archive.read()


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit rolling features for each candle on arrival. Emitted rows are never updated."""
    job = RollingFeatures(spark, create_scratch_folder(spark, "rolling-features"))
    _replay_feed(job, data_dir)
    return job.output.read()


def stream_crossover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever the live 50-candle moving average crosses the 200-candle moving average."""
    job = CrossoverAlerts(spark, create_scratch_folder(spark, "crossover-alerts"))
    _replay_feed(job, data_dir)
    return job.output.read()


def stream_feature_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored feature table as new, late and revised candles arrive."""
    job = FeatureUpdater(
        spark,
        create_scratch_folder(spark, "feature-upkeep"),
        stage_feature_table(spark, data_dir),
    )
    _replay_feed(job, data_dir)
    return job.features.read().select(*BAR_KEY, "close", "ma_200", "ma_slope_200")


def stream_latest_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest close per symbol, without letting late or future-dated rows overwrite it."""
    job = LatestCandles(spark, create_scratch_folder(spark, "latest-candles"))
    _replay_feed(job, data_dir)
    return job.latest.read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's feed and report the outages between sessions."""
    job = FeedSessions(spark, create_scratch_folder(spark, "feed-sessions"))
    _replay_feed(job, data_dir)
    return job.sessions.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed freshness and data quality metrics per symbol and arrival hour."""
    job = FeedHealth(spark, create_scratch_folder(spark, "feed-health"))
    _replay_feed(job, data_dir)
    return job.health.read()
