"""Stage the raw tables as job inputs: CSV files, archive folders and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestore.operators.cleaning import clean_feed
from candlestore.operators.resample import resample
from candlestore.schema import feature_table_schema
from candlestore.sources.archive_folder import ArchiveFolder
from candlestore.sources.csv_files import write_landing_folder
from candlestore.sources.dataset import load_table
from candlestore.sources.table import ParquetTable
from candlestore.workspace import create_scratch_folder


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "stored_bars")


def candle_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "candle_feed")


def load_feed_bars(
    spark: SparkSession, data_dir: str, frequency: str = "1min"
) -> DataFrame:
    return resample(clean_feed(candle_feed(spark, data_dir)), frequency)


def stage_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Write `csv_lines` as CSV files in a scratch landing folder and return its path."""
    folder = f"{create_scratch_folder(spark, 'landing')}/files"
    write_landing_folder(load_table(spark, data_dir, "csv_lines"), folder)
    return folder


def new_archive(spark: SparkSession) -> ArchiveFolder:
    return ArchiveFolder(spark, create_scratch_folder(spark, "archive"))


def stage_archive(spark: SparkSession, data_dir: str) -> ArchiveFolder:
    """Create a scratch archive folder populated from `archive_lines`."""
    archive = new_archive(spark)
    archive.restore_lines(load_table(spark, data_dir, "archive_lines"))
    return archive


def new_table(spark: SparkSession) -> ParquetTable:
    return ParquetTable(spark, create_scratch_folder(spark, "table"))


def stage_feature_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Load `stored_bars` into a new table with the full feature schema. Missing features are null."""
    table = new_table(spark)
    table.create(feature_table_schema())
    table.replace(stored_bars(spark, data_dir))
    return table
