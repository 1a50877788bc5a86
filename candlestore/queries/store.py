"""Queries that build, upsert into and refresh the feature table."""

from __future__ import annotations

import uuid
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from candlestore.functions.times import to_epoch_seconds
from candlestore.operators import merge
from candlestore.operators.features import (
    add_features,
    add_moving_averages,
    add_period_features,
)
from candlestore.operators.frames import with_columns, union_by_name
from candlestore.plans import adopt, build, quarantine, refresh
from candlestore.queries.staging import (
    load_feed_bars,
    stage_landing_folder,
    new_table,
    stored_bars,
    stage_feature_table,
)
from candlestore.schema import (
    BAR_FEATURES,
    BAR_KEY,
    BASE_COLUMNS,
    feature_table_schema,
    period_features,
)
from candlestore.sources.instrument_files import InstrumentFiles
from candlestore.sources.jdbc import JdbcTable, embedded_database
from candlestore.sources.store import TimeRange
from candlestore.sources.table import ParquetTable
from candlestore.workspace import materialize, create_scratch_folder

# Start timestamp for queries over recent history.
RECENT_START = "2026-01-01T00:00:00Z"
DAY_LONG_PERIOD = 1_440
JDBC_URL_SETTING = "spark.candlestore.jdbcUrl"

_RECENT_SPANS = [TimeRange(to_epoch_seconds(RECENT_START))]
_TREND_COLUMNS = ("ma_200", "ma_slope_200")
_STORED_COLUMNS = (*BAR_KEY, *BASE_COLUMNS, *_TREND_COLUMNS)


def _csv_input(spark: SparkSession, data_dir: str) -> build.CsvInput:
    return build.CsvInput([stage_landing_folder(spark, data_dir)])


def _add_membership_flag(
    df: DataFrame, lookup_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `lookup_df`."""
    return df.join(
        lookup_df.selectExpr(*BAR_KEY, f"true AS {flag_column}"), list(BAR_KEY), "left"
    ).fillna(False, [flag_column])


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new feature table from the CSV files."""
    table = new_table(spark)
    build.build(spark, _csv_input(spark, data_dir), table)
    return table.read()


def build_into_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV data into the stored table and label each row as kept, replaced or inserted."""
    table = stage_feature_table(spark, data_dir)
    existing_df = table.read()
    loaded_df = build.build(spark, _csv_input(spark, data_dir), table).rows
    action_expr = "CASE WHEN NOT loaded THEN 'kept' WHEN existed THEN 'replaced' ELSE 'inserted' END AS action"
    flagged_df = _add_membership_flag(
        _add_membership_flag(table.read(), loaded_df, "loaded"), existing_df, "existed"
    )
    return flagged_df.selectExpr(
        *BAR_KEY, "close", "usd_volume", *_TREND_COLUMNS, action_expr
    )


def build_then_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files, then refresh so features are continuous across the boundary with stored history."""
    table = stage_feature_table(spark, data_dir)
    refreshed_df = build.build_and_refresh(
        spark, _csv_input(spark, data_dir), table
    ).rows
    return _add_membership_flag(
        table.read().select(*BAR_KEY, "close", *_TREND_COLUMNS),
        refreshed_df,
        "refreshed",
    )


def build_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build in two runs: the first stops after one slice, and the second resumes from the state on disk."""
    source = _csv_input(spark, data_dir)
    path = new_table(spark).path
    for max_slices in (1, None):
        build.ResumableBuild(
            source, ParquetTable(spark, path), "initial-load", slices=2
        ).run(max_slices)
    return (
        ParquetTable(spark, path)
        .read()
        .select(*BAR_KEY, "close", "usd_volume", "ma_200")
    )


def refresh_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the period features from the start of 2026, with no lookback."""
    table = stage_feature_table(spark, data_dir)
    refresh.refresh_since(table, RECENT_START)
    return table.read(_RECENT_SPANS).select(*BAR_KEY, "close", *period_features())


def refresh_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each symbol's most recent rows, producing the same values as a full recomputation."""
    table = stage_feature_table(spark, data_dir)
    refresh.refresh_recent(table)
    return table.read_last_sent().select(*BAR_KEY, *BAR_FEATURES, *period_features())


def refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the period features from 400 minutes before each symbol's watermark, ignoring older rows."""
    table = stage_feature_table(spark, data_dir)
    refresh.refresh_truncated(table)
    return table.read_last_sent().select(*BAR_KEY, *period_features())


def late_corrections_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and late-arriving feed bars, and recompute features only for the affected rows."""
    bars_df = materialize(load_feed_bars(spark, data_dir))
    affected_df = refresh.merge_and_refresh(
        stage_feature_table(spark, data_dir), bars_df, only_affected=True
    ).rows
    return _add_membership_flag(affected_df, bars_df, "incoming").select(
        *BAR_KEY, "incoming", "close", *_TREND_COLUMNS, "ma_slope_of_slope_200"
    )


def add_feature_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add feature columns for a one-day period to the stored table and backfill the full history."""
    table = stage_feature_table(spark, data_dir)
    refresh.add_periods(table, [DAY_LONG_PERIOD])
    return table.read().select(
        *BAR_KEY, "close", "ma_200", *period_features([DAY_LONG_PERIOD])
    )


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's minute bars into the stored table as whole rows, deferring their features to a refresh."""
    table = stage_feature_table(spark, data_dir)
    refresh.merge_bars(table, load_feed_bars(spark, data_dir))
    return table.read().select(*_STORED_COLUMNS)


def upsert_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two feature columns computed from the feed into the stored table, leaving base columns unchanged."""
    table = stage_feature_table(spark, data_dir)
    table.upsert_columns(
        add_moving_averages(load_feed_bars(spark, data_dir), [200]).select(
            *BAR_KEY, *_TREND_COLUMNS
        )
    )
    return table.read().select(*_STORED_COLUMNS)


def quarantine_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move bars that deviate sharply from recent closes to a quarantine table, and recompute features without them."""
    table = stage_feature_table(spark, data_dir)
    quarantine_table = new_table(spark)
    quarantine.quarantine_spikes(table, quarantine_table)
    flagged_df = union_by_name(
        with_columns(table.read(), spike="false"),
        with_columns(quarantine_table.read(), spike="true"),
    )
    return flagged_df.select(*BAR_KEY, "close", "median_close", "spike", "ma_200")


def adopt_single_instrument_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh per-symbol table files (keyed only by timestamp) in place and return their union."""
    bars_df = stored_bars(spark, data_dir)
    folder = create_scratch_folder(spark, "instruments")
    columns = (*BAR_KEY, "close", "usd_volume", *_TREND_COLUMNS, "vwap_200")
    symbol_rows = bars_df.select("symbol").distinct().collect()
    paths = {
        symbol: f"{folder}/{index}.parquet"
        for index, (symbol,) in enumerate(symbol_rows)
    }
    if not paths:
        return _add_membership_flag(
            with_columns(bars_df, vwap_200="close").select(*columns),
            bars_df,
            "refreshed",
        )
    InstrumentFiles(spark, paths).write(bars_df)
    result = adopt.adopt_tables(spark, paths)
    return _add_membership_flag(
        result.rows.select(*columns), result.refreshed, "refreshed"
    )


def sql_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a JDBC table, upsert the feed's bars and read back the rows from 2026 onward.

    Creates a new table in the database at `spark.candlestore.jdbcUrl`, or in an embedded database if that is unset.
    """
    configured_url = spark.conf.get(JDBC_URL_SETTING, None)
    with (
        nullcontext(configured_url) if configured_url else embedded_database(spark)
    ) as url:
        table = JdbcTable(spark, url, f"features_{uuid.uuid4().hex}")
        table.create(feature_table_schema())
        table.upsert_rows(stored_bars(spark, data_dir))
        table.upsert_rows(load_feed_bars(spark, data_dir))
        return materialize(
            table.read(_RECENT_SPANS).select(*BAR_KEY, "close", "usd_volume", "ma_200")
        )


def ensure_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows with the full feature schema. Creating an existing table is a no-op."""
    table = stage_feature_table(spark, data_dir)
    table.create(feature_table_schema())
    return table.read()


def scan_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the refresh inputs from the start of 2026, using partition pruning."""
    recent_df = stage_feature_table(spark, data_dir).read(_RECENT_SPANS)
    return recent_df.select(*BAR_KEY, "close", "vwap", "usd_volume")


def write_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's five-minute bars with all features to a new table."""
    table = new_table(spark)
    table.upsert_rows(add_features(load_feed_bars(spark, data_dir, "5min")))
    return table.read()


def upsert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored table after upserting the feed's bars, without writing."""
    return merge.upsert_rows(
        stored_bars(spark, data_dir), load_feed_bars(spark, data_dir)
    )


def upsert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored table after upserting the period features of the feed's bars, without writing."""
    features_df = add_period_features(load_feed_bars(spark, data_dir)).select(
        *BAR_KEY, *period_features()
    )
    merged_df = merge.upsert_columns(stored_bars(spark, data_dir), features_df)
    return merged_df.select(*BAR_KEY, *BASE_COLUMNS, *period_features())
