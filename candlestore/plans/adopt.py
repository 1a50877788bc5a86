"""Adopt existing single-instrument feature tables and refresh them in place."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from candlestore.operators.cleaning import null_non_finite
from candlestore.operators.features import add_period_features
from candlestore.operators.frames import with_columns, union_by_name, summarize
from candlestore.operators.quality import DEFAULT_LOOKBACK, compute_watermarks
from candlestore.operators.series import MINUTE_BARS, join_per_series
from candlestore.plans.refresh import refresh_truncated
from candlestore.plans.results import Adoption
from candlestore.schema import BAR_KEY, periods_of
from candlestore.sources.instrument_files import InstrumentFiles
from candlestore.sources.jdbc import JdbcTable
from candlestore.sources.whole_files import create_numbered_files_df
from candlestore.workspace import materialize


def adopt_tables(
    spark: SparkSession,
    tables: Mapping[str, str | JdbcTable],
    lookback_minutes: int = DEFAULT_LOOKBACK,
) -> Adoption:
    """Refresh each symbol's table like `refresh_truncated`, preserving its key, column names and types.

    Each table is either a Parquet file path or a `JdbcTable` opened with its symbol. Files that share a layout are
    refreshed in a single job. Each table is updated atomically.
    """
    if not tables:
        raise ValueError("there is no table to adopt")
    jdbc_tables = [table for table in tables.values() if isinstance(table, JdbcTable)]
    file_groups = InstrumentFiles.by_layout(
        spark,
        {symbol: path for symbol, path in tables.items() if isinstance(path, str)},
    )
    refreshed_keys = union_by_name(
        *(
            refresh_truncated(table, lookback_minutes).rows.select(*BAR_KEY)
            for table in jdbc_tables
        ),
        *(_refresh_files(files, lookback_minutes) for files in file_groups),
    )
    report_input = union_by_name(
        refreshed_keys, create_numbered_files_df(spark, symbol=list(tables))
    )
    rows = union_by_name(*(source.read() for source in (*jdbc_tables, *file_groups)))
    return Adoption(
        rows,
        refreshed_keys,
        summarize(report_input, ["symbol"], refreshed_rows="count(ts)"),
    )


def _refresh_files(files: InstrumentFiles, lookback_minutes: int) -> DataFrame:
    """Refresh the files and return the refreshed keys. All rows are materialized before any file is overwritten."""
    stored = files.read()
    periods = periods_of(stored.columns)
    with_watermarks = join_per_series(
        stored,
        compute_watermarks(stored, lookback_minutes, f"ma_{max(periods)}"),
        MINUTE_BARS,
    )
    flagged = with_columns(
        with_watermarks, _due="coalesce(ts >= refresh_from, true)"
    ).select(*stored.columns, "_due")
    recomputed = null_non_finite(
        add_period_features(flagged.filter("_due"), periods, fallback="vwap")
    )
    result = materialize(union_by_name(flagged.filter("NOT _due"), recomputed))
    files.write(result.drop("_due"))
    return result.filter("_due").select(*BAR_KEY)
