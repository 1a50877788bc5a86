"""Plan exchange requests for updater runs (`run_id`, `symbol`, `started_at`, `days_back`)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlestore.functions.text import json_array_size
from candlestore.functions.times import DAY, MINUTE, floor_epoch, format_iso_timestamp
from candlestore.operators.frames import with_columns, with_columns_once
from candlestore.operators.intervals import subtract_intervals

# The exchange serves at most 300 one-minute candles per request.
WINDOW_SECONDS = 300 * MINUTE
DEFAULT_DAYS_BACK = 3
REQUEST_KEY = ("run_id", "window_start")


def compute_trailing_ranges(runs: DataFrame) -> DataFrame:
    """Compute each run's range in epoch seconds: at least one day, ending at the start of the last complete minute."""
    with_range_end = with_columns(
        runs, range_end=f"{floor_epoch('unix_seconds(started_at)', MINUTE)} - {MINUTE}"
    )
    days = f"greatest(coalesce(days_back, {DEFAULT_DAYS_BACK}), 1)"
    return with_range_end.selectExpr(
        "run_id", "symbol", f"range_end - {days} * {DAY}L AS range_start", "range_end"
    )


def split_into_windows(ranges: DataFrame) -> DataFrame:
    """Split non-empty ranges into request windows aligned to the range start. Adjacent windows share an endpoint."""
    starts = f"posexplode(sequence(range_start, range_end - 1, {WINDOW_SECONDS})) AS (window_no, window_start)"
    return with_columns(
        ranges.selectExpr("*", starts),
        window_no="window_no + 1",
        window_end=f"least(window_start + {WINDOW_SECONDS}, range_end)",
    ).drop("range_start", "range_end")


def plan_windows(runs: DataFrame) -> DataFrame:
    """Return one row per run and request, with window bounds as epoch seconds and ISO strings."""
    return split_into_windows(compute_trailing_ranges(runs)).selectExpr(
        "run_id",
        "window_no",
        "symbol",
        "window_start",
        "window_end",
        f"{format_iso_timestamp('window_start')} AS start_iso",
        f"{format_iso_timestamp('window_end')} AS end_iso",
    )


def classify_window_outcomes(windows: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each planned request as `unanswered`, `failed`, `unusable`, `empty` or `ok`."""
    with_counts = with_columns_once(responses, elements=json_array_size("body"))
    status = """CASE
        WHEN body IS NULL THEN 'failed'
        WHEN elements IS NULL THEN 'unusable'
        WHEN elements = 0 THEN 'empty'
        ELSE 'ok'
    END AS status"""
    outcomes = with_counts.selectExpr(
        *REQUEST_KEY, status, "bigint(elements) AS elements", "error_text"
    )
    planned = windows.select(*REQUEST_KEY, "window_end", "symbol")
    return planned.join(outcomes, list(REQUEST_KEY), "left").fillna(
        {"status": "unanswered", "elements": 0}
    )


def find_unanswered_windows(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return request windows for the parts of the runs' ranges not covered by a complete JSON array response."""
    covered = responses.filter(f"{json_array_size('body')} IS NOT NULL").selectExpr(
        "symbol", "window_start AS range_start", "window_end AS range_end"
    )
    remaining = subtract_intervals(compute_trailing_ranges(runs), covered, ["symbol"])
    return split_into_windows(remaining).select("symbol", "window_start", "window_end")
