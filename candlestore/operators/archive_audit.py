"""Audit the CSV archive for damaged rows, gaps and mismatches with other sources."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlestore.functions.times import MINUTE, floor_epoch, epoch_to_utc_date
from candlestore.operators.archive import (
    ARCHIVE_KEY,
    IS_DAMAGED,
    IS_MISSING_PRICE,
    IS_MISSING_VOLUME,
    parse_archive_lines,
)
from candlestore.operators.backfill import WINDOW_SECONDS
from candlestore.operators.cleaning import keep_last
from candlestore.operators.frames import with_columns, summarize
from candlestore.operators.series import MINUTE_BARS, join_per_series
from candlestore.schema import AMOUNTS, BAR_KEY, PRICES
from candlestore.workspace import materialize

# Price differences up to this value may be caused by rounding to two decimal places.
ROUNDING_TOLERANCE = "0.0051D"
# Number of bits in a bitmap built by Spark's `bitmap_construct_agg`.
BITMAP_MINUTES = 32_768


def build_damage_report(lines: DataFrame) -> DataFrame:
    """Count rows, superseded lines, damaged rows by type and unflagged zero prices per symbol and UTC day."""
    rows = summarize(
        parse_archive_lines(lines),
        ARCHIVE_KEY,
        lines="count(*)",
        **{name: f"max_by({name}, line_id)" for name in AMOUNTS},
    )
    return summarize(
        with_columns(rows, utc_day=epoch_to_utc_date("unix")),
        ["symbol", "utc_day"],
        row_count="count(*)",
        shadowed="sum(lines - 1)",
        bad_price=f"count_if({IS_MISSING_PRICE})",
        bad_volume=f"count_if({IS_MISSING_VOLUME})",
        damaged=f"count_if({IS_DAMAGED})",
        zero_price=f"count_if(NOT {IS_DAMAGED} AND ({' OR '.join(f'{price} = 0' for price in PRICES)}))",
    )


def find_exchange_mismatches(archived: DataFrame, candles: DataFrame) -> DataFrame:
    """Find undamaged archive rows whose prices differ from the latest exchange version. Updates do not repair these."""
    versions = candles.selectExpr(
        *ARCHIVE_KEY, "response_id", "-element_no AS from_back", *PRICES
    )
    latest = keep_last(versions, ARCHIVE_KEY, ["response_id", "from_back"])
    exchange = latest.withColumnsRenamed(
        {price: f"exchange_{price}" for price in PRICES}
    )
    differences = ", ".join(f"abs({price} - exchange_{price})" for price in PRICES)
    joined = archived.filter(f"NOT {IS_DAMAGED}").join(exchange, list(ARCHIVE_KEY))
    return joined.selectExpr(
        *ARCHIVE_KEY,
        "response_id",
        "close AS archive_close",
        "exchange_close",
        f"greatest({differences}) AS max_difference",
    ).filter(f"max_difference > {ROUNDING_TOLERANCE}")


def reconcile_with_bars(archived: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the minutes in each archive's time range that are missing from one side or have mismatched closes."""
    with_ts = with_columns(
        archived, ts=f"timestamp_seconds({floor_epoch('unix', MINUTE)})"
    )
    minutes = materialize(
        summarize(with_ts, BAR_KEY, archive_close="max_by(close, unix)")
    )
    time_ranges = summarize(minutes, ["symbol"], first_ts="min(ts)", last_ts="max(ts)")
    bars_in_range = join_per_series(bars, time_ranges, MINUTE_BARS).filter(
        "ts BETWEEN first_ts AND last_ts"
    )
    stored = bars_in_range.selectExpr(
        *BAR_KEY, "close AS stored_close", "true AS is_stored"
    )
    joined = with_columns(minutes, is_archived="true").join(
        stored, list(BAR_KEY), "full_outer"
    )
    status = f"""CASE
        WHEN is_stored IS NULL THEN 'only_archive'
        WHEN is_archived IS NULL THEN 'only_stored'
        WHEN (archive_close IS NULL) != (stored_close IS NULL)
            OR abs(archive_close - stored_close) > {ROUNDING_TOLERANCE} THEN 'close_differs'
    END AS status"""
    return joined.selectExpr(*BAR_KEY, status, "archive_close", "stored_close").filter(
        "status IS NOT NULL"
    )


def _plan_symbol_windows(bitmaps: pa.Table) -> pa.Table:
    """Scan one symbol's bitmaps of valid minutes and start a request window at each gap not yet covered."""
    pages = dict(zip(bitmaps["page"].to_pylist(), bitmaps["healthy"]))
    cursor = int(bitmaps["first_minute"].to_numpy().min())
    last_minute = int(bitmaps["last_minute"].to_numpy().max())

    def find_missing_minutes(page: int) -> np.ndarray:
        bitmap = pages[page].as_py() if page in pages else bytes(BITMAP_MINUTES // 8)
        unset_bits = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little") == 0
        )
        return (
            page * BITMAP_MINUTES
            + unset_bits[unset_bits <= last_minute - page * BITMAP_MINUTES]
        )

    windows = []
    for page in range(cursor // BITMAP_MINUTES, last_minute // BITMAP_MINUTES + 1):
        # A window that starts on this page may extend into the next.
        missing_in_page = find_missing_minutes(page)
        missing = np.concatenate([missing_in_page, find_missing_minutes(page + 1)])
        while (start := np.searchsorted(missing, cursor)) < len(missing_in_page):
            cursor = missing[start] + WINDOW_SECONDS // MINUTE + 1
            end = np.searchsorted(missing, cursor)
            windows.append(
                (missing[start] * MINUTE, missing[end - 1] * MINUTE, end - start)
            )
    columns = np.array(windows, dtype=np.int64).reshape(-1, 3).T
    symbols = pa.repeat(bitmaps["symbol"][0], len(windows))
    return pa.table(
        [symbols, *columns],
        names=["symbol", "window_start", "window_end", "wanted_minutes"],
    )


def plan_refetch(archived: DataFrame) -> DataFrame:
    """Return the fewest request windows that cover every missing or damaged minute of each archive.

    Each window's start depends on the previous window, so the scan is sequential per symbol. It runs on
    bitmaps rather than rows: twenty years of minutes take 1.3 MB, and ten-digit epochs cap the size at 21 MB.
    Only two pages are unpacked at a time.
    """
    minute = f"(unix div {MINUTE})"
    healthy_bit = f"if(unix % {MINUTE} = 0 AND NOT {IS_DAMAGED}, {minute} % {BITMAP_MINUTES}, NULL)"
    bitmaps = summarize(
        with_columns(
            archived, page=f"{minute} div {BITMAP_MINUTES}", healthy_bit=healthy_bit
        ),
        ["symbol", "page"],
        healthy="bitmap_construct_agg(healthy_bit)",
        first_minute=f"(min(unix) + {MINUTE - 1}) div {MINUTE}",
        last_minute=f"max(unix) div {MINUTE}",
    )
    return bitmaps.groupBy("symbol").applyInArrow(
        _plan_symbol_windows,
        "symbol string, window_start bigint, window_end bigint, wanted_minutes bigint",
    )
