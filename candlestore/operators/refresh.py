"""Incremental refresh: selecting and recomputing the stale rows of a feature table.

An exact refresh reads the earlier rows that a feature depends on but does not write them, so its
values match a full recomputation. Lightweight block statistics, one row per symbol and block,
identify the blocks that contain those rows; all other blocks are never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlestore.functions.times import shift_time
from candlestore.operators.features import (
    add_features,
    add_features_in_blocks,
    required_history_rows,
)
from candlestore.operators.frames import (
    broadcast_if_small,
    with_columns,
    union_by_name,
    summarize,
)
from candlestore.operators.series import (
    BEFORE_CURRENT,
    BLOCK,
    UP_TO_CURRENT,
    WHOLE,
    SeriesSpec,
    with_block_id,
    latest_rows_per_series,
    over_clause,
    with_lookback_rows,
)
from candlestore.workspace import checkpoint

# Number of equal parts per block, limited so that their bitmask fits in a bigint.
PARTS_PER_BLOCK = 63


def compute_block_stats(
    df: DataFrame, series: SeriesSpec, **aggregates: str
) -> DataFrame:
    """Compute the row count (`rows`) and any additional aggregates for each block."""
    return summarize(
        with_block_id(df, series), series.block_key, rows="count(*)", **aggregates
    )


def _select_blocks_with_context(
    block_stats: DataFrame, series: SeriesSpec, rows_before: int, rows_after: int
) -> DataFrame:
    """Select the blocks flagged `is_due`, plus enough adjacent blocks to cover `rows_before` and `rows_after` rows.

    Underestimated row counts are safe: they only cause extra blocks to be selected.
    """
    with_offsets = with_columns(
        block_stats, _end=f"sum(rows) {series.across_blocks(UP_TO_CURRENT)}"
    )
    distances = with_columns(
        with_offsets,
        _since=f"_end - rows - max(if(is_due, _end, NULL)) {series.across_blocks(UP_TO_CURRENT)}",
        _until=f"min(if(is_due, _end - rows, NULL)) {over_clause(series.keys, [f'{BLOCK} DESC'], UP_TO_CURRENT)} - _end",
    )
    return distances.filter(
        f"is_due OR _until < {rows_before} OR _since < {rows_after}"
    )


def select_blocks_before(
    block_stats: DataFrame, timestamps: DataFrame, series: SeriesSpec, rows_before: int
) -> DataFrame:
    """Select the blocks that contain the given timestamps (`ts`) and at least `rows_before` rows before each."""
    requested_blocks = with_columns(
        with_block_id(timestamps, series).select(*series.block_key),
        rows="0L",
        is_due="true",
    )
    flagged = summarize(
        union_by_name(block_stats, requested_blocks),
        series.block_key,
        rows="max(rows)",
        is_due="count(is_due) > 0",
    )
    return (
        _select_blocks_with_context(flagged, series, rows_before, 0)
        .filter("rows > 0")
        .select(*series.block_key)
    )


def select_blocks_from_time(
    block_stats: DataFrame, series: SeriesSpec, lookback_seconds: int
) -> DataFrame:
    """Select the blocks from `refresh_from` onward, or all blocks of a series with no watermark.

    `refresh_from` is the series' watermark (its latest `last_marked`) minus `lookback_seconds`.
    """
    refresh_from_expr = shift_time(
        f"max(last_marked) {series.across_blocks(WHOLE)}", -lookback_seconds
    )
    selected_blocks = with_columns(block_stats, ts=refresh_from_expr).filter(
        f"coalesce({BLOCK} >= {series.block}, true)"
    )
    return selected_blocks.selectExpr(*series.block_key, "ts AS refresh_from")


def select_blocks_from_watermark(
    block_stats: DataFrame, series: SeriesSpec, rows_before: int
) -> DataFrame:
    """Select the blocks needed to refresh from the watermark, or all blocks of a series without one.

    The watermark (`mark`) is the latest `last_marked` in the series' block statistics.
    """
    watermark_expr, running_watermark_expr = (
        f"max(last_marked) {series.across_blocks(frame)}"
        for frame in (WHOLE, UP_TO_CURRENT)
    )
    flagged = with_columns(
        block_stats,
        mark=watermark_expr,
        is_due=f"{watermark_expr} <=> {running_watermark_expr}",
    )
    return _select_blocks_with_context(flagged, series, rows_before, 0).select(
        *series.block_key, "mark"
    )


def compute_features_from_watermark(
    df: DataFrame, series: SeriesSpec, periods: Sequence[int], lookback_rows: int
) -> DataFrame:
    """Compute features starting `lookback_rows` before the watermark (`mark`), or for all rows of a series without one."""
    flagged = with_columns(df, _due="coalesce(ts >= mark, true)").drop("mark")
    history = latest_rows_per_series(
        flagged.filter("NOT _due"),
        series,
        lookback_rows + required_history_rows(periods),
    )
    lookback = checkpoint(
        with_columns(history, _due=f"from_end <= {lookback_rows}").drop("from_end")
    )
    return (
        add_features(union_by_name(flagged.filter("_due"), lookback), periods, series)
        .filter("_due")
        .drop("_due")
    )


def select_blocks_for_changes(
    stored_stats: DataFrame, changes: DataFrame, series: SeriesSpec, context_rows: int
) -> DataFrame:
    """Select the blocks needed to merge changed bars, each with its series' `first_change` and `sound_from`.

    `sound_from` is the timestamp from which a series' stored features are valid. `stored_stats` provides
    it on the block that contains that timestamp. A series without one is refreshed through its last row.
    """
    block_stats = summarize(
        union_by_name(
            stored_stats, compute_block_stats(changes, series, first_change="min(ts)")
        ),
        series.block_key,
        rows="max(rows)",
        first_change="min(first_change)",
        sound_from="min(sound_from)",
    )
    has_seen_change = f"count(first_change) {series.across_blocks(UP_TO_CURRENT)} > 0"
    may_be_stale = f"count(sound_from) {series.across_blocks(BEFORE_CURRENT)} = 0"
    bounds = {
        name: f"min({name}) {series.across_blocks(WHOLE)}"
        for name in ("first_change", "sound_from")
    }
    flagged = with_columns(
        block_stats,
        is_due=f"first_change IS NOT NULL OR {has_seen_change} AND {may_be_stale}",
        **bounds,
    )
    return _select_blocks_with_context(
        flagged, series, context_rows, context_rows
    ).select(*series.block_key, *bounds)


def _part_bit(part_expr: str) -> str:
    return f"shiftleft(1L, int(pmod({part_expr}, {PARTS_PER_BLOCK})))"


def select_parts_for_changes(
    stored: DataFrame,
    changes: DataFrame,
    blocks: DataFrame,
    series: SeriesSpec,
    part_series: SeriesSpec,
    context_rows: int,
) -> DataFrame:
    """Refine the materialized result of `select_blocks_for_changes` with `_parts`, a bitmask of each block's required parts.

    `part_series` is the same series with blocks `PARTS_PER_BLOCK` times smaller. Only the keys of the stored rows are read.
    """
    candidate_rows = (
        with_block_id(stored, series)
        .join(broadcast_if_small(blocks), series.block_key, "left_semi")
        .drop(BLOCK)
    )
    valid_from = blocks.filter("sound_from IS NOT NULL").selectExpr(
        *series.keys, "sound_from", "sound_from AS ts"
    )
    selected_parts = select_blocks_for_changes(
        union_by_name(
            compute_block_stats(candidate_rows, part_series),
            with_block_id(valid_from, part_series),
        ),
        changes,
        part_series,
        context_rows,
    )
    return summarize(
        with_columns(
            selected_parts,
            _part=_part_bit(BLOCK),
            **{BLOCK: f"floor({BLOCK} / {PARTS_PER_BLOCK})"},
        ),
        series.block_key,
        first_change="min(first_change)",
        sound_from="min(sound_from)",
        _parts="bit_or(_part)",
    )


def upsert_parts(
    stored: DataFrame,
    changes: DataFrame,
    selected_parts: DataFrame,
    series: SeriesSpec,
    part_series: SeriesSpec,
) -> DataFrame:
    """Return the rows in the parts from `select_parts_for_changes`, with changes upserted by timestamp and flagged `incoming`."""
    combined = with_block_id(
        union_by_name(stored, with_columns(changes, incoming="true")), series
    ).join(selected_parts, series.block_key)
    selected_rows = combined.filter(
        f"(_parts & {_part_bit(part_series.block)}) != 0"
    ).drop("_parts")
    same_ts_window = over_clause(
        series.block_key, series.order, "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
    )
    return (
        with_columns(selected_rows, _news=f"count(incoming) {same_ts_window}")
        .filter("incoming OR _news = 0")
        .drop("_news")
    )


def compute_features_after_changes(
    df: DataFrame, series: SeriesSpec, periods: Sequence[int]
) -> DataFrame:
    """Compute features for rows that depend on an `incoming` row, and for all rows in [`first_change`, `sound_from`)."""
    history_rows = required_history_rows(periods)
    is_stale = "ts >= first_change AND coalesce(ts < sound_from, true)"
    with_lookback = with_lookback_rows(
        with_columns(df, _due=is_stale).drop("first_change", "sound_from"),
        series,
        history_rows,
    )
    with_change_counts = with_columns(
        with_lookback, _changes=f"count_if(incoming) {series.in_block(UP_TO_CURRENT)}"
    )
    flagged = with_columns(
        with_change_counts,
        _due=f"_due OR _changes > coalesce({series.lag('_changes', history_rows + 1)}, 0)",
    )
    return (
        add_features_in_blocks(flagged.drop("_changes", "incoming"), periods, series)
        .filter("_due")
        .drop("_due", BLOCK)
    )
