"""Set operations on time intervals, implemented as block-wise scans to avoid range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlestore.functions.times import MINUTE, seconds_between
from candlestore.operators.frames import (
    with_columns,
    union_by_name,
    summarize,
    explode_variants,
)
from candlestore.operators.series import (
    BLOCK,
    BLOCK_STEPS,
    UP_TO_CURRENT,
    WHOLE,
    SeriesSpec,
    assign_blocks_by_size,
    max_before,
    over_clause,
    drop_lookback_rows,
    running_sum,
    with_lookback_rows,
)
from candlestore.workspace import checkpoint


def subtract_intervals(
    wanted: DataFrame, covered: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Subtract the `covered` intervals from the `wanted` ones and return the maximal remaining intervals.

    Intervals are half-open, [`range_start`, `range_end`), in epoch seconds. A sweep line over their
    endpoints counts the open intervals of each kind.
    """

    def explode_endpoints(intervals: DataFrame, delta_column: str) -> DataFrame:
        endpoints = [
            {"edge": "range_start", delta_column: 1},
            {"edge": "range_end", delta_column: -1},
        ]
        return explode_variants(
            intervals.filter("range_start < range_end"), keys, endpoints
        )

    series = SeriesSpec(
        tuple(keys), order=("edge",), block=f"floor(edge / {BLOCK_STEPS * MINUTE})"
    )
    deltas = summarize(
        union_by_name(
            explode_endpoints(wanted, "wanted_step"),
            explode_endpoints(covered, "covered_step"),
        ),
        [*keys, "edge"],
        wanted_step="coalesce(sum(wanted_step), 0)",
        covered_step="coalesce(sum(covered_step), 0)",
    )
    open_counts = running_sum(
        deltas, series, wanted="wanted_step", covered="covered_step"
    )
    states = with_columns(
        open_counts,
        opens="wanted > 0 AND covered = 0",
        closes="wanted > wanted_step AND covered = covered_step",
    )
    transitions = checkpoint(
        states.filter("opens != closes").select(*keys, "edge", "closes")
    )
    paired = drop_lookback_rows(
        with_columns(
            with_lookback_rows(transitions, series, 1), range_start=series.lag("edge")
        )
    )
    return paired.filter("closes").selectExpr(*keys, "range_start", "edge AS range_end")


def merge_sessions(intervals: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge intervals (`first_ts`, `last_ts`, `candles`) that overlap or are at most `max_gap_seconds` apart.

    `outage_seconds` is the time since the previous session ended. Each block is sessionized separately;
    only its first and last partial sessions, which may cross a block boundary, are merged per series.
    """
    blocked, series = assign_blocks_by_size(intervals, ["symbol"], ["first_ts"])
    with_previous_end = max_before(blocked, series, reach="last_ts")
    gaps = with_columns(
        with_previous_end, outage_seconds=seconds_between("reach", "first_ts")
    )
    is_session_start = f"int(coalesce(outage_seconds > {max_gap_seconds}, true))"
    sessionized = with_columns(
        gaps, piece=f"sum({is_session_start}) {series.in_block(UP_TO_CURRENT)}"
    )
    sessionized = with_columns(
        sessionized,
        inner_block=f"if(piece IN (0, max(piece) {series.in_block(WHOLE)}), NULL, {BLOCK})",
    )

    aggregates = {
        "first_ts": "min(first_ts)",
        "last_ts": "max(last_ts)",
        "candles": "sum(candles)",
        "outage_seconds": "min_by(outage_seconds, first_ts)",
    }
    partition_keys = [*series.keys, "inner_block"]
    partial_sessions = summarize(
        sessionized, [*partition_keys, BLOCK, "piece"], **aggregates
    )
    with_session_start = with_columns(
        partial_sessions,
        start=f"max(if(piece > 0, first_ts, NULL)) {over_clause(partition_keys, ['first_ts'], UP_TO_CURRENT)}",
    )
    return summarize(with_session_start, [*partition_keys, "start"], **aggregates).drop(
        "inner_block", "start"
    )
