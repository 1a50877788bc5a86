"""Point-in-time moving averages as of each candle's first arrival, to expose look-ahead bias from late data.

A candle's window frame holds the latest candles, up to its own timestamp, that had already arrived.
Each block finds them by replaying its candles in arrival order. Incomplete frames are filled by
querying only the earlier blocks that had candles available at that point. Revisions are excluded
from the replay and looked up afterwards, so a frequently revised candle does not skew block sizes.
"""

from __future__ import annotations

from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlestore.operators.cleaning import IS_VALID_CANDLE
from candlestore.operators.features import add_moving_averages
from candlestore.operators.frames import (
    with_columns,
    join_salted,
    union_by_name,
    summarize,
)
from candlestore.operators.series import (
    BEFORE_CURRENT,
    BLOCK,
    MINUTE_BARS,
    assign_blocks_by_size,
    forward_fill,
)
from candlestore.schema import ARROW_TIME, BAR_KEY
from candlestore.workspace import materialize

_FRAME_KEY = (*BAR_KEY, "first_arrival_id")


def _replay_block(questions: pa.Table, candles: pa.Table) -> pa.Table:
    """For each lookup in `questions`, find the block's latest `wanted` candles as of its `first_arrival_id`.

    Closes that were already final are summed; timestamps of candles revised later are returned in `revised`.
    """
    candles = candles.sort_by("ts")
    timestamps = candles["ts"].cast(pa.int64()).to_numpy()
    first_arrival_ids = candles["first_arrival_id"].to_numpy()
    as_of_ids = questions["first_arrival_id"].to_numpy()
    requested_counts = questions["wanted"].to_pylist()
    max_positions = (
        np.searchsorted(
            timestamps, questions["ts"].cast(pa.int64()).to_numpy(), side="right"
        )
        - 1
    ).tolist()
    arrival_order = np.argsort(first_arrival_ids)
    arrived_counts = np.searchsorted(
        first_arrival_ids[arrival_order], as_of_ids, side="right"
    ).tolist()

    frames = np.full((len(as_of_ids), max(requested_counts, default=0)), -1)
    arrived_positions: list[int] = []
    for index in np.argsort(as_of_ids).tolist():
        for position in arrival_order[
            len(arrived_positions) : arrived_counts[index]
        ].tolist():
            insort(arrived_positions, position)
        end = bisect_right(arrived_positions, max_positions[index])
        frame = arrived_positions[max(0, end - requested_counts[index]) : end]
        frames[index, : len(frame)] = frame

    found_mask = frames >= 0
    revised_mask = found_mask & (
        candles["last_arrival_id"].to_numpy()[frames] > as_of_ids[:, None]
    )
    result_columns = {
        "ts": questions["ts"].cast(ARROW_TIME),
        "found": found_mask.sum(axis=1),
        "total": np.where(
            found_mask & ~revised_mask, candles["close"].to_numpy()[frames], 0.0
        ).sum(axis=1),
        "revised": pa.ListArray.from_arrays(
            np.append(0, revised_mask.sum(axis=1).cumsum()),
            timestamps[frames[revised_mask]],
        ),
    }
    return pa.table(
        {name: questions[name] for name in (*_FRAME_KEY, BLOCK)} | result_columns
    )


def _run_block_lookups(questions: DataFrame, candles: DataFrame) -> DataFrame:
    key = MINUTE_BARS.block_key
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    cogrouped = (
        questions.toDF(*questions.columns)
        .groupBy(*key)
        .cogroup(candles.toDF(*candles.columns).groupBy(*key))
    )
    return cogrouped.applyInArrow(
        _replay_block,
        f"symbol string, ts timestamp, first_arrival_id bigint, {BLOCK} bigint, "
        "found bigint, total double, revised array<bigint>",
    )


def _plan_earlier_block_lookups(
    lookup_results: DataFrame, candles: DataFrame, period: int
) -> DataFrame:
    """For each incomplete frame, determine which earlier blocks to query and how many candles to fetch from each."""
    series = MINUTE_BARS
    earliest_arrivals_expr = (
        f"slice(array_sort(collect_list(first_arrival_id)), 1, {period})"
    )
    blocks = summarize(candles, series.block_key, openers=earliest_arrivals_expr)
    earlier_blocks_expr = f"reverse(collect_list(struct({BLOCK}, openers)) {series.across_blocks(BEFORE_CURRENT)})"
    # If an earlier block held a full frame before this block's first arrival, all blocks before it can be pruned.
    min_block_expr = f"array_max(transform(past, b -> if(get(b.openers, {period - 1}) < openers[0], b.{BLOCK}, NULL)))"
    candidate_blocks = with_columns(
        with_columns(blocks, past=earlier_blocks_expr), floor=min_block_expr
    ).selectExpr(
        *series.block_key,
        f"filter(past, b -> coalesce(b.{BLOCK} >= floor, true)) AS past",
    )
    fetch_count_expr = (
        "least(plan.missing, size(filter(b.openers, id -> id <= first_arrival_id)))"
    )
    plan_expr = f"""aggregate(
        past,
        struct({period} - found AS missing, cast(array() AS array<struct<{BLOCK}: bigint, wanted: bigint>>) AS asks),
        (plan, b) -> if(
            {fetch_count_expr} = 0,
            plan,
            struct(
                plan.missing - {fetch_count_expr} AS missing,
                array_append(plan.asks, struct(b.{BLOCK}, {fetch_count_expr} AS wanted)) AS asks
            )
        )
    )"""
    incomplete_frames = lookup_results.filter(f"found < {period}").join(
        candidate_blocks, series.block_key
    )
    return incomplete_frames.selectExpr(*_FRAME_KEY, f"inline({plan_expr}.asks)")


def _closes_before_revision(
    lookup_results: DataFrame, candles: DataFrame, versions: DataFrame
) -> DataFrame:
    """For each frame, return the point-in-time closes of its candles that were revised later, as `total`."""
    exploded = lookup_results.selectExpr(
        *_FRAME_KEY, "first_arrival_id AS arrival_id", "explode(revised) AS candle"
    )
    revised_keys = candles.filter("first_arrival_id < last_arrival_id").select(*BAR_KEY)
    history = join_salted(
        versions.select(*BAR_KEY, "arrival_id", "close").distinct(),
        revised_keys,
        BAR_KEY,
        "arrival_id",
    )
    revisions = history.selectExpr(
        "symbol", "unix_micros(ts) AS candle", "arrival_id", "close AS total"
    )
    timeline = union_by_name(with_columns(exploded, is_frame="true"), revisions)
    rows, series = assign_blocks_by_size(
        timeline, ["symbol", "candle"], ["arrival_id", "is_frame"]
    )
    return (
        forward_fill(rows, series, "total")
        .filter("is_frame")
        .select(*_FRAME_KEY, "total")
    )


def averages_as_known(feed: DataFrame, period: int = 13) -> DataFrame:
    """Compute each candle's moving average both as of its first arrival and after all arrivals."""
    versions = feed.filter(IS_VALID_CANDLE)
    deduplicated = summarize(
        versions,
        BAR_KEY,
        first_arrival_id="min(arrival_id)",
        last_arrival_id="max(arrival_id)",
        close="max_by(close, arrival_id)",
    )
    # Raw timestamps can be microseconds apart, so bound blocks by row count rather than by time range.
    candles, _ = assign_blocks_by_size(deduplicated, ["symbol"], ["ts"])
    in_block_results = materialize(
        _run_block_lookups(
            candles.selectExpr(*_FRAME_KEY, BLOCK, f"{period}L AS wanted"), candles
        )
    )
    lookup_results = union_by_name(
        in_block_results,
        materialize(
            _run_block_lookups(
                _plan_earlier_block_lookups(in_block_results, candles, period), candles
            )
        ),
    )
    final_averages = add_moving_averages(candles, [period]).selectExpr(
        *_FRAME_KEY, f"ma_{period} AS final"
    )
    return summarize(
        union_by_name(
            lookup_results.drop("revised"),
            _closes_before_revision(lookup_results, candles, versions),
            final_averages,
        ),
        _FRAME_KEY,
        **{
            f"known_ma_{period}": "sum(total) / sum(found)",
            f"final_ma_{period}": "max(final)",
        },
    )
