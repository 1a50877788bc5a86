"""Merging fetched candles into an archive.

Candles are applied in response order, and in reverse order within each response body. A candle inserts
a new epoch, or replaces the current row only if that row is damaged. No sequential replay is needed: the
final row is the first undamaged version of its epoch or, if there is none, the last version. This is an
aggregate, so duplicates are combined before the shuffle no matter how often an epoch was sent.

Archived rows are treated as versions with a null `response_id`, which sorts before every candle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlestore.operators.archive import ARCHIVE_KEY, IS_DAMAGED, flag_damaged
from candlestore.operators.frames import (
    with_columns,
    join_salted,
    union_by_name,
    summarize,
)
from candlestore.operators.series import (
    assign_blocks_by_size,
    with_row_index,
    drop_lookback_rows,
    with_lookback_rows,
)

_CANDLE_ORDER = "struct(response_id, -element_no AS from_back)"


def repair_merge(archived: DataFrame, candles: DataFrame) -> DataFrame:
    """Merge candles into the archive, returning one row per symbol and epoch with the columns of `candles`.

    Four audit columns are added: `checked` counts the candles seen for the epoch,
    `first_candle` is the position of the first, and `was_archived` and `archived_close`
    describe the previously archived row.
    """
    versions = flag_damaged(union_by_name(candles, archived).select(*candles.columns))
    row_struct = f"struct({', '.join(name for name in candles.columns if name not in ARCHIVE_KEY)})"
    merged = summarize(
        versions,
        ARCHIVE_KEY,
        winner=f"coalesce(min_by({row_struct}, {_CANDLE_ORDER}) FILTER (WHERE NOT damaged), max_by({row_struct}, {_CANDLE_ORDER}))",
        checked="count(response_id)",
        first_candle=f"min({_CANDLE_ORDER}) FILTER (WHERE response_id IS NOT NULL)",
        was_archived="bool_or(response_id IS NULL)",
        archived_close="max(close) FILTER (WHERE response_id IS NULL)",
    )
    return merged.select(
        *ARCHIVE_KEY,
        "winner.*",
        "checked",
        "first_candle",
        "was_archived",
        "archived_close",
    )


def applied_candles(merged: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the applied candles: those retained in `merged` and the damaged ones they superseded.

    `is_insert` flags candles that inserted a new epoch, and `is_sole` those that were the only change to theirs.
    """
    retained = with_columns(
        merged.filter("response_id IS NOT NULL"),
        is_sole=f"{_CANDLE_ORDER} = first_candle",
    )
    audit_columns = ["first_candle", "was_archived", "archived_close", "is_sole"]
    multi_change_epochs = retained.filter("NOT is_sole").selectExpr(
        *ARCHIVE_KEY, *audit_columns, f"{_CANDLE_ORDER} AS winner"
    )
    damaged_versions = join_salted(
        candles.filter(IS_DAMAGED), multi_change_epochs, ARCHIVE_KEY, "response_id"
    )
    applied = union_by_name(
        retained, damaged_versions.filter(f"{_CANDLE_ORDER} < winner")
    ).select(*candles.columns, *audit_columns)
    return with_columns(
        applied, is_insert=f"NOT was_archived AND {_CANDLE_ORDER} = first_candle"
    )


def merge_report(
    merged: DataFrame,
    candles: DataFrame,
    symbols: DataFrame,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Report candles checked, rows inserted and updated, the final row count and the latest close per symbol.

    `symbols` lists the symbols to report even if they have no rows. If `merged` covers only part of the
    archives, `totals` provides the row count (`rows`) and latest `unix` and `close` of every archive part.
    """
    combined = union_by_name(
        merged.selectExpr(
            *ARCHIVE_KEY, "close", "checked", f"{int(totals is None)}L AS rows"
        ),
        *([] if totals is None else [totals]),
        applied_candles(merged, candles).select("symbol", "is_insert"),
        symbols.select("symbol"),
    )
    return summarize(
        combined,
        ["symbol"],
        checked="coalesce(sum(checked), 0)",
        inserted="count_if(is_insert)",
        updated="count_if(NOT is_insert)",
        total_rows="coalesce(sum(rows), 0)",
        latest_unix="max(unix)",
        latest_close="max_by(close, unix)",
    )


def run_report(
    merged: DataFrame, candles: DataFrame, runs: DataFrame, responses: DataFrame
) -> DataFrame:
    """Report total and failed requests, candles checked, and rows inserted and updated per updater run."""
    combined = union_by_name(
        responses.selectExpr("run_id", "body IS NULL AS is_failure"),
        candles.selectExpr("run_id", "true AS is_candle"),
        applied_candles(merged, candles).select("run_id", "is_insert"),
    )
    count_exprs = {
        "requests": "count(is_failure)",
        "failed": "count_if(is_failure)",
        "checked": "count(is_candle)",
        "inserted": "count_if(is_insert)",
        "updated": "count_if(NOT is_insert)",
    }
    report = runs.select("run_id", "symbol").join(
        summarize(combined, ["run_id"], **count_exprs), "run_id", "left"
    )
    return report.fillna(0, list(count_exprs))


def change_log(merged: DataFrame, candles: DataFrame) -> DataFrame:
    """Return one row per applied candle, with `change_no`, `action`, `old_close` and `new_close`."""
    applied = applied_candles(merged, candles).select(
        *ARCHIVE_KEY,
        "response_id",
        "element_no",
        "close",
        "archived_close",
        "is_insert",
        "is_sole",
    )
    # Only the few epochs that changed more than once need their changes sorted.
    repeated_changes, series = assign_blocks_by_size(
        with_columns(applied.filter("NOT is_sole"), from_back="-element_no"),
        ARCHIVE_KEY,
        ["response_id", "from_back"],
    )
    with_previous_close = drop_lookback_rows(
        with_columns(
            with_lookback_rows(repeated_changes, series, 1),
            previous_close=series.lag("close"),
        )
    )
    changes = union_by_name(
        with_row_index(with_previous_close, series, counted=repeated_changes),
        with_columns(applied.filter("is_sole"), row_index="0L"),
    )
    return changes.selectExpr(
        *ARCHIVE_KEY,
        "int(row_index + 1) AS change_no",
        "if(is_insert, 'insert', 'replace') AS action",
        "response_id",
        "if(row_index = 0, archived_close, previous_close) AS old_close",
        "close AS new_close",
    )
