"""Window operations on series that are too large for one task.

A window partitioned by symbol alone would send a symbol's entire history to a single task. Instead,
each series is split into *blocks*, time ranges with a bounded row count, and every window is
partitioned by symbol and block. A block receives the data it needs from earlier blocks in one of
two compact forms:

* *lookback rows*: copies of the rows just before it, for fixed-length frames and lags;
* *carry values*: one aggregate row per block, for running totals and row numbers.

Only these are ever partitioned by series alone, and their number is bounded by the series' time span.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestore.functions.times import MINUTE
from candlestore.operators.frames import (
    with_columns,
    fits_broadcast,
    union_by_name,
    summarize,
)
from candlestore.workspace import checkpoint, materialize

BLOCK = "_block"
IS_CONTEXT = "_is_context"
KEY_HASH = "_key_hash"
# Two weeks of minute bars, so the lookback rows for a 200-bar frame add about 1% overhead.
BLOCK_STEPS = 20_160

UP_TO_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
WHOLE = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over_clause(
    partition_cols: Iterable[str], order: Iterable[str], frame: str = ""
) -> str:
    """Build the SQL `OVER` clause for a window."""
    columns = ", ".join(partition_cols)
    return f"OVER ({f'PARTITION BY {columns} ' if columns else ''}ORDER BY {', '.join(order)} {frame})"


@dataclass(frozen=True)
class SeriesSpec:
    """Defines how rows are grouped into series, ordered and split into blocks.

    `keys` are the non-null columns that identify a series; if empty, all rows form a single series.
    `order` lists the expressions that define a unique ascending sort order. `block` is an expression
    for a block ID that is non-decreasing in that order. With `clustered`, each task gets blocks that
    are adjacent in time, so wide results can be written without another shuffle.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    block: str
    clustered: bool = False

    @classmethod
    def by_time(
        cls,
        keys: Iterable[str] = ("symbol",),
        step_seconds: int = MINUTE,
        block_steps: int = BLOCK_STEPS,
    ) -> SeriesSpec:
        """Create a spec ordered by `ts`, for rows spaced roughly `step_seconds` or more apart."""
        return cls(
            tuple(keys),
            ("ts",),
            f"floor(unix_seconds(ts) / {step_seconds * block_steps})",
        )

    @property
    def block_key(self) -> list[str]:
        return [*self.keys, BLOCK]

    @property
    def key_hash(self) -> str:
        return f"xxhash64({', '.join(self.keys) or '0'})"

    def then_by(self, *order: str) -> SeriesSpec:
        """Return a copy with additional sort expressions as tie-breakers."""
        return replace(self, order=(*self.order, *order))

    def for_storing(self) -> SeriesSpec:
        """Return a clustered copy, for windows after `with_lookback_rows` whose results are written to a table."""
        return replace(self, clustered=True)

    def newest_first(self) -> SeriesSpec:
        """Return a copy ordered by `ts` descending, so that lags and lookback rows look ahead in time."""
        return replace(self, order=("-unix_micros(ts)",), block=f"-{self.block}")

    def in_block(self, frame: str = "") -> str:
        """Build the `OVER` clause for a window within one block."""
        return over_clause(
            [*self.block_key, KEY_HASH] if self.clustered else self.block_key,
            self.order,
            frame,
        )

    def across_blocks(self, frame: str = "") -> str:
        """Build the `OVER` clause for a window across a series in a table with one row per block."""
        return over_clause(self.keys, [BLOCK], frame)

    def lag(self, value: str, rows: int = 1) -> str:
        return f"lag({value}, {rows}) {self.in_block()}"


MINUTE_BARS = SeriesSpec.by_time()
# Most raw candles span one minute, but some sources send one every few seconds.
RAW_CANDLES = SeriesSpec.by_time(step_seconds=10)


def with_block_id(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add the block ID column if it is not already present."""
    return df if BLOCK in df.columns else with_columns(df, **{BLOCK: series.block})


def assign_blocks_by_size(
    df: DataFrame, keys: Iterable[str], order: Iterable[str]
) -> tuple[DataFrame, SeriesSpec]:
    """Split series into blocks of at most `BLOCK_STEPS` rows, for data where time ranges do not bound block size.

    The result is materialized because re-evaluating it could sample different range boundaries.
    """
    series = SeriesSpec(tuple(keys), tuple(order), BLOCK)
    sorted_rows = df.repartitionByRange(
        *series.keys, *series.order
    ).sortWithinPartitions(*series.keys, *series.order)
    return (
        materialize(
            with_columns(
                sorted_rows,
                **{BLOCK: f"monotonically_increasing_id() div {BLOCK_STEPS}"},
            )
        ),
        series,
    )


def split_dense_blocks(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Subdivide a series' blocks so that each has at most `BLOCK_STEPS` rows, regardless of row density.

    The new block IDs are still ordered by time and then by key hash, so the clustered spec remains valid.
    """
    keyed_rows = with_columns(df, _stretch=series.block, **{KEY_HASH: series.key_hash})
    block_rows, _ = assign_blocks_by_size(
        keyed_rows, ["_stretch", KEY_HASH, *series.keys], series.order
    )
    return block_rows.drop("_stretch", KEY_HASH)


def _latest_rows_per_partition(
    df: DataFrame, partition_cols: Iterable[str], series: SeriesSpec, rows: int
) -> DataFrame:
    """Return the last `rows` rows of each window partition. Spark also applies this limit before the shuffle."""
    desc_window = over_clause(
        partition_cols, [f"{column} DESC" for column in series.order]
    )
    return with_columns(df, from_end=f"row_number() {desc_window}").filter(
        f"from_end <= {rows}"
    )


def latest_rows_per_series(df: DataFrame, series: SeriesSpec, rows: int) -> DataFrame:
    """Return the last `rows` rows of each series, ranked by `from_end` (1 is the latest)."""
    block_tails = _latest_rows_per_partition(
        with_block_id(df, series), series.block_key, series, rows
    )
    return _latest_rows_per_partition(block_tails, series.keys, series, rows).select(
        *df.columns, "from_end"
    )


def with_lookback_rows(
    df: DataFrame, series: SeriesSpec, rows: int, passthrough_cols: Iterable[str] = ()
) -> DataFrame:
    """Copy the preceding `rows` rows into each block, regardless of gaps in time.

    `series.in_block` windows that stay within this lookback are then exact for the block's original
    rows; call `drop_lookback_rows` afterwards to remove the copies. The bulk of the data is shuffled
    once, by those windows, and is never joined. Columns in `passthrough_cols` are null in the copies.
    """
    block_rows = with_block_id(df, series)
    excluded_cols = {*series.block_key, *passthrough_cols}
    value_cols_sql = ", ".join(
        f"`{name}`" for name in block_rows.columns if name not in excluded_cols
    )
    latest_rows = _latest_rows_per_partition(block_rows, series.block_key, series, rows)
    block_tails = summarize(
        latest_rows,
        series.block_key,
        _tail=f"collect_list(struct(from_end, {value_cols_sql}))",
    )
    # With the block tails concatenated, any tail that overlaps a block's lookback starts within this range.
    indexed_tails = with_columns(
        block_tails,
        _start=f"sum(size(_tail)) {series.across_blocks(UP_TO_CURRENT)} - size(_tail)",
    )
    lookback_window = over_clause(
        series.keys,
        ["_start"],
        f"RANGE BETWEEN {2 * rows - 1} PRECEDING AND 1 PRECEDING",
    )
    candidate_tails = with_columns(
        indexed_tails,
        _tails=f"collect_list(struct(_start + size(_tail) AS _end, _tail)) {lookback_window}",
    )
    lookback_rows = (
        candidate_tails.selectExpr(*series.block_key, "_start", "inline(_tails)")
        .selectExpr(
            *series.block_key,
            "_start - _end AS _between",
            "inline(_tail)",
            f"true AS {IS_CONTEXT}",
        )
        .filter(f"_between + from_end <= {rows}")
        .drop("_between", "from_end")
    )
    return repartition_blocks(
        union_by_name(with_columns(block_rows, **{IS_CONTEXT: "false"}), lookback_rows),
        series,
    )


def repartition_blocks(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Range-partition a clustered series by block and key hash, matching the table's partition layout.

    This is a no-op for unclustered series, where the first window's shuffle co-locates each block's rows.
    """
    if not series.clustered:
        return df
    return with_columns(df, **{KEY_HASH: series.key_hash}).repartitionByRange(
        BLOCK, KEY_HASH
    )


def drop_lookback_rows(df: DataFrame) -> DataFrame:
    """Drop the rows added by `with_lookback_rows`."""
    return df.filter(f"NOT {IS_CONTEXT}").drop(IS_CONTEXT, KEY_HASH)


def with_row_index(
    df: DataFrame, series: SeriesSpec, counted: DataFrame | None = None
) -> DataFrame:
    """Add `row_index`, the zero-based position in the series, and `series_rows`, the series' row count.

    If given, `counted` is used for the row counts. It must hold the same rows in a form that is cheaper to compute.
    """
    block_sizes = summarize(
        with_block_id(df if counted is None else counted, series),
        series.block_key,
        _rows="count(*)",
    )
    block_offsets = block_sizes.selectExpr(
        *series.block_key,
        f"sum(_rows) {series.across_blocks(UP_TO_CURRENT)} - _rows AS _rows_before",
        f"sum(_rows) {series.across_blocks(WHOLE)} AS series_rows",
    )
    indexed_rows = with_columns(
        with_block_id(df, series), row_index=f"row_number() {series.in_block()} - 1"
    )
    return with_columns(
        indexed_rows.join(block_offsets, series.block_key),
        row_index="_rows_before + row_index",
    ).drop("_rows_before")


def _scan(
    df: DataFrame,
    series: SeriesSpec,
    agg_func: str,
    combine_sql: str,
    frame: str,
    values: dict[str, str],
) -> DataFrame:
    """Compute a running aggregate per block and merge it with the aggregate of all earlier blocks using `combine_sql`."""
    block_rows = with_block_id(df, series)
    block_totals = summarize(
        block_rows,
        series.block_key,
        **{name: f"{agg_func}({sql})" for name, sql in values.items()},
    )
    preceding_window = series.across_blocks(BEFORE_CURRENT)
    carry_values = block_totals.selectExpr(
        *series.block_key,
        *(f"{agg_func}({n}) {preceding_window} AS _carry_{n}" for n in values),
    )
    partial_results = with_columns(
        block_rows,
        **{
            name: f"{agg_func}({sql}) {series.in_block(frame)}"
            for name, sql in values.items()
        },
    )
    combine_exprs = {
        name: combine_sql.format(carry=f"_carry_{name}", local=name) for name in values
    }
    return with_columns(
        partial_results.join(carry_values, series.block_key), **combine_exprs
    ).drop(*(f"_carry_{name}" for name in values))


def running_sum(df: DataFrame, series: SeriesSpec, /, **values: str) -> DataFrame:
    """Add the running sum of each expression over the series, including the current row."""
    return _scan(
        df,
        series,
        "sum",
        "coalesce({carry} + {local}, {carry}, {local})",
        UP_TO_CURRENT,
        values,
    )


def running_max(df: DataFrame, series: SeriesSpec, /, **values: str) -> DataFrame:
    """Add the running maximum of each expression over the series, including the current row."""
    return _scan(df, series, "max", "greatest({carry}, {local})", UP_TO_CURRENT, values)


def max_before(df: DataFrame, series: SeriesSpec, /, **values: str) -> DataFrame:
    """Add the maximum of each expression over all preceding rows (null for the first row)."""
    return _scan(
        df, series, "max", "greatest({carry}, {local})", BEFORE_CURRENT, values
    )


def forward_fill(df: DataFrame, series: SeriesSpec, *columns: str) -> DataFrame:
    """Replace nulls in `columns` with the last preceding non-null value in the series."""
    block_rows = with_block_id(df, series)
    sort_key = f"struct({', '.join(series.order)})"
    last_value_exprs = {
        name: f"max_by({name}, {sort_key}) FILTER (WHERE {name} IS NOT NULL)"
        for name in columns
    }
    preceding_window = series.across_blocks(BEFORE_CURRENT)
    carry_values = summarize(
        block_rows, series.block_key, **last_value_exprs
    ).selectExpr(
        *series.block_key,
        *(
            f"last({name}, true) {preceding_window} AS _carry_{name}"
            for name in columns
        ),
    )
    partial_results = with_columns(
        block_rows,
        **{
            name: f"last({name}, true) {series.in_block(UP_TO_CURRENT)}"
            for name in columns
        },
    )
    fill_exprs = {name: f"coalesce({name}, _carry_{name})" for name in columns}
    return with_columns(
        partial_results.join(carry_values, series.block_key), **fill_exprs
    ).drop(*(f"_carry_{name}" for name in columns))


def join_per_series(
    df: DataFrame, per_series: DataFrame, series: SeriesSpec, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per series, without shuffling an entire series to one task.

    The lookup table is broadcast if its row count is small enough. Otherwise its rows are replicated
    for each block of their series and joined on the block key.
    """
    join_keys = list(series.keys)
    lookup = checkpoint(per_series)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_keys, how)
    block_rows = with_block_id(df, series)
    block_lookup = (
        block_rows.select(*series.block_key)
        .distinct()
        .join(lookup.hint("merge"), join_keys)
    )
    joined = block_rows.join(block_lookup.hint("merge"), series.block_key, how)
    return joined if BLOCK in df.columns else joined.drop(BLOCK)
