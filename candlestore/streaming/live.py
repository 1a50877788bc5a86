"""Append-only streaming jobs that emit results as candles arrive and never update them.

Input must be ordered by `arrival_id`. A candle is accepted if it is valid, its event time is not
after its arrival time, and it is newer than all previously accepted candles for its symbol. Rolling
history is stored in a table instead of per-key state and is split into bounded-size blocks, so a
burst for one symbol is distributed across many tasks even if its candles are microseconds apart.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlestore.operators.cleaning import keep_first, filter_valid_candles
from candlestore.operators.features import add_period_features, required_history_rows
from candlestore.operators.frames import with_columns, union_by_name
from candlestore.operators.rolling import add_rolling_means
from candlestore.operators.series import (
    BLOCK,
    MINUTE_BARS,
    with_block_id,
    join_per_series,
    latest_rows_per_series,
    max_before,
    drop_lookback_rows,
    split_dense_blocks,
    with_lookback_rows,
)
from candlestore.schema import BAR_KEY, PERIODS, period_features
from candlestore.sources.table import Batch
from candlestore.streaming.job import StreamJob

_OUTPUT_SERIES = MINUTE_BARS.for_storing()


def accept_in_order(candles: DataFrame) -> DataFrame:
    """Deduplicate candles by earliest arrival, assign block IDs and drop out-of-order arrivals."""
    deduplicated = split_dense_blocks(
        keep_first(candles, BAR_KEY, ["arrival_id"]), MINUTE_BARS
    )
    negated_block = {BLOCK: f"-{BLOCK}"}
    with_later_arrival = max_before(
        with_columns(deduplicated, **negated_block),
        MINUTE_BARS.newest_first(),
        rival="-arrival_id",
    )
    return with_columns(
        with_later_arrival.filter("coalesce(arrival_id <= -rival, true)"),
        **negated_block,
    ).select(*deduplicated.columns)


class _LiveJob(StreamJob):
    def __init__(
        self, spark: SparkSession, base_path: str, history_rows: int, columns: str
    ):
        super().__init__(spark, base_path)
        self.output = self.table("output")
        self._recent = self.table("recent", time_column=None)
        self._history_rows = history_rows
        self.output.create(
            StructType.fromDDL(
                f"symbol string, ts timestamp, arrival_id bigint, {columns}"
            )
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_valid_candles(stream)
            .filter("ts <= received_at")
            .select(*BAR_KEY, "arrival_id", "close", "usd_volume")
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        candles = with_columns(batch_df, is_new="true")
        if self._recent.exists():
            # History rows written without block IDs have a null block when read back.
            recent = with_block_id(self._recent.read(), MINUTE_BARS).fillna({BLOCK: 0})
            active_history = join_per_series(
                recent, batch_df.select("symbol").distinct(), MINUTE_BARS, "left_semi"
            )
            history = latest_rows_per_series(
                active_history, MINUTE_BARS, self._history_rows
            ).drop("from_end", BLOCK)
            # Give history rows the lowest arrival ID so redelivered duplicates are not treated as new.
            candles = union_by_name(
                candles,
                with_columns(history, is_new="false", arrival_id=f"{-(2**63 - 1)}L"),
            )
        accepted = self._recent.replace_symbols(accept_in_order(candles), batch)
        self.output.append(self.emit(accepted), batch, clustered=True)

    @abstractmethod
    def emit(self, accepted: DataFrame) -> DataFrame:
        """Return output rows for candles flagged `is_new`, using the other rows as lookback history."""


class RollingFeatures(_LiveJob):
    """Appends the period features of every accepted candle to `output`."""

    def __init__(
        self, spark: SparkSession, base_path: str, periods: Sequence[int] = PERIODS
    ):
        columns = ", ".join(
            f"{name} double" for name in ("close", *period_features(periods))
        )
        super().__init__(spark, base_path, required_history_rows(periods), columns)
        self._periods = periods

    def emit(self, accepted: DataFrame) -> DataFrame:
        features = add_period_features(accepted, self._periods, _OUTPUT_SERIES)
        return features.filter("is_new").drop("is_new", "usd_volume", BLOCK)


class CrossoverAlerts(_LiveJob):
    """Appends an alert to `output` whenever the fast and slow moving averages of accepted closes cross."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        fast_period: int = 50,
        slow_period: int = 200,
    ):
        super().__init__(
            spark,
            base_path,
            max(fast_period, slow_period),
            f"direction string, ma_{fast_period} double, ma_{slow_period} double",
        )
        self._periods = (fast_period, slow_period)

    def emit(self, accepted: DataFrame) -> DataFrame:
        fast_col, slow_col = (f"ma_{period}" for period in self._periods)
        with_lookback = with_lookback_rows(accepted, _OUTPUT_SERIES, self._history_rows)
        means = add_rolling_means(
            with_lookback, _OUTPUT_SERIES, self._periods, ma="close"
        )
        states = with_columns(
            means, above=f"{fast_col} - {slow_col} > 1e-9 * abs({slow_col})"
        )
        with_previous_state = drop_lookback_rows(
            with_columns(states, was_above=_OUTPUT_SERIES.lag("above"))
        )
        crossovers = with_previous_state.filter("is_new AND above != was_above")
        return crossovers.selectExpr(
            *BAR_KEY,
            "arrival_id",
            "if(above, 'up', 'down') AS direction",
            fast_col,
            slow_col,
        )
