"""Streaming jobs that incrementally update one-minute bars and their features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlestore.functions.times import DAY, HOUR, MINUTE, floor_epoch
from candlestore.operators.cleaning import (
    IS_VALID_CANDLE,
    select_feed_versions,
    keep_last,
)
from candlestore.operators.csv_lines import LINE_ORDER, clean_candles
from candlestore.operators.frames import (
    with_columns,
    materialize_lookup,
    union_by_name,
    summarize,
)
from candlestore.operators.resample import resample, resample_latest
from candlestore.operators.series import MINUTE_BARS, with_block_id
from candlestore.plans.refresh import refreshed_after_merge
from candlestore.schema import BAR_KEY, bar_schema, feature_table_schema
from candlestore.sources.block_index import FileIndex
from candlestore.sources.csv_files import describe_scan
from candlestore.sources.store import find_covering_time_ranges
from candlestore.sources.table import Batch, ParquetTable
from candlestore.sources.text_files import tag_lines
from candlestore.streaming.job import StreamJob


def _rebuild_changed_bars(
    versions_table: ParquetTable, incoming_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Rebuild the minute bars affected by newly logged candle versions, using all versions logged so far.

    A lookup with one row per symbol and day, holding a bitmap of affected minutes, filters the log before the shuffle.
    """
    position_exprs = {
        "_day": f"floor(unix_seconds(ts) / {DAY})",
        "_hour": f"tinyint(pmod(unix_seconds(ts), {DAY}) div {HOUR})",
        "_minute": f"shiftleft(1L, int(pmod(unix_seconds(ts), {HOUR}) div {MINUTE}))",
    }
    hourly_bitmaps_df = summarize(
        with_columns(incoming_df, **position_exprs),
        ["symbol", "_day", "_hour"],
        _minutes="bit_or(_minute)",
    )
    daily_bitmaps_df = summarize(
        hourly_bitmaps_df,
        ["symbol", "_day"],
        _touched="map_from_entries(collect_list(struct(_hour, _minutes)))",
    )
    candidates_df = with_columns(
        versions_table.read(find_covering_time_ranges(incoming_df, DAY)),
        **position_exprs,
    ).join(materialize_lookup(daily_bitmaps_df), ["symbol", "_day"])
    affected_df = candidates_df.filter(
        "(try_element_at(_touched, _hour) & _minute) != 0"
    ).drop("_touched", *position_exprs)
    return resample_latest(affected_df, order_by, incoming_df.count())


class CsvBars(StreamJob):
    """Updates `bars` from `read_csv_inbox` and records files with missing required columns in `rejected`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bars = self.table("bars")
        self.rejected = self.table("rejected", key=["file_path"], time_column=None)
        self._versions = self.table("candle_versions")
        self.bars.create(bar_schema())
        self.rejected.create(
            StructType.fromDDL("symbol string, file_path string, missing string")
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        scan = describe_scan(tag_lines(batch_df))
        self.rejected.append(scan.rejected, batch)
        incoming_df = self._versions.append(
            clean_candles(scan.lines, ["line_order"]).drop("line_order"), batch
        )
        self.bars.upsert_rows(
            _rebuild_changed_bars(self._versions, incoming_df, LINE_ORDER), batch
        )


class FeatureUpdater(StreamJob):
    """Merges a candle feed into a feature table, accepting arbitrarily late and out-of-order data.

    Features are correct from each symbol's earliest ingested minute onward. Each batch recomputes only
    the rows needed to maintain that guarantee, and reads only the files that contain them.
    """

    def __init__(self, spark: SparkSession, folder: str, features: ParquetTable):
        super().__init__(spark, folder)
        self.features = features
        self._versions = self.table("candle_versions")
        self._fed = self.table("fed_since", key=["symbol"], time_column=None)
        features.create(feature_table_schema())

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return select_feed_versions(stream_df)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        incoming_df = self._versions.append(
            keep_last(batch_df, BAR_KEY, ["arrival_id"]), batch
        )
        # The saved per-symbol start times are valid only if no other writer has modified the feature table.
        is_state_valid = (
            self._fed.notes().get("table_version") == self.features.version()
        )
        batch_starts_df = summarize(incoming_df, ["symbol"], ts="min(ts)")
        saved_starts_df = (
            self._fed.read() if is_state_valid else batch_starts_df.filter("false")
        )
        if not self.features.has_applied(batch):
            index = FileIndex(self.features, "1min")
            counts_df = union_by_name(
                index.counts(),
                with_block_id(saved_starts_df, MINUTE_BARS).withColumnRenamed(
                    "ts", "sound_from"
                ),
            )
            bars_df = _rebuild_changed_bars(self._versions, incoming_df, ["arrival_id"])
            self.features.upsert_rows(
                refreshed_after_merge(index, bars_df, counts_df), batch, clustered=True
            )
        updated_starts_df = summarize(
            union_by_name(saved_starts_df, batch_starts_df), ["symbol"], ts="min(ts)"
        )
        self._fed.replace(
            updated_starts_df, batch, notes={"table_version": self.features.version()}
        )


class FinalizedBars(StreamJob):
    """Appends each minute bar to `bars` once its deadline has passed, and routes late candles to `late`.

    The feed must arrive in `received_at` order; the maximum value seen so far serves as the clock. A Spark
    watermark would not work here: it would track `ts`, so one future-dated candle would finalize every bar.
    """

    rereads_batch = True

    def __init__(
        self, spark: SparkSession, folder: str, grace_seconds: int = 2 * MINUTE
    ):
        super().__init__(spark, folder)
        self.bars = self.table("bars")
        self.late = self.table(
            "late", key=["received_at", "arrival_id"], time_column="received_at"
        )
        self._waiting = self.table("waiting", time_column=None)
        self._deadline = (
            f"({floor_epoch('unix_seconds(ts)', MINUTE)} + {MINUTE + grace_seconds})"
        )
        self.bars.create(bar_schema())

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        is_on_time = f"unix_seconds(received_at) < {self._deadline}"
        if not self._waiting.has_applied(batch):
            self._admit(
                batch_df, select_feed_versions(batch_df.filter(is_on_time)), batch
            )
        clock = self._waiting.notes()["clock"]
        finalized_df = self._waiting.read().filter(f"{self._deadline} <= {clock}")
        self.bars.append(resample(finalized_df), batch)
        self.late.upsert_rows(
            batch_df.filter(f"{IS_VALID_CANDLE} AND NOT {is_on_time}").distinct(), batch
        )

    def _admit(self, batch_df: DataFrame, candles_df: DataFrame, batch: Batch) -> None:
        """Save the updated clock and buffer all candles whose bars were still open before this batch."""
        previous_clock = self._waiting.notes().get("clock", 0)
        clock = batch_df.selectExpr(
            f"greatest(unix_seconds(max(received_at)), {previous_clock})"
        ).first()[0]
        combined_df = (
            union_by_name(candles_df, self._waiting.read())
            if self._waiting.exists()
            else candles_df
        )
        pending_df = keep_last(
            combined_df.filter(f"{self._deadline} > {previous_clock}"),
            BAR_KEY,
            ["arrival_id"],
        )
        self._waiting.replace(pending_df, batch, notes={"clock": clock})
