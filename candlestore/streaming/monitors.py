"""Streaming jobs that monitor a candle feed. Rows may arrive out of order or be duplicated.

Arbitrarily late data is accepted, so deduplication state can never expire. It is stored in time-partitioned tables
rather than in streaming state, and each micro-batch reads only the days it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlestore.functions.numbers import finite_or_null
from candlestore.functions.times import DAY, HOUR, MINUTE, floor_time, seconds_between
from candlestore.operators.cleaning import IS_VALID_CANDLE
from candlestore.operators.frames import with_columns, union_by_name, summarize
from candlestore.operators.intervals import merge_sessions
from candlestore.operators.series import RAW_CANDLES, join_per_series
from candlestore.schema import BAR_KEY
from candlestore.sources.store import find_covering_time_ranges
from candlestore.sources.table import Batch
from candlestore.streaming.job import StreamJob
from candlestore.workspace import materialize

_HOUR_KEY = ["symbol", "hour_start"]
_ARRIVAL_KEY = [*_HOUR_KEY, "arrival_id"]
_COUNTS = ("deliveries", "arrivals", "invalid", "late", "no_volume")


class LatestCandles(StreamJob):
    """Maintains the latest valid candle per symbol in `latest`. Future-dated rows are ignored."""

    output_mode = "update"
    keeps_state = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.latest = self.table("latest", key=["symbol"], time_column=None)
        self.latest.create(
            StructType.fromDDL(
                "symbol string, ts timestamp, arrival_id bigint, received_at timestamp, close double"
            )
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_candles = stream.filter(f"{IS_VALID_CANDLE} AND ts <= received_at")
        latest_candles = summarize(
            valid_candles,
            ["symbol"],
            newest="max(struct(ts, arrival_id, received_at, close))",
        )
        return latest_candles.select("symbol", "newest.*")

    def process(self, df: DataFrame, batch: Batch) -> None:
        self.latest.upsert_rows(df)


class FeedHealth(StreamJob):
    """Maintains delivery, arrival and data quality counts per symbol and arrival hour in `health`."""

    def __init__(
        self, spark: SparkSession, folder: str, late_seconds: int = 3 * MINUTE
    ):
        super().__init__(spark, folder)
        self.health = self.table("health", key=_HOUR_KEY, time_column="hour_start")
        self._seen = self.table("seen", key=_ARRIVAL_KEY, time_column="hour_start")
        self._late_seconds = late_seconds
        key_ddl = "symbol string, hour_start timestamp"
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNTS)
        self.health.create(
            StructType.fromDDL(f"{key_ddl}, {counts_ddl}, max_delay_seconds double")
        )
        self._seen.create(StructType.fromDDL(f"{key_ddl}, arrival_id bigint"))

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "symbol",
            "arrival_id",
            f"{floor_time('received_at', HOUR)} AS hour_start",
            f"if({IS_VALID_CANDLE}, {seconds_between('ts', 'received_at')}, NULL) AS delay",
            f"coalesce({finite_or_null('eth_volume')}, 0D) = 0 AS lacks_volume",
        )

    def process(self, df: DataFrame, batch: Batch) -> None:
        arrivals = materialize(summarize(df, df.columns, copies="count(*)"))
        day_ranges = find_covering_time_ranges(
            arrivals, DAY, "unix_seconds(hour_start)"
        )
        seen_keys = self._seen.read(day_ranges)
        new_arrivals = self._seen.append(
            arrivals.drop("copies").join(seen_keys, _ARRIVAL_KEY, "left_anti"), batch
        )
        batch_metrics = summarize(
            union_by_name(new_arrivals, arrivals.select(*_HOUR_KEY, "copies")),
            _HOUR_KEY,
            deliveries="sum(copies)",
            arrivals="count(arrival_id)",
            invalid="count(arrival_id) - count(delay)",
            late=f"count_if(delay > {self._late_seconds})",
            no_volume="count_if(delay IS NOT NULL AND lacks_volume)",
            max_delay_seconds="max(delay)",
        )
        merged_metrics = summarize(
            union_by_name(
                self.health.read(day_ranges),
                with_columns(batch_metrics, touched="true"),
            ),
            _HOUR_KEY,
            **{name: f"sum({name})" for name in _COUNTS},
            max_delay_seconds="max(max_delay_seconds)",
            touched="bool_or(touched)",
        )
        self.health.upsert_rows(merged_metrics.filter("touched").drop("touched"), batch)


class FeedSessions(StreamJob):
    """Maintains gap-based sessions of each symbol's feed in `sessions`. A late candle may merge two sessions."""

    def __init__(
        self, spark: SparkSession, folder: str, max_gap_seconds: int = 5 * MINUTE
    ):
        super().__init__(spark, folder)
        self.sessions = self.table(
            "sessions", key=["symbol", "first_ts"], time_column=None
        )
        self._seen = self.table("seen")
        self._max_gap_seconds = max_gap_seconds
        self._seen.create(StructType.fromDDL("symbol string, ts timestamp"))
        self.sessions.create(
            StructType.fromDDL(
                "symbol string, first_ts timestamp, last_ts timestamp, candles bigint, outage_seconds double"
            )
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(IS_VALID_CANDLE).select(*BAR_KEY)

    def process(self, df: DataFrame, batch: Batch) -> None:
        seen_keys = self._seen.read(find_covering_time_ranges(df, DAY))
        new_keys = self._seen.append(
            df.distinct().join(seen_keys, list(BAR_KEY), "left_anti"), batch
        )
        stored_sessions = with_columns(self.sessions.read(), ts="first_ts")
        affected = join_per_series(
            stored_sessions,
            new_keys.select("symbol").distinct(),
            RAW_CANDLES,
            "left_semi",
        )
        new_intervals = new_keys.selectExpr(
            "symbol", "ts AS first_ts", "ts AS last_ts", "1L AS candles"
        )
        intervals = union_by_name(
            affected.select(*new_intervals.columns), new_intervals
        )
        self.sessions.replace_symbols(
            merge_sessions(intervals, self._max_gap_seconds), batch
        )
