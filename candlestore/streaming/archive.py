"""A streaming job that repairs and extends the candle archive as exchange responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestore.functions.times import DAY
from candlestore.operators.archive import ARCHIVE_KEY, IS_DAMAGED, decode_candles
from candlestore.operators.frames import with_columns
from candlestore.operators.repair import repair_merge
from candlestore.schema import AMOUNTS, VOLUMES
from candlestore.sources.store import find_covering_time_ranges
from candlestore.sources.table import Batch
from candlestore.streaming.job import StreamJob
from candlestore.workspace import materialize


def _to_archive_rows(df: DataFrame) -> DataFrame:
    return df.select(*ARCHIVE_KEY, *AMOUNTS, "response_id").fillna(0.0, list(VOLUMES))


class ArchiveRepair(StreamJob):
    """Maintains the typed `archive` table. Responses must arrive in `response_id` order.

    `initial_df` holds the rows that predate the first response and is read only if the table does not exist yet.
    """

    def __init__(self, spark: SparkSession, folder: str, initial_df: DataFrame):
        super().__init__(spark, folder)
        self.archive = self.table(
            "archive", key=ARCHIVE_KEY, time_column="timestamp_seconds(unix)"
        )
        if not self.archive.exists():
            self.archive.replace(
                _to_archive_rows(with_columns(initial_df, response_id="bigint(NULL)"))
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return decode_candles(stream_df.select("response_id", "symbol", "body")).drop(
            "date_text", "time_text"
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.archive.has_applied(batch):
            return
        # Merging the batch into an empty archive yields the same rows that would replace damaged ones.
        candidates_df = materialize(
            _to_archive_rows(repair_merge(batch_df.filter("false"), batch_df))
        )
        valid_df = self.archive.read(
            find_covering_time_ranges(candidates_df, DAY, "unix")
        ).filter(f"NOT {IS_DAMAGED}")
        self.archive.upsert_rows(
            candidates_df.join(valid_df, list(ARCHIVE_KEY), "left_anti"), batch
        )
