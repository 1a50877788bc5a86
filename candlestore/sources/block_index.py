"""Index of the series blocks in a feature table, so that a refresh reads only the blocks it needs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestore.operators.frames import with_columns, union_by_name, summarize
from candlestore.operators.refresh import PARTS_PER_BLOCK
from candlestore.operators.resample import Frequency
from candlestore.operators.series import BLOCK, BLOCK_STEPS, SeriesSpec, with_block_id
from candlestore.schema import periods_of
from candlestore.sources.store import FeatureStore, buckets_to_time_ranges
from candlestore.sources.table import FILE_NAME, ParquetTable
from candlestore.storage import Storage, VersionLog, literal_glob
from candlestore.workspace import write_parquet

_ENTRY_SCHEMA = f"file string, symbol string, {BLOCK} bigint, rows bigint, first_ts timestamp, last_marked timestamp"


class BlockIndex:
    """Per-block statistics: `counts` returns `rows`, `first_ts` and `last_marked` (the latest timestamp with features).

    This implementation works with any store: it scans three columns for the statistics and reads blocks by time range.
    """

    def __init__(self, store: FeatureStore, frequency: str):
        self.store = store
        self.periods = periods_of(store.read([]).columns)
        self._width = Frequency.parse(frequency)
        self.series = self._width.series().for_storing()
        self.parts = SeriesSpec.by_time(
            step_seconds=self._width.seconds, block_steps=BLOCK_STEPS // PARTS_PER_BLOCK
        )

    def counts(self) -> DataFrame:
        return self._count(self.store.read())

    def read(self, blocks_df: DataFrame) -> DataFrame:
        """Read at least the rows of the given blocks. Block IDs are coarse time buckets, so they are safe to collect."""
        block_ids = [row[0] for row in blocks_df.select(BLOCK).distinct().collect()]
        return self.store.read(
            buckets_to_time_ranges(block_ids, self._width.seconds * BLOCK_STEPS)
        )

    def _count(self, df: DataFrame, *keys: str) -> DataFrame:
        return summarize(
            with_block_id(df, self.series),
            [*keys, *self.series.block_key],
            rows="count(*)",
            first_ts="min(ts)",
            last_marked=f"max(ts) FILTER (WHERE ma_{max(self.periods)} IS NOT NULL)",
        )


class FileIndex(BlockIndex):
    """Block index for a Parquet table. Persists per-file statistics, so each file is indexed once and read only if needed."""

    def __init__(self, table: ParquetTable, frequency: str):
        super().__init__(table, frequency)
        self._folder = (
            f"{table.path}/_blocks/{self._width.seconds}s-{max(self.periods)}"
        )
        self._entries = self._catch_up(table)

    def counts(self) -> DataFrame:
        aggregations = {
            "rows": "sum(rows)",
            "first_ts": "min(first_ts)",
            "last_marked": "max(last_marked)",
        }
        return summarize(self._entries, self.series.block_key, **aggregations)

    def read(self, blocks_df: DataFrame) -> DataFrame:
        files_df = (
            self._entries.join(blocks_df, self.series.block_key, "left_semi")
            .select("file")
            .distinct()
        )
        return self.store.read_files(row[0] for row in files_df.collect())

    def _catch_up(self, table: ParquetTable) -> DataFrame:
        """Update the index incrementally: add files written since the last call and remove replaced files."""
        log = VersionLog(Storage(table.spark), self._folder)
        current_files = set(table.files())
        version, manifest = log.latest()
        indexed_files = set(manifest["files"]) if manifest else set()
        if manifest and indexed_files == current_files:
            return self._saved(manifest)
        added_df = with_columns(
            table.read_files(current_files - indexed_files),
            file=FILE_NAME if current_files - indexed_files else "''",
        )
        entries_df = self._count(added_df, "file")
        if manifest:
            removed_df = table.spark.range(1).select(
                F.explode(
                    F.split(F.lit(" ".join(indexed_files - current_files)), " ")
                ).alias("file")
            )
            entries_df = union_by_name(
                entries_df, self._saved(manifest).join(removed_df, "file", "left_anti")
            ).hint("rebalance")
        manifest = {"entries": uuid.uuid4().hex, "files": sorted(current_files)}
        write_parquet(entries_df, f"{self._folder}/{manifest['entries']}")
        log.publish(version + 1, manifest)
        return self._saved(manifest)

    def _saved(self, manifest: dict) -> DataFrame:
        return self.store.spark.read.schema(_ENTRY_SCHEMA).parquet(
            literal_glob(f"{self._folder}/{manifest['entries']}")
        )


def create_block_index(store: FeatureStore, frequency: str) -> BlockIndex:
    return (
        FileIndex(store, frequency)
        if isinstance(store, ParquetTable)
        else BlockIndex(store, frequency)
    )
