"""A keyed Parquet table with atomic upserts, partitioned by time and optionally by a hash of the symbol.

Plain Parquet has no MERGE, and overwriting partitions in place loses rows if a job fails midway.
Writes are therefore copy-on-write: they add new files of bounded size, rewrite only the existing files
that contain replaced rows, and then commit a snapshot listing the table's files. Files are never deleted
here; `obsolete_files` lists the ones that a retention job may remove.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from candlestore.functions.times import (
    DAY,
    format_date,
    to_epoch_seconds,
    floor_epoch,
    time_literal,
)
from candlestore.operators import merge
from candlestore.operators.cleaning import null_non_finite
from candlestore.operators.frames import (
    broadcast_if_small,
    get_broadcast_limit,
    with_columns,
    summarize,
)
from candlestore.schema import BAR_KEY
from candlestore.session import scoped_settings
from candlestore.sources.store import TimeRange
from candlestore.storage import Storage, VersionLog, literal_glob
from candlestore.workspace import materialize, scratch_scope, write_parquet

PARTITION = "part"
CORES_PER_BUCKET = 64
# Compact a partition once it contains files from this many writes.
MAX_WRITES_PER_PARTITION = 64
# SQL expression for a row's file path, relative to the table root.
FILE_NAME = "substring_index(_metadata.file_path, '/', -4)"
# Listing a few hundred files on the driver is faster than launching a Spark job to do it.
_SCAN_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "512"}

Partitions = dict[str, list[str]]


class Batch(NamedTuple):
    """A writer ID and batch number for idempotent writes. A table applies each batch at most once."""

    writer: str
    number: int


@dataclass(frozen=True)
class PartitionLayout:
    """Partitions of `days` days, each split into `buckets` by symbol. Replacing a row rewrites one file."""

    days: int = 14
    buckets: int = 1
    file_rows: int = 100_000

    @classmethod
    def of_session(cls, spark: SparkSession) -> PartitionLayout:
        """Return the layout for new tables, based on `spark.candlestore.table.<field>` or the cluster size."""
        defaults = asdict(
            cls(
                buckets=math.ceil(
                    spark.sparkContext.defaultParallelism / CORES_PER_BUCKET
                )
            )
        )
        return cls(
            **{
                k: int(spark.conf.get(f"spark.candlestore.table.{k}", str(v)))
                for k, v in defaults.items()
            }
        )

    def label(self, time_column: str | None) -> str:
        """Return the SQL expression for a row's partition label, such as `2026-01-15_0`."""
        start = (
            format_date(floor_epoch(f"unix_seconds({time_column})", self.days * DAY))
            if time_column
            else "'all'"
        )
        # Buckets are hash ranges, so a task with clustered rows writes to only one or two of them.
        bucket = f"shiftright((shiftright(xxhash64(symbol), 32) + {2**31}) * {self.buckets}, 32)"
        return f"concat({start}, '_', string({bucket}))"

    def overlaps(self, label: str, spans: Sequence[TimeRange]) -> bool:
        start = to_epoch_seconds(label.partition("_")[0])
        return any(
            span.start < start + self.days * DAY and start < span.end for span in spans
        )


@dataclass
class _Snapshot:
    """The metadata and file manifest of one table version."""

    layout: dict[str, int]
    schema: dict[str, Any] = field(default_factory=lambda: StructType().jsonValue())
    partitions: Partitions = field(default_factory=dict)
    last_sent: Partitions = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def widen(self, schema: StructType) -> None:
        """Evolve the schema by appending new columns, which read as null from older files."""
        merged_schema = StructType.fromJson(self.schema)
        for column in schema:
            if column.name not in merged_schema.names:
                merged_schema.add(StructField(column.name, column.dataType))
            elif column.dataType != merged_schema[column.name].dataType:
                raise TypeError(
                    f"column {column.name} is {merged_schema[column.name].dataType}, not {column.dataType}"
                )
        self.schema = merged_schema.jsonValue()

    def has_applied(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.writer, -1) >= batch.number

    def among(self, labels: Iterable[str]) -> Partitions:
        return {
            label: self.partitions[label]
            for label in labels
            if label in self.partitions
        }

    def swap(self, old: Partitions, new: Partitions) -> None:
        removed = set(_list_files(old))
        retained = {
            label: [name for name in files if name not in removed]
            for label, files in self.partitions.items()
        }
        self.partitions = {
            label: files
            for label, files in _merge_partitions(retained, new).items()
            if files
        }


def _list_files(partitions: Partitions) -> list[str]:
    return [name for files in partitions.values() for name in files]


def _find_partitions_to_compact(partitions: Partitions) -> Partitions:
    return {
        label: files
        for label, files in partitions.items()
        if len({name.rpartition("/")[0] for name in files}) >= MAX_WRITES_PER_PARTITION
    }


def _merge_partitions(*groups: Partitions) -> Partitions:
    combined: Partitions = {}
    for group in groups:
        for label, files in group.items():
            combined.setdefault(label, []).extend(files)
    return combined


def _filter_partition_files(partitions: Partitions, names: set[str]) -> Partitions:
    filtered = {
        label: [name for name in files if name in names]
        for label, files in partitions.items()
    }
    return {label: files for label, files in filtered.items() if files}


def _group_by_size(sizes: Iterable[tuple[int, int]], limit: int) -> Iterator[list[int]]:
    """Group consecutive items up to a total size of `limit`. An oversized item gets its own group."""
    group, total = [], 0
    for item, size in sizes:
        if group and total + size > limit:
            yield group
            group, total = [], 0
        group.append(item)
        total += size
    if group:
        yield group


def _add_row_positions(stored: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add each row's position: `_file` (index in `names`), `_run` (64-row chunk) and `_bit` (mask in the chunk)."""
    file_ids_df = stored.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(" ".join(names)), " "))
    )
    row_idx = "_metadata.row_index"
    indexed_df = with_columns(
        stored,
        _name=FILE_NAME,
        _run=f"{row_idx} div 64",
        _bit=f"shiftleft(1L, int({row_idx} % 64))",
    )
    return indexed_df.join(
        F.broadcast(file_ids_df.toDF("_file", "_name")), "_name", "left"
    )


class ParquetTable:
    """A directory-backed `FeatureStore`. Set `key` and `time_column` to store any table with a symbol column.

    The time column may be an expression. It must be determined by the key, so that rows never change partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = BAR_KEY,
        time_column: str | None = "ts",
        layout: PartitionLayout | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._key = list(key)
        self._time_column = time_column
        self._new_layout = layout or PartitionLayout.of_session(spark)
        self._storage = Storage(spark)
        self._versions = VersionLog(self._storage, f"{self.path}/_versions")

    def exists(self) -> bool:
        return self._versions.latest()[0] > 0

    def version(self) -> int:
        return self._versions.latest()[0]

    def notes(self) -> dict[str, Any]:
        """Return the small metadata values that writers have committed with their rows."""
        return self._open()[1].notes

    def has_applied(self, batch: Batch) -> bool:
        return self._open()[1].has_applied(batch)

    def create(self, schema: StructType) -> None:
        version, snapshot = self._open()
        if version == 0:
            snapshot.widen(schema)
            self._publish(version, snapshot)

    def read(self, spans: Sequence[TimeRange] | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later writes. `spans` prunes partitions and row groups."""
        version, snapshot = self._open()
        if version == 0:
            raise FileNotFoundError(f"no table at {self.path}")
        if spans is None:
            return self._scan(snapshot, snapshot.partitions)
        layout = PartitionLayout(**snapshot.layout)
        time_col = self._time_column
        df = self._scan(
            snapshot,
            snapshot.among(p for p in snapshot.partitions if layout.overlaps(p, spans)),
        )
        predicates = [
            f"{time_col} >= {time_literal(start)}"
            + (f" AND {time_col} < {time_literal(end)}" if end < math.inf else "")
            for start, end in spans
        ]
        return df.filter(" OR ".join(predicates) or "false")

    def read_last_sent(self) -> DataFrame:
        """Read the full rows inserted or replaced by the latest write, scanning only their files."""
        snapshot = self._open()[1]
        return self._scan(snapshot, snapshot.last_sent)

    def files(self) -> list[str]:
        """List the data files in the current version. Files are immutable."""
        return _list_files(self._open()[1].partitions)

    def read_files(self, names: Iterable[str]) -> DataFrame:
        return self._scan(self._open()[1], {"chosen": sorted(names)})

    def append(
        self, rows: DataFrame, batch: Batch | None = None, *, clustered: bool = False
    ) -> DataFrame:
        """Append rows without checking for duplicate keys."""
        version, snapshot = self._open()
        if not snapshot.has_applied(batch):
            snapshot.last_sent = self._admit(snapshot, rows, clustered)
            if to_compact := _find_partitions_to_compact(snapshot.partitions):
                snapshot.swap(
                    to_compact, self._write(snapshot, self._scan(snapshot, to_compact))
                )
            snapshot.swap({}, snapshot.last_sent)
            self._publish(version, snapshot, batch)
        return self._scan(snapshot, snapshot.last_sent)

    def replace(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        *,
        clustered: bool = False,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        version, snapshot = self._open()
        if not snapshot.has_applied(batch):
            snapshot.partitions = snapshot.last_sent = self._admit(
                snapshot, rows, clustered
            )
            snapshot.notes.update(notes or {})
            self._publish(version, snapshot, batch)
        return self._scan(snapshot, snapshot.last_sent)

    def upsert_rows(
        self, rows: DataFrame, batch: Batch | None = None, *, clustered: bool = False
    ) -> DataFrame:
        """Upsert rows, computing and writing them once. Unmatched rows in affected files are rewritten separately."""
        version, snapshot = self._open()
        if snapshot.has_applied(batch):
            return self._scan(snapshot, snapshot.last_sent)
        return self._merge_written(
            version, snapshot, self._admit(snapshot, rows, clustered), batch
        )

    def replace_symbols(self, rows: DataFrame, batch: Batch) -> DataFrame:
        """Replace all existing rows for the symbols in `rows`. Only for tables without a time column."""
        version, snapshot = self._open()
        if snapshot.has_applied(batch):
            return self._scan(snapshot, snapshot.last_sent)
        return self._merge_written(
            version, snapshot, self._admit(snapshot, rows, False), batch, by_symbol=True
        )

    def upsert_columns(self, rows: DataFrame) -> DataFrame:
        version, snapshot = self._open()
        snapshot.widen(rows.schema)
        updates_df = materialize(null_non_finite(rows))
        label_expr = PartitionLayout(**snapshot.layout).label(self._time_column)
        labels = [
            row[0] for row in updates_df.selectExpr(label_expr).distinct().collect()
        ]
        if labels or version == 0:
            to_rewrite = self._files_to_rewrite(
                snapshot, labels, broadcast_if_small(updates_df.select(*self._key))
            )
            merged_df = merge.upsert_columns(
                self._scan(snapshot, to_rewrite), updates_df, self._key
            )
            snapshot.swap(to_rewrite, self._write(snapshot, merged_df))
            snapshot.last_sent = {}
            self._publish(version, snapshot)
        return updates_df

    def stage(self, rows: DataFrame, *, clustered: bool = False) -> Partitions:
        """Write rows matching the table schema to staged files, invisible to readers until `upsert_staged`."""
        return self._admit(self._open()[1], rows, clustered)

    def upsert_staged(
        self, stages: Iterable[Partitions], batch: Batch | None = None
    ) -> DataFrame:
        """Commit the output of several `stage` calls as a single upsert, without copying it."""
        version, snapshot = self._open()
        staged = _merge_partitions(*stages)
        if snapshot.has_applied(batch):
            return self._scan(snapshot, staged)
        return self._merge_written(version, snapshot, staged, batch)

    def obsolete_files(self) -> list[str]:
        """List files not in the current version. Delete them only once no reader or unfinished build needs them."""
        all_files = self._storage.paths_below(
            self.path, f"data/*/{PARTITION}=*/*.parquet"
        )
        return [
            f"{self.path}/{name}" for name in sorted(set(all_files) - set(self.files()))
        ]

    def _open(self) -> tuple[int, _Snapshot]:
        version, record = self._versions.latest()
        snapshot = (
            _Snapshot(**record) if record else _Snapshot(asdict(self._new_layout))
        )
        if "file_rows" not in snapshot.layout:
            # The legacy snapshot format lists directories instead of files.
            snapshot.layout = asdict(PartitionLayout(**snapshot.layout))
            for label, folders in snapshot.partitions.items():
                listings = {
                    folder: self._storage.names(f"{self.path}/{folder}", "*.parquet")
                    for folder in folders
                }
                snapshot.partitions[label] = [
                    f"{folder}/{name}"
                    for folder in folders
                    for name in listings[folder]
                ]
        return version, snapshot

    def _publish(
        self, base_version: int, snapshot: _Snapshot, batch: Batch | None = None
    ) -> None:
        if batch:
            snapshot.batches[batch.writer] = batch.number
        self._versions.publish(base_version + 1, asdict(snapshot))

    def _scan(self, snapshot: _Snapshot, partitions: Partitions) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        paths = [f"{self.path}/{name}" for name in _list_files(partitions)]
        if not paths:
            return self.spark.sql(
                f"SELECT inline(cast(NULL AS array<struct<{schema.toDDL()}>>)) WHERE false"
            )
        with scoped_settings(self.spark, {}, _SCAN_DEFAULTS):
            return self.spark.read.schema(schema).parquet(*map(literal_glob, paths))

    def _admit(
        self, snapshot: _Snapshot, rows: DataFrame, clustered: bool
    ) -> Partitions:
        """Write incoming rows, evolving the schema and replacing non-finite values with null."""
        snapshot.widen(rows.schema)
        return self._write(snapshot, null_non_finite(rows), clustered)

    def _write(
        self, snapshot: _Snapshot, rows: DataFrame, clustered: bool = False
    ) -> Partitions:
        """Write rows to a new directory. Rebalancing keeps file sizes even despite partition skew."""
        folder = f"data/{uuid.uuid4().hex}"
        layout = PartitionLayout(**snapshot.layout)
        output_df = with_columns(rows, **{PARTITION: layout.label(self._time_column)})
        if not clustered:
            output_df = output_df.hint("rebalance", PARTITION).sortWithinPartitions(
                PARTITION, *self._key
            )
        write_parquet(
            output_df,
            f"{self.path}/{folder}",
            PARTITION,
            maxRecordsPerFile=layout.file_rows,
        )
        names = self._storage.paths_below(
            f"{self.path}/{folder}", f"{PARTITION}=*/*.parquet"
        )
        return _merge_partitions(
            *(
                {name.split("/")[0].partition("=")[2]: [f"{folder}/{name}"]}
                for name in names
            )
        )

    def _files_to_rewrite(
        self, snapshot: _Snapshot, labels: Iterable[str], keys: DataFrame
    ) -> Partitions:
        """Find files in the given partitions that match a key or need compaction, reading only key columns."""
        candidates = snapshot.among(labels)
        if not candidates:
            return {}
        existing_df = self._scan(snapshot, candidates).selectExpr(
            *keys.columns, f"{FILE_NAME} AS _file"
        )
        matched_files = {
            row[0]
            for row in existing_df.join(keys, keys.columns, "left_semi")
            .select("_file")
            .distinct()
            .collect()
        }
        return _filter_partition_files(
            candidates, matched_files
        ) | _find_partitions_to_compact(candidates)

    def _drop_rows(
        self, snapshot: _Snapshot, candidates: Partitions, keys: DataFrame
    ) -> None:
        """Delete the rows matching `keys` by rewriting the files that contain them.

        Only keys and row positions are shuffled. Deletion bitmaps are then broadcast for as many files at a time
        as the broadcast limit allows, so wide rows are copied without a shuffle regardless of the number of keys.
        """
        names = _list_files(candidates)
        matched_df = _add_row_positions(self._scan(snapshot, candidates), names).join(
            broadcast_if_small(keys), keys.columns, "left_semi"
        )
        with scratch_scope(self.spark):
            bitmaps_df = materialize(
                summarize(matched_df, ["_file", "_run"], _dropped="bit_or(_bit)")
            )
            for file_ids in _group_by_size(
                sorted(bitmaps_df.groupBy("_file").count().collect()),
                get_broadcast_limit(self.spark),
            ):
                to_rewrite = _filter_partition_files(
                    candidates, {names[file_id] for file_id in file_ids}
                )
                existing_df, group_bitmaps_df = self._scan(
                    snapshot, to_rewrite
                ), bitmaps_df.filter(f"_file BETWEEN {file_ids[0]} AND {file_ids[-1]}")
                flagged_df = _add_row_positions(existing_df, names).join(
                    F.broadcast(group_bitmaps_df), ["_file", "_run"], "left"
                )
                retained_df = flagged_df.filter(
                    "coalesce(_dropped & _bit, 0) = 0"
                ).select(*existing_df.columns)
                snapshot.swap(
                    to_rewrite, self._write(snapshot, retained_df, clustered=True)
                )

    def _merge_written(
        self,
        base_version: int,
        snapshot: _Snapshot,
        written: Partitions,
        batch: Batch | None,
        by_symbol: bool = False,
    ) -> DataFrame:
        updates_df = self._scan(snapshot, written)
        if candidates := snapshot.among(written):
            keys_df = (
                updates_df.select("symbol").distinct()
                if by_symbol
                else updates_df.select(*self._key)
            )
            self._drop_rows(snapshot, candidates, keys_df)
            if to_compact := snapshot.among(_find_partitions_to_compact(candidates)):
                snapshot.swap(
                    to_compact, self._write(snapshot, self._scan(snapshot, to_compact))
                )
        if written or batch or base_version == 0:
            snapshot.swap({}, written)
            snapshot.last_sent = written
            self._publish(base_version, snapshot, batch)
        return updates_df
