"""The storage-agnostic feature table interface used by jobs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class TimeRange(NamedTuple):
    """The half-open interval `[start, end)` in epoch seconds."""

    start: float
    end: float = math.inf


def buckets_to_time_ranges(
    bucket_ids: Iterable[int], bucket_seconds: int
) -> list[TimeRange]:
    """Convert the IDs of fixed-width time buckets to time ranges, merging adjacent buckets."""
    time_ranges: list[TimeRange] = []
    for bucket_id in sorted(set(bucket_ids)):
        if time_ranges and time_ranges[-1].end == bucket_id * bucket_seconds:
            time_ranges[-1] = TimeRange(
                time_ranges[-1].start, (bucket_id + 1) * bucket_seconds
            )
        else:
            time_ranges.append(
                TimeRange(bucket_id * bucket_seconds, (bucket_id + 1) * bucket_seconds)
            )
    return time_ranges


def find_covering_time_ranges(
    df: DataFrame, bucket_seconds: int, epoch_expr: str = "unix_seconds(ts)"
) -> list[TimeRange]:
    """Return bucket-aligned time ranges that cover all rows. Buckets of a day or more are few enough to collect."""
    return buckets_to_time_ranges(
        (
            row[0]
            for row in df.selectExpr(f"floor({epoch_expr} / {bucket_seconds})")
            .distinct()
            .collect()
        ),
        bucket_seconds,
    )


class FeatureStore(Protocol):
    """A table keyed by `symbol` and `ts`, with one writer at a time.

    Every write is atomic, stores NaN and infinity as null, adds any new columns to the table's
    schema, and returns the input rows materialized so that they are not recomputed.
    `clustered` indicates that each partition's rows are already clustered by time and need no shuffle.
    """

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist."""

    def read(self, time_ranges: Sequence[TimeRange] | None = None) -> DataFrame:
        """Read all rows, or only those whose timestamp falls in one of the time ranges."""

    def upsert_rows(self, rows: DataFrame, *, clustered: bool = False) -> DataFrame:
        """Upsert rows, fully replacing existing rows with the same key."""

    def upsert_columns(self, rows: DataFrame) -> DataFrame:
        """Update only the columns present in `rows` for existing keys, and insert rows with new keys."""

    def replace(self, rows: DataFrame, *, clustered: bool = False) -> DataFrame:
        """Overwrite the entire table with `rows`."""
