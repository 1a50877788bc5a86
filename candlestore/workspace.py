"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Whatever a job needs twice is written there, so losing an executor never loses it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from candlestore.session import TUNING_SETTINGS, scoped_settings
from candlestore.storage import Storage

WRITE_SETTINGS = {
    # Spark's default timestamp encoding has no statistics, which time filters need for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task that writes to only a few partitions uses concurrent writers instead of sorting wide rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="candlestore-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage, scoped to the active `scratch_scope` or else to the application."""
    folder = Storage(spark).make_scratch_folder(shared_folder(spark), label)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders this thread created within the block. Required for long-running jobs."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        storage = Storage(spark)
        for folder in created_folders:
            storage.remove_scratch_folder(folder)


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None, **options: object
) -> None:
    """Write zstd-compressed Parquet to a new folder.

    Dictionary encoding is disabled for double columns because prices and features have high cardinality.
    """
    double_cols = [field.name for field in df.schema if field.dataType == DoubleType()]
    writer = df.write.options(
        **{f"parquet.enable.dictionary#{name}": "false" for name in double_cols},
        **options,
    )
    with scoped_settings(df.sparkSession, WRITE_SETTINGS, defaults=TUNING_SETTINGS):
        writer.parquet(path, partitionBy=partition_by, compression="zstd")


def write_lines(
    df: DataFrame, path: str, partition_cols: Sequence[str], **options: object
) -> None:
    """Write the `raw_line` column as text files in a new folder, partitioned by `partition_cols`."""
    df.select(*partition_cols, "raw_line").write.options(**options).partitionBy(
        *partition_cols
    ).text(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a large result to Parquet once and read it back, allowing column pruning and predicate pushdown."""
    path = f"{create_scratch_folder(df.sparkSession, 'step')}/rows"
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute a result once and truncate its lineage; cheaper than `materialize` for aggregates."""
    if _scoped_folders.get() is not None:
        # Spark's own checkpoint files would outlive the scope.
        return materialize(df)
    shared_folder(df.sparkSession)
    return df.checkpoint()
