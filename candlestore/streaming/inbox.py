"""Streaming file sources backed by inbox directories, and helpers to replay logged tables through them.

Producers publish each delivery by renaming a completed subdirectory into the inbox. Each micro-batch
then contains complete deliveries, in the order in which they were produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlestore.operators.frames import with_columns
from candlestore.sources.csv_files import write_landing_folder
from candlestore.sources.text_files import TEXT_OPTIONS, locate_lines
from candlestore.storage import Storage
from candlestore.streaming.job import StreamJob
from candlestore.workspace import create_scratch_folder, write_parquet

REPLAY_DELIVERIES = 3
# Every state partition is opened and committed in every batch, regardless of its size.
MIN_ROWS_PER_STATE_PARTITION = 20_000


def read_parquet_inbox(
    spark: SparkSession, folder: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream rows, such as feed candles or exchange responses, from the Parquet files in an inbox.

    Options like `maxBytesPerTrigger` spread a backlog over several batches. They may split a
    delivery, so use them only with jobs that accept out-of-order rows.
    """
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **options)
        .parquet(folder)
    )


def read_csv_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from the CSV files in an inbox, tagging each with its source file."""
    return locate_lines(spark.readStream.options(**TEXT_OPTIONS).text(folder))


def _replay_deliveries(
    job: StreamJob,
    stream_df: DataFrame,
    staging_dir: str,
    inbox_dir: str,
    state_partitions: int = 0,
) -> None:
    """Move staged deliveries into the inbox one at a time, resuming the job from its checkpoint for each."""
    storage = Storage(job.spark)
    for name in sorted(
        storage.names(staging_dir, "delivery=*"),
        key=lambda name: int(name.partition("=")[2]),
    ):
        storage.publish(f"{staging_dir}/{name}", f"{inbox_dir}/{name}")
        job.start(stream_df, state_partitions=state_partitions).awaitTermination()


def replay_rows(
    job: StreamJob,
    log_df: DataFrame,
    order_column: str,
    num_deliveries: int = REPLAY_DELIVERIES,
) -> None:
    """Replay a logged table through a job in deliveries of roughly equal size, ordered by a numeric column."""
    staging_dir = f"{create_scratch_folder(job.spark, 'outbox')}/rows"
    inbox_dir = create_scratch_folder(job.spark, "inbox")
    quantiles = ", ".join(
        f"{k / num_deliveries}D" for k in range(1, num_deliveries + 1)
    )
    row_count, bounds = log_df.selectExpr(
        "count(*)", f"percentile_approx({order_column}, array({quantiles}), 100)"
    ).first()
    delivery_expr = " + ".join(
        ["0", *(f"int({order_column} > {bound})" for bound in (bounds or [])[:-1])]
    )
    write_parquet(with_columns(log_df, delivery=delivery_expr), staging_dir, "delivery")
    state_partitions = min(
        1 + row_count // MIN_ROWS_PER_STATE_PARTITION,
        int(job.spark.conf.get("spark.sql.shuffle.partitions")),
    )
    _replay_deliveries(
        job,
        read_parquet_inbox(job.spark, inbox_dir, log_df.schema),
        staging_dir,
        inbox_dir,
        state_partitions,
    )


def replay_files(
    job: StreamJob, lines_df: DataFrame, num_deliveries: int = REPLAY_DELIVERIES
) -> None:
    """Replay a table of CSV lines through a job as complete files, ordered by path hash rather than by name."""
    staging_dir = f"{create_scratch_folder(job.spark, 'outbox')}/files"
    inbox_dir = create_scratch_folder(job.spark, "inbox")
    write_landing_folder(
        with_columns(lines_df, delivery=f"pmod(hash(file_path), {num_deliveries})"),
        staging_dir,
        ["delivery"],
    )
    _replay_deliveries(
        job, read_csv_inbox(job.spark, inbox_dir), staging_dir, inbox_dir
    )
