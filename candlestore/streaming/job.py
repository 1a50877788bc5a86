"""Base class for streaming jobs, providing a job directory, a checkpoint and tables with idempotent batch writes."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlestore.session import scoped_settings
from candlestore.sources.table import Batch, ParquetTable
from candlestore.storage import Storage
from candlestore.workspace import scratch_scope

# The state store holds one row per symbol. RocksDB keeps it on disk rather than on the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that keeps its checkpoint and tables in one directory on shared storage and resumes on restart."""

    output_mode = "append"
    keeps_state = False
    rereads_batch = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str, **options: Any) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.folder}/{name}", **options)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        """Process one micro-batch, which is retried if interrupted. Scratch directories are deleted afterward."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        state_partitions: int = 0,
    ) -> StreamingQuery:
        """Trigger a batch every `interval`, such as "1 minute". If omitted, process all available data and stop.

        `state_partitions` is fixed on the first run and defaults to the session's shuffle partition count.
        """
        checkpoint = f"{self.folder}/checkpoint"
        storage = Storage(self.spark)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A new checkpoint restarts batch IDs at zero, but it also has a new query ID.
            query_id = json.loads(storage.read_text(f"{checkpoint}/metadata"))["id"]
            batch_df = batch_df.persist() if self.rereads_batch else batch_df
            try:
                with scratch_scope(self.spark):
                    self.process(batch_df, Batch(query_id, batch_id))
            finally:
                batch_df.unpersist()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        settings = dict(STATE_SETTINGS)
        if self.keeps_state and state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with scoped_settings(self.spark, settings):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
