"""Shared helpers for building the operators' Spark plans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestore.llm.arrays import SLICE_BYTES, run_offsets, slice_by_bytes
from candlestore.session import scoped_settings
from candlestore.workspace import scratch_scope, create_scratch_folder

_CHECKPOINT_SPARK_CONF = {
    # Shuffle files are not needed once a step is checkpointed, so free the disk space before the job ends.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Small row groups keep the writer's buffers small and let readers split the files.
_CHECKPOINT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(2**24),
    "parquet.enable.dictionary": "false",
}


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage so that it is computed once and survives executor loss."""
    return _write_checkpoint(df, create_scratch_folder(df.sparkSession, "step"))


def checkpoint_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of `compute`, then delete the intermediate checkpoints it created."""
    folder = create_scratch_folder(spark, "step")
    with scratch_scope(spark):
        return _write_checkpoint(compute(), folder)


def _write_checkpoint(df: DataFrame, folder: str) -> DataFrame:
    with scoped_settings(df.sparkSession, _CHECKPOINT_SPARK_CONF):
        df.write.options(**_CHECKPOINT_WRITE_OPTIONS).parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def sample_by_hash(df: DataFrame, key_col: str, num_rows: int) -> DataFrame:
    """Return the `num_rows` rows with the lowest key hashes. A prefilter reduces each task's input to the limit."""
    fraction = (2 * num_rows + 100) / max(df.count(), 1)
    return (
        df.filter(F.xxhash64(key_col) / 2.0**64 <= fraction - 0.5)
        .orderBy(F.xxhash64(key_col))
        .limit(num_rows)
    )


def named(name: str) -> Column:
    """Return the column with this literal name, escaping any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(named(name).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace an expensive column, using a generator to stop Catalyst from inlining it into later filters."""
    return df.withColumn(name, F.explode_outer(F.array(expr)))


def text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
):
    """Create an Arrow UDF that applies `kernel` to size-bounded slices of a text column."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_bytes(texts, max_bytes):
                yield kernel(texts[rows])

    return F.arrow_udf(apply_kernel, return_type)


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: Callable[..., Iterable], schema: str
) -> DataFrame:
    """Call `kernel(batch, offsets)` on batches of complete groups, avoiding the overhead of one call per small group.

    Keys must be non-null integers. The caller is responsible for bounding the group size.
    """

    def get_group_offsets(batch: pa.RecordBatch):
        return run_offsets(*(batch[key].to_numpy() for key in keys))

    def apply_kernel(batches):
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            offsets = get_group_offsets(batch)[:-1]
            if len(offsets) > 1:
                yield from kernel(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield from kernel(batch, get_group_offsets(batch))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply_kernel, schema)
    )
