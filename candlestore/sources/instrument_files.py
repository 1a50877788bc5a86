"""Single-instrument feature tables, each stored as one Parquet file keyed only by `timestamp`."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestore.functions.times import format_datetime, parse_datetime
from candlestore.operators.frames import broadcast_if_small, with_columns
from candlestore.schema import SINGLE_SYMBOL_NAMES, feature_table_schema
from candlestore.sources.folder_names import unescape
from candlestore.sources.whole_files import (
    FILE_NO,
    create_numbered_files_df,
    write_parquet_files,
)
from candlestore.storage import Storage, literal_glob

_TIME_COLUMN = SINGLE_SYMBOL_NAMES["ts"]
_VALUE_COLUMNS = [
    SINGLE_SYMBOL_NAMES.get(name, name) for name in feature_table_schema().names[2:]
]
# The default file schema, with the timestamp stored as a UTC string.
STRING_TIMESTAMP_SCHEMA = pa.schema(
    [(_TIME_COLUMN, pa.string()), *((name, pa.float64()) for name in _VALUE_COLUMNS)]
)


class InstrumentFiles:
    """Per-symbol Parquet files that share one schema. The time column may be a string or a timestamp, both in UTC."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        schema: pa.Schema = STRING_TIMESTAMP_SCHEMA,
    ):
        self.spark = spark
        self.paths = dict(paths)
        self._schema = schema

    @classmethod
    def by_layout(
        cls, spark: SparkSession, paths: Mapping[str, str]
    ) -> list[InstrumentFiles]:
        """Group existing files by the schema in their Parquet footers."""
        storage, paths_by_schema = Storage(spark), {}
        with ThreadPoolExecutor() as pool:
            schemas = pool.map(
                pq.read_schema, [storage.arrow_address(path) for path in paths.values()]
            )
            for (symbol, path), schema in zip(paths.items(), schemas):
                paths_by_schema.setdefault(schema.remove_metadata(), {})[symbol] = path
        return [cls(spark, group, schema) for schema, group in paths_by_schema.items()]

    def read(self) -> DataFrame:
        """Read all files, renaming columns to the library's canonical names and adding `symbol`."""
        storage = Storage(self.spark)
        stored_df = self.spark.read.parquet(*map(literal_glob, self.paths.values()))
        if len(stored_df.inputFiles()) != len(self.paths):
            raise ValueError(
                "each symbol needs one file of its own, whose name starts with no dot or underscore"
            )
        qualified_paths = [storage.qualified(path) for path in self.paths.values()]
        symbol_files_df = create_numbered_files_df(
            self.spark, symbol=list(self.paths), path=qualified_paths
        )
        df = with_columns(stored_df, path=unescape("_metadata.file_path")).join(
            broadcast_if_small(symbol_files_df), "path"
        )
        df = df.withColumnsRenamed(
            {
                stored_name: canonical_name
                for canonical_name, stored_name in SINGLE_SYMBOL_NAMES.items()
            }
        )
        has_timezone = dict(df.dtypes)["ts"] == "timestamp"
        return with_columns(
            df, ts="ts" if has_timezone else parse_datetime("string(ts)")
        ).drop("path", FILE_NO)

    def write(self, rows: DataFrame) -> None:
        """Overwrite each file in full with its symbol's rows. Missing columns are written as null."""
        time_type = self._schema.field(_TIME_COLUMN).type
        formatted_df = (
            rows
            if pa.types.is_timestamp(time_type)
            else with_columns(rows, ts=format_datetime("unix_seconds(ts)"))
        )
        renamed_df = formatted_df.withColumnsRenamed(SINGLE_SYMBOL_NAMES)
        missing_columns = {
            name: F.lit(None).cast("double")
            for name in self._schema.names
            if name not in renamed_df.columns
        }
        symbol_files_df = broadcast_if_small(
            create_numbered_files_df(self.spark, symbol=list(self.paths))
        )
        output_df = (
            renamed_df.withColumns(missing_columns)
            .join(symbol_files_df, "symbol")
            .drop("symbol")
        )
        write_parquet_files(
            output_df, F.asc(_TIME_COLUMN), list(self.paths.values()), self._schema
        )
