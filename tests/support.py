"""Test helpers for creating small DataFrames, running DuckDB queries and comparing results."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
T0 = int(START.timestamp())

# Absolute tolerances, by name pattern, for columns that lose precision by subtracting large, nearly equal numbers.
# One ULP of an average near 10,000 is 2e-12, and a normalized slope may divide that error by a close price of 0.125.
ABSOLUTE_TOLERANCES = {
    "(mean|std|min|max)_value|^trend$|^volatility$": 1e-12,
    "norm": 1e-10,
    "slope|return|equity|drawdown|drift|correlation": 1e-9,
}
RELATIVE_TOLERANCE = 1e-10


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not require Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_linear_bars(
    spark: SparkSession,
    start: int,
    stop: int,
    symbol: str = "A",
    step_seconds: int = 60,
) -> DataFrame:
    """Generate contiguous bars where bar i, indexed from the start of 2026, has all prices set to i + 1."""
    return spark.range(start, stop, numPartitions=2).selectExpr(
        f"'{symbol}' AS symbol",
        f"timestamp_seconds({T0} + id * {step_seconds}) AS ts",
        f"double({T0} + id * {step_seconds}) AS unix",
        *(
            f"double(id + 1) AS {name}"
            for name in ("open", "high", "low", "close", "vwap")
        ),
        "1D AS eth_volume",
        "double(id % 7) AS usd_volume",
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC regardless of the system time zone."""
    table = _sort_table(
        (df.select(*columns) if columns else df).toArrow(), columns or df.columns
    )
    utc_columns = [
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in utc_columns)))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table, columns: Iterable[str]) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in columns])


def _normalize_for_comparison(table: pa.Table | DataFrame) -> pa.Table:
    table = table if isinstance(table, pa.Table) else table.toArrow()
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return _sort_table(table.cast(pa.schema(fields)), sort_columns)


def assert_same_rows(
    actual: pa.Table | DataFrame,
    expected: pa.Table | DataFrame,
    **atol_overrides: float,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use per-column tolerances."""
    actual, expected = _normalize_for_comparison(actual), _normalize_for_comparison(
        expected
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            atol = next(
                (
                    tolerance
                    for pattern, tolerance in ABSOLUTE_TOLERANCES.items()
                    if re.search(pattern, name)
                ),
                0.0,
            )
            atol = atol_overrides.get(name, atol)
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=RELATIVE_TOLERANCE,
                atol=atol,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        if not matches.all():
            row_idx = int(matches.argmin())
            key = [column[row_idx].as_py() for column in actual.columns[:3]]
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, as at {key}: {actual_col[row_idx]} != {expected_col[row_idx]}"
            )
