"""Helpers for building DataFrames from named SQL expressions, plus size-aware and skew-resistant joins.

Operators write their expressions as SQL strings to reduce JVM round trips: a plan with sixty columns
takes sixty calls to build instead of a thousand.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestore.workspace import checkpoint

# Maximum row count for broadcasting a narrow lookup table. The default is a few tens of megabytes.
BROADCAST_ROWS_CONF_KEY = "spark.candlestore.broadcastRows"
DEFAULT_BROADCAST_ROWS = 250_000
# Maximum number of salt buckets per join key.
NUM_SALT_BUCKETS = 4_096


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def prevent_filter_pushdown(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Prevent downstream filters from re-evaluating expensive columns.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse each line several times. It does not push filters through a generator.
    """
    other_columns = [f"`{name}`" for name in df.columns if name not in columns]
    return df.selectExpr(*other_columns, f"inline(array(struct({', '.join(columns)})))")


def with_columns_once(df: DataFrame, /, **columns: str) -> DataFrame:
    return prevent_filter_pushdown(with_columns(df, **columns), columns)


def summarize(df: DataFrame, keys: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group by `keys` and compute the named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items())
    )


def explode_variants(
    df: DataFrame, keep: Iterable[str], variants: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Explode each row into one row per variant. All variants must define the same new columns."""
    structs = [
        ", ".join(f"'{name}', {sql}" for name, sql in variant.items())
        for variant in variants
    ]
    return df.selectExpr(
        *keep, "inline(array(" + ", ".join(f"named_struct({s})" for s in structs) + "))"
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF_KEY, str(DEFAULT_BROADCAST_ROWS)))


def fits_broadcast(df: DataFrame) -> bool:
    """Count an already materialized DataFrame and return whether it is within the broadcast limit."""
    return df.count() <= get_broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if an already materialized DataFrame is small, and a sort-merge join otherwise."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table, then choose the join strategy by its row count."""
    return broadcast_if_small(checkpoint(df))


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that is unique on the join keys.

    Rows are salted with a hash of `salt_by`. A lookup row is replicated only for the salts that occur
    with its key, which avoids unnecessary copies for non-skewed keys.
    """
    salted = with_columns(df, _salt=f"pmod(xxhash64({salt_by}), {NUM_SALT_BUCKETS})")
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
