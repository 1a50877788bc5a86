"""Tests for how a copy-on-write upsert copies unchanged rows."""

from __future__ import annotations

from candlestore.operators.frames import BROADCAST_ROWS_CONF_KEY, with_columns
from candlestore.operators.merge import upsert_rows
from candlestore.session import scoped_settings
from candlestore.sources import table as parquet_table
from candlestore.sources.table import PartitionLayout, ParquetTable
from tests.support import assert_same_rows, get_executed_plan, make_linear_bars


def test_unchanged_rows_are_not_shuffled_when_keys_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    existing_df = make_linear_bars(spark, 0, 600)
    table = ParquetTable(spark, str(tmp_path), layout=PartitionLayout(file_rows=150))
    table.replace(existing_df)
    files_before = set(table.files())
    plans = []
    original_write = parquet_table.write_parquet

    def capture_plan_and_write(df, *args, **kwargs):
        plans.append(get_executed_plan(df))
        original_write(df, *args, **kwargs)

    monkeypatch.setattr(parquet_table, "write_parquet", capture_plan_and_write)
    updates_df = with_columns(
        existing_df.filter("close <= 150 OR close <= 450 AND close % 2 = 0"), open="-1D"
    )
    with scoped_settings(spark, {BROADCAST_ROWS_CONF_KEY: "6"}):
        table.upsert_rows(updates_df, clustered=True)
    assert_same_rows(table.read(), upsert_rows(existing_df, updates_df))
    assert len(files_before & set(table.files())) == 1
    assert len(plans) == 1 + 2 and not any(
        "Exchange hashpartitioning" in plan for plan in plans
    )
