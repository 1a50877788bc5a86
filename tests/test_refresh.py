from __future__ import annotations

import pytest

from candlestore.operators import serving
from candlestore.operators.features import add_features
from candlestore.operators.frames import union_by_name
from candlestore.operators.merge import upsert_rows
from candlestore.operators.refresh import (
    select_blocks_for_changes,
    select_blocks_from_watermark,
    compute_block_stats,
)
from candlestore.operators.series import BLOCK, SeriesSpec
from candlestore.sources.dataset import SCHEMAS
from candlestore.sources.table import ParquetTable
from candlestore.workspace import materialize
from tests.support import T0, at, create_df, make_linear_bars, collect_sorted_rows

HUNDRED_MINUTE_BLOCK_SERIES = SeriesSpec(
    ("symbol",), ("ts",), block=f"(unix_seconds(ts) - {T0}) div 6000"
)


@pytest.fixture(scope="module")
def features(spark):
    return add_features(make_linear_bars(spark, 0, 1_000)).checkpoint()


@pytest.fixture
def table(spark, tmp_path, features):
    table = ParquetTable(spark, str(tmp_path))
    table.replace(features)
    return table


def test_selects_only_blocks_near_watermark(spark):
    block_stats = compute_block_stats(
        make_linear_bars(spark, 0, 1_000),
        HUNDRED_MINUTE_BLOCK_SERIES,
        last_marked="max(if(close <= 750, ts, NULL))",
    )
    assert collect_sorted_rows(
        select_blocks_from_watermark(block_stats, HUNDRED_MINUTE_BLOCK_SERIES, 201),
        BLOCK,
    ) == [(block,) for block in range(4, 10)]


def test_point_in_time_lookup_computes_features_only_for_required_blocks(
    spark, monkeypatch
):
    bars = union_by_name(
        *(
            make_linear_bars(spark, 0, 2_000, symbol, step_seconds=3_600)
            for symbol in ("asked", "other")
        )
    )
    lookups = create_df(
        spark, SCHEMAS["feature_lookups"], [(1, "asked", at(60 * 1_010.5))]
    )
    materialized_dfs = []
    monkeypatch.setattr(
        serving,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    assert collect_sorted_rows(
        serving.point_in_time(lookups, bars), "close", "ma_200"
    ) == [(1_011, 911.5)]
    assert collect_sorted_rows(materialized_dfs[0].groupBy("symbol").count()) == [
        ("asked", 2 * 14 * 24)
    ]


def test_selects_only_blocks_near_changes(spark):
    changes = make_linear_bars(spark, 250, 251).union(
        make_linear_bars(spark, 1_550, 1_551)
    )

    def get_required_blocks(first_valid_row, lookback):
        block_stats = compute_block_stats(
            make_linear_bars(spark, 0, 2_000),
            HUNDRED_MINUTE_BLOCK_SERIES,
            sound_from=f"min(if(close > {first_valid_row}, ts, NULL))",
        )
        return [
            block
            for (block,) in collect_sorted_rows(
                select_blocks_for_changes(
                    block_stats, changes, HUNDRED_MINUTE_BLOCK_SERIES, lookback
                ),
                BLOCK,
            )
        ]

    assert get_required_blocks(0, lookback=100) == [1, 2, 3, 14, 15, 16]
    assert get_required_blocks(0, lookback=101) == [0, 1, 2, 3, 4, 13, 14, 15, 16, 17]
    assert get_required_blocks(650, lookback=100) == [1, 2, 3, 4, 5, 6, 7, 14, 15, 16]
    assert get_required_blocks(9_999, lookback=100) == list(range(1, 20))
