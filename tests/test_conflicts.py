"""Tests for detecting candles with conflicting prices, using synthetic CSV lines."""

from __future__ import annotations

from candlestore.operators.csv_lines import find_price_conflicts, add_field_positions
from candlestore.sources.dataset import SCHEMAS
from tests.support import T0, at, create_df, get_executed_plan, collect_sorted_rows


def test_conflicts_are_counted_without_an_expand_node(spark):
    files = {
        "a": [(0, "9"), (0, "1"), (1, "0.0")],
        "b": [(0, "9.0"), (0, "4"), (0, "4"), (1, "-0")],
    }
    lines = [("A", name, 1, "unix,open,high,low,close") for name in files] + [
        ("A", name, line_no, f"{T0 + 60 * minute},1,1,1,{close}")
        for name, candles in files.items()
        for line_no, (minute, close) in enumerate(candles, 2)
    ]
    conflicts_df = find_price_conflicts(
        add_field_positions(create_df(spark, SCHEMAS["csv_lines"], lines))
    )
    assert collect_sorted_rows(conflicts_df) == [("A", at(0), 5, 2, 3, 1, 9, 4, "b")]
    assert "Expand" not in get_executed_plan(conflicts_df)
