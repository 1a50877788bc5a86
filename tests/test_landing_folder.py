"""Tests for writing a table of CSV lines to a landing folder, using synthetic data."""

from __future__ import annotations

from candlestore.sources import csv_files
from candlestore.sources.dataset import SCHEMAS
from tests.support import T0, create_df, collect_sorted_rows


def test_landing_file_round_trips_in_order_through_compressed_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "LINES_PER_PART", 100, raising=False)
    raw_lines = [
        "unix,open,high,low,close",
        *(f"{T0 + 60 * i},1,1,1,{i}" if i % 50 else "" for i in range(1, 1_200)),
    ]
    lines = [
        ("A", "A/a.csv", line_no, raw_line)
        for line_no, raw_line in enumerate(raw_lines, 1)
    ]
    csv_files.write_landing_folder(
        create_df(spark, SCHEMAS["csv_lines"], lines[::-1]), str(tmp_path / "files")
    )

    parts = list(tmp_path.rglob("part-*"))
    assert (
        len(parts) == 12
        and sum(part.stat().st_size for part in parts) < sum(map(len, raw_lines)) / 2
    )
    actual_df = csv_files.read_csv_files(spark, [str(tmp_path / "files")]).lines
    assert (
        collect_sorted_rows(actual_df, "symbol", "file_path", "line_no", "raw_line")
        == lines
    )
