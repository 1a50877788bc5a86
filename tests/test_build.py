"""Tests for building the feature table from CSV files. The malformed input lines are synthetic."""

from __future__ import annotations

import gzip

import pytest

from candlestore.operators.csv_lines import ALIASES
from candlestore.plans.build import (
    CsvInput,
    MissingColumnsError,
    ResumableBuild,
    build,
    build_and_refresh,
    load_candles,
)
from candlestore.session import scoped_settings
from candlestore.sources.csv_files import expand_paths, read_csv_files
from candlestore.sources.table import ParquetTable
from tests.support import T0, assert_same_rows, at, collect_sorted_rows

HEADER = "unix,open,high,low,close"


def write_file(path, *lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def write_linear_csv(path, minutes) -> str:
    return write_file(path, HEADER, *(f"{T0 + 60 * i},1,1,1,{i + 1}" for i in minutes))


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"))


def test_builds_five_minute_features_from_dirty_csv(spark, tmp_path, table):
    path = write_file(
        tmp_path / "ETH-USD" / "dirty.csv",
        "unix,open,high,low,close,volume,quote_volume",
        "1767225600,10,12,9,11,2,22",
        "1767225660000,11,15,10,14,1,",
        "1767225600,10,13,9,12,3,36",
        "1767225600,abc,13,9,12,3,36",
        "1420070399,1,1,1,1,1,1",
        "1767226200,20,21,19,20,0,0",
        "1767226260,20,23,20,22,,",
        "1767225600000000,1,1,1,1,1,1",
    )
    assert build(spark, CsvInput(path, frequency="5min"), table).row_count == 2
    first, second = collect_sorted_rows(table.read(), *table.read().columns[:13])
    assert (first[:2], second[:2]) == (("ETH-USD", at(0)), ("ETH-USD", at(10)))
    assert first[2:] == (T0 + 60, 10, 15, 9, 14, 12.56, 4, 50, 14, None, None)
    assert second[2:] == (T0 + 660, 20, 23, 19, 22, 21, 0, 0, 18, 8, 8.44)


def test_later_patterns_take_precedence_and_duplicate_paths_keep_first_position(
    spark, tmp_path
):
    for name, close in (("a", 1), ("b", 2), ("c", 3)):
        write_file(tmp_path / f"{name}.csv", HEADER, f"{T0},1,1,1,{close}")

    def load_close_prices(*patterns):
        source = CsvInput(
            " , ".join(str(tmp_path / pattern) for pattern in patterns), symbol="X"
        )
        return collect_sorted_rows(load_candles(spark, source), "symbol", "close")

    assert load_close_prices("{a,b,c}.csv") == [("X", 3)]
    assert load_close_prices("c.csv", "*.csv", "nothing-*.csv") == [("X", 2)]


def test_expand_paths_raises_on_missing_files_but_tolerates_one_unmatched_glob(
    spark, tmp_path, monkeypatch
):
    existing_path = write_file(tmp_path / "a.csv", HEADER)
    monkeypatch.setenv("HOME", str(tmp_path))
    assert expand_paths(spark, ["~/a.csv", existing_path, f"{tmp_path}/*.tsv"]) == [
        existing_path
    ]
    for paths in ([existing_path, f"{tmp_path}/b.csv"], [f"{tmp_path}/*.tsv"], " , "):
        with pytest.raises(FileNotFoundError):
            expand_paths(spark, paths)


def test_lines_are_numbered_across_splits_and_in_compressed_files(spark, tmp_path):
    lines = [
        HEADER,
        *(
            f"{T0},1,1,1,{line_no}" if line_no % 9 else ""
            for line_no in range(2, 3_000)
        ),
    ]
    write_file(tmp_path / "A" / "plain.csv", *lines)
    (tmp_path / "A" / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = collect_sorted_rows(
            read_csv_files(spark, str(tmp_path)).lines,
            "line_no",
            "raw_line",
            "close_field",
        )
    assert actual == sorted(
        [(line_no, line, 5) for line_no, line in enumerate(lines, start=1)] * 2
    )


def test_missing_required_columns_raise_only_in_strict_mode(spark, tmp_path, caplog):
    write_file(tmp_path / "A" / "bad.csv", "date,open,high,low,last", "x,1,1,1,1")
    write_linear_csv(tmp_path / "A" / "good.csv", [0])
    with pytest.raises(MissingColumnsError, match="bad.csv lacks unix,close"):
        load_candles(spark, CsvInput(str(tmp_path), strict=True))
    assert load_candles(spark, CsvInput(str(tmp_path))).count() == 1
    assert "bad.csv lacks unix,close" in caplog.text


def test_every_skipped_file_is_listed_and_counted(spark, tmp_path, table):
    for i in range(25):
        write_file(tmp_path / "A" / f"bad-{i}.csv", "date,last", "x,1")
    write_linear_csv(tmp_path / "A" / "good.csv", [0])
    result = build(
        spark,
        CsvInput(f"{tmp_path}/A", rejects_path=f"{tmp_path}/rejects"),
        table,
        periods=[3],
    )
    assert (result.row_count, result.skipped_files) == (1, 25)
    assert (
        ParquetTable(spark, f"{tmp_path}/rejects")
        .read()
        .select("file_path")
        .distinct()
        .count()
        == 25
    )


def test_column_aliases_can_be_overridden(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv", "unix,open,high,low,Day's Last", f"{T0},1,1,1,7"
    )
    source = CsvInput(path, aliases=ALIASES | {"close": ("close", "day's last")})
    assert collect_sorted_rows(load_candles(spark, source), "close") == [(7,)]


def test_build_resets_window_frames_but_refresh_includes_history(
    spark, tmp_path, table
):
    initial_path = write_linear_csv(tmp_path / "A" / "1.csv", range(300))
    incremental_path = write_linear_csv(tmp_path / "A" / "2.csv", range(300, 310))
    build(spark, CsvInput(initial_path), table)
    build(spark, CsvInput(incremental_path), table)
    assert collect_sorted_rows(
        table.read().filter("close = 301"), "ma_200", "slope"
    ) == [(301, None)]
    assert build_and_refresh(spark, CsvInput(incremental_path), table).row_count == 10
    assert collect_sorted_rows(
        table.read().filter("close = 301"), "ma_200", "slope"
    ) == [(201.5, 1)]
    assert table.read().count() == 310


def test_incremental_load_preserves_bucket_origin_when_frequency_does_not_divide_a_day(
    spark, tmp_path, table
):
    for name, minute in (("1.csv", 10), ("2.csv", 1_445)):
        build(
            spark,
            CsvInput(
                write_linear_csv(tmp_path / "A" / name, [minute]), frequency="7min"
            ),
            table,
            periods=[3],
        )
    assert collect_sorted_rows(table.read(), "ts") == [(at(7),), (at(1_442),)]


def test_incremental_load_preserves_bucket_origin_for_multi_week_frequency(
    spark, tmp_path, table
):
    for name, day in (("1.csv", 0), ("2.csv", 7)):
        source = CsvInput(
            write_linear_csv(tmp_path / "A" / name, [1_440 * day]), frequency="2W"
        )
        build(spark, source, table, periods=[3])
    assert collect_sorted_rows(table.read(), "ts") == [
        (at(1_440 * 3),),
        (at(1_440 * 17),),
    ]


def test_interrupted_build_stays_uncommitted_and_resumes_without_source_files(
    spark, tmp_path, table
):
    path = write_linear_csv(tmp_path / "A" / "long.csv", range(0, 90_000, 150))
    expected_table = ParquetTable(spark, str(tmp_path / "other"))
    build(spark, CsvInput(path), expected_table)

    assert (
        ResumableBuild(CsvInput(path), table, "load", slices=2).run(max_slices=1)
        is None
    )
    assert table.obsolete_files() and table.read().count() == 0

    resumed_build = ResumableBuild(
        CsvInput(str(tmp_path / "gone.csv")), ParquetTable(spark, table.path), "load"
    )
    assert resumed_build.run().row_count == 600
    assert_same_rows(table.read(), expected_table.read())
    version = table.version()
    assert resumed_build.run().row_count == 600 and table.version() == version
