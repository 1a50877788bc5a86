from __future__ import annotations

import json

import pytest

from candlestore import cli
from candlestore.operators.archive import bars_as_archive_rows
from candlestore.schema import ARCHIVE_HEADER
from candlestore.sources.table import ParquetTable
from tests.support import T0, collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        args = cli.build_parser().parse_args(command.split())
        args.job(spark, args)
        return capsys.readouterr().out.strip()

    return run_command


def test_build_infers_symbols_from_archive_file_names(spark, run, tmp_path):
    (tmp_path / "arch").mkdir()
    for symbol, price in (("BTC-USD", 9), ("ETH-USD", 2)):
        lines = [f"{T0 + 60 * minute},d,t,1,1,1,{price},1,1" for minute in range(3)]
        (tmp_path / "arch" / f"{symbol}.csv").write_text(
            "\n".join([ARCHIVE_HEADER, *lines])
        )
    assert (
        run(f"build --archive {tmp_path}/arch --store {tmp_path}/table")
        == "wrote 6 rows"
    )
    actual = collect_sorted_rows(
        ParquetTable(spark, f"{tmp_path}/table").read(), "symbol", "close"
    )
    assert actual == [("BTC-USD", 9)] * 3 + [("ETH-USD", 2)] * 3
