"""Command line for the scheduled jobs. Cluster settings come from spark-submit or spark-defaults.conf."""

from __future__ import annotations

import argparse
import os
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlestore.functions.times import time_literal
from candlestore.operators.archive import bars_as_archive_rows
from candlestore.operators.backfill import DEFAULT_DAYS_BACK
from candlestore.operators.frames import with_columns
from candlestore.operators.quality import DEFAULT_LOOKBACK
from candlestore.operators.serving import chart_envelope
from candlestore.plans import build, fetch, refresh
from candlestore.session import create_session
from candlestore.sources.archive_files import ArchiveFiles
from candlestore.sources.archive_folder import ArchiveFolder
from candlestore.sources.exchange import HttpExchange, Pacing
from candlestore.sources.jdbc import DEFAULT_BATCH_SIZE, DEFAULT_TABLE, JdbcTable
from candlestore.sources.store import FeatureStore
from candlestore.sources.table import ParquetTable
from candlestore.workspace import create_scratch_folder

# Names the store when --store is not given, which keeps database passwords off the command line.
STORE_ENV_VAR = "CANDLESTORE_STORE"
MAX_REPORT_ROWS = 50


def _open_store(spark: SparkSession, options: argparse.Namespace) -> FeatureStore:
    if options.store.startswith("jdbc:"):
        return JdbcTable(
            spark,
            options.store,
            options.table,
            batch_size=options.batch_size,
            symbol=options.only_symbol,
        )
    return ParquetTable(spark, options.store)


def _build_symbols_df(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spark.sql(
        "SELECT explode(array_distinct(:symbols)) AS symbol",
        {"symbols": options.symbols},
    )


def run_fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Download the trailing days from an exchange, and extend and repair the archives."""
    now = time.time()
    runs = with_columns(
        _build_symbols_df(spark, options),
        run_id=f"xxhash64(symbol, {now}D)",
        started_at=time_literal(now),
        days_back=f"{options.days}L",
    )
    source = HttpExchange(options.url)
    pacing = Pacing(options.lanes, options.pause)
    if options.files:
        files = ArchiveFiles(
            spark, dict(zip(options.symbols, options.files, strict=True))
        )
        responses = fetch.fetch(
            runs,
            source,
            fetch.response_log(spark, create_scratch_folder(spark, "responses")),
            pacing,
        )
        fetch.update_files(files, responses).show(len(options.files), truncate=False)
        problems = fetch.problem_windows(runs, responses)
    else:
        archive = ArchiveFolder(spark, options.archive)
        update = fetch.update_archive(runs, archive, source, pacing)
        update.report.show(MAX_REPORT_ROWS, truncate=False)
        print(f"the whole report is in {archive.report_path('report')}")
        problems = update.problem_windows
    print(f"{problems.count()} requests gave no usable answer")


def run_build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV files, or the current archives, into the feature table."""
    settings = {
        "symbol": options.symbol,
        "frequency": options.frequency,
        "strict": not options.skip_bad_files,
        "rejects_path": options.skip_bad_files,
    }
    if options.csv:
        source = build.CsvInput(options.csv, **settings)
    else:
        source = build.CsvInput.of_archive(
            ArchiveFolder(spark, options.archive), **settings
        )
    result = (build.build_and_refresh if options.refresh else build.build)(
        spark, source, _open_store(spark, options)
    )
    if result.skipped_files:
        print(
            f"skipped {result.skipped_files} files, which are listed in {source.rejects_path}"
        )
    print(f"wrote {result.row_count} rows")


def run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute the features at the recent end of each series."""
    store = _open_store(spark, options)
    if options.since:
        result = refresh.refresh_since(store, options.since, options.frequency)
    else:
        job = refresh.refresh_truncated if options.truncated else refresh.refresh_recent
        result = job(store, options.lookback, options.frequency)
    print(f"refreshed {result.row_count} rows")


def run_widen(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the features of further periods to the table."""
    result = refresh.add_periods(
        _open_store(spark, options), options.periods, options.frequency
    )
    print(f"widened {result.row_count} rows")


def run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the table's bars as a new edition of an archive folder."""
    archive = ArchiveFolder(spark, options.archive)
    archive.write_rows(bars_as_archive_rows(_open_store(spark, options).read()))
    print(f"exported to {archive.files()}")


def run_chart(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write close and its 50- and 200-bar means, reduced to chart width, as CSV for any plotting tool."""
    points = chart_envelope(_open_store(spark, options).read())
    points.repartition("symbol").sortWithinPartitions("symbol", "slot").write.csv(
        options.out, header=True
    )
    print(f"wrote chart data to {options.out}")


def build_parser() -> argparse.ArgumentParser:
    store = argparse.ArgumentParser(add_help=False)
    address = os.environ.get(STORE_ENV_VAR)
    store.add_argument(
        "--store",
        default=address,
        required=not address,
        help="table folder or jdbc: address",
    )
    store.add_argument(
        "--table", default=DEFAULT_TABLE, help="table name in a database"
    )
    store.add_argument(
        "--only-symbol",
        help="the symbol of a database table that is keyed by timestamp alone",
    )
    store.add_argument(
        "--batch-size",
        type=int,
        default=DEFAULT_BATCH_SIZE,
        help="rows per database batch",
    )
    store.add_argument("--frequency", default="1min", help="width of the table's bars")

    parser = argparse.ArgumentParser(prog="candlestore", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(job, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__.removeprefix("run_"), help=job.__doc__, parents=parents
        )
        options.set_defaults(job=job)
        return options

    options = command(run_fetch)
    archives = options.add_mutually_exclusive_group(required=True)
    archives.add_argument("--archive", help="folder of all symbols' archives")
    archives.add_argument(
        "--files", nargs="+", help="one plain CSV file per symbol, updated in place"
    )
    options.add_argument(
        "--url",
        default=HttpExchange.base_url,
        help="base address of the exchange's API",
    )
    options.add_argument("--symbols", nargs="+", required=True)
    options.add_argument("--days", type=int, default=DEFAULT_DAYS_BACK)
    options.add_argument(
        "--pause",
        type=float,
        default=Pacing.pause_seconds,
        help="seconds between requests",
    )
    options.add_argument(
        "--lanes", type=int, default=Pacing.lanes, help="requests at a time"
    )

    options = command(run_build, store)
    files = options.add_mutually_exclusive_group(required=True)
    files.add_argument("--csv", help="comma-separated files, folders and globs")
    files.add_argument("--archive")
    options.add_argument(
        "--symbol", help="symbol of all files; by default each file's folder names it"
    )
    options.add_argument(
        "--refresh", action="store_true", help="continue frames from the stored history"
    )
    options.add_argument(
        "--skip-bad-files",
        metavar="TABLE",
        help="list unreadable files here, and go on",
    )

    options = command(run_refresh, store)
    mode = options.add_mutually_exclusive_group()
    mode.add_argument("--since", help="restart all frames at this time")
    mode.add_argument(
        "--truncated",
        action="store_true",
        help="restart all frames at the lookback, in minutes",
    )
    options.add_argument(
        "--lookback",
        type=int,
        default=DEFAULT_LOOKBACK,
        help="bars to redo before the mark",
    )

    command(run_widen, store).add_argument(
        "--periods", type=int, nargs="+", required=True
    )
    command(run_export, store).add_argument("--archive", required=True)
    command(run_chart, store).add_argument("--out", required=True)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    try:
        options.job(
            create_session(settings={"spark.ui.showConsoleProgress": "false"}), options
        )
    except (FileNotFoundError, ConnectionError, build.MissingColumnsError) as error:
        raise SystemExit(f"candlestore: {error}") from error
