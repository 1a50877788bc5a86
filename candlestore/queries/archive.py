"""Queries that fetch candles from the exchange and update, export and audit the CSV archives."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from candlestore.functions import times
from candlestore.operators import archive, archive_audit, backfill, repair
from candlestore.operators.archive import ARCHIVE_KEY, LINE_FIELDS
from candlestore.operators.cleaning import keep_first
from candlestore.operators.series import SeriesSpec, with_row_index
from candlestore.plans import fetch
from candlestore.queries.staging import (
    stage_archive,
    new_archive,
    new_table,
    stored_bars,
)
from candlestore.schema import AMOUNTS, ARCHIVE_HEADER, BAR_KEY, PRICES
from candlestore.sources.archive_files import ArchiveFiles
from candlestore.sources.dataset import load_for_parsing, load_table
from candlestore.sources.exchange import (
    DEFAULT_EXCHANGE_URL,
    CandleSource,
    HttpExchange,
    Pacing,
    RecordedExchange,
)
from candlestore.workspace import materialize, create_scratch_folder, write_parquet

EXCHANGE_SETTINGS = "spark.candlestore.exchange"
# Responses received at or after this time belong to the second of two successive updates.
SECOND_UPDATE_FROM = "2026-01-02T00:00:00Z"


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fetch_runs")


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_for_parsing(spark, data_dir, "fetch_responses")


def _load_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.parse_latest_archive_rows(
        load_for_parsing(spark, data_dir, "archive_lines")
    )


def _load_response_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.decode_candles(
        _load_responses(spark, data_dir).select(
            "response_id", "run_id", "symbol", "body"
        )
    )


def _load_merged_and_candles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    candles = materialize(
        _load_response_candles(spark, data_dir).drop("date_text", "time_text")
    )
    return (
        materialize(repair.repair_merge(_load_archive_rows(spark, data_dir), candles)),
        candles,
    )


def _fetch(
    spark: SparkSession, data_dir: str, source: CandleSource, pacing: Pacing
) -> DataFrame:
    response_log = fetch.response_log(spark, create_scratch_folder(spark, "responses"))
    return fetch.fetch(_load_runs(spark, data_dir), source, response_log, pacing)


def _fetch_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    source = RecordedExchange(load_table(spark, data_dir, "fetch_responses"))
    return _fetch(
        spark, data_dir, source, Pacing.unpaced(spark.sparkContext.defaultParallelism)
    )


def _decode_fetched_candles(responses: DataFrame) -> DataFrame:
    return archive.decode_candles(responses).select(
        *backfill.REQUEST_KEY, "element_no", *ARCHIVE_KEY, *AMOUNTS
    )


def closed_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing range of complete minutes to fetch for each updater run."""
    return backfill.compute_trailing_ranges(_load_runs(spark, data_dir))


def plan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the exchange request windows for each updater run."""
    return backfill.plan_windows(_load_runs(spark, data_dir))


def fetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every planned window from the recorded exchange and return each request's status."""
    return backfill.classify_window_outcomes(
        plan_backfill(spark, data_dir), _fetch_recorded(spark, data_dir)
    )


def fetch_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the candles for each planned window from the recorded exchange."""
    return _decode_fetched_candles(_fetch_recorded(spark, data_dir))


def fetch_live_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download each run's trailing candles with rate limiting, skip failed windows and deduplicate by epoch.

    The settings `spark.candlestore.exchange.url`, `.lanes` and `.pauseSeconds` override the defaults.
    """

    def get_setting(name: str, default: object) -> str:
        return spark.conf.get(f"{EXCHANGE_SETTINGS}.{name}", str(default))

    pacing = Pacing(
        int(get_setting("lanes", Pacing.lanes)),
        float(get_setting("pauseSeconds", Pacing.pause_seconds)),
    )
    responses = _fetch(
        spark, data_dir, HttpExchange(get_setting("url", DEFAULT_EXCHANGE_URL)), pacing
    )
    order_columns = ["window_start", "element_no"]
    return keep_first(
        _decode_fetched_candles(responses), ["run_id", *ARCHIVE_KEY], order_columns
    ).drop(*order_columns)


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan requests for the parts of the backfill ranges that have no usable response."""
    return backfill.find_unanswered_windows(
        _load_runs(spark, data_dir), _load_responses(spark, data_dir)
    )


def decode_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid candles in the exchange responses into typed rows in the archive layout."""
    return _load_response_candles(spark, data_dir).selectExpr(
        "response_id",
        "element_no",
        *ARCHIVE_KEY,
        "date_text AS utc_date",
        "time_text AS utc_time",
        *AMOUNTS,
    )


def filter_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response elements with a valid epoch and finite OHLC prices."""
    elements = archive.filter_complete_elements(
        archive.parse_response_elements(_load_responses(spark, data_dir))
    )
    return elements.select("response_id", "element_no", "unix", *PRICES)


def scan_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive files as one typed row per epoch and flag the rows that need repair."""
    return archive.flag_damaged(
        archive.parse_latest_archive_rows(stage_archive(spark, data_dir).read_lines())
    )


def flag_damaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fetched candles that are damaged and can therefore be replaced by a later version."""
    return archive.flag_damaged(_load_response_candles(spark, data_dir)).select(
        "response_id", "element_no", "damaged"
    )


def latest_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row of each archive."""
    return archive.get_latest_candles(_load_archive_rows(spark, data_dir)).select(
        *ARCHIVE_KEY, "date_text", "time_text", "close"
    )


def repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all responses into the archive rows and return typed rows with their source response ID."""
    merged = repair.repair_merge(
        _load_archive_rows(spark, data_dir), _load_response_candles(spark, data_dir)
    )
    return merged.select("symbol", *LINE_FIELDS, "response_id")


def update_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the archive files from the responses and read their lines back."""
    folder = stage_archive(spark, data_dir)
    fetch.update_archive_from(
        _load_runs(spark, data_dir), folder, _load_responses(spark, data_dir)
    )
    return folder.read_written_rows()


def update_archive_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two successive in-place updates to one CSV file per symbol and read the rewritten files back."""
    lines = load_table(spark, data_dir, "archive_lines")
    responses = _load_responses(spark, data_dir)
    folder = create_scratch_folder(spark, "plain-files")
    symbol_rows = (
        lines.select("symbol").union(responses.select("symbol")).distinct().collect()
    )
    paths = {
        symbol: f"{folder}/{hashlib.sha256(symbol.encode()).hexdigest()}.csv"
        for (symbol,) in symbol_rows
    }
    files = ArchiveFiles(spark, paths)
    files.among(lines).restore_lines(lines)
    is_first_update = f"received_at < {times.time_literal(times.to_epoch_seconds(SECOND_UPDATE_FROM))}"
    for name, condition in (
        ("first", is_first_update),
        ("second", f"NOT {is_first_update}"),
    ):
        write_parquet(
            fetch.update_files(files, responses.filter(condition)),
            f"{folder}/reports/{name}",
        )

    written_lines = (
        files.among(responses).read_lines().filter(f"raw_line != '{ARCHIVE_HEADER}'")
    )
    indexed_lines = with_row_index(
        materialize(written_lines),
        SeriesSpec(("symbol",), order=("line_id",), block=f"line_id div {2**20}"),
    )
    epoch_expr = "bigint(substring_index(raw_line, ',', 1)) AS unix"
    return indexed_lines.selectExpr(
        "symbol", epoch_expr, "row_index + 1 AS row_no", "raw_line"
    )


def update_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merge counts and the latest close per symbol after an archive update."""
    archive_lines, responses = (
        load_table(spark, data_dir, name)
        for name in ("archive_lines", "fetch_responses")
    )
    symbols = archive_lines.select("symbol").union(responses.select("symbol"))
    return repair.merge_report(*_load_merged_and_candles(spark, data_dir), symbols)


def merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the merge counts of an archive update across all symbols."""
    counters = ("checked", "inserted", "updated", "total_rows")
    return update_archive_report(spark, data_dir).selectExpr(
        *(f"coalesce(sum({n}), 0) AS {n}" for n in counters)
    )


def scheduled_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many archive rows each updater run inserted or repaired when applied in order."""
    responses = load_table(spark, data_dir, "fetch_responses")
    return repair.run_report(
        *_load_merged_and_candles(spark, data_dir),
        _load_runs(spark, data_dir),
        responses,
    )


def archive_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every insert and repair in an archive update with its source response ID."""
    return repair.change_log(*_load_merged_and_candles(spark, data_dir))


def fetch_then_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the archive files from the responses, then build a feature table from those files."""
    table = new_table(spark)
    fetch.update_and_build(
        stage_archive(spark, data_dir),
        _load_responses(spark, data_dir),
        table,
        "catch-up",
    )
    return table.read().select(*BAR_KEY, "close", "ma_200")


def write_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archives in canonical form: a header, then one line per epoch, newest first."""
    folder = new_archive(spark)
    folder.write_rows(_load_archive_rows(spark, data_dir))
    return folder.read_written_rows()


def export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored bars as CSV archives and read their lines back."""
    folder = new_archive(spark)
    folder.write_rows(archive.bars_as_archive_rows(stored_bars(spark, data_dir)))
    return folder.read_written_rows().selectExpr(
        "symbol", "timestamp_seconds(unix) AS ts", "row_no", "raw_line"
    )


def format_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the stored prices and volumes as the fixed-point strings used in the archive."""
    return archive.format_amounts(stored_bars(spark, data_dir)).select(
        *BAR_KEY, *AMOUNTS
    )


def format_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored bar's timestamp for archives, databases and the exchange, and parse the datetime back."""
    epoch_expr = "unix_seconds(ts)"
    return stored_bars(spark, data_dir).selectExpr(
        *BAR_KEY,
        f"{times.format_date(epoch_expr)} AS date_text",
        f"{times.clock_text(epoch_expr)} AS time_text",
        f"{times.format_datetime(epoch_expr)} AS datetime_text",
        f"{times.format_iso_timestamp(epoch_expr)} AS iso_text",
        f"{times.parse_datetime(times.format_datetime(epoch_expr))} AS parsed_ts",
    )


def archive_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count damaged archive rows per symbol and day, plus zero-price rows that an update would not repair."""
    return archive_audit.build_damage_report(
        load_for_parsing(spark, data_dir, "archive_lines")
    )


def archive_exchange_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive rows that are not flagged as damaged but whose prices differ from the exchange's."""
    return archive_audit.find_exchange_mismatches(
        _load_archive_rows(spark, data_dir), _load_response_candles(spark, data_dir)
    )


def archive_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the fewest requests that cover every missing or damaged minute of each archive."""
    return archive_audit.plan_refetch(_load_archive_rows(spark, data_dir))


def reconcile_table_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes where the feature table and the archive differ."""
    return archive_audit.reconcile_with_bars(
        _load_archive_rows(spark, data_dir), stored_bars(spark, data_dir)
    )
