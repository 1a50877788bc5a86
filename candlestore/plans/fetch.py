"""Fetch candles from the exchange, merge them into the CSV archives and build the feature table."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlestore.operators.archive import parse_latest_archive_rows, decode_candles
from candlestore.operators.backfill import (
    REQUEST_KEY,
    plan_windows,
    classify_window_outcomes,
)
from candlestore.operators.repair import merge_report, repair_merge
from candlestore.plans.build import CsvInput, build
from candlestore.plans.results import ArchiveUpdate, WriteResult
from candlestore.sources.archive_files import ArchiveFiles
from candlestore.sources.archive_folder import ArchiveFolder
from candlestore.sources.exchange import (
    RESPONSE_SCHEMA,
    CandleSource,
    Pacing,
    assign_request_batches,
    fetch_windows,
)
from candlestore.sources.store import FeatureStore, TimeRange
from candlestore.sources.table import ParquetTable
from candlestore.workspace import checkpoint, materialize

# Approximate maximum number of window responses to decode per task.
WINDOWS_PER_TASK = 20_000


def response_log(spark: SparkSession, path: str) -> ParquetTable:
    """Open or create the response log table, partitioned by request window start time."""
    table = ParquetTable(
        spark, path, key=REQUEST_KEY, time_column="timestamp_seconds(window_start)"
    )
    table.create(StructType.fromDDL(RESPONSE_SCHEMA))
    return table


def fetch(
    runs: DataFrame,
    source: CandleSource,
    log_table: ParquetTable,
    throttle: Pacing = Pacing(),
) -> DataFrame:
    """Fetch the runs' windows that have no logged response, and return all logged responses for the runs.

    Failures are logged as responses and are not retried; use `backfill.find_unanswered_windows` to plan retries.
    """
    windows = checkpoint(plan_windows(runs))
    min_start, max_end, window_count = windows.selectExpr(
        "min(window_start)", "max(window_end)", "count(*)"
    ).first()
    time_ranges = [] if min_start is None else [TimeRange(min_start, max_end)]
    unanswered = windows.join(
        log_table.read(time_ranges).select(*REQUEST_KEY), list(REQUEST_KEY), "left_anti"
    )
    # Assign batch IDs (`wave`) while the rows are narrow, and sort by them so each read skips other batches' Parquet pages.
    pending = materialize(
        source.prepare(
            assign_request_batches(unanswered, throttle)
        ).sortWithinPartitions("wave")
    )
    batch_count = pending.selectExpr("coalesce(max(wave) + 1, 0)").first()[0]
    next_batch = 0
    batches_per_commit = 1
    while next_batch < batch_count:
        start_time = time.monotonic()
        batch_windows = pending.filter(
            f"wave >= {next_batch} AND wave < {next_batch + batches_per_commit}"
        )
        log_table.append(fetch_windows(batch_windows, source, throttle), clustered=True)
        next_batch = next_batch + batches_per_commit
        batches_per_commit = throttle.waves_per_save(
            batches_per_commit, time.monotonic() - start_time
        )
    return _load_planned_responses(windows, window_count, log_table.read(time_ranges))


def _load_planned_responses(
    windows: DataFrame, window_count: int, responses: DataFrame
) -> DataFrame:
    """Return the logged responses for `windows` in balanced partitions of bounded size.

    The compressed size of a body understates its decoding cost, so partitioning by file split would leave cores idle.
    """
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * max(
        1, math.ceil(window_count / (parallelism * WINDOWS_PER_TASK))
    )
    request_keys = (
        windows.select(*REQUEST_KEY)
        .repartition(num_partitions, *REQUEST_KEY)
        .hint("shuffle_hash")
    )
    return (
        responses.repartition(num_partitions, *REQUEST_KEY)
        .join(request_keys, list(REQUEST_KEY), "left_semi")
        .select(*responses.columns)
    )


def _merge_into_archive(lines: DataFrame, candles: DataFrame) -> DataFrame:
    return materialize(repair_merge(parse_latest_archive_rows(lines), candles))


def _materialize_candles(responses: DataFrame) -> DataFrame:
    return materialize(
        decode_candles(responses.select("response_id", "symbol", "body"))
    )


def apply_responses(
    archive: ArchiveFolder, responses: DataFrame, label: str | None = None
) -> DataFrame:
    """Merge responses into the archives, commit the result and return a per-symbol report.

    Only the archive partitions that the candles belong to are read and rewritten. The new version is tagged with
    `label` (by default a digest of the responses), and rerunning with the same label is a no-op. This matters because
    amounts are rounded on write, so a second merge could mistake a very small volume for corrupt data.
    """
    digest_sql = "concat(count(*), '-', coalesce(sum(cast(xxhash64(response_id, symbol, body) AS decimal(38, 0))), 0))"
    label = label or responses.selectExpr(digest_sql).first()[0]
    if archive.label() == label:
        empty_candles = _materialize_candles(responses.filter("false"))
        return merge_report(
            repair_merge(empty_candles, empty_candles),
            empty_candles,
            responses,
            archive.totals(),
        )
    candles = _materialize_candles(responses)
    merged = _merge_into_archive(
        archive.read_lines(archive.pieces_of(candles)), candles
    )
    archive.write_rows(merged, label, keep_other_pieces=True)
    return merge_report(merged, candles, responses, archive.totals())


def update_files(files: ArchiveFiles, responses: DataFrame) -> DataFrame:
    """Merge responses into plain archive files in place and return a report per rewritten file.

    The file of every symbol with a response is rewritten, even if the request failed; other files are unchanged.
    """
    affected_files = files.among(responses)
    candles = _materialize_candles(
        responses.join(affected_files.symbols(), "symbol", "left_semi")
    )
    merged = _merge_into_archive(affected_files.read_lines(), candles)
    affected_files.write_rows(merged)
    return merge_report(merged, candles, affected_files.symbols())


def update_archive(
    runs: DataFrame,
    archive: ArchiveFolder,
    source: CandleSource,
    throttle: Pacing = Pacing(),
) -> ArchiveUpdate:
    """Fetch each run's trailing time range, add new minute candles to the archives and repair corrupt rows.

    Windows that fail or get no response are reported and do not stop the update.
    """
    responses = fetch(
        runs,
        source,
        response_log(archive.spark, f"{archive.path}/_responses"),
        throttle,
    )
    return update_archive_from(runs, archive, responses)


def problem_windows(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the runs' request windows that failed, got no response or returned a payload other than candles."""
    return classify_window_outcomes(plan_windows(runs), responses).filter(
        "status NOT IN ('ok', 'empty')"
    )


def update_archive_from(
    runs: DataFrame, archive: ArchiveFolder, responses: DataFrame
) -> ArchiveUpdate:
    """Like `update_archive`, but using previously fetched responses. The reports are saved with the archive."""
    report = apply_responses(archive, responses)
    problems = problem_windows(runs, responses)
    return ArchiveUpdate(
        archive.attach("report", report), archive.attach("problem_windows", problems)
    )


def update_and_build(
    archive: ArchiveFolder, responses: DataFrame, store: FeatureStore, label: str
) -> WriteResult:
    """Update the archives, then build the feature table from the written files.

    `label` identifies this update. If the archives already have this label, a previous attempt
    completed the archive stage, so only the build is run.
    """
    if archive.label() != label:
        apply_responses(archive, responses, label)
    return build(archive.spark, CsvInput.of_archive(archive), store)
