"""Tests for streaming jobs, whose results must be unaffected by a failure and restart between any two writes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candlestore.operators import series
from candlestore.queries import streams, streams_sql
from candlestore.sources.dataset import SCHEMAS
from candlestore.storage import VersionLog
from candlestore.streaming.bars import FinalizedBars, CsvBars
from candlestore.streaming.inbox import read_csv_inbox, read_parquet_inbox
from candlestore.streaming.job import StreamJob
from candlestore.streaming.live import RollingFeatures
from candlestore.streaming.monitors import FeedHealth, FeedSessions
from candlestore.workspace import shared_folder
from tests.support import (
    T0,
    assert_same_rows,
    at,
    create_df,
    collect_sorted_rows,
    run_sql,
)

STREAM_NAMES = [name for name in vars(streams) if name.startswith("stream_")]


def make_arrival(arrival_id, received_minute, event_minute, close=1.0):
    return (
        arrival_id,
        "A",
        at(received_minute),
        at(event_minute),
        1,
        1,
        1,
        close,
        1,
        None,
    )


def process_arrivals(job: StreamJob, *arrivals) -> None:
    inbox = f"{job.folder}/inbox"
    create_df(job.spark, SCHEMAS["candle_feed"], arrivals).coalesce(1).write.mode(
        "append"
    ).parquet(inbox)
    job.start(
        read_parquet_inbox(job.spark, inbox, SCHEMAS["candle_feed"])
    ).awaitTermination()


def test_finalized_bars_are_immutable_and_late_candles_go_to_late_table(
    spark, tmp_path
):
    job = FinalizedBars(spark, str(tmp_path))
    process_arrivals(
        job, make_arrival(1, 1, 0, close=5), make_arrival(2, 1.5, 500, close=9)
    )
    process_arrivals(job, make_arrival(3, 2.99, 0, close=6))
    assert collect_sorted_rows(job.bars.read(), "close") == []
    process_arrivals(
        job, make_arrival(4, 3, 0, close=7), make_arrival(5, 3, 0, close=None)
    )
    process_arrivals(
        job, make_arrival(4, 3, 0, close=7), make_arrival(3, 2.99, 0, close=6)
    )
    assert collect_sorted_rows(job.bars.read(), "ts", "close") == [(at(0), 6)]
    assert collect_sorted_rows(job.late.read(), "arrival_id") == [(4,)]


def test_late_candle_merges_two_sessions(spark, tmp_path):
    job = FeedSessions(spark, str(tmp_path))
    process_arrivals(job, make_arrival(1, 1, 0), make_arrival(2, 11, 10))
    assert collect_sorted_rows(job.sessions.read(), "first_ts", "outage_seconds") == [
        (at(0), None),
        (at(10), 600),
    ]
    process_arrivals(job, make_arrival(3, 99, 5), make_arrival(4, 99, 10))
    assert collect_sorted_rows(job.sessions.read()) == [("A", at(0), at(10), 3, None)]


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    job = FeedSessions(spark, str(tmp_path / "job"))
    for arrival_id, minute in enumerate([10, 0, 10, 5]):
        arrival_df = create_df(
            spark, SCHEMAS["candle_feed"], [make_arrival(arrival_id, 99, minute)]
        )
        arrival_df.coalesce(1).write.mode("append").parquet(inbox)
    query = job.start(
        read_parquet_inbox(spark, inbox, SCHEMAS["candle_feed"], maxFilesPerTrigger="1")
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 4
    assert collect_sorted_rows(job.sessions.read()) == [("A", at(0), at(10), 3, None)]


def test_rolling_features_ignore_duplicates_revisions_and_late_candles_across_batches(
    spark, tmp_path
):
    job = RollingFeatures(spark, str(tmp_path), periods=[2])
    process_arrivals(
        job, make_arrival(1, 1, 0, close=2), make_arrival(2, 6, 5, close=4)
    )
    ignored_arrivals = [
        make_arrival(2, 6, 5, close=4),
        make_arrival(3, 7, 5),
        make_arrival(4, 7, 3),
        make_arrival(5, 7, 99),
    ]
    process_arrivals(job, *ignored_arrivals, make_arrival(6, 7, 6, close=8))
    assert collect_sorted_rows(job.output.read(), "arrival_id", "ma_2") == [
        (1, 2),
        (2, 3),
        (6, 6),
    ]


def test_burst_within_one_minute_is_split_into_bounded_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(series, "BLOCK_STEPS", 7)
    job = RollingFeatures(spark, str(tmp_path), periods=[10])
    burst = [make_arrival(2 * i, 1, i / 600, close=i) for i in range(120)]
    process_arrivals(job, *burst[:60], make_arrival(101, 1, 0.5 / 600, close=999))
    process_arrivals(job, *burst[50:])
    expected = [(2 * i, (max(i - 9, 0) + i) / 2) for i in range(120)]
    assert collect_sorted_rows(job.output.read(), "arrival_id", "ma_10") == expected
    block_counts_df = (
        job.table("recent", time_column=None).read().groupBy(series.BLOCK).count()
    )
    assert (
        max(collect_sorted_rows(block_counts_df, "count")) == (7,)
        and series.BLOCK not in job.output.read().columns
    )


def test_feed_health_deduplicates_arrivals_regardless_of_lateness(spark, tmp_path):
    job = FeedHealth(spark, str(tmp_path))
    process_arrivals(job, make_arrival(1, 4, 0))
    process_arrivals(
        job, make_arrival(1, 4, 0), make_arrival(2, 60_000, 59_999, close=None)
    )
    process_arrivals(job, make_arrival(1, 4, 0))
    assert collect_sorted_rows(job.health.read()) == [
        ("A", at(0), 3, 1, 0, 1, 0, 240),
        ("A", at(60_000), 1, 1, 1, 0, 0, None),
    ]


@pytest.mark.parametrize("monitor", [FeedHealth, FeedSessions])
def test_write_volume_is_constant_per_batch_with_no_state_or_temp_files(
    spark, tmp_path, monkeypatch, monitor
):
    inbox = str(tmp_path / "inbox")
    job = monitor(spark, str(tmp_path / "job"))
    num_batches = 5
    for hour in range(num_batches):
        arrivals = [
            make_arrival(minute, minute, minute)
            for minute in range(60 * hour, 60 * hour + 60)
        ]
        create_df(spark, SCHEMAS["candle_feed"], arrivals).coalesce(1).write.mode(
            "append"
        ).parquet(inbox)
    original_process = job.process
    cumulative_row_counts = []

    def process_and_count(batch_df, batch):
        original_process(batch_df, batch)
        cumulative_row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in tmp_path.glob("job/**/*.parquet")
            )
        )

    monkeypatch.setattr(job, "process", process_and_count)
    temp_paths_before = set(Path(shared_folder(spark)).rglob("*"))
    query = job.start(
        read_parquet_inbox(spark, inbox, SCHEMAS["candle_feed"], maxFilesPerTrigger="1")
    )
    query.awaitTermination()
    assert cumulative_row_counts == [
        cumulative_row_counts[0] * (i + 1) for i in range(num_batches)
    ]
    assert (
        not query.lastProgress.stateOperators
        and set(Path(shared_folder(spark)).rglob("*")) <= temp_paths_before
    )


def test_csv_bars_merge_same_minute_across_files_and_report_invalid_files(
    spark, tmp_path
):
    symbol_dir = tmp_path / "inbox" / "A"
    symbol_dir.mkdir(parents=True)
    job = CsvBars(spark, str(tmp_path / "job"))
    file_batches = [
        {"b.csv": f"unix,open,high,low,close\n{T0},1,1,1,1", "c.csv": "unix;open\n1;1"},
        {"a.csv": f"close,low,high,open,time\n9,9,9,9,{T0}\n3,3,3,3,{T0 + 30}"},
    ]
    for files in file_batches:
        for name, content in files.items():
            (symbol_dir / name).write_text(content)
        job.start(read_csv_inbox(spark, str(symbol_dir.parent))).awaitTermination()
    assert collect_sorted_rows(job.bars.read(), "symbol", "open", "high", "close") == [
        ("A", 1, 3, 3)
    ]
    assert collect_sorted_rows(job.rejected.read(), "missing") == [
        ("unix,open,high,low,close",)
    ]


@pytest.fixture(scope="module")
def results_after_failures(spark, awkward_dir):
    """Return a (result, restart count) future per stream, injecting a failure after each write in its second batch."""
    original_publish = VersionLog.publish
    original_start = StreamJob.start
    log_dirs_to_fail: set[str] = set()
    restart_counts: dict[int, int] = {}
    batch_counts: dict[str, int] = {}

    def publish_and_fail(version_log, version, record):
        original_publish(version_log, version, record)
        # Fail only once per log: streams that rely on idempotent upserts publish again on retry.
        if version_log._folder in log_dirs_to_fail:
            log_dirs_to_fail.remove(version_log._folder)
            raise OSError("made to fail")

    def start_with_retries(job, stream, **options):
        batch_counts[job.folder] = batch_counts.get(job.folder, 0) + 1
        if batch_counts[job.folder] == 2:
            log_dirs_to_fail.update(
                f"{table.path}/_versions"
                for table in vars(job).values()
                if hasattr(table, "has_applied")
            )
        while True:
            query = original_start(job, stream, **options)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as error:
                assert "made to fail" in str(error)
                restart_counts[id(job.spark)] = restart_counts.get(id(job.spark), 0) + 1

    sessions = {name: spark.newSession() for name in STREAM_NAMES}

    def run_stream(name):
        return (
            getattr(streams, name)(sessions[name], awkward_dir).toArrow(),
            restart_counts[id(sessions[name])],
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(VersionLog, "publish", publish_and_fail)
        patch.setattr(StreamJob, "start", start_with_retries)
        return {name: pool.submit(run_stream, name) for name in STREAM_NAMES}


@pytest.mark.parametrize("name", STREAM_NAMES)
def test_failures_between_writes_cause_no_data_loss_or_duplicates(
    results_after_failures, awkward_dir, name
):
    result, restart_count = results_after_failures[name].result()
    assert restart_count >= 1
    assert_same_rows(result, run_sql(getattr(streams_sql, name.upper()), awkward_dir))
