"""Tests for fetching, repairing and writing archives. Response bodies, URLs and malformed lines are synthetic."""

from __future__ import annotations

import io
import json
from collections import defaultdict
from datetime import datetime
from itertools import pairwise
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlparse

import pytest

from candlestore.operators.archive import (
    parse_latest_archive_rows,
    bars_as_archive_rows,
    flag_damaged,
)
from candlestore.plans import fetch
from candlestore.queries import archive as queries
from candlestore.queries.archive_sql import SCAN_ARCHIVE
from candlestore.schema import ARCHIVE_HEADER
from candlestore.sources import archive_files
from candlestore.sources.dataset import SCHEMAS
from candlestore.sources.exchange import HttpExchange, Pacing, RecordedExchange
from tests.support import T0, at, create_df, collect_sorted_rows, run_sql

FIRST_WINDOW = T0 - 86_400


def make_archive_line(minute, close="5", volume="1"):
    return f"{T0 + 60 * minute},d,t,5,5,5,{close},{volume},9"


def make_candle(minute, close, volume=1, open_price=5):
    return [T0 + 60 * minute, 4, 6, open_price, close, volume]


def make_single_run(spark):
    """Create a fetch run whose five request windows cover the last day of 2025."""
    return create_df(spark, SCHEMAS["fetch_runs"], [(1, "A/B", at(1.5), 1)])


def make_responses(spark, *bodies, symbol="A"):
    rows = [
        (i, 1, symbol, FIRST_WINDOW + 18_000 * i, 0, at(i), body, None)
        for i, body in enumerate(bodies)
    ]
    return create_df(spark, SCHEMAS["fetch_responses"], rows)


def test_plain_text_archives_are_updated_in_place(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive_files, "SPLIT_BYTES", len(make_archive_line(0)) + 1)
    paths = {
        "A": tmp_path / "_my [prices].txt",
        "B": tmp_path / "idle.csv",
        "C": tmp_path / "new" / "c",
    }
    paths["A"].write_text(
        "\n".join(
            [
                make_archive_line(0, close="1"),
                make_archive_line(1, close="abc"),
                make_archive_line(0),
                "junk" * 40,
            ]
        )
    )
    paths["B"].write_text(make_archive_line(0))
    responses_df = make_responses(
        spark, json.dumps([make_candle(minute, 7) for minute in range(3)])
    )
    files = archive_files.ArchiveFiles(
        spark, {symbol: str(path) for symbol, path in paths.items()}
    )
    report_df = fetch.update_files(
        files, responses_df.union(make_responses(spark, None, symbol="C"))
    )
    assert collect_sorted_rows(report_df) == [
        ("A", 3, 1, 1, 3, T0 + 120, 7),
        ("C", 0, 0, 0, 0, None, None),
    ]
    assert [line.split(",")[6] for line in paths["A"].read_text().splitlines()] == [
        "close",
        "7.00",
        "7.00",
        "5.00",
    ]
    assert (paths["B"].read_text(), paths["C"].read_text()) == (
        make_archive_line(0),
        ARCHIVE_HEADER + "\n",
    )
    assert {file for file in tmp_path.rglob("*") if file.is_file()} == set(
        paths.values()
    )


def test_blank_prices_can_be_flagged_as_damaged(spark):
    lines_df = create_df(
        spark, SCHEMAS["archive_lines"], [(1, "A", make_archive_line(0, close=""))]
    )
    assert collect_sorted_rows(
        flag_damaged(parse_latest_archive_rows(lines_df)), "close", "damaged"
    ) == [(0, False)]
    assert collect_sorted_rows(
        flag_damaged(parse_latest_archive_rows(lines_df, blank_prices_as_zero=False)),
        "close",
        "damaged",
    ) == [(None, True)]


def test_requests_are_throttled_and_sent_once_across_restarts(spark, tmp_path):
    request_log_path = tmp_path / "requests.txt"

    def fake_urlopen(request, timeout):
        with request_log_path.open("a") as log_file:
            print(request.full_url, timeout, file=log_file)
        if "start=2025-12-31T05" in request.full_url:
            raise HTTPError(request.full_url, 429, "slow down", {}, None)
        if "start=2025-12-31T20" in request.full_url:
            raise TimeoutError
        return io.BytesIO(b"[]")

    source = HttpExchange("https://exchange.invalid/", opener=fake_urlopen)
    log = fetch.response_log(spark, str(tmp_path / "log"))
    for _ in range(2):
        responses_df = fetch.fetch(
            make_single_run(spark),
            source,
            log,
            Pacing(pause_seconds=0.05, failure_pause_seconds=0.3),
        )

    sent_requests = request_log_path.read_text().splitlines()
    assert len(sent_requests) == 5
    assert sent_requests[0] == (
        "https://exchange.invalid/products/A%2FB/candles"
        "?granularity=60&start=2025-12-31T00%3A00%3A00.000Z&end=2025-12-31T05%3A00%3A00.000Z 20.0"
    )
    _, received_times, errors = zip(
        *collect_sorted_rows(responses_df, "response_id", "received_at", "error_text")
    )
    assert errors == (None, "status 429: slow down", None, None, "TimeoutError")
    delays = [
        (later - earlier).total_seconds() for earlier, later in pairwise(received_times)
    ]
    assert min(delays) >= 0.05 and delays[1] >= 0.3


def test_responses_are_committed_in_batches_and_missing_windows_are_retried(
    spark, tmp_path
):
    log = fetch.response_log(spark, str(tmp_path))
    throttle = Pacing(pause_seconds=0, save_every=2)
    fetch.fetch(
        make_single_run(spark),
        RecordedExchange(make_responses(spark, "[1]", "[1]")),
        log,
        throttle,
    )
    assert log.version() == 1 + 3
    saved_df = fetch.fetch(
        make_single_run(spark),
        RecordedExchange(make_responses(spark, *["[2]"] * 5)),
        log,
        Pacing.unpaced(2),
    )
    assert [
        body for _, body in collect_sorted_rows(saved_df, "window_start", "body")
    ] == ["[1]", "[1]", "[2]", "[2]", "[2]"]


def test_failed_unthrottled_run_loses_only_last_batch(spark, tmp_path):
    def fake_urlopen(request, timeout):
        if "start=2025-12-31T15" in request.full_url:
            raise RuntimeError("made to fail")
        return io.BytesIO(b"[]")

    log = fetch.response_log(spark, str(tmp_path))
    source = HttpExchange("https://exchange.invalid", opener=fake_urlopen)
    with pytest.raises(Exception, match="made to fail"):
        fetch.fetch(
            make_single_run(spark), source, log, Pacing(pause_seconds=0, save_every=2)
        )
    assert collect_sorted_rows(log.read(), "window_start") == [
        (FIRST_WINDOW,),
        (FIRST_WINDOW + 18_000,),
    ]


def make_long_run_and_responses(spark, num_windows):
    """Create a fetch run and one response per window, each with a single candle whose close is the window index."""
    first_window_start = T0 - 18_000 * num_windows
    responses = [
        (
            i,
            1,
            "A",
            first_window_start + 18_000 * i,
            0,
            at(0),
            json.dumps([make_candle(-i, i)]),
            None,
        )
        for i in range(num_windows)
    ]
    run = (1, "A", at(1.5), num_windows * 18_000 // 86_400)
    return create_df(spark, SCHEMAS["fetch_runs"], [run]), create_df(
        spark, SCHEMAS["fetch_responses"], responses
    )


def test_fast_batches_are_committed_together(spark, tmp_path):
    (run_df, responses_df), log = make_long_run_and_responses(
        spark, 1_200
    ), fetch.response_log(spark, str(tmp_path))
    saved_df = fetch.fetch(
        run_df, RecordedExchange(responses_df), log, Pacing.unpaced(1)
    )
    assert collect_sorted_rows(saved_df, "window_start", "body") == collect_sorted_rows(
        responses_df, "window_start", "body"
    )
    assert log.version() <= 1 + 6


def test_batches_per_commit_decrease_as_source_latency_increases():
    assert [
        Pacing.unpaced(1).waves_per_save(16, seconds) for seconds in (1, 25, 100, 9_999)
    ] == [64, 16, 4, 1]
    assert Pacing().waves_per_save(1, 0.01) == 1


def test_long_replay_returns_all_candles_with_few_commits(spark, tmp_path, monkeypatch):
    num_windows = 1_200 * spark.sparkContext.defaultParallelism
    for name, df in zip(
        ("fetch_runs", "fetch_responses"),
        make_long_run_and_responses(spark, num_windows),
    ):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    log = fetch.response_log(spark, str(tmp_path / "log"))
    monkeypatch.setattr(fetch, "response_log", lambda *_: log)
    assert collect_sorted_rows(
        queries.fetch_candles(spark, str(tmp_path)), "close"
    ) == [(i,) for i in range(num_windows)]
    assert log.version() <= 1 + 6


def test_live_fetch_calls_exchange_and_deduplicates_by_epoch(
    spark, tmp_path, monkeypatch
):
    def fake_urlopen(request, timeout):
        parsed_url = urlparse(request.full_url)
        assert (parsed_url.hostname, timeout) == ("exchange.invalid", 20)
        bounds = [
            int(datetime.fromisoformat(parse_qs(parsed_url.query)[name][0]).timestamp())
            for name in ("end", "start")
        ]
        return io.BytesIO(
            json.dumps([[epoch, 1, 1, 1, bounds[1], 1] for epoch in bounds]).encode()
        )

    monkeypatch.setattr(
        queries, "HttpExchange", lambda url: HttpExchange(url, opener=fake_urlopen)
    )
    session = spark.newSession()
    for name, value in {
        "url": "https://exchange.invalid",
        "lanes": "2",
        "pauseSeconds": "0",
    }.items():
        session.conf.set(f"{queries.EXCHANGE_SETTINGS}.{name}", value)
    make_single_run(spark).write.parquet(f"{tmp_path}/fetch_runs.parquet")
    window_starts = list(range(FIRST_WINDOW, T0, 18_000))
    actual = collect_sorted_rows(
        queries.fetch_live_candles(session, str(tmp_path)), "unix", "close"
    )
    assert actual == list(zip([*window_starts, T0], [FIRST_WINDOW, *window_starts]))


def test_refetch_plan_matches_minute_by_minute_reference(spark, data_dir):
    archives = defaultdict(dict)
    for row in run_sql(SCAN_ARCHIVE, data_dir).to_pylist():
        archives[row["symbol"]][row["unix"]] = row["damaged"]

    expected = []
    for symbol, damaged_by_epoch in archives.items():
        valid_epochs = {
            epoch for epoch, is_damaged in damaged_by_epoch.items() if not is_damaged
        }
        active_days = {
            epoch // 86_400 - day_offset
            for epoch in valid_epochs
            for day_offset in (0, 1)
        }
        start = -(-min(damaged_by_epoch) // 60) * 60
        last_epoch = max(damaged_by_epoch)
        while start <= last_epoch:
            if start not in valid_epochs:
                refetch_epochs = range(start, min(start + 18_000, last_epoch) + 1, 60)
                if start // 86_400 in active_days:
                    refetch_epochs = [
                        epoch for epoch in refetch_epochs if epoch not in valid_epochs
                    ]
                expected.append(
                    (symbol, start, refetch_epochs[-1], len(refetch_epochs))
                )
                start += 18_000
            start += 60
    assert collect_sorted_rows(queries.archive_refetch_plan(spark, data_dir)) == sorted(
        expected
    )
