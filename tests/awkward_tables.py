"""Generators for small raw tables that consist mostly of edge cases.

All symbols, prices and corrupted lines are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from candlestore.operators.series import BLOCK_STEPS
from candlestore.schema import ARCHIVE_HEADER, ARROW_TIME, EARLIEST_EPOCH, LATEST_EPOCH
from candlestore.sources.dataset import SCHEMAS
from tests.support import T0

# Symbols that differ only in case, padding or Unicode normalization, or that contain special path characters.
SYMBOLS = [
    "AB-USD",
    "ab-usd",
    "AB-USD ",
    "ÄB",
    "A\u0308B",
    "a/b=c%2F+*[x]{y},z|",
    "",
    "_.~",
    "007",
    "\U0001f600",
]
# A boundary between two blocks of minute bars, two weeks into 2026.
BLOCK_BOUNDARY = (T0 // (60 * BLOCK_STEPS) + 1) * 60 * BLOCK_STEPS
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": ARROW_TIME,
}
_INVALID_NUMBERS = [
    "",
    " ",
    "NaN",
    "inf",
    "-Infinity",
    "1d",
    "2f",
    "0x1p3",
    "1e999",
    "1.2.3",
    "--",
    "1_0",
    "٣",
    "n/a",
]


def _epoch_to_datetime(epoch: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=epoch)


def _generate_epochs(rng: random.Random, scenario: int) -> list[int]:
    """Generate one series' epochs: dense across a block boundary, sparser than blocks, bursty, or very short."""
    if scenario == 0:
        return [
            BLOCK_BOUNDARY + 60 * i for i in range(-1600, 500) if rng.random() > 0.02
        ]
    if scenario == 1:
        return [EARLIEST_EPOCH + 60 * 19_007 * i for i in range(310)]
    if scenario in (2, 3, 4):
        starts = sorted(
            rng.sample(range(T0 - 200 * 86_400, T0 + 40 * 86_400, 86_400), 9)
        )
        return [
            start - 1_800 + 60 * i
            for start in starts
            for i in range(rng.choice([1, 12, 70, 201, 260]))
        ]
    return [T0 - 120 + 60 * i for i in range((1, 2, 4, 11, 60)[scenario - 5])]


def _generate_random_walk(rng: random.Random, length: int) -> list[float]:
    prices = [rng.choice([3.0, 250.0, 9_000.0])]
    for index in range(length - 1):
        is_flat = 500 <= index < 800
        prices.append(
            prices[-1]
            if is_flat
            else round(prices[-1] * math.exp(rng.gauss(0, 0.002)), 3)
        )
    return prices


def _maybe_replace(rng: random.Random, value, replacements, probability: float = 0.03):
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_stored_bars(rng: random.Random):
    for scenario, symbol in enumerate(SYMBOLS):
        epochs = _generate_epochs(rng, scenario)
        for index, (epoch, price) in enumerate(
            zip(epochs, _generate_random_walk(rng, len(epochs)))
        ):
            prices = [
                _maybe_replace(rng, price + delta, [None, 0.0, -1.005, 0.125])
                for delta in (0.01, 0.5, -0.5, 0, 0.1)
            ]
            volumes = [
                _maybe_replace(
                    rng, rng.uniform(0, 9) * unit, [None, 0.0, -rng.random()]
                )
                for unit in (1, price)
            ]
            if 1_450 <= index < 1_700:
                volumes = [0.0, 0.0]
            values = (
                [None] * 8
                if scenario == 3 and 30 <= index < 250
                else [float(epoch), *prices, *volumes]
            )
            stale_value = (
                None
                if scenario == 2 or index > 0.9 * len(epochs) or rng.random() < 0.1
                else price
            )
            yield symbol, _epoch_to_datetime(
                epoch
            ), *values, stale_value, stale_value and 0.25


def _generate_candle_feed(rng: random.Random):
    arrivals = []
    for scenario, symbol in enumerate(SYMBOLS[:-1]):
        epochs = _generate_epochs(rng, scenario)[-700:]
        for index, (epoch, price) in enumerate(
            zip(epochs, _generate_random_walk(rng, len(epochs)))
        ):
            for offset in rng.choice([[0]] * 6 + [[0, 0, 0], [0, 20.5, 59.999999]]):
                # One symbol is backfilled newest first; the others mostly arrive on time.
                delay = _maybe_replace(
                    rng,
                    rng.uniform(60, 65),
                    [180 - offset, 179.5 - offset, -200, 4e3, 3e6, 9e7],
                    0.15,
                )
                received_at = (
                    T0 + 4e6 - index if scenario == 4 else epoch + offset + delay
                )
                edge_values = [None, math.nan, math.inf, -math.inf, 0.0, -2.0]
                amounts = [
                    _maybe_replace(rng, price + rng.random(), edge_values, 0.02)
                    for _ in range(4)
                ]
                amounts += [
                    _maybe_replace(rng, rng.uniform(0, 50), edge_values, 0.2)
                    for _ in range(2)
                ]
                edge_timestamps = [
                    None,
                    *map(
                        _epoch_to_datetime,
                        (
                            0,
                            EARLIEST_EPOCH - 1,
                            EARLIEST_EPOCH,
                            LATEST_EPOCH,
                            LATEST_EPOCH + 1,
                        ),
                    ),
                ]
                arrivals.append(
                    (
                        symbol,
                        _epoch_to_datetime(received_at),
                        _maybe_replace(
                            rng, _epoch_to_datetime(epoch + offset), edge_timestamps
                        ),
                        *amounts,
                    )
                )
    for gap in (0, 300, 600, 900.000001):
        arrivals.append(
            (
                "only-fed",
                _epoch_to_datetime(T0 + 5_000 - gap),
                _epoch_to_datetime(T0 + gap),
                1.0,
                1.0,
                1.0,
                1.0,
                None,
                None,
            )
        )
    for arrival_id, arrival in zip(
        count(5, 1_000_003), sorted(arrivals, key=lambda row: row[1])
    ):
        yield from [(arrival_id, *arrival)] * _maybe_replace(rng, 1, [2, 5])


def _generate_csv_lines(rng: random.Random):
    headers = [
        ARCHIVE_HEADER,
        '\ufeff"Close", open ,"a, note",LOW,high,volume_usdt,Volume (ETH),volume,time,unix\r',
        "time,close,low,high,open,close",
        "timestamp_unix,open,high,low,last,volume",
        "unix;open;high;low;close",
        "",
    ]
    for scenario, symbol in enumerate(SYMBOLS):
        for version, header in enumerate(
            rng.sample(headers[:3], 3) + [headers[3 + scenario % 3]]
        ):
            path = f"{['_in', 'Z', 'é x', '.a'][version]}/{scenario} {symbol}.csv"
            lines = [header]
            for epoch in (
                _generate_epochs(rng, scenario)[-650:]
                if version < 3 or scenario % 2
                else []
            ):
                if rng.random() < 0.4:
                    continue
                timestamps = [
                    epoch,
                    epoch * 1000,
                    f"{epoch + 7}.25",
                    f"{epoch * 1000 + 30_001}.5",
                    f"{epoch / 1e9!r}e9",
                ]
                edge_timestamps = [
                    epoch * 10**6,
                    -epoch,
                    "1e300",
                    EARLIEST_EPOCH - 1,
                    LATEST_EPOCH,
                    "09:30:00",
                ]
                timestamp = _maybe_replace(rng, rng.choice(timestamps), edge_timestamps)
                fields = []
                for name in header.replace("a, note", "note").lower().split(","):
                    value = (
                        timestamp
                        if "unix" in name or name == "time"
                        else rng.choice([5, 6.5, "+7.", ".5e1", -1, 0])
                    )
                    value = _maybe_replace(rng, value, _INVALID_NUMBERS, 0.01)
                    text = _maybe_replace(
                        rng,
                        f"{value}",
                        [f'"{value}"', f" {value}\t", f' " {value}" ', '"1,204.50"'],
                    )
                    fields.append(
                        '"halt, ""resent"" 補正"' * rng.choice([1, 40])
                        if "note" in name
                        else text
                    )
                line = ",".join(fields) + header[len(header.rstrip("\r")) :]
                edge_lines = [
                    [line, line],
                    [""],
                    [" \r"],
                    [header],
                    [line[:24]],
                    [line + ",1,2"],
                ]
                lines += _maybe_replace(rng, [line], edge_lines, 0.08)
            yield from (
                (symbol, path, line_no, line)
                for line_no, line in enumerate(lines, start=1)
            )


def _generate_archive_lines(rng: random.Random):
    line_ids = count(-50, 3)
    yield next(line_ids), "header-only", ARCHIVE_HEADER
    for scenario, symbol in enumerate(SYMBOLS[:-1]):
        epochs = [
            T0 - 60 * i
            for i in range(900 if scenario == 0 else 40)
            if rng.random() > 0.1
        ]
        epochs += [T0 - 30, T0, T0 - 90 * 86_400] + [
            [0, 9_999_999_999],
            [T0] * 300,
            [],
        ][min(scenario, 2)]
        lines = [ARCHIVE_HEADER] * (scenario % 2)
        for epoch in epochs:
            edge_values = [*_INVALID_NUMBERS, 0, -0.004]
            amounts = [
                _maybe_replace(
                    rng, rng.choice([1.005, 0.125, 2.675, 31.5]), edge_values, 0.07
                )
                for _ in range(6)
            ]
            date = _maybe_replace(
                rng, "2026-01-01", ["", ' "x" ', "a\\b", "#", "a\rb", "補"], 0.1
            )
            timestamp = _maybe_replace(
                rng, epoch, [f" {epoch} ", f"{epoch}.0", f"+{epoch}"]
            )
            line = ",".join(map(str, [timestamp, date, "x", *amounts]))
            short_lines = [
                "",
                ARCHIVE_HEADER,
                f"{epoch}",
                f"{epoch},d\r",
                f"{epoch},,,1,2,3,\r",
            ]
            edge_lines = [*short_lines, f"{line},more", f"{line}\r"]
            lines.append(_maybe_replace(rng, line, edge_lines, 0.1))
        yield from ((next(line_ids), symbol, line) for line in lines)


def _generate_response_body(rng: random.Random) -> str | None:
    candles = []
    for _ in range(rng.choice([0, 3, 40])):
        epoch = T0 - 60 * rng.randrange(-10, 50)
        edge_values = [None, "", "x", True, [1], 0]
        prices = [
            _maybe_replace(rng, rng.choice([1.005, 0.125, "2.675", 31]), edge_values)
            for _ in range(4)
        ]
        volume = rng.choice(
            [0, 0, None, "n/a", 1, 1, 0.0001, 2.5e-7, -0.001, 123456789012.3456]
        )
        candle = [
            _maybe_replace(
                rng, epoch, [f" {epoch}", float(epoch), epoch * 1000, -1, None], 0.08
            ),
            *prices,
            volume,
        ]
        candles.append(
            _maybe_replace(
                rng,
                candle,
                [candle[:5], candle[:3], [], None, 7, {"a": 1}, json.dumps(candle)],
            )
        )
    body = json.dumps(candles)
    edge_bodies = [None, "", "null", "<html>", '{"message": "no"}']
    edge_bodies += [body[:-1], body + "]", body + " x", f"{body},[]", f"\n{body} "]
    return _maybe_replace(rng, body, edge_bodies, 0.3)


def _generate_runs_and_responses(rng: random.Random):
    runs, responses = [], []
    for run_id, symbol in enumerate(SYMBOLS[1:] * 3):
        started_at = T0 + rng.choice([0, 59.5, 7_230, 86_400, 1e6])
        days = rng.choice([None, -2, 0, 1, 2])
        runs.append((run_id, symbol, _epoch_to_datetime(started_at), days))
        end = int(started_at // 60 * 60 - 60)
        starts = range(end - max(3 if days is None else days, 1) * 86_400, end, 18_000)
        for start in [
            *starts[: rng.choice([0, 3, 99, 99])],
            *_maybe_replace(rng, [], [[end - 77]], 0.2),
        ]:
            body = _generate_response_body(rng)
            error_text = "timeout" if body is None else None
            responses.append(
                (run_id, symbol, start, min(start + 18_000, end), body, error_text)
            )
    rng.shuffle(responses)
    return runs, [
        (7 * i, *row[:4], _epoch_to_datetime(T0 + i), *row[4:])
        for i, row in enumerate(responses)
    ]


def _write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(","))
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    bars = list(_generate_stored_bars(rng))
    runs, responses = _generate_runs_and_responses(rng)
    lookups = [
        (
            lookup_id,
            _maybe_replace(rng, symbol, [None, "unknown", " AB-USD"], 0.1),
            _maybe_replace(
                rng,
                ts + timedelta(seconds=rng.choice([0, 59.999999, 60, 61.5, 5e6, -4e8])),
                [None, _epoch_to_datetime(-5)],
            ),
        )
        for lookup_id, (symbol, ts, *_) in enumerate(
            rng.choices(bars, k=400) + bars[:1] * 30
        )
    ]
    tables = {
        "stored_bars": bars,
        "candle_feed": list(_generate_candle_feed(rng)),
        "csv_lines": list(_generate_csv_lines(rng)),
        "archive_lines": list(_generate_archive_lines(rng)),
        "fetch_runs": runs,
        "fetch_responses": responses,
        "feature_lookups": lookups,
    }
    return _write(
        folder, {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


def write_empty_tables(folder: Path) -> str:
    return _write(folder, dict.fromkeys(SCHEMAS, []))
