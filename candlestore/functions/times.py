"""UTC time arithmetic, parsing and formatting, based on epochs so that the session time zone has no effect."""

from __future__ import annotations

from datetime import datetime, timezone

from candlestore.schema import EARLIEST_EPOCH, LATEST_EPOCH

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Epochs at or above this value are treated as milliseconds, and smaller ones as seconds.
EPOCH_MILLIS_THRESHOLD = "1e10"
# Supported timestamp range (years 1 to 9999), in epoch seconds.
TIMESTAMP_RANGE = "-62135596800 AND 253402300799"


def to_epoch_seconds(timestamp: datetime | str) -> float:
    """Convert a datetime or ISO string to epoch seconds. Naive values are treated as UTC."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return (
        parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
    ).timestamp()


def time_literal(epoch: float) -> str:
    """Build a timestamp literal that supports predicate pushdown to Parquet scans."""
    return f"timestamp_micros({round(epoch * 1_000_000)})"


def parse_whole_epoch(text: str) -> str:
    """Parse a string of 1 to 10 digits as integer epoch seconds, returning null for anything else."""
    return (
        rf"if({text} RLIKE r'^\s*+\d{{1,10}}+\s*+$', try_cast({text} AS bigint), NULL)"
    )


def normalize_epoch_seconds(epoch: str) -> str:
    """Normalize an epoch in seconds or milliseconds to seconds, preserving the fractional part."""
    return f"if({epoch} < {EPOCH_MILLIS_THRESHOLD}, {epoch}, {epoch} / 1e3)"


def epoch_to_timestamp(seconds: str) -> str:
    """Convert fractional epoch seconds to a timestamp rounded to the nearest microsecond, or null if out of range."""
    micros = f"floor({seconds}) * 1000000 + floor(({seconds} - floor({seconds})) * 1e6 + 0.5D)"
    return f"if({seconds} BETWEEN {TIMESTAMP_RANGE}, timestamp_micros({micros}), NULL)"


def timestamp_to_epoch(timestamp: str) -> str:
    return f"(unix_micros({timestamp}) / 1e6)"


def seconds_between(start: str, end: str) -> str:
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"


def shift_time(timestamp: str, seconds: int) -> str:
    return f"timestamp_micros(unix_micros({timestamp}) + {seconds * 1_000_000})"


def floor_epoch(epoch: str, bucket_seconds: int, origin: str = "0") -> str:
    """Round an epoch down to the start of its bucket. Buckets are `bucket_seconds` wide and aligned to `origin`."""
    return f"({epoch} - pmod({epoch} - {origin}, {bucket_seconds}))"


def floor_time(timestamp: str, bucket_seconds: int, origin: str = "0") -> str:
    return f"timestamp_seconds({floor_epoch(f'unix_seconds({timestamp})', bucket_seconds, origin)})"


def in_time_range(
    timestamp: str, min_epoch: float = EARLIEST_EPOCH, max_epoch: float = LATEST_EPOCH
) -> str:
    """Check whether a timestamp is between two epochs, inclusive."""
    return f"({timestamp} >= {time_literal(min_epoch)} AND {timestamp} <= {time_literal(max_epoch)})"


def epoch_to_utc_date(epoch: str) -> str:
    return f"date_from_unix_date(int(floor({epoch} / {DAY})))"


def start_of_day(date: str) -> str:
    """Return the timestamp of midnight UTC on a date."""
    return f"timestamp_seconds(unix_date({date}) * {DAY}L)"


def format_date(epoch: str) -> str:
    """Format epoch seconds as yyyy-MM-dd."""
    return f"string({epoch_to_utc_date(epoch)})"


def clock_text(epoch: str) -> str:
    """Format epoch seconds as HH:mm:ss."""
    parts = (
        f"pmod({epoch}, {DAY}) div {HOUR}",
        f"pmod({epoch}, {HOUR}) div {MINUTE}",
        f"pmod({epoch}, {MINUTE})",
    )
    return (
        "concat("
        + ", ':', ".join(f"lpad(string({part}), 2, '0')" for part in parts)
        + ")"
    )


def format_datetime(epoch: str) -> str:
    """Format epoch seconds as yyyy-MM-dd HH:mm:ss."""
    return f"concat({format_date(epoch)}, ' ', {clock_text(epoch)})"


def format_iso_timestamp(epoch: str) -> str:
    """Format integer epoch seconds as ISO 8601, e.g. 2026-01-01T05:00:00.000Z."""
    return f"concat({format_date(epoch)}, 'T', {clock_text(epoch)}, '.000Z')"


def parse_datetime(text: str) -> str:
    """Parse a naive datetime string, such as `format_datetime` output, as UTC. Return null if it is invalid."""
    return f"try_cast(concat(trim({text}), 'Z') AS timestamp)"
