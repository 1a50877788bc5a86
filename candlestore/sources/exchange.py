"""One-minute candle sources and rate-limited fetching on the executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any, NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from candlestore.functions.times import MINUTE
from candlestore.operators.backfill import REQUEST_KEY
from candlestore.operators.frames import with_columns
from candlestore.operators.series import over_clause
from candlestore.schema import ARROW_TIME

RESPONSE_SCHEMA = (
    "response_id bigint, run_id bigint, symbol string, window_start bigint, window_end bigint, "
    "received_at timestamp, body string, error_text string"
)
_RESPONSE_TYPES = {
    "response_id": pa.int64(),
    "run_id": pa.int64(),
    "symbol": pa.string(),
    "window_start": pa.int64(),
    "window_end": pa.int64(),
    "received_at": ARROW_TIME,
    "body": pa.string(),
    "error_text": pa.string(),
}
# The public market-data API whose candle format `decode_candles` parses. No API key is required.
DEFAULT_EXCHANGE_URL = "https://api.exchange.coinbase.com"
MAX_REQUEST_PARTITIONS = 4_096
_REQUEST_PARTITION_KEY = ("window_start", "run_id", "symbol")


class FetchResponse(NamedTuple):
    """The result of a request. `body` is None on failure. A missing `response_id` is generated from the receive time."""

    body: str | None
    error_text: str | None = None
    response_id: int | None = None


class CandleSource(Protocol):
    """Interface for fetching candles by request window. `ask` is serialized and sent to the executors."""

    def prepare(self, windows_df: DataFrame) -> DataFrame:
        """Add any columns that `ask` needs."""

    def ask(self, window: Mapping[str, Any]) -> FetchResponse | None:
        """Request `symbol` from `start_iso` to `end_iso`. Return None if no response is available yet."""


@dataclass(frozen=True)
class HttpExchange:
    """HTTP client for `<base_url>/products/<symbol>/candles?granularity=60&start=<ISO>&end=<ISO>`."""

    base_url: str = DEFAULT_EXCHANGE_URL
    timeout_seconds: float = 20.0
    opener: Callable[..., Any] = urlopen

    def prepare(self, windows_df: DataFrame) -> DataFrame:
        return windows_df

    def ask(self, window: Mapping[str, Any]) -> FetchResponse:
        query = urlencode(
            {
                "granularity": MINUTE,
                "start": window["start_iso"],
                "end": window["end_iso"],
            }
        )
        url = f"{self.base_url.rstrip('/')}/products/{quote(window['symbol'], safe='')}/candles?{query}"
        request = Request(url, headers={"User-Agent": "candlestore"})
        try:
            with self.opener(request, timeout=self.timeout_seconds) as response:
                return FetchResponse(response.read().decode(errors="replace"))
        except HTTPError as error:
            return FetchResponse(None, f"status {error.code}: {error.reason}")
        except (OSError, HTTPException) as error:
            return FetchResponse(None, str(error) or type(error).__name__)


class RecordedExchange:
    """Replays a table of recorded responses, joined on run and window start."""

    def __init__(self, responses_df: DataFrame):
        self._answers = responses_df.select(*REQUEST_KEY, *FetchResponse._fields)

    def prepare(self, windows_df: DataFrame) -> DataFrame:
        return windows_df.join(self._answers, list(REQUEST_KEY), "left")

    @staticmethod
    def ask(window: Mapping[str, Any]) -> FetchResponse | None:
        return (
            None
            if window["response_id"] is None
            else FetchResponse(*(window[name] for name in FetchResponse._fields))
        )


@dataclass(frozen=True)
class Pacing:
    """Rate limits: `lanes` tasks send requests in parallel, each pausing between requests and longer after a failure.

    Responses are saved after each batch of `save_every` requests per task, which limits the work lost
    on interruption. If a batch takes less than `save_seconds`, as many batches as fit in that time are saved together.
    """

    lanes: int = 1
    pause_seconds: float = 0.25
    failure_pause_seconds: float = 1.5
    save_every: int = 100
    save_seconds: float = 0.0

    def __post_init__(self):
        if (
            not 1 <= self.lanes <= MAX_REQUEST_PARTITIONS
            or min(self.pause_seconds, self.failure_pause_seconds) < 0
        ):
            raise ValueError(
                f"lanes must be 1 to {MAX_REQUEST_PARTITIONS}, and pauses must not be negative"
            )
        if self.save_every < 1:
            raise ValueError("save_every must be positive")

    @classmethod
    def unpaced(cls, num_partitions: int) -> Pacing:
        """Return an unthrottled config. An interruption loses about as much time as it does at the default rate."""
        save_seconds = cls.save_every * cls.pause_seconds
        return cls(
            min(num_partitions, MAX_REQUEST_PARTITIONS),
            pause_seconds=0.0,
            failure_pause_seconds=0.0,
            save_seconds=save_seconds,
        )

    def waves_per_save(self, num_batches: int, elapsed_seconds: float) -> int:
        """Return how many batches to save together next, based on observed throughput. Growth is capped at 4x per save."""
        return max(
            1,
            min(
                4 * num_batches, int(num_batches * self.save_seconds / elapsed_seconds)
            ),
        )


def assign_request_batches(windows_df: DataFrame, throttle: Pacing) -> DataFrame:
    """Add a zero-based batch number, `wave`, with at most `save_every` windows per partition in each batch."""
    partition_expr = (
        f"pmod(hash({', '.join(_REQUEST_PARTITION_KEY)}), {throttle.lanes})"
    )
    return with_columns(
        windows_df,
        wave=f"(row_number() {over_clause([partition_expr], _REQUEST_PARTITION_KEY)} - 1) div {throttle.save_every}",
    )


def fetch_windows(
    windows_df: DataFrame, source: CandleSource, throttle: Pacing
) -> DataFrame:
    """Fetch responses for windows prepared by the source, with one request per window and no retries.

    Every evaluation of the result resends the requests, so write it out before using it, as `plans.fetch` does.
    """
    fetch_window = source.ask

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        received_micros = 0
        pause_seconds = 0.0
        for batch in batches:
            responses = []
            for window in batch.to_pylist():
                # Even sleep(0) waits for the system timer.
                if pause_seconds:
                    time.sleep(pause_seconds)
                response = fetch_window(window)
                pause_seconds = (
                    throttle.failure_pause_seconds
                    if response and response.body is None
                    else throttle.pause_seconds
                )
                if response:
                    received_micros = max(received_micros + 1, time.time_ns() // 1_000)
                    response_id = (
                        received_micros * MAX_REQUEST_PARTITIONS + partition_id
                        if response.response_id is None
                        else response.response_id
                    )
                    responses.append(
                        window
                        | response._asdict()
                        | {"response_id": response_id, "received_at": received_micros}
                    )
            yield pa.RecordBatch.from_pylist(responses, pa.schema(_RESPONSE_TYPES))

    partitioned_df = windows_df.repartition(throttle.lanes, *_REQUEST_PARTITION_KEY)
    return partitioned_df.sortWithinPartitions(*REQUEST_KEY).mapInArrow(
        fetch_partition, RESPONSE_SCHEMA
    )
