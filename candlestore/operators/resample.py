"""Resampling clean candles or trades to OHLCV bars.

A bar has the first open, highest high, lowest low and last close of its candles, their summed
volumes (0 if all are null) and the last candle's epoch (`unix`). Its `vwap` weights the closes by quote
volume, falling back to their unweighted mean if that volume is not positive. Empty buckets produce no bar.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pandas.tseries import offsets
from pandas.tseries.frequencies import to_offset
from pyspark.sql import DataFrame

from candlestore.functions.numbers import is_finite
from candlestore.functions.times import (
    DAY,
    MINUTE,
    floor_time,
    timestamp_to_epoch,
    start_of_day,
    epoch_to_utc_date,
)
from candlestore.operators.cleaning import keep_last
from candlestore.operators.frames import with_columns, summarize, explode_variants
from candlestore.operators.series import MINUTE_BARS, SeriesSpec, join_per_series
from candlestore.schema import BAR_KEY, BASE_COLUMNS, PRICES

CALENDAR_UNITS = {"week": "W", "month": "ME", "quarter": "QE", "year": "YE"}
CALENDAR_MULTIPLES = ("2W", "3ME", "2QE", "2YE")
TIMEFRAME_MINUTES = (1, 5, 15, 60, 1440)
VERSIONS_PER_TASK = 250_000


@dataclass(frozen=True)
class Frequency:
    """A bar width parsed from a pandas frequency string: `30s`, `1min`, `1h30min`, `1D`, `2W`, `3ME`, `QS`, `YE`.

    `seconds` is the fixed width or, for a calendar period, a lower bound on it. `label_template` is a
    SQL template that maps a date to the label date of its calendar period, which lasts a week or
    `months` months. A bar spans `multiple` such periods.
    """

    seconds: int
    label_template: str | None = None
    multiple: int = 1
    months: int = 0
    labels_start: bool = False

    @classmethod
    def parse(cls, text: str) -> Frequency:
        offset = to_offset(text)
        if isinstance(offset, (offsets.Tick, offsets.Day)):
            seconds, remainder = divmod(offset.nanos, 10**9)
            if remainder or seconds < 1:
                raise ValueError(
                    f"bars must last a whole, positive number of seconds: {text!r}"
                )
            return cls(seconds)
        if offset.n > 0 and type(offset) is offsets.Week:
            end_template = (
                f"date_add({{day}}, pmod({offset.weekday} - weekday({{day}}), 7))"
            )
            return cls(7 * DAY, end_template, offset.n)
        for months, begin_type, end_type in (
            (1, offsets.MonthBegin, offsets.MonthEnd),
            (3, offsets.QuarterBegin, offsets.QuarterEnd),
            (12, offsets.YearBegin, offsets.YearEnd),
        ):
            anchor_month = getattr(offset, "startingMonth", getattr(offset, "month", 1))
            if offset.n > 0 and type(offset) is begin_type:
                start_template = f"add_months(trunc({{day}}, 'month'), -pmod(month({{day}}) - {anchor_month}, {months}))"
                return cls(
                    28 * DAY, start_template, offset.n, months, labels_start=True
                )
            if offset.n > 0 and type(offset) is end_type:
                end_template = f"last_day(add_months({{day}}, pmod({anchor_month} - month({{day}}), {months})))"
                return cls(28 * DAY, end_template, offset.n, months)
        raise ValueError(
            f"business days and negative widths are not supported: {text!r}"
        )

    @property
    def needs_origin(self) -> bool:
        """Whether bucket boundaries depend on an origin: true for calendar multiples and fixed widths that do not divide a day."""
        return self.multiple > 1 if self.label_template else DAY % self.seconds != 0

    def calendar_label(self, ts_expr: str, origin: str = "origin") -> str:
        """Build the SQL for a timestamp's bucket label date. Multiples are aligned to the period containing `origin`."""
        period_label, origin_label = (
            self.label_template.format(day=epoch_to_utc_date(f"unix_seconds({expr})"))
            for expr in (ts_expr, origin)
        )
        if self.multiple == 1:
            return period_label
        if not self.months:
            return f"date_add({period_label}, pmod(datediff({origin_label}, {period_label}), {7 * self.multiple}))"
        months_from_origin = f"int(months_between({period_label}, {origin_label}))"
        bucket_months = self.months * self.multiple
        if self.labels_start:
            return f"add_months({period_label}, -pmod({months_from_origin}, {bucket_months}))"
        return f"last_day(add_months({period_label}, pmod(-{months_from_origin}, {bucket_months})))"

    def label(self, ts_expr: str) -> str:
        """Build the SQL for a bar's label timestamp. Widths that need an origin read the `origin` column."""
        if self.label_template:
            return start_of_day(self.calendar_label(ts_expr))
        return floor_time(
            ts_expr, self.seconds, "unix_seconds(origin)" if self.needs_origin else "0"
        )

    def series(self, keys: Iterable[str] = ("symbol",)) -> SeriesSpec:
        """Return the `SeriesSpec` for bars of this width."""
        return SeriesSpec.by_time(keys, self.seconds)


def _to_partial_bars(candles: DataFrame) -> DataFrame:
    """Convert each candle to a partial bar. Partial bars merge exactly, so wide bars can be built from narrow ones."""
    return with_columns(
        candles,
        _micros="unix_micros(ts)",
        _turnover="close * usd_volume",
        _closes="close",
        candles="1L",
    )


def _merge_partial_bars(partial_bars: DataFrame, keys: Iterable[str]) -> DataFrame:
    sum_columns = ("eth_volume", "usd_volume", "_turnover", "_closes", "candles")
    return summarize(
        partial_bars,
        keys,
        _micros="max(_micros)",
        unix="max(unix)",
        open="min_by(open, _micros)",
        high="max(high)",
        low="min(low)",
        close="max_by(close, _micros)",
        **{name: f"sum({name})" for name in sum_columns},
    )


def _finalize_bars(partial_bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    bars = with_columns(
        _merge_partial_bars(partial_bars, keys),
        vwap=f"if(usd_volume > 0 AND {is_finite('usd_volume')}, _turnover / usd_volume, _closes / candles)",
        eth_volume="coalesce(eth_volume, 0D)",
        usd_volume="coalesce(usd_volume, 0D)",
    )
    return bars.select(*keys, *BASE_COLUMNS, "candles")


def series_origins(df: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return each series' `origin`: midnight UTC at the start of its first day."""
    return summarize(df, keys, origin=floor_time("min(ts)", DAY))


def resample_from_origins(
    candles: DataFrame,
    frequency: str,
    origins: DataFrame,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Resample with buckets aligned to each series' `origin` (a midnight or an earlier bar), without resetting daily."""
    width = Frequency.parse(frequency)
    if keys:
        with_origin = join_per_series(
            candles, origins, SeriesSpec.by_time(keys, step_seconds=1)
        )
    else:
        with_origin = candles.withColumn("origin", origins.select("origin").scalar())
    partial_bars = with_columns(_to_partial_bars(with_origin), ts=width.label("ts"))
    return _finalize_bars(partial_bars, [*keys, "ts", "origin"]).drop("candles")


def resample(
    candles: DataFrame,
    frequency: str = "1min",
    keys: Sequence[str] = ("symbol",),
    origins: DataFrame | None = None,
) -> DataFrame:
    """Resample candles to bars. The candles must be unique per series and `ts`.

    A fixed-width bar is labelled by its start. If the width does not divide a day, buckets are
    aligned to `origins`, by default each series' first midnight. A calendar bar is labelled by the
    midnight of its last day, or of its first for `MS`, `QS` and `YS`; multiples are also aligned to `origins`.
    """
    width = Frequency.parse(frequency)
    if width.needs_origin:
        resolved_origins = series_origins(candles, keys) if origins is None else origins
        return resample_from_origins(candles, frequency, resolved_origins, keys).drop(
            "origin"
        )
    return _finalize_bars(
        with_columns(_to_partial_bars(candles), ts=width.label("ts")), [*keys, "ts"]
    ).drop("candles")


def resample_latest(
    versions: DataFrame,
    order_by: Sequence[str],
    estimated_rows: int,
    frequency: str = "1min",
) -> DataFrame:
    """Deduplicate candles, keeping the last version by `order_by`, then resample them.

    `estimated_rows` is the approximate row count of `versions`. For widths that divide a day, a single
    repartition by two-week block serves both steps and keeps adjacent bars co-located.
    """
    width = Frequency.parse(frequency)
    if width.label_template or width.needs_origin:
        return resample(keep_last(versions, BAR_KEY, order_by), frequency)
    keys = ["symbol", "_stretch"]
    num_partitions = max(
        versions.sparkSession.sparkContext.defaultParallelism,
        estimated_rows // VERSIONS_PER_TASK,
    )
    repartitioned = with_columns(versions, _stretch=MINUTE_BARS.block).repartition(
        num_partitions, *keys
    )
    return resample(
        keep_last(repartitioned, [*keys, "ts"], order_by), frequency, keys
    ).drop("_stretch")


def resample_timeframes(
    candles: DataFrame,
    minutes: Sequence[int] = TIMEFRAME_MINUTES,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Resample to several widths that divide a day. Each bar includes its `width_minutes` and candle count.

    Minute bars are repartitioned by day once; all widths are then aggregated without another shuffle.
    """
    if any(width < 1 or DAY % (width * MINUTE) for width in minutes):
        raise ValueError("every width must divide a day")
    by_minute = _merge_partial_bars(
        with_columns(_to_partial_bars(candles), ts=floor_time("ts", MINUTE)),
        [*keys, "ts"],
    )
    by_day = with_columns(by_minute, _day=floor_time("ts", DAY)).repartition(
        *keys, "_day"
    )
    widths = [
        {"width_minutes": width, "ts": floor_time("ts", width * MINUTE)}
        for width in minutes
    ]
    partial_bars = explode_variants(
        by_day, [name for name in by_day.columns if name != "ts"], widths
    )
    return _finalize_bars(partial_bars, [*keys, "_day", "width_minutes", "ts"]).drop(
        "_day"
    )


def resample_calendar(
    candles: DataFrame,
    units: Iterable[str] = tuple(CALENDAR_UNITS),
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Resample to calendar weeks (Monday to Sunday), months, quarters and years, labelled by `last_day`."""
    by_day = _merge_partial_bars(
        with_columns(_to_partial_bars(candles), ts=floor_time("ts", DAY)), [*keys, "ts"]
    )
    periods = [
        {
            "unit": f"'{unit}'",
            "last_day": Frequency.parse(CALENDAR_UNITS[unit]).calendar_label("ts"),
        }
        for unit in units
    ]
    return _finalize_bars(
        explode_variants(by_day, by_day.columns, periods), [*keys, "unit", "last_day"]
    ).drop("candles")


def resample_calendar_multiples(
    candles: DataFrame, widths: Iterable[str] = CALENDAR_MULTIPLES
) -> DataFrame:
    """Resample to multiples of calendar periods, labelled by `width` and `last_day`.

    A series' first bar ends with its first calendar period. Candles are pre-aggregated by day, so the
    per-series window processes only one row per day.
    """
    by_day = _merge_partial_bars(
        with_columns(_to_partial_bars(candles), ts=floor_time("ts", DAY)), BAR_KEY
    )
    with_origin = with_columns(by_day, origin="min(ts) OVER (PARTITION BY symbol)")
    periods = [
        {"width": f"'{width}'", "last_day": Frequency.parse(width).calendar_label("ts")}
        for width in widths
    ]
    return _finalize_bars(
        explode_variants(with_origin, by_day.columns, periods),
        ["symbol", "width", "last_day"],
    ).drop("candles")


def trades_as_candles(trades: DataFrame) -> DataFrame:
    """Convert trades (`symbol`, `ts`, `trade_id`, `price`, `size`) to clean candles, keeping the last per symbol and `ts`."""
    valid_trades = trades.where(
        f"symbol IS NOT NULL AND ts IS NOT NULL AND {is_finite('price')}"
    )
    return keep_last(valid_trades, BAR_KEY, ["trade_id", "price", "size"]).selectExpr(
        *BAR_KEY,
        f"{timestamp_to_epoch('ts')} AS unix",
        *(f"price AS {name}" for name in PRICES),
        "size AS eth_volume",
        "price * size AS usd_volume",
    )


def last_prices(
    ticks: DataFrame, width_seconds: int = 1, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the last price as `close` for each non-empty time bucket of ticks (`ts`, `trade_id`, `price`)."""
    valid_ticks = ticks.where(f"ts IS NOT NULL AND {is_finite('price')}")
    bucketed = with_columns(
        valid_ticks,
        _tick="struct(ts, trade_id, price)",
        ts=floor_time("ts", width_seconds),
    )
    return summarize(bucketed, [*keys, "ts"], close="max(_tick).price")
