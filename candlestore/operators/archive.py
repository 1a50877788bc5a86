"""Parse the nine-column CSV archive and its source exchange responses into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlestore.functions import text
from candlestore.functions.numbers import (
    finite_or_null,
    format_fixed,
    parse_amount,
    parse_number,
    round_fixed,
)
from candlestore.functions.times import clock_text, format_date, parse_whole_epoch
from candlestore.operators.cleaning import keep_last
from candlestore.operators.frames import with_columns, with_columns_once
from candlestore.schema import AMOUNTS, PRICES, VOLUMES

ARCHIVE_KEY = ("symbol", "unix")
# Field order of an archive line and of an exchange candle.
LINE_FIELDS = (
    "unix",
    "date_text",
    "time_text",
    "open",
    "high",
    "low",
    "close",
    "eth_volume",
    "usd_volume",
)
CANDLE_FIELDS = ("unix", "low", "high", "open", "close", "eth_volume")
ARCHIVE_LINE = f"concat_ws(',', {', '.join(LINE_FIELDS)})"
# Decimal places used when writing each amount.
DECIMALS = {
    "open": 2,
    "high": 2,
    "low": 2,
    "close": 2,
    "eth_volume": 6,
    "usd_volume": 2,
}

IS_MISSING_PRICE = "(" + " OR ".join(f"{price} IS NULL" for price in PRICES) + ")"
IS_MISSING_VOLUME = (
    "(" + " OR ".join(f"coalesce({volume}, 0D) = 0" for volume in VOLUMES) + ")"
)
# Matches the rows that an update repairs. A zero price does not mark a row as damaged.
IS_DAMAGED = f"({IS_MISSING_PRICE} OR {IS_MISSING_VOLUME})"


def parse_archive_lines(
    lines: DataFrame, blank_prices_as_zero: bool = True
) -> DataFrame:
    """Replace `raw_line` with its nine parsed fields, skipping headers and other lines without a valid epoch.

    Missing or blank volumes become zero; missing prices and unparseable amounts become null. If
    `blank_prices_as_zero` is false, blank prices also become null so that an update repairs them.
    """
    field_exprs = {
        name: f"get(_fields, {index})" for index, name in enumerate(LINE_FIELDS)
    }
    parse_price = parse_amount if blank_prices_as_zero else parse_number
    line = (
        r"if(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line)"
    )
    rows = with_columns_once(
        with_columns(lines, _fields=f"split({line}, ',', {len(LINE_FIELDS) + 1})"),
        unix=parse_whole_epoch(field_exprs["unix"]),
    )
    return with_columns(
        rows.filter("unix IS NOT NULL"),
        date_text=f"coalesce({field_exprs['date_text']}, '')",
        time_text=f"coalesce({field_exprs['time_text']}, '')",
        **{name: parse_price(field_exprs[name]) for name in PRICES},
        **{
            name: parse_amount(f"coalesce({field_exprs[name]}, '')") for name in VOLUMES
        },
    ).drop("raw_line", "_fields")


def parse_latest_archive_rows(
    lines: DataFrame, blank_prices_as_zero: bool = True
) -> DataFrame:
    """Parse lines and deduplicate by symbol and epoch, keeping the highest `line_id` even if that row is damaged."""
    rows = parse_archive_lines(
        lines.select("symbol", "line_id", "raw_line"), blank_prices_as_zero
    )
    return keep_last(rows, ARCHIVE_KEY, ["line_id"]).select("symbol", *LINE_FIELDS)


def flag_damaged(rows: DataFrame) -> DataFrame:
    """Add a `damaged` flag for rows with a missing price, or a missing or zero volume."""
    return with_columns(rows, damaged=IS_DAMAGED)


def _explode_response_fields(responses: DataFrame) -> DataFrame:
    """Explode `body` into each element's `_index` and `_fields`. If `_numeric` is true, all fields are finite numbers."""
    other_cols = [name for name in responses.columns if name != "body"]
    bodies = with_columns(
        with_columns(responses, _flat=text.is_flat_json("body")),
        _row=f"if(_flat, {text.flat_json_rows('body')}, array())",
        _parsed=f"if(_flat, array(), {text.json_rows('body')})",
    )
    elements = bodies.selectExpr(
        *other_cols, "posexplode(arrays_zip(_row, _parsed)) AS (_index, _element)"
    )
    rows = with_columns(
        elements.select(*other_cols, "_index", "_element.*"),
        _numeric=text.is_numeric_row("_row"),
    )
    fields = f"coalesce(split(if(_numeric, _row, {text.strip_quotes_and_nulls('_row')}), ','), _parsed)"
    return with_columns(rows, _fields=fields).drop("_row", "_parsed")


def parse_response_elements(
    responses: DataFrame, blank_prices_as_zero: bool = True
) -> DataFrame:
    """Parse each body that is a complete JSON array into one typed row per element, including invalid elements.

    Numbers may be quoted. JSON nulls are treated as blank, and blanks are parsed as in `parse_archive_lines`.
    """
    other_cols = [name for name in responses.columns if name != "body"]
    field_exprs = {
        name: f"coalesce(get(_fields, {index}), if(size(_fields) > {index}, '', NULL))"
        for index, name in enumerate(CANDLE_FIELDS)
    }
    parse_price = parse_amount if blank_prices_as_zero else parse_number
    parsers = {"eth_volume": parse_amount, **dict.fromkeys(PRICES, parse_price)}
    typed = with_columns_once(
        with_columns(_explode_response_fields(responses), **field_exprs),
        unix=parse_whole_epoch("unix"),
        **{
            name: f"if(_numeric, try_cast({name} AS double), {parse(name)})"
            for name, parse in parsers.items()
        },
    )
    return typed.selectExpr(
        *other_cols, "_index + 1 AS element_no", "unix", *PRICES, "eth_volume"
    )


def filter_complete_elements(elements: DataFrame) -> DataFrame:
    """Keep elements with a valid epoch and four finite prices. Volume is not checked."""
    return elements.filter(f"unix IS NOT NULL AND NOT {IS_MISSING_PRICE}")


def decode_candles(
    responses: DataFrame, blank_prices_as_zero: bool = True
) -> DataFrame:
    """Decode valid candles from exchange responses into archive rows. `element_no` is the position in the body."""
    candles = filter_complete_elements(
        parse_response_elements(responses, blank_prices_as_zero)
    )
    with_usd_volume = with_columns(
        candles, usd_volume=finite_or_null("close * eth_volume")
    )
    return with_columns(
        with_usd_volume,
        usd_volume=round_fixed("usd_volume", 2),
        date_text=format_date("unix"),
        time_text=clock_text("unix"),
    )


def bars_as_archive_rows(bars: DataFrame) -> DataFrame:
    """Convert bars to the archive schema, using the start time `ts` as the epoch."""
    rows = with_columns(bars, unix="unix_seconds(ts)")
    return with_columns(
        rows, date_text=format_date("unix"), time_text=clock_text("unix")
    ).select("symbol", *LINE_FIELDS)


def format_amounts(rows: DataFrame) -> DataFrame:
    """Format amounts as the archive's fixed-point strings. Missing values are written as zero."""
    filled = with_columns(
        rows, **{name: f"coalesce({finite_or_null(name)}, 0D)" for name in AMOUNTS}
    )
    return with_columns(
        filled,
        **{name: format_fixed(name, decimals) for name, decimals in DECIMALS.items()},
    )


def get_latest_candles(rows: DataFrame) -> DataFrame:
    """Return the row with the highest epoch for each symbol."""
    return keep_last(rows, ["symbol"], ["unix"])
