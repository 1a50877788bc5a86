"""Parse candles from CSV files with differing column layouts.

Spark's CSV reader maps columns by position across all files in a scan, so mixed layouts would
silently swap columns. Instead, a query resolves each file's header to field positions, which
are joined to that file's lines. Any number of layouts can then be read in a single pass.

`lines` DataFrames have `symbol`, `file_path`, `line_no` and `raw_line`. `annotated_lines` also have
the field positions (`unix_field`, `open_field`, etc.) and the `accepted` flag from their file's header.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestore.functions.numbers import parse_number
from candlestore.functions.text import (
    split_csv_fields,
    is_not_blank,
    header_names,
    unquote,
)
from candlestore.functions.times import in_time_range
from candlestore.operators.cleaning import fill_quote_volume, keep_last, normalize_epoch
from candlestore.operators.frames import (
    prevent_filter_pushdown,
    with_columns,
    with_columns_once,
    union_by_name,
    summarize,
)
from candlestore.operators.series import SeriesSpec, join_per_series
from candlestore.schema import AMOUNTS, BAR_KEY, PRICES
from candlestore.workspace import materialize

# Lowercase header aliases for each candle column, in priority order.
ALIASES = {
    "unix": ("unix", "timestamp_unix", "time"),
    "open": ("open",),
    "high": ("high",),
    "low": ("low",),
    "close": ("close",),
    "eth_volume": ("eth_volume", "volume_eth", "volume (eth)", "volume"),
    "usd_volume": (
        "usd_volume",
        "volume_usd",
        "volume_usdt",
        "volume (usd)",
        "quote_volume",
    ),
}
REQUIRED = ("unix", *PRICES)
FIELD_POSITIONS = tuple(f"{column}_field" for column in ALIASES)

# Deduplication order: the last line for each symbol and timestamp is kept.
LINE_ORDER = ("file_path", "line_no")
FILE_SERIES = SeriesSpec(
    keys=("file_path",), order=("line_no",), block="line_no div 200000"
)


def resolve_headers(
    headers: DataFrame,
    header_col: str = "raw_line",
    aliases: Mapping[str, Sequence[str]] = ALIASES,
) -> DataFrame:
    """Replace a header line with the 1-based position of each candle column.

    Uses the rightmost occurrence of the highest-priority alias present. `missing` lists the required
    columns that were not found, and `accepted` is true when none are missing.
    """
    with_names = with_columns_once(
        headers, _names=f"reverse({header_names(header_col)})"
    )
    with_aliases = with_names.withColumns(
        {f"_{name}": F.lit("\n".join(aliases[name]).lower()) for name in ALIASES}
    )
    positions = {}
    for name in ALIASES:
        reverse_positions = rf"transform(split(_{name}, '\n'), spelling -> array_position(_names, spelling))"
        positions[f"{name}_field"] = (
            f"int(size(_names) + 1 - get(array_remove({reverse_positions}, 0L), 0))"
        )
    missing_exprs = ", ".join(
        f"if({name}_field IS NULL, '{name}', NULL)" for name in REQUIRED
    )
    resolved = with_columns(
        with_columns(with_aliases, **positions),
        missing=f"concat_ws(',', {missing_exprs})",
    )
    other_cols = [name for name in headers.columns if name != header_col]
    return resolved.selectExpr(
        *other_cols, *FIELD_POSITIONS, "missing", "missing = '' AS accepted"
    )


def extract_file_headers(
    lines: DataFrame, aliases: Mapping[str, Sequence[str]] = ALIASES
) -> DataFrame:
    """Return one row per file with its resolved header."""
    return resolve_headers(
        lines.filter("line_no = 1").select("file_path", "symbol", "raw_line"),
        aliases=aliases,
    )


def add_field_positions(
    lines: DataFrame, aliases: Mapping[str, Sequence[str]] = ALIASES
) -> DataFrame:
    """Join each line to the field positions from its file's header."""
    return join_per_series(
        lines,
        extract_file_headers(lines, aliases).drop("symbol", "missing"),
        FILE_SERIES,
        "left",
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Keep the non-blank lines after the header."""
    return lines.filter(f"line_no > 1 AND {is_not_blank('raw_line')}")


def extract_fields(annotated_lines: DataFrame) -> DataFrame:
    """Extract the candle columns from each data line as strings. Fields missing from the file or line are null."""
    split_lines = with_columns(
        filter_data_lines(annotated_lines), _fields=split_csv_fields("raw_line")
    )
    raw_fields = with_columns(
        split_lines,
        **{name: f"try_element_at(_fields, {name}_field)" for name in ALIASES},
    )
    return with_columns(raw_fields, **{name: unquote(name) for name in ALIASES}).drop(
        "_fields", *FIELD_POSITIONS
    )


def coerce_numbers(fields: DataFrame) -> DataFrame:
    """Parse the candle columns as doubles. Unparseable or non-finite values become null."""
    return with_columns(fields, **{name: parse_number(name) for name in ALIASES})


def parse_lines(annotated_lines: DataFrame) -> DataFrame:
    """Parse every data line into a typed candle, with `fault` set to the first validation failure, if any."""
    typed = normalize_epoch(coerce_numbers(extract_fields(annotated_lines)))
    candles = fill_quote_volume(prevent_filter_pushdown(typed, ["ts", *ALIASES]))
    return with_columns(
        candles,
        fault=f"""CASE
            WHEN NOT coalesce(accepted, false) THEN 'missing_columns'
            WHEN unix IS NULL THEN 'bad_epoch'
            WHEN {" OR ".join(f"{price} IS NULL" for price in PRICES)} THEN 'bad_price'
            WHEN NOT coalesce({in_time_range("ts")}, false) THEN 'out_of_range'
        END""",
    )


def parse_candle_versions(
    annotated_lines: DataFrame, order_by: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Return all valid candles, including duplicates and revisions, with their lineage and `order_by` columns."""
    lineage_cols = dict.fromkeys([*LINE_ORDER, *order_by])
    return (
        parse_lines(annotated_lines)
        .filter("fault IS NULL")
        .select(*BAR_KEY, "unix", *AMOUNTS, *lineage_cols)
    )


def clean_candles(
    annotated_lines: DataFrame, order_by: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Return the last valid candle per symbol and timestamp. An invalid line never supersedes a valid one."""
    return keep_last(
        parse_candle_versions(annotated_lines, order_by), BAR_KEY, order_by
    )


def _get_latest_valid_lines(parsed: DataFrame) -> DataFrame:
    return keep_last(
        parsed.filter("fault IS NULL").select(*BAR_KEY, *LINE_ORDER),
        BAR_KEY,
        LINE_ORDER,
    )


def find_dropped_lines(annotated_lines: DataFrame) -> DataFrame:
    """Return the data lines that `clean_candles` drops, with their `fault` or `superseded` as the reason.

    The anti join uses the unique file path and line number, so heavily duplicated timestamps cause no skew.
    """
    parsed = parse_lines(annotated_lines)
    dropped = annotated_lines.join(
        _get_latest_valid_lines(parsed).select(*LINE_ORDER),
        list(LINE_ORDER),
        "left_anti",
    )
    reason = "coalesce(fault, 'superseded') AS reason"
    return parse_lines(dropped).selectExpr(*LINE_ORDER, "symbol", reason, "raw_line")


def build_load_report(annotated_lines: DataFrame) -> DataFrame:
    """Report each file's total, invalid, superseded and kept data line counts, and the time range of its kept lines."""
    valid = materialize(
        parse_candle_versions(annotated_lines).select(*BAR_KEY, *LINE_ORDER)
    )
    latest = keep_last(valid, BAR_KEY, LINE_ORDER)
    combined = union_by_name(
        annotated_lines.selectExpr(
            "file_path", f"line_no > 1 AND {is_not_blank('raw_line')} AS is_data"
        ),
        valid.selectExpr("file_path", "true AS is_valid"),
        latest.selectExpr("file_path", "ts AS kept_ts"),
    )
    return summarize(
        combined,
        ["file_path"],
        data_lines="count_if(is_data)",
        invalid="count_if(is_data) - count_if(is_valid)",
        superseded="count_if(is_valid) - count(kept_ts)",
        kept="count(kept_ts)",
        first_ts="min(kept_ts)",
        last_ts="max(kept_ts)",
    )


def find_price_conflicts(annotated_lines: DataFrame) -> DataFrame:
    """Find candles whose valid lines have conflicting prices, along with the version that a load keeps.

    Conflicts are detected from prices alone; only the lines of conflicting candles are then aggregated by file.
    """
    valid = materialize(
        parse_candle_versions(annotated_lines).select(*BAR_KEY, *PRICES, *LINE_ORDER)
    )
    version_counts = summarize(
        valid.select(*BAR_KEY, *PRICES).distinct(), BAR_KEY, versions="count(*)"
    )
    conflicts = version_counts.filter("versions > 1").toDF("_symbol", "_ts", "versions")
    per_file = summarize(
        valid.join(conflicts, F.expr("symbol <=> _symbol AND ts = _ts")),
        [*BAR_KEY, "versions", "file_path"],
        lines="count(*)",
        min_close="min(close)",
        max_close="max(close)",
        last="max(struct(line_no, close))",
    )
    per_candle = summarize(
        per_file,
        BAR_KEY,
        line_count="sum(lines)",
        file_count="count(file_path)",
        versions="max(versions)",
        min_close="min(min_close)",
        max_close="max(max_close)",
        kept="max(struct(file_path, last.close AS close))",
    )
    return with_columns(
        per_candle, kept_close="kept.close", kept_file="kept.file_path"
    ).drop("kept")
