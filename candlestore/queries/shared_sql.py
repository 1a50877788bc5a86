"""Shared common table expressions (CTEs) for the DuckDB reference queries.

They are written for simplicity rather than scale, with one window partition per symbol, and share no
code with the Spark operators they validate. Timestamps are timezone-naive UTC.
"""

from __future__ import annotations

from collections.abc import Iterable

PERIODS = (13, 21, 50, 100, 200)
PRICES = ("open", "high", "low", "close")
AMOUNTS = (*PRICES, "eth_volume", "usd_volume")
BASE_COLUMNS_SQL = "unix, open, high, low, close, vwap, eth_volume, usd_volume"
IN_TIME_RANGE = "ts BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2035-01-01'"
HAS_PRICES = (
    "(open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL)"
)
IS_DAMAGED = (
    f"(NOT {HAS_PRICES} OR coalesce(eth_volume, 0) = 0 OR coalesce(usd_volume, 0) = 0)"
)
BY_TIME = "PARTITION BY symbol ORDER BY ts"


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def expand_template(template: str, values: Iterable[object] = PERIODS) -> str:
    """Substitute each value for `#` in the template and join the results with commas."""
    return ", ".join(template.replace("#", str(value)) for value in values)


def union_of(select_template: str, values: Iterable[object] = PERIODS) -> str:
    """Substitute each value for `#` in the SELECT template and combine the results with UNION ALL."""
    return " UNION ALL ".join(
        select_template.replace("#", str(value)) for value in values
    )


def latest(window_size: object, window_spec: str = BY_TIME) -> str:
    return (
        f"OVER ({window_spec} ROWS BETWEEN {window_size} - 1 PRECEDING AND CURRENT ROW)"
    )


def lag_sql(expr: str, offset: object = 1) -> str:
    return f"lag({expr}, {offset}) OVER ({BY_TIME})"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def number(expr: str) -> str:
    pattern = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"
    return finite_or_null(f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS DOUBLE)")


def parse_amount_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\s*') THEN 0 ELSE {number(expr)} END"


def parse_epoch_sql(expr: str) -> str:
    return rf"TRY_CAST(regexp_extract({expr}, '^\s*(\d{{1,10}})\s*$', 1) AS BIGINT)"


def format_fixed_sql(expr: str, decimals: int) -> str:
    """Build SQL that formats a number with a fixed number of decimals.

    printf rounds the exact binary value half to even, so exact ties are first shifted away from zero.
    """
    is_tie = f"abs({expr}) * {2 ** (decimals + 1)} % 2 = 1"
    adjusted_expr = f"CASE WHEN {expr} = 0 THEN 0 WHEN {is_tie} THEN nextafter({expr}, {expr} * 2) ELSE {expr} END"
    return f"printf('%.{decimals}f', ({adjusted_expr})::DOUBLE)"


def feature_names(periods: Iterable[int] = PERIODS) -> str:
    suffixes = ("", "_slope", "_slope_of_slope", "_slope_norm", "_slope_of_slope_norm")
    return expand_template(
        ", ".join(
            f"{prefix}{suffix}_#" for prefix in ("ma", "vwap") for suffix in suffixes
        ),
        periods,
    )


def features(
    source: str, periods: Iterable[int] = PERIODS, fallback: str = "close"
) -> str:
    """Build the CTEs for `features`: the key, base and feature columns of the source bars."""
    vwap_sql = f"sum(close * usd_volume) {latest('#')} / sum(usd_volume) {latest('#')}"
    averages_template = f"""avg(close) {latest("#")} AS ma_#,
        CASE WHEN sum(usd_volume) {latest("#")} > 0 THEN {vwap_sql} ELSE {fallback} END AS vwap_#"""

    def expand_ma_and_vwap(template: str) -> str:
        return expand_template(
            ", ".join(template.replace("@", prefix) for prefix in ("ma", "vwap")),
            periods,
        )

    return f"""levels AS (
        SELECT symbol, ts, {BASE_COLUMNS_SQL}, avg(close) {latest(20)} AS moving_average, close - {lag_sql("close")} AS slope,
            vwap - {lag_sql("vwap")} AS vwap_slope, {expand_template(averages_template, periods)}
        FROM {source}),
    slopes AS (SELECT *, {expand_ma_and_vwap(f"@_# - {lag_sql('@_#')} AS @_slope_#")} FROM levels),
    bends AS (SELECT *, {expand_ma_and_vwap(f"@_slope_# - {lag_sql('@_slope_#')} AS @_slope_of_slope_#")} FROM slopes),
    features AS (
        SELECT *, {expand_ma_and_vwap("@_slope_# / nullif(close, 0) AS @_slope_norm_#")},
            {expand_ma_and_vwap("@_slope_of_slope_# / nullif(close, 0) AS @_slope_of_slope_norm_#")}
        FROM bends)"""


ALL_FEATURES = f"moving_average, slope, vwap_slope, {feature_names()}"

BAR_AGGREGATES = """max(unix) AS unix, first(open ORDER BY c.ts) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY c.ts) AS close,
    CASE WHEN sum(c.usd_volume) > 0 THEN sum(c.close * c.usd_volume) / sum(c.usd_volume) ELSE avg(c.close) END AS vwap,
    coalesce(sum(c.eth_volume), 0) AS eth_volume, coalesce(sum(c.usd_volume), 0) AS usd_volume"""
MINUTE_BARS_CTE = f"bars AS (SELECT symbol, date_trunc('minute', c.ts) AS ts, {BAR_AGGREGATES} FROM candles c GROUP BY 1, 2)"

STORED_CTE = (
    "stored AS (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM stored_bars)"
)
MERGED_CTE = """merged AS (
    SELECT *, true AS incoming FROM bars
    UNION ALL BY NAME SELECT *, false AS incoming FROM stored ANTI JOIN bars USING (symbol, ts))"""
BOUNDARY_REFRESH_CTES = f"""{MERGED_CTE}, {features("merged", [200])},
    seam AS (
        SELECT m.symbol, m.ts, m.close, bool_or(incoming) OVER (PARTITION BY m.symbol ORDER BY m.ts) AS refreshed,
            if(refreshed, f.ma_200, m.ma_200) AS ma_200, if(refreshed, f.ma_slope_200, m.ma_slope_200) AS ma_slope_200
        FROM merged m JOIN features f USING (symbol, ts))"""

TRENDS_CTES = f"""{STORED_CTE},
    averages AS (
        SELECT symbol, ts, close, ln(close / {lag_sql("close")}) AS log_return,
            row_number() OVER ({BY_TIME}) - 1 AS i, count(*) OVER (PARTITION BY symbol) AS n,
            {expand_template(f"avg(close) {latest('#')} AS ma_#")}
        FROM stored WHERE close > 0),
    trends AS (SELECT *, {expand_template(f"(ma_# - {lag_sql('ma_#')}) / close AS norm_#")} FROM averages)"""

FEED_CTES = f"""feed AS (
        SELECT arrival_id, symbol, make_timestamp(epoch_us(received_at)) AS received_at,
            make_timestamp(epoch_us(ts)) AS ts, {expand_template(finite_or_null("#") + " AS #", AMOUNTS)}
        FROM candle_feed),
    usable AS (
        SELECT * REPLACE (coalesce(usd_volume, close * eth_volume) AS usd_volume), epoch_us(ts) / 1e6 AS unix
        FROM feed WHERE {HAS_PRICES} AND {IN_TIME_RANGE})"""
FEED_CANDLES_CTES = f"""{FEED_CTES},
    candles AS (
        SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_id DESC) = 1)"""

CSV_ALIASES = {
    "unix": ("unix", "timestamp_unix", "time"),
    **{price: (price,) for price in PRICES},
    "eth_volume": ("eth_volume", "volume_eth", "volume (eth)", "volume"),
    "usd_volume": (
        "usd_volume",
        "volume_usd",
        "volume_usdt",
        "volume (usd)",
        "quote_volume",
    ),
}
_CSV_SPLIT = """regexp_extract_all(',' || raw_line, ',(("[^"]*"|[^,])*)', 1)"""
_REVERSE_POSITION_TEMPLATE = "list_position(list_reverse(names), '#')"
_FIELD_POSITIONS = ", ".join(
    f"(len(names) + 1 - coalesce({expand_template(_REVERSE_POSITION_TEMPLATE, aliases)}))::INT AS {column}_field"
    for column, aliases in CSV_ALIASES.items()
)
CSV_HEADERS_CTES = rf"""header_names AS (
        SELECT file_path, symbol, list_transform({_CSV_SPLIT}, lambda name:
            lower(regexp_replace(replace(replace(name, '"', ''), chr(65279), ''), '^\s+|\s+$', '', 'g'))) AS names
        FROM csv_lines WHERE line_no = 1),
    positions AS (SELECT file_path, symbol, {_FIELD_POSITIONS} FROM header_names),
    headers AS (
        SELECT *, concat_ws(',', {expand_template("if(#_field IS NULL, '#', NULL)", ("unix", *PRICES))}) AS missing,
            missing = '' AS accepted
        FROM positions)"""
_UNQUOTE_TEMPLATE = (
    r"""regexp_replace(parts[#_field], '^\s*"([^"]*)"\s*$', '\1') AS #"""
)
CSV_LINES_CTES = rf"""{CSV_HEADERS_CTES},
    texts AS (
        SELECT file_path, line_no, l.symbol, raw_line, accepted, {expand_template(_UNQUOTE_TEMPLATE, CSV_ALIASES)}
        FROM (SELECT *, {_CSV_SPLIT} AS parts FROM csv_lines) l LEFT JOIN headers USING (file_path)
        WHERE line_no > 1 AND regexp_matches(raw_line, '\S')),
    numbers AS (SELECT * REPLACE ({expand_template(number("#") + " AS #", CSV_ALIASES)}) FROM texts),
    in_seconds AS (
        SELECT * REPLACE (
            if(unix < 1e10, unix, unix / 1000) AS unix, coalesce(usd_volume, close * eth_volume) AS usd_volume)
        FROM numbers),
    timed AS (
        SELECT *, make_timestamp(round(if(unix BETWEEN -62135596800 AND 253402300799, unix, NULL) * 1e6)::BIGINT) AS ts
        FROM in_seconds),
    judged AS (
        SELECT *, CASE WHEN accepted IS NOT TRUE THEN 'missing_columns' WHEN unix IS NULL THEN 'bad_epoch'
            WHEN NOT {HAS_PRICES} THEN 'bad_price' WHEN ({IN_TIME_RANGE}) IS NOT TRUE THEN 'out_of_range' END AS fault
        FROM timed),
    lines AS (
        SELECT *, fault IS NULL AND row_number() OVER (
            PARTITION BY symbol, ts, fault ORDER BY file_path DESC, line_no DESC) = 1 AS is_kept
        FROM judged)"""
CSV_CANDLES_CTES = f"{CSV_LINES_CTES}, candles AS (SELECT * FROM lines WHERE is_kept)"

ARCHIVE_CTES = rf"""archive_fields AS (
        SELECT line_id, symbol, string_split(regexp_replace(raw_line, '\r$', ''), ',') AS f,
            {parse_epoch_sql("f[1]")} AS unix
        FROM archive_lines),
    archive_versions AS (
        SELECT line_id, symbol, unix, coalesce(f[2], '') AS date_text, coalesce(f[3], '') AS time_text,
            {parse_amount_sql("f[4]")} AS open, {parse_amount_sql("f[5]")} AS high, {parse_amount_sql("f[6]")} AS low, {parse_amount_sql("f[7]")} AS close,
            {parse_amount_sql("coalesce(f[8], '')")} AS eth_volume, {parse_amount_sql("coalesce(f[9], '')")} AS usd_volume
        FROM archive_fields WHERE unix IS NOT NULL),
    archived AS (
        SELECT * EXCLUDE (line_id) FROM archive_versions
        QUALIFY row_number() OVER (PARTITION BY symbol, unix ORDER BY line_id DESC) = 1)"""

# DuckDB's JSON reader accepts trailing commas and bare NaN or Infinity. These are invalid JSON, so reject them explicitly.
RESPONSE_BODIES_CTE = r"""bodies AS (
        SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\[')
            AND NOT regexp_matches(regexp_replace(body, '"[^"]*"', '0', 'g'), ',\s*\]|NaN|Inf')
            THEN body END::JSON AS items
        FROM fetch_responses)"""


def _parse_json_amount_sql(index: int) -> str:
    return f"CASE WHEN json_array_length(item) > {index} THEN {parse_amount_sql(f'''coalesce(item ->> {index}, ' ')''')} END"


DECODED_CTES = f"""{RESPONSE_BODIES_CTE},
    elements AS (
        SELECT response_id, run_id, window_start, symbol, unnest(listed) AS item,
            generate_subscripts(listed, 1)::INT AS element_no
        FROM (SELECT *, json_extract(items, '$[*]') AS listed FROM bodies)),
    typed AS (
        SELECT * EXCLUDE (item), {parse_epoch_sql("(item ->> 0)")} AS unix, {_parse_json_amount_sql(3)} AS open, {_parse_json_amount_sql(2)} AS high,
            {_parse_json_amount_sql(1)} AS low, {_parse_json_amount_sql(4)} AS close, {_parse_json_amount_sql(5)} AS eth_volume
        FROM elements WHERE json_type(item) = 'ARRAY'),
    decoded AS (
        SELECT *, {format_fixed_sql("(close * eth_volume)", 2)}::DOUBLE AS usd_volume,
            strftime(make_timestamp(unix * 1000000), '%Y-%m-%d') AS date_text,
            strftime(make_timestamp(unix * 1000000), '%H:%M:%S') AS time_text
        FROM typed WHERE unix IS NOT NULL AND {HAS_PRICES})"""

# `states` holds the successive row versions per symbol and epoch; `repaired` keeps the latest version.
REPAIR_CTES = f"""{ARCHIVE_CTES}, {DECODED_CTES},
    states AS (
        SELECT *, row_number() OVER applied AS state_no, lag(close) OVER applied AS old_close
        FROM (SELECT * FROM archived UNION ALL BY NAME SELECT * FROM decoded)
        WINDOW applied AS (PARTITION BY symbol, unix ORDER BY response_id NULLS FIRST, element_no DESC)
        QUALIFY coalesce(bool_and({IS_DAMAGED}) OVER (applied ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
    repaired AS (SELECT * FROM states QUALIFY state_no = max(state_no) OVER (PARTITION BY symbol, unix))"""
