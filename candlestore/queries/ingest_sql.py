"""DuckDB SQL equivalents of the `ingest` queries."""

from candlestore.queries.shared_sql import (
    AMOUNTS,
    CSV_ALIASES,
    CSV_HEADERS_CTES,
    CSV_LINES_CTES,
    FEED_CTES,
    FEED_CANDLES_CTES,
    HAS_PRICES,
    IN_TIME_RANGE,
    build_query,
    union_of,
)

_AMOUNTS = ", ".join(AMOUNTS)

CSV_RESOLVE_HEADERS = build_query(CSV_HEADERS_CTES, "SELECT * FROM headers")

CSV_CLEAN_CANDLES = build_query(
    CSV_LINES_CTES,
    f"SELECT symbol, ts, unix, {_AMOUNTS}, file_path, line_no FROM lines WHERE is_kept",
)

CSV_QUARANTINE = build_query(
    CSV_LINES_CTES,
    "SELECT file_path, line_no, symbol, coalesce(fault, 'superseded') AS reason, raw_line FROM lines WHERE NOT is_kept",
)

CSV_LOAD_REPORT = build_query(
    CSV_LINES_CTES,
    """SELECT file_path, count(line_no) AS data_lines, count(fault) AS invalid,
        count(*) FILTER (fault IS NULL AND NOT is_kept) AS superseded, count(*) FILTER (is_kept) AS kept,
        min(ts) FILTER (is_kept) AS first_ts, max(ts) FILTER (is_kept) AS last_ts
    FROM (SELECT DISTINCT file_path FROM csv_lines) LEFT JOIN lines USING (file_path) GROUP BY 1""",
)

CSV_CONFLICTS = build_query(
    CSV_LINES_CTES,
    """SELECT symbol, ts, count(*) AS line_count, count(DISTINCT file_path) AS file_count,
        count(DISTINCT (open, high, low, close)) AS versions, min(close) AS min_close, max(close) AS max_close,
        last(close ORDER BY file_path, line_no) AS kept_close, max(file_path) AS kept_file
    FROM lines WHERE fault IS NULL GROUP BY 1, 2 HAVING versions > 1""",
)

SCAN_CSV = (
    "SELECT symbol, file_path, line_no, raw_line FROM csv_lines WHERE line_no > 1"
)

RESOLVE_COLUMNS = build_query(
    CSV_HEADERS_CTES,
    union_of(
        "SELECT file_path, '#' AS column_name, #_field AS field_no FROM headers WHERE #_field IS NOT NULL",
        CSV_ALIASES,
    ),
)

UNION_FILES = build_query(
    CSV_LINES_CTES, f"SELECT file_path, line_no, symbol, unix, {_AMOUNTS} FROM texts"
)

COERCE_NUMERIC = build_query(
    CSV_LINES_CTES, f"SELECT file_path, line_no, symbol, unix, {_AMOUNTS} FROM numbers"
)

NORMALIZE_EPOCH = build_query(
    CSV_LINES_CTES, "SELECT file_path, line_no, unix, ts FROM timed"
)

NULL_NON_FINITE = build_query(FEED_CTES, "SELECT * FROM feed")

FILL_QUOTE_VOLUME = build_query(
    FEED_CTES,
    "SELECT arrival_id, close, eth_volume, coalesce(usd_volume, close * eth_volume) AS usd_volume FROM feed",
)

DROP_INCOMPLETE = build_query(
    FEED_CTES, f"SELECT * FROM feed WHERE ts IS NOT NULL AND {HAS_PRICES}"
)

FILTER_TIME_RANGE = build_query(
    FEED_CTES, f"SELECT arrival_id, symbol, ts FROM feed WHERE {IN_TIME_RANGE}"
)

DEDUPE_LAST = build_query(
    FEED_CANDLES_CTES, f"SELECT symbol, ts, arrival_id, {_AMOUNTS} FROM candles"
)
