"""DuckDB SQL equivalents of the `archive` queries."""

from candlestore.queries.shared_sql import (
    AMOUNTS,
    ARCHIVE_CTES,
    RESPONSE_BODIES_CTE,
    IS_DAMAGED,
    DECODED_CTES,
    HAS_PRICES,
    PRICES,
    REPAIR_CTES,
    STORED_CTE,
    expand_template,
    format_fixed_sql,
    latest,
    build_query,
)

_AMOUNTS = ", ".join(AMOUNTS)
_FORMATTED_AMOUNTS = {
    name: format_fixed_sql(f"coalesce({name}, 0)", 6 if name == "eth_volume" else 2)
    for name in AMOUNTS
}
_LINE = f"concat_ws(',', unix, date_text, time_text, {', '.join(_FORMATTED_AMOUNTS.values())})"
_NUMBERED_LINE = f"row_number() OVER (PARTITION BY symbol ORDER BY unix DESC) AS row_no, {_LINE} AS raw_line"
_ISO_FORMAT = "'%Y-%m-%dT%H:%M:%S.000Z'"

_RANGES = """ranges AS (
    SELECT run_id, symbol, epoch_us(started_at) // 60000000 * 60 - 60 AS range_end,
        range_end - 86400::BIGINT * greatest(coalesce(days_back, 3), 1) AS range_start
    FROM fetch_runs)"""
_WINDOWS = f"""{_RANGES},
    starts AS (SELECT *, unnest(range(range_start, range_end, 18000)) AS window_start FROM ranges),
    windows AS (SELECT *, least(window_start + 18000, range_end) AS window_end FROM starts)"""

CLOSED_RANGE = build_query(
    _RANGES, "SELECT run_id, symbol, range_start, range_end FROM ranges"
)

PLAN_BACKFILL = build_query(
    _WINDOWS,
    f"""SELECT run_id, ((window_start - range_start) // 18000 + 1)::INT AS window_no, symbol, window_start, window_end,
        strftime(make_timestamp(window_start * 1000000), {_ISO_FORMAT}) AS start_iso,
        strftime(make_timestamp(window_end * 1000000), {_ISO_FORMAT}) AS end_iso
    FROM windows""",
)

FETCH_WINDOWS = build_query(
    _WINDOWS,
    RESPONSE_BODIES_CTE,
    """SELECT run_id, window_start, w.window_end, w.symbol,
        CASE WHEN response_id IS NULL THEN 'unanswered' WHEN body IS NULL THEN 'failed'
            WHEN items IS NULL THEN 'unusable' WHEN json_array_length(items) = 0 THEN 'empty' ELSE 'ok' END AS status,
        coalesce(json_array_length(items), 0)::BIGINT AS elements, error_text
    FROM windows w LEFT JOIN bodies USING (run_id, window_start)""",
)

FETCH_CANDLES = build_query(
    _WINDOWS,
    DECODED_CTES,
    f"""SELECT run_id, window_start, element_no, w.symbol, unix, {_AMOUNTS}
    FROM windows w JOIN decoded USING (run_id, window_start)""",
)

BACKFILL_RESUME = build_query(
    _RANGES,
    RESPONSE_BODIES_CTE,
    "answered AS (SELECT symbol, window_start, window_end FROM bodies WHERE items IS NOT NULL)",
    """edges AS (
        SELECT symbol, unnest([range_start, range_end]) AS edge FROM ranges
        UNION SELECT symbol, unnest([window_start, window_end]) FROM answered)""",
    "pieces AS (SELECT *, lead(edge) OVER (PARTITION BY symbol ORDER BY edge) AS next_edge FROM edges)",
    """lacking AS (
        SELECT *, edge IS DISTINCT FROM lag(next_edge) OVER (PARTITION BY symbol ORDER BY edge) AS begins FROM pieces p
        WHERE EXISTS (FROM ranges r WHERE r.symbol = p.symbol AND range_start <= edge AND edge < range_end)
            AND NOT EXISTS (
                FROM answered a WHERE a.symbol = p.symbol AND window_start <= edge AND edge < window_end))""",
    "linked AS (SELECT *, sum(begins::INT) OVER (PARTITION BY symbol ORDER BY edge) AS stretch FROM lacking)",
    """cut AS (
        SELECT symbol, unnest(range(min(edge), max(next_edge), 18000)) AS window_start, max(next_edge) AS stretch_end
        FROM linked GROUP BY symbol, stretch)""",
    "SELECT symbol, window_start, least(window_start + 18000, stretch_end) AS window_end FROM cut",
)

DECODE_CANDLES = build_query(
    DECODED_CTES,
    f"""SELECT response_id, element_no, symbol, unix, date_text AS utc_date, time_text AS utc_time, {_AMOUNTS}
    FROM decoded""",
)

FILTER_FINITE = build_query(
    DECODED_CTES,
    "SELECT response_id, element_no, unix, open, high, low, close FROM decoded",
)

FLAG_DAMAGED = build_query(
    DECODED_CTES,
    f"SELECT response_id, element_no, {IS_DAMAGED} AS damaged FROM decoded",
)

SCAN_ARCHIVE = build_query(
    ARCHIVE_CTES, f"SELECT *, {IS_DAMAGED} AS damaged FROM archived"
)

LATEST_CANDLE = build_query(
    ARCHIVE_CTES,
    """SELECT symbol, unix, date_text, time_text, close FROM archived
    QUALIFY unix = max(unix) OVER (PARTITION BY symbol)""",
)

REPAIR_MERGE = build_query(
    REPAIR_CTES,
    f"SELECT symbol, unix, date_text, time_text, {_AMOUNTS}, response_id FROM repaired",
)

UPDATE_ARCHIVE = build_query(
    REPAIR_CTES, f"SELECT symbol, unix, {_NUMBERED_LINE} FROM repaired"
)

_IS_FIRST_UPDATE = "epoch_us(received_at) < epoch_us(TIMESTAMP '2026-01-02')"


def _update_archive_sql(lines_table: str, responses_table: str) -> str:
    return UPDATE_ARCHIVE.replace("archive_lines", lines_table).replace(
        "fetch_responses", responses_table
    )


UPDATE_ARCHIVE_IN_PLACE = build_query(
    f"early AS (FROM fetch_responses WHERE {_IS_FIRST_UPDATE})",
    f"later AS (FROM fetch_responses WHERE NOT {_IS_FIRST_UPDATE})",
    f"rewritten AS (FROM ({_update_archive_sql('archive_lines', 'early')}) SEMI JOIN early USING (symbol))",
    """halfway AS (
        SELECT row_no AS line_id, symbol, raw_line FROM rewritten
        UNION ALL SELECT line_id, symbol, raw_line FROM archive_lines ANTI JOIN early USING (symbol))""",
    f"""FROM ({_update_archive_sql("halfway", "later")}) SEMI JOIN later USING (symbol)
    UNION ALL FROM rewritten ANTI JOIN later USING (symbol)""",
)

_INSERTS = "FROM states WHERE response_id IS NOT NULL AND state_no = 1"
_UPDATES = "FROM states WHERE state_no > 1"

UPDATE_ARCHIVE_REPORT = build_query(
    REPAIR_CTES,
    "symbols AS (SELECT symbol AS name FROM archive_lines UNION SELECT symbol FROM fetch_responses)",
    f"""SELECT name AS symbol, (SELECT count(*) FROM decoded WHERE symbol = name) AS checked,
        (SELECT count(*) {_INSERTS} AND symbol = name) AS inserted,
        (SELECT count(*) {_UPDATES} AND symbol = name) AS updated,
        (SELECT count(*) FROM repaired WHERE symbol = name) AS total_rows,
        (SELECT max(unix) FROM repaired WHERE symbol = name) AS latest_unix,
        (SELECT last(close ORDER BY unix) FROM repaired WHERE symbol = name) AS latest_close
    FROM symbols""",
)

MERGE_STATS = build_query(
    REPAIR_CTES,
    f"""SELECT (SELECT count(*) FROM decoded) AS checked, (SELECT count(*) {_INSERTS}) AS inserted,
        (SELECT count(*) {_UPDATES}) AS updated, (SELECT count(*) FROM repaired) AS total_rows""",
)

SCHEDULED_RUN_STATS = build_query(
    REPAIR_CTES,
    f"""SELECT run_id, symbol, (SELECT count(*) FROM fetch_responses WHERE run_id = r.run_id) AS requests,
        (SELECT count(*) FROM fetch_responses WHERE run_id = r.run_id AND body IS NULL) AS failed,
        (SELECT count(*) FROM decoded WHERE run_id = r.run_id) AS checked,
        (SELECT count(*) {_INSERTS} AND run_id = r.run_id) AS inserted,
        (SELECT count(*) {_UPDATES} AND run_id = r.run_id) AS updated
    FROM fetch_runs r""",
)

ARCHIVE_CHANGE_LOG = build_query(
    REPAIR_CTES,
    """SELECT symbol, unix, row_number() OVER (PARTITION BY symbol, unix ORDER BY state_no)::INT AS change_no,
        if(state_no = 1, 'insert', 'replace') AS action, response_id, old_close, close AS new_close
    FROM states WHERE response_id IS NOT NULL""",
)

FETCH_THEN_BUILD = build_query(
    REPAIR_CTES,
    f"""minutes AS (
        SELECT symbol, make_timestamp(unix // 60 * 60000000) AS ts,
            last({_FORMATTED_AMOUNTS["close"]}::DOUBLE ORDER BY unix) AS close
        FROM repaired WHERE unix BETWEEN 1420070400 AND 2051222400 GROUP BY 1, 2)""",
    f"SELECT *, avg(close) {latest(200)} AS ma_200 FROM minutes",
)

WRITE_ARCHIVE = build_query(
    ARCHIVE_CTES, f"SELECT symbol, unix, {_NUMBERED_LINE} FROM archived"
)

_DATE_AND_TIME = (
    "strftime(ts, '%Y-%m-%d') AS date_text, strftime(ts, '%H:%M:%S') AS time_text"
)

EXPORT_ARCHIVE = build_query(
    STORED_CTE,
    f"dated AS (SELECT * REPLACE (epoch_us(ts) // 1000000 AS unix), {_DATE_AND_TIME} FROM stored)",
    f"SELECT symbol, ts, {_NUMBERED_LINE} FROM dated",
)

FORMAT_FIXED = build_query(
    STORED_CTE,
    f"SELECT symbol, ts, {', '.join(f'{expr} AS {name}' for name, expr in _FORMATTED_AMOUNTS.items())} FROM stored",
)

FORMAT_TIME = build_query(
    STORED_CTE,
    f"""SELECT symbol, ts, {_DATE_AND_TIME}, strftime(ts, '%Y-%m-%d %H:%M:%S') AS datetime_text,
        strftime(ts, {_ISO_FORMAT}) AS iso_text, ts AS parsed_ts
    FROM stored""",
)

ARCHIVE_DAMAGE_REPORT = build_query(
    ARCHIVE_CTES,
    "repeats AS (SELECT symbol, unix, count(*) - 1 AS displaced FROM archive_versions GROUP BY 1, 2)",
    f"""SELECT symbol, make_timestamp(unix * 1000000)::DATE AS utc_day, count(*) AS row_count,
        sum(displaced)::BIGINT AS shadowed, count(*) FILTER (NOT {HAS_PRICES}) AS bad_price,
        count(*) FILTER (coalesce(eth_volume, 0) = 0 OR coalesce(usd_volume, 0) = 0) AS bad_volume,
        count(*) FILTER ({IS_DAMAGED}) AS damaged,
        count(*) FILTER (NOT {IS_DAMAGED} AND 0 IN (open, high, low, close)) AS zero_price
    FROM archived JOIN repeats USING (symbol, unix) GROUP BY 1, 2""",
)

ARCHIVE_EXCHANGE_MISMATCH = build_query(
    ARCHIVE_CTES,
    DECODED_CTES,
    f"healthy AS (SELECT * FROM archived WHERE NOT {IS_DAMAGED})",
    """newest AS (
        SELECT * FROM decoded
        QUALIFY row_number() OVER (PARTITION BY symbol, unix ORDER BY response_id DESC, element_no) = 1)""",
    f"""SELECT symbol, unix, response_id, a.close AS archive_close, e.close AS exchange_close,
        greatest({expand_template("abs(a.# - e.#)", PRICES)}) AS max_difference
    FROM healthy a JOIN newest e USING (symbol, unix) WHERE max_difference > 0.0051""",
)

RECONCILE_TABLE_WITH_ARCHIVE = build_query(
    ARCHIVE_CTES,
    STORED_CTE,
    """minutes AS (
        SELECT symbol, make_timestamp(unix // 60 * 60000000) AS ts, last(close ORDER BY unix) AS archive_close,
            true AS in_archive
        FROM archived GROUP BY 1, 2)""",
    "spans AS (SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts FROM minutes GROUP BY 1)",
    """spanned AS (
        SELECT symbol, ts, close AS stored_close, true AS in_table
        FROM stored JOIN spans USING (symbol) WHERE ts BETWEEN first_ts AND last_ts)""",
    """SELECT symbol, ts,
        CASE WHEN in_table IS NULL THEN 'only_archive' WHEN in_archive IS NULL THEN 'only_stored'
            WHEN coalesce(abs(archive_close - stored_close) > 0.0051, archive_close IS DISTINCT FROM stored_close)
            THEN 'close_differs' END AS status,
        archive_close, stored_close
    FROM minutes FULL JOIN spanned USING (symbol, ts) WHERE status IS NOT NULL""",
)
