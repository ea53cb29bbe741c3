"""DuckDB SQL equivalents of the `ingest` queries."""

from quoteloom.operators.responses import VENDOR_KEYS
from quoteloom.plans import common_sql as sql

_VENDOR_NUMBERS = ", ".join(
    f"CASE WHEN json_exists(doc, '$.{key}') THEN {sql.json_number(key)} ELSE 0 END AS {name}"
    for name, key in VENDOR_KEYS.items()
)

_RESPONSES = (
    f"(SELECT *, {sql.valid_json_or_null('body')} AS doc FROM vendor_responses)"
)

VENDOR_QUOTES = f"""
SELECT symbol, epoch_ms(time_bucket(INTERVAL 1 MILLISECOND, fetched_at)) AS "timestamp", {_VENDOR_NUMBERS}
FROM {_RESPONSES} WHERE status < 400 AND json_type(doc) = 'OBJECT'
"""

POLL_HEALTH = f"""
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start,
       CASE WHEN status IS NULL THEN 'timeout'
            WHEN status = 429 THEN 'rate_limited'
            WHEN status >= 400 THEN 'http_error'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN {sql.json_number("c")} > 0 THEN 'ok'
            ELSE 'no_price' END AS outcome,
       count(*) AS response_count, count(DISTINCT symbol) AS symbol_count,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS hour_share
FROM {_RESPONSES} GROUP BY hour_start, outcome
"""

QUOTES_OF_BOTH_FORMATS = f"""
WITH {sql.DECODED_CTE}
SELECT message_id, symbol, coalesce("timestamp", epoch_ms(legacy_time)) AS "timestamp", {sql.NUMBER_LIST},
       coalesce(event_time, legacy_time) AS event_time
FROM (SELECT *, {sql.JSON_LEGACY_TIME} AS legacy_time FROM decoded)
"""

DECODED_QUOTES = f"""
WITH {sql.DECODED_CTE}
SELECT symbol, "timestamp", {sql.NUMBER_LIST}, event_time FROM decoded
"""

DISTINCT_QUOTES = f"SELECT DISTINCT * FROM ({DECODED_QUOTES}) WHERE {sql.IS_TIMED}"

MESSAGE_VERDICTS = f"""
WITH {sql.DECODED_CTE}
SELECT message_id,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN try(decode(value)) IS NULL THEN 'bad_encoding'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(trim({sql.json_string("symbol")}, ' '), '') = '' THEN 'no_symbol'
            WHEN json_type(doc, '$.timestamp') = 'VARCHAR' THEN 'text_time'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN close + high + low IS NULL THEN 'no_price'
            WHEN close <= 0 OR high <= 0 OR low <= 0 OR high < low THEN 'bad_price'
            ELSE 'ok' END AS verdict
FROM decoded JOIN quote_messages USING (message_id)
"""

_WATERMARKED_CTE = f"""kept AS (
    SELECT symbol, event_time, close, time_bucket(INTERVAL 1 MINUTE, broker_time) AS arrival,
           {sql.WINDOW_START} + INTERVAL 5 MINUTE AS window_end
    FROM decoded WHERE event_time IS NOT NULL
), marked AS (
    SELECT *, max(event_time) OVER (ORDER BY arrival RANGE BETWEEN UNBOUNDED PRECEDING
                                    AND INTERVAL 1 MINUTE PRECEDING) AS mark,
           max(event_time) OVER (ORDER BY arrival RANGE BETWEEN UNBOUNDED PRECEDING
                                 AND INTERVAL 2 MINUTE PRECEDING) AS older_mark
    FROM kept
)"""

REPLAYED_UPDATES = f"""
WITH {sql.DECODED_CTE}, {_WATERMARKED_CTE}
SELECT DISTINCT ON (window_end, symbol, arrival)
       window_end - INTERVAL 5 MINUTE AS window_start, window_end, symbol,
       CAST(dense_rank() OVER so_far AS INTEGER) AS update_no, arrival + INTERVAL 1 MINUTE AS shown_at,
       count(*) OVER so_far AS quote_count, avg(close) OVER so_far AS moving_avg
FROM marked WHERE older_mark IS NULL OR window_end > older_mark - INTERVAL 1 MINUTE
WINDOW so_far AS (PARTITION BY window_end, symbol ORDER BY arrival)
"""

LATE_MESSAGES = f"""
WITH {sql.DECODED_CTE}, {_WATERMARKED_CTE}
SELECT allowance_minutes, (SELECT count(*) FROM kept) AS message_count, count(mark) AS late_count,
       count(DISTINCT (window_end, symbol)) FILTER (mark IS NOT NULL) AS affected_windows
FROM unnest([0, 1, 5, 15, 60]) AS allowances(allowance_minutes)
LEFT JOIN marked ON window_end <= mark - to_minutes(allowance_minutes)
GROUP BY allowance_minutes
"""
