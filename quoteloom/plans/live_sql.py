"""DuckDB SQL equivalents of the `live` queries, run in batch over the stored messages."""

from quoteloom.plans import common_sql as sql
from quoteloom.plans.ingest_sql import VENDOR_QUOTES

_AVERAGES = f"""{sql.WINDOW_START} AS window_start, {sql.WINDOW_START} + INTERVAL 5 MINUTE AS window_end, symbol,
       count(*) AS quote_count, avg(close) AS moving_avg"""

LIVE_AVERAGES = f"""
WITH {sql.DECODED_CTE}
SELECT * EXCLUDE (quote_count) FROM (SELECT {_AVERAGES} FROM decoded WHERE event_time IS NOT NULL GROUP BY ALL)
"""

CLOSED_WINDOWS = f"""
WITH {sql.DECODED_CTE}
SELECT * FROM (SELECT {_AVERAGES} FROM decoded GROUP BY ALL)
WHERE window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM decoded)
"""

SLIDING_AVERAGES = f"""
WITH {sql.DECODED_CTE}, spread AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(unnest(range(5))) AS window_start, symbol, close
    FROM decoded WHERE {sql.IS_TIMED} AND isfinite(close)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, symbol,
       count(*) AS quote_count, avg(close) AS moving_avg
FROM spread GROUP BY ALL
"""

RESPONSE_AVERAGES = f"""
SELECT {_AVERAGES}
FROM (SELECT *, {sql.timestamp_from_millis('"timestamp"')} AS event_time FROM ({VENDOR_QUOTES})) GROUP BY ALL
"""

LATEST_QUOTES = f"""
WITH {sql.DECODED_CTE}, candidates AS (
    SELECT symbol, event_time, close, {sql.finite_or_null("previous_close")} AS previous_close
    FROM (FROM stored_quotes UNION ALL BY NAME FROM decoded) WHERE {sql.IS_PRICED}
)
SELECT *, CASE WHEN previous_close > 0 THEN 100 * (close / previous_close - 1) END AS change_pct
FROM candidates
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, close DESC, previous_close DESC) = 1
"""

MOVE_ALERTS = f"""
WITH {sql.DECODED_CTE}, moves AS (
    SELECT *, close / previous_close - 1 AS price_move
    FROM decoded WHERE {sql.IS_PRICED} AND isfinite(previous_close) AND previous_close > 0
)
SELECT symbol, {sql.TRADE_DATE} AS trade_date, if(price_move > 0, 'up', 'down') AS direction,
       message_id, event_time, close, price_move
FROM moves WHERE abs(price_move) > 0.02
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date, direction ORDER BY event_time, message_id) = 1
"""

POLLING_SESSIONS = f"""
WITH {sql.DECODED_CTE}, marked AS (
    SELECT symbol, event_time, close,
           event_time > lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) + INTERVAL 5 MINUTE AS resumes
    FROM decoded WHERE {sql.IS_TIMED}
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY symbol ORDER BY event_time) AS session_no FROM marked
)
SELECT symbol, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS quote_count, avg(close) AS mean_close
FROM numbered GROUP BY symbol, session_no
"""

MESSAGE_INDICATORS = f"""
WITH {sql.DECODED_CTE}, kept AS (FROM decoded WHERE {sql.IS_TIMED} AND isfinite(close))
SELECT message_id, symbol, event_time, {sql.FEATURE_LIST}
FROM ({sql.with_indicators("kept", "event_time, message_id")})
"""
