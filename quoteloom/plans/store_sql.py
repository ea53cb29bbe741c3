"""DuckDB SQL equivalents of the queries in `store`."""

from quoteloom.plans import common_sql as sql
from quoteloom.schemas import NUMBER_FIELDS

_OBJECT_LINES_CTE = f"""objects AS (
    SELECT line_id, {sql.valid_json_or_null("line_text")} AS doc FROM archive_lines WHERE json_type(doc) = 'OBJECT'
)"""

_DISTINCT_CLOSES_CTE = f"""closes AS (
    SELECT DISTINCT symbol, event_time, close FROM stored_quotes WHERE {sql.IS_TIMED} AND isfinite(close)
)"""

ARCHIVED_QUOTES = f"""
WITH {_OBJECT_LINES_CTE}, typed AS (
    SELECT line_id, if(json_type(doc, '$.timestamp') = 'VARCHAR', 'legacy', 'current') AS message_format,
           {sql.json_string("symbol")} AS symbol,
           coalesce({sql.timestamp_from_millis(sql.JSON_MILLIS)}, {sql.JSON_LEGACY_TIME}) AS event_time, {sql.JSON_NUMBERS}
    FROM objects
)
SELECT * FROM typed WHERE {sql.IS_TIMED}
"""

SCHEMA_DRIFT = f"""
WITH {_OBJECT_LINES_CTE}
SELECT entry.key AS field_name, {sql.json_kind("entry.type")} AS json_kind, count(*) AS line_count,
       count(*) / (SELECT count(*) FROM objects) AS line_share,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM objects, json_each(doc) AS entry GROUP BY field_name, json_kind
"""

BACKFILLED_QUOTES = f"""
SELECT symbol, epoch_ms(event_time) AS "timestamp", {sql.NUMBER_LIST}, event_time
FROM ({ARCHIVED_QUOTES}) ANTI JOIN stored_quotes USING (symbol, event_time)
QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY line_id) = 1
"""

_CLOSE_SETS = f"symbol, event_time, list_sort(list(DISTINCT {sql.finite_or_null('close')})) AS closes"

RECONCILIATION = f"""
WITH archived AS (SELECT {_CLOSE_SETS} FROM ({ARCHIVED_QUOTES}) WHERE message_format = 'current' GROUP BY ALL),
     stored AS (SELECT {_CLOSE_SETS} FROM stored_quotes WHERE {sql.IS_TIMED} GROUP BY ALL)
SELECT symbol, {sql.UTC_DATE} AS utc_date,
       count(*) FILTER (archived.closes = stored.closes) AS matched,
       count(*) FILTER (archived.closes <> stored.closes) AS conflicting,
       count(*) FILTER (stored.closes IS NULL) AS archive_only,
       count(*) FILTER (archived.closes IS NULL) AS store_only
FROM archived FULL JOIN stored USING (symbol, event_time) GROUP BY ALL
"""

COMPACTED_QUOTES = f"""
SELECT {sql.UTC_DATE} AS utc_date, *, count(*) AS copies FROM stored_quotes WHERE {sql.IS_TIMED} GROUP BY ALL
"""

QUOTE_QUALITY = f"""
WITH quotes AS (
    SELECT * REPLACE ({", ".join(f"{sql.finite_or_null(name)} AS {name}" for name in NUMBER_FIELDS)}) FROM stored_quotes
), compared AS (
    SELECT *, count(DISTINCT close) OVER (PARTITION BY symbol, event_time) AS close_count FROM quotes
)
SELECT symbol, count(*) AS quote_count,
       count(*) - count(DISTINCT ("timestamp", {sql.NUMBER_LIST}, event_time)) AS repeat_count,
       count(DISTINCT event_time) FILTER (close_count > 1) AS conflict_count,
       count(*) FILTER (event_time IS NULL) AS no_time_count,
       count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in NUMBER_FIELDS)}) AS incomplete_count,
       count(*) FILTER (close <= 0) AS nonpositive_count,
       count(*) FILTER (high < low) AS inverted_count,
       count(*) FILTER (close > high OR close < low) AS outside_count
FROM compared GROUP BY symbol
"""

WATCHLIST_COVERAGE = f"""
WITH seen AS (
    SELECT symbol, count(*) AS quotes, count(DISTINCT {sql.TRADE_DATE}) AS dates, max(event_time) AS last_seen
    FROM stored_quotes WHERE {sql.IS_TIMED} GROUP BY symbol
)
SELECT symbol, coalesce(quotes, 0) AS quote_count, coalesce(dates, 0) AS day_count, last_seen,
       CASE WHEN listed.symbol IS NULL THEN 'unlisted'
            WHEN last_seen IS NULL THEN 'never_quoted'
            WHEN last_seen < max(last_seen) OVER () - INTERVAL 24 HOUR THEN 'silent'
            ELSE 'active' END AS coverage
FROM seen FULL JOIN (SELECT DISTINCT symbol FROM watchlist) AS listed USING (symbol)
"""

POLLING_GAPS = f"""
SELECT symbol, event_time AS gap_start, gap_end, trade_date,
       (epoch_us(gap_end) - epoch_us(event_time)) / 1e6 AS gap_seconds,
       (epoch_us(gap_end) - epoch_us(event_time)) // 60000000 - 1 AS missed_polls
FROM (
    SELECT symbol, event_time, {sql.TRADE_DATE} AS trade_date,
           lead(event_time) OVER (PARTITION BY symbol, trade_date ORDER BY event_time) AS gap_end
    FROM stored_quotes WHERE {sql.IS_TIMED}
) WHERE gap_seconds > 300
"""

STALE_PRICE_RUNS = f"""
WITH {_DISTINCT_CLOSES_CTE}, islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time, close)
              - row_number() OVER (PARTITION BY symbol, close ORDER BY event_time) AS island
    FROM closes
)
SELECT symbol, min(event_time) AS run_start, max(event_time) AS run_end, close, count(*) AS quote_count
FROM islands GROUP BY symbol, close, island
HAVING quote_count >= 5 AND run_end >= run_start + INTERVAL 5 MINUTE
"""

PRICE_SPIKES = f"""
WITH {_DISTINCT_CLOSES_CTE}, judged AS (
    SELECT *, median(close) OVER around AS local_median FROM closes
    WINDOW around AS (PARTITION BY symbol ORDER BY event_time, close ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING)
    QUALIFY count(*) OVER around = 9
)
SELECT *, close / local_median - 1 AS deviation FROM judged WHERE local_median > 0 AND abs(deviation) > 0.1
"""
