"""Shared DuckDB SQL fragments used to build the SQL equivalents of the queries."""

from quoteloom.functions.times import MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS
from quoteloom.schemas import FEATURES, INDICATORS, NUMBER_FIELDS

FEATURE_LIST = ", ".join(FEATURES)
NUMBER_LIST = ", ".join(NUMBER_FIELDS)

IS_TIMED = "symbol IS NOT NULL AND event_time IS NOT NULL"
IS_PRICED = f"{IS_TIMED} AND isfinite(close) AND close > 0"
TRADE_DATE = "CAST(event_time AT TIME ZONE 'America/New_York' AS DATE)"
UTC_DATE = "CAST(event_time AT TIME ZONE 'UTC' AS DATE)"
WINDOW_START = "time_bucket(INTERVAL 5 MINUTE, event_time)"

ERROR_METRICS = """
    avg(abs(actual - predicted)) AS mae,
    avg((actual - predicted) ** 2) AS mse,
    sqrt(avg((actual - predicted) ** 2)) AS rmse,
    CASE WHEN NOT bool_or(actual = 0 AND predicted IS NOT NULL)
         THEN 100 * avg(abs((actual - predicted) / actual)) END AS mape"""


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def scaler_range(minimum: str, maximum: str) -> str:
    """Return SQL for a min-max scaler's range, falling back to 1 when the range is near zero."""
    return (
        f"CASE WHEN {maximum} - {minimum} < 1e-9 THEN 1 ELSE {maximum} - {minimum} END"
    )


def valid_json_or_null(expr: str) -> str:
    """Return SQL that replaces malformed JSON with null."""
    return f"CASE WHEN json_valid({expr}) THEN {expr} END"


def json_kind(json_type: str) -> str:
    """Return SQL that maps a DuckDB JSON type to its standard JSON type name."""
    return f"""CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    WHEN {json_type} = 'VARCHAR' THEN 'string' ELSE lower({json_type}) END"""


def json_number(key: str) -> str:
    """Return SQL that extracts `key` from the `doc` column, yielding null unless it is a JSON number."""
    return f"""CASE WHEN json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN CAST(doc ->> '$.{key}' AS DOUBLE) END"""


def json_string(key: str) -> str:
    """Return SQL that extracts `key` from the `doc` column, yielding null unless it is a JSON string."""
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '$.{key}' END"


def timestamp_from_millis(millis: str) -> str:
    """Return SQL that converts epoch milliseconds to a timestamp, yielding null outside the years 1 to 9999."""
    return f"CASE WHEN {millis} BETWEEN {MIN_EPOCH_MILLIS} AND {MAX_EPOCH_MILLIS} THEN make_timestamptz({millis} * 1000) END"


def with_indicators(source: str, order_by: str) -> str:
    """Return SQL that adds `seq` and the five indicators to `source`, per symbol and ordered by `order_by`."""

    def rolling_agg(agg_func: str, column: str, window_size: int) -> str:
        window_spec = (
            f"(PARTITION BY symbol ORDER BY seq ROWS {window_size - 1} PRECEDING)"
        )
        return f"CASE WHEN count({column}) OVER {window_spec} = {window_size} THEN {agg_func}({column}) OVER {window_spec} END"

    return f"""
    SELECT *, {rolling_agg("stddev_samp", "returns", 5)} AS volatility,
           {rolling_agg("avg", "close", 5)} AS moving_avg_5, {rolling_agg("avg", "close", 10)} AS moving_avg_10
    FROM (
        SELECT *, row_number() OVER w AS seq, close / nullif(lag(close) OVER w, 0) - 1 AS returns,
               close - lag(close) OVER w AS price_diff
        FROM {source} WINDOW w AS (PARTITION BY symbol ORDER BY {order_by})
    )"""


JSON_NUMBERS = ", ".join(f"{json_number(name)} AS {name}" for name in NUMBER_FIELDS)

JSON_MILLIS = """CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(doc ->> '$.timestamp' AS BIGINT) END"""

_LOCAL_TIMESTAMP = f"try_strptime({json_string('timestamp')}, '%Y-%m-%d %H:%M:%S')"

# DuckDB resolves a DST-ambiguous local time to the later instant. Check one hour back to get the earlier one.
JSON_LEGACY_TIME = f"""(
    SELECT CASE WHEN (late - INTERVAL 1 HOUR) AT TIME ZONE 'America/New_York' = wall
                THEN late - INTERVAL 1 HOUR ELSE late END
    FROM (SELECT {_LOCAL_TIMESTAMP} AS wall, wall AT TIME ZONE 'America/New_York' AS late)
)"""

# DuckDB's UTF-8 replacement also drops the byte after an invalid one, so replace invalid bytes in hex first.
_MESSAGE_TEXT = """coalesce(try(decode(value)), decode(unhex(array_to_string([
    if(len(code) = 2 AND code >= '80', 'EFBFBD', code)
    FOR code IN regexp_extract_all(hex(value), '[CD].[89AB].|E.(?:[89AB].){2}|F[0-4](?:[89AB].){3}|..')
], '')), 'replace'))"""

DECODED_CTE = f"""decoded AS (
    SELECT message_id, broker_time, doc, doc ->> '$.symbol' AS symbol, {JSON_MILLIS} AS "timestamp",
           {JSON_NUMBERS}, {timestamp_from_millis('"timestamp"')} AS event_time
    FROM (SELECT *, {_MESSAGE_TEXT} AS message_text, {valid_json_or_null("message_text")} AS doc FROM quote_messages)
)"""

FEATURE_ROWS_CTE = f"""timed AS (
    SELECT * REPLACE ({", ".join(f"{finite_or_null(name)} AS {name}" for name in NUMBER_FIELDS)})
    FROM stored_quotes WHERE {IS_TIMED}
), features AS (
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY seq) - 1 AS feature_no, event_time,
           {FEATURE_LIST}, greatest(count(*) OVER (PARTITION BY symbol) - 20, 0) AS sample_count,
           sample_count * 4 // 5 AS train_count
    FROM ({with_indicators("timed", 'event_time, close, open, high, low, volume, previous_close, "timestamp"')})
    WHERE "timestamp" IS NOT NULL AND {" AND ".join(f'isfinite("{name}")' for name in (*NUMBER_FIELDS, *INDICATORS))}
)"""

STORED_AND_NEW_CTE = f"""stored_and_new AS (
    SELECT symbol, event_time, is_new, {finite_or_null("close")} AS close
    FROM (
        SELECT symbol, event_time, close, false AS is_new FROM stored_quotes
        UNION ALL
        SELECT symbol, event_time, close, true FROM decoded ANTI JOIN stored_quotes USING (symbol, event_time)
    ) WHERE {IS_TIMED}
)"""
