"""DuckDB SQL equivalents of the queries in `market`."""

from quoteloom.plans import common_sql as sql

_IS_CLEAN = f"{sql.IS_TIMED} AND NOT (isnan(close) OR isnan(high) OR isnan(low))"

_PRICED_CTE = f"priced AS (SELECT *, {sql.TRADE_DATE} AS trade_date FROM stored_quotes WHERE {sql.IS_PRICED})"

WINDOW_AVERAGES = f"""
SELECT {sql.WINDOW_START} AS window_start, {sql.WINDOW_START} + INTERVAL 5 MINUTE AS window_end, symbol,
       count(*) AS quote_count, avg(close) AS moving_avg
FROM stored_quotes WHERE event_time IS NOT NULL GROUP BY ALL
"""

REFRESHED_AVERAGES = f"""
WITH {sql.DECODED_CTE}, {sql.STORED_AND_NEW_CTE}
SELECT {sql.WINDOW_START} AS window_start, symbol, count(*) AS quote_count, avg(close) AS moving_avg,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS outcome
FROM stored_and_new WHERE close IS NOT NULL GROUP BY window_start, symbol
"""

TOP_SYMBOLS = f"""
SELECT symbol, count(*) AS quote_count FROM stored_quotes WHERE {_IS_CLEAN}
GROUP BY symbol ORDER BY quote_count DESC, symbol LIMIT 5
"""

SYMBOL_RANKING = f"""
SELECT symbol, count(*) AS quote_count, count(*) FILTER ({_IS_CLEAN}) AS clean_count,
       row_number() OVER (ORDER BY clean_count DESC, symbol) AS symbol_rank,
       clean_count / nullif(sum(clean_count) OVER (), 0) AS clean_share
FROM stored_quotes WHERE symbol IS NOT NULL GROUP BY symbol
"""

PRICE_SERIES = f"""
SELECT symbol, CAST(symbol_rank AS INTEGER) AS symbol_rank,
       row_number() OVER (PARTITION BY symbol ORDER BY event_time, close, high, low) AS seq, event_time,
       event_time AT TIME ZONE 'America/New_York' AS local_time, strftime(local_time, '%H:%M') AS time_label,
       close, high, low
FROM stored_quotes JOIN ({SYMBOL_RANKING}) USING (symbol) WHERE {_IS_CLEAN} AND symbol_rank <= 5
"""

CHART_ENVELOPE = f"""
SELECT symbol, point_no, count(*) AS quote_count, min(event_time) AS first_time, max(event_time) AS last_time,
       arg_max(close, seq) AS last_close, min(close) AS min_close, max(close) AS max_close,
       max(high) AS max_high, min(low) AS min_low
FROM (
    SELECT *, CAST((seq - 1) * 500 // count(*) OVER (PARTITION BY symbol) AS INTEGER) AS point_no
    FROM ({PRICE_SERIES})
) GROUP BY symbol, point_no
"""

PRICE_BARS = f"""
WITH {_PRICED_CTE}, placed AS (
    SELECT *, time_bucket(to_minutes(bar_minutes), event_time) AS bar_start
    FROM (SELECT *, unnest([5, 60]) AS bar_minutes FROM priced)
), weighted AS (
    SELECT *, epoch_us(coalesce(lead(event_time) OVER bar, bar_start + to_minutes(bar_minutes)))
              - epoch_us(event_time) AS weight
    FROM placed WINDOW bar AS (PARTITION BY symbol, bar_minutes, bar_start ORDER BY event_time, close)
)
SELECT symbol, bar_minutes, bar_start, first(close ORDER BY event_time, close) AS bar_open,
       max(close) AS bar_high, min(close) AS bar_low, last(close ORDER BY event_time, close) AS bar_close,
       sum(close * weight) / sum(weight) AS weighted_close, count(*) AS quote_count
FROM weighted GROUP BY symbol, bar_minutes, bar_start
"""

MINUTE_GRID = f"""
WITH {_PRICED_CTE}, reach AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) + to_minutes(unnest(range(6))) AS grid_time FROM priced
)
SELECT symbol, grid_time, close, event_time AS quote_time, event_time <= grid_time - INTERVAL 1 MINUTE AS is_carried
FROM reach WHERE event_time <= grid_time AND event_time > grid_time - INTERVAL 5 MINUTE
QUALIFY row_number() OVER (PARTITION BY symbol, grid_time ORDER BY event_time DESC, close DESC) = 1
"""

DAILY_SUMMARY = f"""
WITH {_PRICED_CTE}, steps AS (
    SELECT *, close / lag(close) OVER w - 1 AS returns, 1 - close / max(close) OVER w AS fall
    FROM priced WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY event_time, close)
)
SELECT symbol, trade_date, count(*) AS quote_count, last(close ORDER BY event_time, close) AS last_close,
       last_close / lag(last_close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS day_return,
       sqrt(coalesce(sum(returns ** 2), 0)) AS realized_volatility, max(fall) AS max_drawdown
FROM steps GROUP BY symbol, trade_date
"""

TOP_MOVERS = f"""
WITH {_PRICED_CTE}, closing AS (
    SELECT *, close / previous_close - 1 AS price_move FROM priced
    WHERE isfinite(previous_close) AND previous_close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                               ORDER BY event_time DESC, close DESC, previous_close DESC) = 1
)
SELECT trade_date, if(price_move > 0, 'up', 'down') AS direction,
       CAST(row_number() OVER (PARTITION BY trade_date, direction ORDER BY abs(price_move) DESC, symbol)
            AS INTEGER) AS mover_rank,
       symbol, close, price_move
FROM closing WHERE price_move <> 0 QUALIFY mover_rank <= 5
"""

RETURN_CORRELATIONS = f"""
WITH {_PRICED_CTE}, leaders AS (
    SELECT symbol FROM priced GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 5
), closes AS (
    SELECT symbol, {sql.WINDOW_START} AS window_start, last(close ORDER BY event_time, close) AS last_close
    FROM priced GROUP BY ALL
), moves AS (
    SELECT later.symbol, later.window_start, later.last_close / earlier.last_close - 1 AS change
    FROM closes AS later JOIN closes AS earlier
      ON later.symbol = earlier.symbol AND later.window_start = earlier.window_start + INTERVAL 5 MINUTE
)
SELECT own.symbol, other.symbol AS leader, count(*) AS window_count,
       CASE WHEN count(DISTINCT own.change) > 1 AND count(DISTINCT other.change) > 1
            THEN corr(own.change, other.change) END AS correlation,
       CASE WHEN count(DISTINCT other.change) > 1 THEN regr_slope(own.change, other.change) END AS beta
FROM moves AS own JOIN moves AS other USING (window_start)
WHERE other.symbol IN (FROM leaders) AND own.symbol <> other.symbol
GROUP BY own.symbol, other.symbol HAVING window_count >= 10
"""
