"""DuckDB SQL equivalents of the `features` queries."""

from quoteloom.plans import common_sql as sql
from quoteloom.schemas import FEATURES

_SCALED_VALUES = ", ".join(
    f"({name} - min({name}) OVER whole) / {sql.scaler_range(f'min({name}) OVER whole', f'max({name}) OVER whole')}"
    for name in FEATURES
)

_SCALED_CTE = f"""scaled AS (
    SELECT *, [{_SCALED_VALUES}] AS vector FROM features WINDOW whole AS (PARTITION BY symbol)
)"""

_FEATURE_VALUES_CTE = f"feature_values AS (UNPIVOT features ON {sql.FEATURE_LIST} INTO NAME feature VALUE amount)"

TRAINING_QUOTES = """
WITH listed AS (SELECT symbol FROM watchlist WHERE retrain)
SELECT row_number() OVER (ORDER BY symbol, event_time, close, open, high, low, volume, previous_close,
                          "timestamp") AS seq, *
FROM stored_quotes WHERE symbol IN (FROM listed) OR NOT EXISTS (FROM listed)
"""

QUOTE_INDICATORS = f"""
WITH closes AS (SELECT symbol, event_time, {sql.finite_or_null("close")} AS close FROM stored_quotes WHERE {sql.IS_TIMED})
SELECT symbol, seq, event_time, {sql.FEATURE_LIST} FROM ({sql.with_indicators("closes", "event_time, close")})
"""

REFRESHED_INDICATORS = f"""
WITH {sql.DECODED_CTE}, {sql.STORED_AND_NEW_CTE}
SELECT symbol, seq, event_time, is_new, {sql.FEATURE_LIST}
FROM ({sql.with_indicators("stored_and_new", "event_time, close")})
"""

COMPLETE_FEATURES = f"""
WITH {sql.FEATURE_ROWS_CTE}
SELECT symbol, feature_no, event_time, {sql.FEATURE_LIST} FROM features
"""

SCALERS = f"""
WITH {sql.FEATURE_ROWS_CTE}, {_FEATURE_VALUES_CTE}
SELECT symbol, feature, count(*) AS row_count, min(amount) AS data_min, max(amount) AS data_max,
       1 / {sql.scaler_range("data_min", "data_max")} AS scale
FROM feature_values GROUP BY symbol, feature
"""

SCALED_FEATURES = f"""
WITH {sql.FEATURE_ROWS_CTE}, {_SCALED_CTE}
SELECT symbol, feature_no, event_time, vector AS features FROM scaled
"""

TRAINING_SEQUENCES = f"""
WITH {sql.FEATURE_ROWS_CTE}, {_SCALED_CTE}
SELECT symbol, feature_no - 20 AS sample_no, event_time,
       list(vector) OVER (PARTITION BY symbol ORDER BY feature_no ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS x,
       vector[1] AS y, sample_no < train_count AS is_train
FROM scaled QUALIFY len(x) = 20
"""

FOLDS = f"""
WITH {sql.FEATURE_ROWS_CTE}, symbols AS (
    SELECT symbol, sample_count AS m, train_count AS t, list(event_time ORDER BY feature_no)[21:] AS times
    FROM features WHERE sample_count >= 5 GROUP BY ALL
)
SELECT symbol, fold, if(fold = 0, t, t - (4 - fold) * (t // 4)) AS train_count,
       if(fold = 0, m - t, t // 4) AS test_count, times[train_count] AS train_end,
       times[train_count + 1] AS test_start, times[train_count + test_count] AS test_end
FROM (SELECT *, unnest([0, 1, 2, 3]) AS fold FROM symbols)
"""

READINESS = f"""
WITH {sql.FEATURE_ROWS_CTE}, listed AS (SELECT symbol FROM watchlist WHERE retrain), counts AS (
    SELECT symbol, symbol IN (FROM listed) AS requested,
           (SELECT count(*) FROM stored_quotes WHERE symbol = known.symbol) AS quote_count,
           (SELECT count(event_time) FROM stored_quotes WHERE symbol = known.symbol) AS timed_count,
           (SELECT count(*) FROM features WHERE symbol = known.symbol) AS feature_count
    FROM (SELECT symbol FROM stored_quotes WHERE symbol IS NOT NULL UNION FROM listed) AS known
)
SELECT *, greatest(feature_count - 20, 0) AS sample_count, sample_count * 4 // 5 AS train_count,
       sample_count - train_count AS test_count, train_count >= 4 AS ready
FROM counts
"""

SCALER_LEAKAGE = f"""
WITH {sql.FEATURE_ROWS_CTE}, {_FEATURE_VALUES_CTE}, trained AS (
    SELECT symbol, feature, min(amount) AS train_min, max(amount) AS train_max
    FROM feature_values WHERE train_count >= 1 AND feature_no < train_count + 20 GROUP BY ALL
)
SELECT symbol, feature, train_min, train_max,
       count(*) FILTER (train_min - amount > 1e-9 OR amount - train_max > 1e-9) AS outside_count,
       if(max(amount) - min(amount) < 1e-9, 1, (train_max - train_min) / (max(amount) - min(amount))) AS range_share
FROM feature_values JOIN trained USING (symbol, feature) GROUP BY symbol, feature, train_min, train_max
"""
