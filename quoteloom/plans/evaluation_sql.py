"""DuckDB SQL equivalents of the `evaluation` queries."""

from quoteloom.plans import common_sql as sql

_SCALER_RANGE = sql.scaler_range("data_min[1]", "data_max[1]")

PRICES_CTE = f"""prices AS (
    SELECT run_id, symbol, preset, trained_at, fold, event_time,
           {sql.finite_or_null("y_true")} * {_SCALER_RANGE} + data_min[1] AS actual,
           {sql.finite_or_null("y_pred")} * {_SCALER_RANGE} + data_min[1] AS predicted,
           actual + predicted IS NOT NULL AS is_scored
    FROM scaled_predictions JOIN training_runs USING (run_id)
)"""

FORECAST_SERIES = f"""
WITH {PRICES_CTE}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY event_time, actual, predicted) AS seq,
       symbol, event_time, actual, predicted
FROM prices WHERE fold = 0
"""

FORECAST_METRICS = f"""
WITH {PRICES_CTE}
SELECT run_id, fold, symbol, count(*) FILTER (is_scored) AS scored_count,
       count(*) FILTER (NOT is_scored) AS skipped_count, {sql.ERROR_METRICS},
       printf('MAE: %.4f, MSE: %.4f, RMSE: %.4f, MAPE: %.2f%%', mae, mse, rmse, mape) AS report
FROM prices GROUP BY run_id, fold, symbol
"""

FOLD_MEANS = f"""
WITH {PRICES_CTE}, folds AS (
    SELECT run_id, symbol, {sql.ERROR_METRICS} FROM prices WHERE fold > 0 AND is_scored GROUP BY run_id, symbol, fold
)
SELECT run_id, symbol, CAST(count(*) AS INTEGER) AS fold_count, avg(mae) AS mean_mae, avg(mse) AS mean_mse,
       avg(rmse) AS mean_rmse, CASE WHEN count(mape) = count(*) THEN avg(mape) END AS mean_mape
FROM folds GROUP BY run_id, symbol
"""

FORECAST_SKILL = f"""
WITH {PRICES_CTE}, closes AS (
    SELECT symbol, event_time, max(close) AS baseline FROM stored_quotes WHERE {sql.IS_PRICED} GROUP BY ALL
)
SELECT run_id, prices.symbol, count(*) AS compared_count, avg(abs(predicted - actual)) AS model_mae,
       avg(abs(baseline - actual)) AS baseline_mae, count(*) FILTER (abs(actual - baseline) > 1e-6) AS moved_count,
       count(*) FILTER (least(actual, predicted) - baseline > 1e-6
                        OR baseline - greatest(actual, predicted) > 1e-6) AS hit_count
FROM prices ASOF JOIN closes ON prices.symbol = closes.symbol AND prices.event_time > closes.event_time
WHERE fold = 0 AND is_scored GROUP BY ALL
"""

BEST_EPOCHS = """
WITH epochs AS (
    SELECT DISTINCT run_id, fold, epoch_no, if(isfinite(val_loss), val_loss, 'inf') AS loss FROM epoch_losses
), judged AS (
    SELECT *, loss < coalesce(min(loss) OVER (fit ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf') AS improves,
           if(fold = 0, 10, 5) AS patience
    FROM epochs WINDOW fit AS (PARTITION BY run_id, fold ORDER BY epoch_no)
), stalls AS (
    SELECT *, count(*) FILTER (NOT improves)
              OVER (PARTITION BY run_id, fold ORDER BY epoch_no ROWS patience - 1 PRECEDING) = patience AS stalled
    FROM judged
), stops AS (
    SELECT run_id, fold, coalesce(min(epoch_no) FILTER (stalled), max(epoch_no)) AS stop_epoch,
           bool_or(stalled) AS patience_ran_out
    FROM stalls GROUP BY ALL
)
SELECT run_id, fold, stop_epoch, patience_ran_out,
       max(epoch_no) FILTER (improves AND epoch_no <= stop_epoch) AS best_epoch,
       arg_max(loss, epoch_no) FILTER (improves AND epoch_no <= stop_epoch) AS best_val_loss,
       CAST(count(*) FILTER (epoch_no > stop_epoch) AS INTEGER) AS epochs_saved
FROM judged JOIN stops USING (run_id, fold) GROUP BY ALL
"""

LAST_CLOSE_BASELINE = f"""
WITH {sql.FEATURE_ROWS_CTE}, naive AS (
    SELECT *, close AS actual, lag(close) OVER (PARTITION BY symbol ORDER BY feature_no) AS predicted FROM features
)
SELECT symbol, count(*) AS test_count, {sql.ERROR_METRICS}
FROM naive WHERE feature_no >= train_count + 20 GROUP BY symbol
"""

BEST_RUNS = f"""
WITH {PRICES_CTE}
SELECT symbol, run_id, preset, trained_at, sqrt(avg((actual - predicted) ** 2)) AS rmse
FROM prices WHERE fold = 0 AND is_scored GROUP BY symbol, run_id, preset, trained_at
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY rmse, trained_at DESC, run_id DESC) = 1
"""

SCALER_DRIFT = """
WITH latest AS (
    SELECT * FROM training_runs
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trained_at DESC, run_id DESC) = 1
)
SELECT latest.symbol, run_id, count(close) AS quote_count, count(*) FILTER (close < data_min[1]) AS below_count,
       count(*) FILTER (close > data_max[1]) AS above_count,
       (below_count + above_count) / nullif(quote_count, 0) AS outside_share,
       min(event_time) FILTER (close NOT BETWEEN data_min[1] AND data_max[1]) AS first_outside
FROM latest LEFT JOIN stored_quotes AS quotes
  ON quotes.symbol = latest.symbol AND event_time > trained_at AND isfinite(close) AND close > 0
GROUP BY latest.symbol, run_id
"""
