"""Evaluate completed training runs from their logged, scaled predictions.

The runs table grows with the data, so no join here forces a broadcast. Spark broadcasts it while it is small
and otherwise splits partitions that are skewed by a large run or symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    col,
    count_if,
    format_string,
    max_by,
    signum,
    struct,
    try_divide,
    when,
)

from quoteloom.functions.numbers import finite_or_null
from quoteloom.functions.quantiles import approx_percentiles
from quoteloom.functions.scaling import feature_range, unscale_close
from quoteloom.operators.metrics import (
    error_metrics,
    average_fold_metrics,
    format_report_line,
)
from quoteloom.operators.quotes import filter_by_symbols, filter_priced_quotes
from quoteloom.operators.samples import HOLDOUT_FOLD
from quoteloom.operators.series import Series
from quoteloom.sources.scratch import prepare_lookup_table

# Price changes within this tolerance are treated as rounding error from scaling and unscaling.
_MIN_MOVE = 1e-6


def unscale_predictions(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Unscale the predictions of known runs to `actual` and `predicted` prices. Non-finite values become null."""
    minimum, maximum = feature_range("close")
    close_scaler = [array(minimum).alias("data_min"), array(maximum).alias("data_max")]
    joined = predictions.join(
        runs.select("run_id", "symbol", "preset", "trained_at", *close_scaler), "run_id"
    )
    price_cols = [
        unscale_close(finite_or_null("y_true")).alias("actual"),
        unscale_close(finite_or_null("y_pred")).alias("predicted"),
    ]
    return joined.select(
        "run_id", "symbol", "preset", "trained_at", "fold", "event_time", *price_cols
    )


def build_forecast_series(prices: DataFrame) -> DataFrame:
    """Return the holdout rows of an `unscale_predictions` result, with a 1-based, time-ordered `seq` per run."""
    order = ["event_time", "actual", "predicted"]
    series = Series.of(
        prices.where(_is_holdout()).select("run_id", "symbol", *order), "run_id", order
    )
    return series.with_position("seq", start=1).rows.select(
        "run_id", "seq", "symbol", *order
    )


def compute_forecast_metrics(prices: DataFrame) -> DataFrame:
    """Compute error metrics per run and fold, with counts of scored and skipped rows."""
    counts = [
        count_if(_is_scored()).alias("scored_count"),
        count_if(~_is_scored()).alias("skipped_count"),
    ]
    return (
        prices.groupBy("run_id", "fold", "symbol")
        .agg(*counts, *error_metrics())
        .select("*", format_report_line())
    )


def summarize_cv_metrics(prices: DataFrame) -> DataFrame:
    """Average each run's metrics over the cross-validation folds that have scored rows."""
    fold_metrics = compute_forecast_metrics(
        prices.where((col("fold") > HOLDOUT_FOLD) & _is_scored())
    )
    return average_fold_metrics(fold_metrics, ["run_id", "symbol"])


def estimate_error_bands(prices: DataFrame) -> DataFrame:
    """Estimate percentiles of the signed error, as a percentage of the actual price, per preset and fold."""
    pct_error = 100 * (col("predicted") - col("actual")) / col("actual")
    valid_prices = prices.where(_is_scored() & (col("actual") > 0))
    bands = approx_percentiles(pct_error, (5, 50, 95))
    return valid_prices.groupBy("preset", "fold").agg(
        F.count("*").alias("row_count"), *bands
    )


def compute_forecast_skill(
    predictions: DataFrame, runs: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Compare each run's holdout forecasts with a last-close baseline, by MAE and directional accuracy.

    The as-of join unions forecasts and quotes into one timeline per symbol, so a forecast matches at most one quote.
    """
    prices = unscale_predictions(predictions, runs)
    forecasts = prices.where(
        _is_holdout() & _is_scored() & col("event_time").isNotNull()
    )
    forecasts = forecasts.select(
        "symbol", "event_time", "run_id", "actual", "predicted"
    )
    closes = filter_priced_quotes(filter_by_symbols(quotes, runs)).select(
        "symbol", "event_time", "close"
    )
    # Forecasts have a null close, so they sort before quotes with the same timestamp. This avoids look-ahead bias.
    order = ["event_time", asc_nulls_first("close")]
    timeline = Series.of(
        forecasts.unionByName(closes, allowMissingColumns=True), "symbol", order
    )
    quote = when(col("close").isNotNull(), struct("event_time", "close"))
    with_last_quote = timeline.with_running_max("last_quote", quote).rows
    matched = with_last_quote.where(
        col("run_id").isNotNull() & col("last_quote").isNotNull()
    )

    actual_move = col("actual") - col("last_quote.close")
    predicted_move = col("predicted") - col("last_quote.close")
    has_moved = F.abs(actual_move) > _MIN_MOVE
    return matched.groupBy("run_id", "symbol").agg(
        F.count("*").alias("compared_count"),
        avg(F.abs(col("predicted") - col("actual"))).alias("model_mae"),
        avg(F.abs(actual_move)).alias("baseline_mae"),
        count_if(has_moved).alias("moved_count"),
        count_if(has_moved & (predicted_move * signum(actual_move) > _MIN_MOVE)).alias(
            "hit_count"
        ),
    )


def compute_holdout_scores(prices: DataFrame) -> DataFrame:
    """Return one registry entry with the holdout `rmse` for each run that has scored holdout predictions."""
    group_cols = ["symbol", "run_id", "preset", "trained_at"]
    return (
        prices.where(_is_holdout() & _is_scored())
        .groupBy(*group_cols)
        .agg(*error_metrics())
        .select(*group_cols, "rmse")
    )


def select_best_runs(entries: DataFrame) -> DataFrame:
    """Select the entry with the lowest `rmse` per symbol, breaking ties by latest run, then highest `run_id`."""
    # Round to 13 significant digits so floating-point summation order cannot decide a tie.
    rounded_rmse = format_string("%.12e", "rmse").cast("double")
    best = max_by(
        struct("run_id", "preset", "trained_at", "rmse"),
        struct(-rounded_rmse, "trained_at", "run_id"),
    )
    return entries.groupBy("symbol").agg(best.alias("best")).select("symbol", "best.*")


def detect_scaler_drift(runs: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count the closes since each symbol's latest run that fall outside that run's fitted scaler range."""
    minimum, maximum = feature_range("close")
    run = struct(
        "trained_at", "run_id", minimum.alias("lowest"), maximum.alias("highest")
    )
    latest_runs = prepare_lookup_table(
        runs.groupBy("symbol").agg(F.max(run).alias("run")).select("symbol", "run.*")
    )
    new_quotes = (
        filter_priced_quotes(quotes)
        .join(latest_runs, "symbol")
        .where(col("event_time") > col("trained_at"))
    )
    is_below = col("close") < col("lowest")
    is_above = col("close") > col("highest")
    counts = {
        "quote_count": F.count("*"),
        "below_count": count_if(is_below),
        "above_count": count_if(is_above),
    }
    drift = new_quotes.groupBy("symbol").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min(when(is_below | is_above, col("event_time"))).alias("first_outside"),
    )
    per_symbol = latest_runs.join(drift, "symbol", "left").fillna(
        0, subset=list(counts)
    )
    outside_share = try_divide(col("below_count") + col("above_count"), "quote_count")
    return per_symbol.select(
        "symbol",
        "run_id",
        *counts,
        outside_share.alias("outside_share"),
        "first_outside",
    )


def _is_holdout() -> Column:
    return col("fold") == HOLDOUT_FOLD


def _is_scored() -> Column:
    return col("actual").isNotNull() & col("predicted").isNotNull()
