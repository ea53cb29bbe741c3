"""Forecast error metrics in price units, and early stopping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lag,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from quoteloom.functions.columns import all_not_null
from quoteloom.functions.numbers import finite_or_null
from quoteloom.operators.samples import HOLDOUT_FOLD, is_training_row
from quoteloom.operators.series import Series

METRICS = ("mae", "mse", "rmse", "mape")

# Consecutive epochs without improvement after which the final fit or a cross-validation fold stops early.
FINAL_PATIENCE = 10
FOLD_PATIENCE = 5

# Format string for the one-line metrics report.
_REPORT_FORMAT = "MAE: %.4f, MSE: %.4f, RMSE: %.4f, MAPE: %.2f%%"


def error_metrics() -> list[Column]:
    """Return aggregate expressions for `METRICS` over rows with both an `actual` and a `predicted` price.

    Percentage error is undefined for a zero price, so such a row makes `mape` null instead of being silently skipped.
    """
    actual = col("actual")
    error = actual - col("predicted")
    mse = avg(error * error)
    has_zero = bool_or(error.isNotNull() & (actual == 0))
    mape = when(~has_zero, 100 * avg(F.abs(try_divide(error, actual))))
    return [
        avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        mape.alias("mape"),
    ]


def format_report_line() -> Column:
    """Format a row's metrics as one line of text, or null if any metric is null."""
    return when(all_not_null(*METRICS), format_string(_REPORT_FORMAT, *METRICS)).alias(
        "report"
    )


def average_fold_metrics(fold_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean of each metric across folds. RMSE is averaged rather than pooled."""
    means = [
        when(count(name) == count("*"), avg(name)).alias(f"mean_{name}")
        for name in METRICS
    ]
    return fold_metrics.groupBy(*by).agg(
        count("*").cast("int").alias("fold_count"), *means
    )


def evaluate_last_close_baseline(features: Series) -> DataFrame:
    """Compute holdout metrics per symbol for a naive baseline that predicts the previous close."""
    baseline = features.with_count("feature_count").with_neighbours(
        lambda window: {"predicted": lag("close").over(window)}, before=1
    )
    holdout = baseline.rows.where(~is_training_row()).withColumnRenamed(
        "close", "actual"
    )
    return holdout.groupBy("symbol").agg(
        count("*").alias("test_count"), *error_metrics()
    )


def patience_for_fold(
    final_patience: int = FINAL_PATIENCE, fold_patience: int = FOLD_PATIENCE
) -> Column:
    """Return the early-stopping patience for a row's `fold`."""
    return when(col("fold") == HOLDOUT_FOLD, final_patience).otherwise(fold_patience)


def find_early_stopping_epochs(
    curves: DataFrame, by: Sequence[str], patience: Column
) -> DataFrame:
    """Find the stopping epoch and the best epoch of each learning curve (`epoch_no`, `val_loss`).

    An epoch improves if its loss is finite and lower than all earlier losses. Training stops after `patience`
    consecutive logged epochs without improvement, and any later epochs are ignored.
    """
    epoch_no = col("epoch_no")
    val_loss = col("val_loss")
    # Deduplicate first so the window has one row per epoch.
    epochs = curves.select(
        *by,
        "epoch_no",
        finite_or_null("val_loss").alias("val_loss"),
        patience.alias("patience"),
    ).distinct()
    epoch_window = Window.partitionBy(*by).orderBy("epoch_no")
    previous_best = F.min(val_loss).over(
        epoch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = epochs.withColumns(
        {
            "place": row_number().over(epoch_window),
            "improves": val_loss < coalesce(previous_best, lit(float("inf"))),
        }
    )
    last_improved = F.max(when(col("improves"), col("place")).otherwise(0)).over(
        epoch_window
    )
    with_wait_count = flagged.withColumn("waited", col("place") - last_improved)
    early_stop_epoch = F.min(when(col("waited") >= col("patience"), epoch_no)).over(
        Window.partitionBy(*by)
    )
    should_run = coalesce(epoch_no <= col("ran_out_at"), lit(True))
    is_best_candidate = should_run & col("improves")
    return (
        with_wait_count.withColumn("ran_out_at", early_stop_epoch)
        .groupBy(*by)
        .agg(
            F.max(when(should_run, epoch_no)).alias("stop_epoch"),
            F.max("ran_out_at").isNotNull().alias("patience_ran_out"),
            F.max(when(is_best_candidate, epoch_no)).alias("best_epoch"),
            F.min(when(is_best_candidate, val_loss)).alias("best_val_loss"),
            count_if(~should_run).cast("int").alias("epochs_saved"),
        )
    )
