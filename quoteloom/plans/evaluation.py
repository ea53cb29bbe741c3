"""Queries that evaluate completed training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.jobs.reporting import promote_runs
from quoteloom.operators import metrics, runs
from quoteloom.operators.features import build_feature_series
from quoteloom.sources.scratch import create_scratch_folder
from quoteloom.sources.tables import read_table


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted prices on each run's holdout set for plotting.

    Logged outputs are inverse-transformed to prices with the run's scaler. Crashed runs have no scaler and
    are excluded.
    """
    return runs.build_forecast_series(_read_unscaled_predictions(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE and MAPE per run and fold, with a formatted report line.

    Errors are computed on unscaled prices. Rows without a finite output are counted as skipped, and MAPE is
    null if any actual price is zero.
    """
    return runs.compute_forecast_metrics(_read_unscaled_predictions(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's metrics across its cross-validation folds.

    Folds are weighted equally regardless of size, and their RMSEs are averaged rather than pooled.
    """
    return runs.summarize_cv_metrics(_read_unscaled_predictions(spark, data_dir))


def approx_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate forecast error quantiles per preset and fold.

    Errors are signed percentages of the actual price, so a median far from zero indicates a biased preset.
    """
    return runs.estimate_error_bands(_read_unscaled_predictions(spark, data_dir))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's holdout forecasts against a last-known-close baseline.

    A low error alone is uninformative when the price barely moves. `hit_count` is the number of moves whose
    direction was predicted correctly.
    """
    return runs.compute_forecast_skill(
        *_read_predictions_and_runs(spark, data_dir),
        read_table(spark, data_dir, "stored_quotes"),
    )


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping on each logged fit and return its stop epoch and best epoch.

    `epochs_saved` is the number of epochs that would have been skipped. Patience is ten epochs for the final
    fit and five for a cross-validation fold.
    """
    epoch_losses_df = read_table(spark, data_dir, "epoch_losses")
    return metrics.find_early_stopping_epochs(
        epoch_losses_df, ["run_id", "fold"], metrics.patience_for_fold()
    )


def last_close_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error metrics for a naive baseline that predicts the last close.

    The baseline uses the same test samples as the models, so the metrics are directly comparable.
    """
    return metrics.evaluate_last_close_baseline(
        build_feature_series(read_table(spark, data_dir, "stored_quotes"))
    )


def promote_best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a registry of the best run per symbol.

    The best run has the lowest holdout RMSE. Only a better run replaces an entry, so runs can be merged in any order.
    """
    return promote_runs(
        *_read_predictions_and_runs(spark, data_dir),
        create_scratch_folder(spark, "registry"),
    )


def scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each symbol's price drift outside the scaler range of its latest run.

    The model was not trained on inputs outside that range, so a high `outside_share` calls for retraining.
    """
    return runs.detect_scaler_drift(
        read_table(spark, data_dir, "training_runs"),
        read_table(spark, data_dir, "stored_quotes"),
    )


def _read_unscaled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.unscale_predictions(*_read_predictions_and_runs(spark, data_dir))


def _read_predictions_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "scaled_predictions"), read_table(
        spark, data_dir, "training_runs"
    )
