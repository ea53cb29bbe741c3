"""Queries for model training and inference."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quoteloom.forecasting import presets, scoring
from quoteloom.forecasting.training import TrainingSettings
from quoteloom.jobs import backtest, simple_models
from quoteloom.jobs.training import TrainingRun
from quoteloom.operators.quotes import get_distinct_symbols, get_retrain_symbols
from quoteloom.sources.scratch import create_scratch_folder
from quoteloom.sources.tables import read_table


def assign_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network preset and network size for each quoted symbol.

    Symbols without a tuned preset fall back to the default.
    """
    symbols = get_distinct_symbols(read_table(spark, data_dir, "stored_quotes"))
    assignments = presets.assign_presets(
        symbols, read_table(spark, data_dir, "model_presets")
    )
    return assignments.select(
        "symbol",
        "preset",
        "used_default",
        "learning_rate",
        *presets.network_size_columns(),
    )


def forecast_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate, train, score and save a network per listed symbol; return its holdout forecasts.

    Runs the forecasting job end to end. Each forecast is a one-step-ahead prediction from observed rows.
    """
    return _build_training_run(spark, data_dir).forecast()


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a network per listed symbol, and return the learning curves.

    Training runs for up to 30 epochs, with early stopping after ten epochs without a lower validation loss.
    Losses are in scaled units.
    """
    learning_curves = _build_training_run(spark, data_dir).train()
    return learning_curves.select(
        "symbol", "epoch_no", "preset", "loss", "val_loss", "mae", "val_mae", "is_best"
    )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new network per listed symbol and fold, and return its errors in price units.

    The three folds show how stable a symbol's errors are over time, without using its holdout set.
    """
    return _build_training_run(spark, data_dir).cross_validate()


def select_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate every preset on each listed symbol and identify the best one.

    The saved selections can be passed to a later run to replace the manual assignments.
    """
    return _build_training_run(spark, data_dir).select_presets()


def tune_sequence_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate sequence lengths of 10, 20 and 30 quotes per listed symbol and identify the best one.

    All lengths predict the same closes, so their errors are comparable. Each of the five folds retains its
    learning curve.
    """
    run = replace(
        _build_training_run(spark, data_dir), settings=TrainingSettings(fold_count=5)
    )
    return run.tune_sequence_length([10, 20, 30])


def retrain_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved networks that are due for retraining, and report which were replaced.

    Each network keeps its scaler and preset, and is replaced only if the holdout error decreases.
    """
    return _build_training_run(spark, data_dir).retrain(
        read_table(spark, data_dir, "saved_models")
    )


def backtest_nightly_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployed network's daily error with and without simulated nightly retraining.

    Shows whether nightly retraining is worthwhile, without modifying the deployed models.
    """
    quotes, saved_models = _read_quotes_and_models(spark, data_dir)
    model_presets = read_table(spark, data_dir, "model_presets")
    return backtest.backtest_nightly_training(
        quotes, saved_models, model_presets, create_scratch_folder(spark, "backtest")
    )


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved networks' one-step-ahead predictions over each symbol's stored history.

    Each symbol's best model uses the 20 feature rows preceding a close, scaled with its saved min-max ranges.
    """
    return scoring.score_history(*_read_quotes_and_models(spark, data_dir))


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout errors and a formatted report line for every saved network, both best and final.

    The holdout set is the latest 20% of the symbol's currently stored samples, so rising errors indicate that a
    model is due for retraining.
    """
    return scoring.evaluate_models(*_read_quotes_and_models(spark, data_dir))


def multi_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the ten quotes following each day's last quote with the saved networks.

    Forecasting is recursive: each prediction is fed back as the next quote, so errors compound with `step`.
    """
    return scoring.forecast_ahead(*_read_quotes_and_models(spark, data_dir))


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear next-close model per symbol, and return it with its test error.

    Serves as a baseline for the networks and as a fallback that is cheap enough to fit for every symbol.
    """
    return simple_models.fit_linear_models(
        read_table(spark, data_dir, "stored_quotes"),
        create_scratch_folder(spark, "linear"),
    )


def pooled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one next-close model for all symbols, and return its forecasts for all test samples.

    Pooling provides forecasts for symbols with too little history to train their own model.
    """
    return simple_models.fit_pooled_model(
        read_table(spark, data_dir, "stored_quotes"),
        create_scratch_folder(spark, "pooled"),
    )


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into three clusters with similar price behavior.

    Symbols are clustered by typical price change and fraction of unchanged prices, so that each cluster can
    share a preset.
    """
    return simple_models.cluster_symbols(
        read_table(spark, data_dir, "stored_quotes"),
        create_scratch_folder(spark, "clusters"),
    )


def _read_quotes_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "stored_quotes"), read_table(
        spark, data_dir, "saved_models"
    )


def _build_training_run(spark: SparkSession, data_dir: str) -> TrainingRun:
    return TrainingRun(
        quotes=read_table(spark, data_dir, "stored_quotes"),
        symbols=get_retrain_symbols(read_table(spark, data_dir, "watchlist")),
        presets=read_table(spark, data_dir, "model_presets"),
        model_dir=create_scratch_folder(spark, "models"),
    )
