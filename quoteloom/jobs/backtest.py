"""Backtest whether nightly retraining would have improved the serving models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, sqrt

from quoteloom.forecasting import nightly
from quoteloom.forecasting.scoring import select_best_models, with_sequence_length
from quoteloom.forecasting.training import TrainingSettings
from quoteloom.operators.features import build_feature_table
from quoteloom.operators.numbering import number_rows
from quoteloom.operators.quotes import filter_by_symbols
from quoteloom.session import run_concurrently
from quoteloom.sources.scratch import scope, materialize
from quoteloom.sources.versioned import save


@scope()
def backtest_nightly_training(
    quotes: DataFrame,
    models: DataFrame,
    presets: DataFrame,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Predict every New York trading day with each best model, both frozen and trained for one epoch per prior day.

    Each model keeps its scaler and preset, and Adam's state carries over between nights. `models` is not modified.
    Writes `daily_models` (the models used each day), `predictions` and `daily_errors` to `output`. Returns `daily_errors`.
    """
    serving_models = with_sequence_length(select_best_models(models)).withColumnRenamed(
        "layers", "start_layers"
    )
    networks = serving_models.join(
        presets.select("preset", "learning_rate", "layers"), "preset"
    )
    networks = number_rows(materialize(networks), ["symbol", "model_id"], "fit_no")
    features = materialize(build_feature_table(filter_by_symbols(quotes, networks)))

    trading_days = nightly.get_trading_days(features, networks)
    chunks = nightly.build_daily_chunks(features, networks, trading_days)
    weights = nightly.compute_start_of_day_weights(networks, chunks, settings)
    targets = features.select(
        "symbol", "feature_no", "event_time", col("close").alias("actual")
    )
    predictions = materialize(
        nightly.predict_days(networks, chunks, weights).join(
            targets, ["symbol", "feature_no"]
        )
    )

    model_metadata = networks.select(
        "fit_no", "kind", "preset", "data_min", "data_max", "sequence_length"
    )
    tables = {
        "daily_models": trading_days.join(model_metadata, "fit_no")
        .join(weights, ["fit_no", "day_no"])
        .drop("fit_no", "day_no"),
        "predictions": predictions.drop("sample_count", "trained_count"),
    }
    run_concurrently(
        quotes.sparkSession,
        [partial(save, df, f"{output}/{name}") for name, df in tables.items()],
    )

    squared_errors = {
        name: (col(name) - col("actual")) ** 2 for name in ("frozen", "updated")
    }
    rmse_columns = [
        sqrt(avg(squared_error)).alias(f"{name}_rmse")
        for name, squared_error in squared_errors.items()
    ]
    predictions_by_day = predictions.groupBy(
        "symbol", "trade_date", "model_id", "sample_count", "trained_count"
    )
    return save(predictions_by_day.agg(*rmse_columns), f"{output}/daily_errors")
