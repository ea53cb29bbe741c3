"""Models that are cheap enough to fit for every symbol: linear forecasting and symbol clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, sqrt

from quoteloom.forecasting import clustering, linear
from quoteloom.functions.scaling import feature_range, span, unscale_close
from quoteloom.jobs.preparation import save_per_symbol
from quoteloom.operators.features import build_feature_series, fit_scalers
from quoteloom.operators.samples import is_trainable, sample_count, train_count
from quoteloom.schemas import FEATURES
from quoteloom.sources.scratch import prepare_lookup_table, materialize
from quoteloom.sources.versioned import save


def fit_linear_models(quotes: DataFrame, model_dir: str) -> DataFrame:
    """Fit one ridge model per trainable symbol and return the models with their test RMSE.

    Writes `linear_models`, which includes the scalers, and `linear_errors`.
    """
    model_spec = linear.build_latest_features_spec()
    features = materialize(
        linear.with_targets(build_feature_series(quotes)).select(
            "symbol", "feature_no", *FEATURES, "target_close"
        )
    )
    scalers = prepare_lookup_table(fit_scalers(features).where(is_trainable()))
    samples = linear.build_flat_samples(features, scalers)
    models = save_per_symbol(
        scalers.join(model_spec.fit(samples, ["symbol"]), "symbol"),
        f"{model_dir}/linear_models",
    )

    test_samples = linear.build_flat_samples(features, models).where(~col("is_train"))
    residual = col("y") - model_spec.output(col("intercept"), col("weights"))
    test_metrics = test_samples.groupBy("symbol").agg(
        sqrt(avg(residual * residual)).alias("scaled_rmse")
    )
    current_run_models = models.join(scalers, "symbol", "left_semi")
    results = current_run_models.join(test_metrics, "symbol").select(
        "symbol",
        train_count().alias("train_count"),
        (sample_count() - train_count()).alias("test_count"),
        "intercept",
        "weights",
        (col("scaled_rmse") * span(*feature_range("close"))).alias("test_rmse"),
    )
    results = materialize(results)
    save_per_symbol(results.drop("intercept", "weights"), f"{model_dir}/linear_errors")
    return results


def fit_pooled_model(quotes: DataFrame, model_dir: str) -> DataFrame:
    """Fit a single ridge model on the training samples of all symbols and forecast all test samples.

    Scaling makes symbols comparable, so even a symbol without training samples gets forecasts.
    Forecasts use the model and close scalers reloaded from `pooled_model` and `pooled_scalers`,
    and are written to `pooled_forecasts`.
    """
    model_spec = linear.build_jump_reversal_spec()
    columns = [
        "symbol",
        "feature_no",
        "close",
        *linear.LAGGED_CLOSE_COLUMNS,
        "target_time",
        "target_close",
    ]
    features = materialize(
        linear.with_targets(build_feature_series(quotes)).select(*columns)
    )
    samples = linear.build_flat_samples(
        features, save(fit_scalers(features, ["close"]), f"{model_dir}/pooled_scalers")
    )
    model = save(model_spec.fit(samples, by=[]), f"{model_dir}/pooled_model").first()
    forecasts = samples.where(~col("is_train")).select(
        "symbol",
        "sample_no",
        col("target_time").alias("event_time"),
        col("target_close").alias("actual"),
        unscale_close(
            model_spec.output(lit(model.intercept), lit(model.weights))
        ).alias("predicted"),
    )
    return save(forecasts, f"{model_dir}/pooled_forecasts")


def cluster_symbols(quotes: DataFrame, model_dir: str) -> DataFrame:
    """Cluster symbols by price movement. Writes `cluster_standardisation`, `cluster_means` and `clusters`."""
    profiles = materialize(clustering.compute_movement_profiles(quotes))
    scaling_stats = save(
        clustering.compute_scaling_stats(profiles),
        f"{model_dir}/cluster_standardisation",
    )
    clustered = clustering.cluster_profiles(profiles, scaling_stats)
    save(clustering.summarise_clusters(clustered), f"{model_dir}/cluster_means")
    return save(clustered, f"{model_dir}/clusters")
