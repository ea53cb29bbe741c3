"""Neural network training jobs.

Each job writes its results as tables in a model directory. A run overwrites the rows for the symbols it
trained and leaves other symbols unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, dense_rank, explode, lit, row_number, size

from quoteloom.forecasting.presets import assign_presets, cross_join_presets
from quoteloom.forecasting.scoring import select_best_models, with_sequence_length
from quoteloom.forecasting.training import (
    FIT_KEYS,
    TrainingSettings,
    learning_curves,
    plan_fits,
    predict_test_samples,
    run_fits,
    saved_models,
)
from quoteloom.jobs.preparation import report_skipped, save_per_symbol
from quoteloom.operators.features import (
    build_feature_table,
    fit_scalers,
    explode_scalers,
)
from quoteloom.operators.metrics import (
    METRICS,
    error_metrics,
    average_fold_metrics,
    format_report_line,
)
from quoteloom.operators.quotes import filter_by_symbols
from quoteloom.operators.samples import (
    HOLDOUT_FOLD,
    expanding_folds,
    holdout_fold,
    is_trainable,
    is_training_row,
    train_count,
)
from quoteloom.session import run_concurrently
from quoteloom.sources.scratch import prepare_lookup_table, materialize
from quoteloom.sources.versioned import VersionedTable


@dataclass(frozen=True)
class TrainingRun:
    """Trains networks from `presets` on `quotes` for the distinct `symbols` and writes to `model_dir`.

    Symbols with too few samples are skipped and listed in the `skipped_symbols` table. `choices`, in the
    format written by `select_presets`, overrides the default preset assignment.
    """

    quotes: DataFrame
    symbols: DataFrame
    presets: DataFrame
    model_dir: str
    settings: TrainingSettings = field(default_factory=TrainingSettings)
    choices: DataFrame | None = None

    def forecast(self) -> DataFrame:
        """Cross-validate, train and evaluate each symbol's network, and return the holdout forecasts.

        Writes the same tables as `cross_validate` and `train`, plus `test_metrics` and `forecasts`.
        """
        features, scalers = self._prepare(self.symbols)
        fit_plan = plan_fits(self._assign(scalers), [_holdout(), *self._folds()])
        fit_results = run_fits(fit_plan, features, self.settings)
        predictions = materialize(predict_test_samples(fit_results, features))
        is_holdout = col("fold") == HOLDOUT_FOLD
        forecasts = predictions.where(is_holdout).select(
            "symbol", "sample_no", "event_time", "actual", "predicted"
        )
        self._save(
            **_build_fold_tables(
                fit_results.where(~is_holdout),
                _compute_fit_metrics(predictions.where(~is_holdout)),
            ),
            **_build_model_tables(fit_results.where(is_holdout), scalers),
            test_metrics=_compute_fit_metrics(predictions.where(is_holdout)),
            forecasts=forecasts,
        )
        return forecasts

    def train(self) -> DataFrame:
        """Train each symbol's network. Writes `models`, `scalers` and the returned `learning_curves`."""
        features, scalers = self._prepare(self.symbols)
        fit_results = run_fits(
            plan_fits(self._assign(scalers), [_holdout()]), features, self.settings
        )
        self._save(**_build_model_tables(fit_results, scalers))
        return learning_curves(fit_results)

    def cross_validate(self) -> DataFrame:
        """Evaluate a new network on each fold. Writes `fold_curves`, `mean_metrics` and the returned `fold_metrics`."""
        features, scalers = self._prepare(self.symbols)
        fit_results, metrics = self._score(
            plan_fits(self._assign(scalers), self._folds()), features
        )
        self._save(**_build_fold_tables(fit_results, metrics))
        return metrics.drop("sequence_length", "report")

    def tune_sequence_length(self, lengths: Sequence[int]) -> DataFrame:
        """Cross-validate every sequence length for each symbol and select the one with the lowest mean RMSE.

        All lengths predict the same targets: those of the training samples available at the maximum length.
        Writes `chosen_lengths` and the returned `length_trials`, which has one row per symbol, length and fold.
        """
        if not lengths or min(lengths) < 1:
            raise ValueError("give at least one length, and none below 1")
        default_length = self.settings.sequence_length
        fold_count = self.settings.fold_count
        max_length = max(default_length, *lengths)
        target_count = train_count(default_length) + default_length - max_length
        features, scalers = self._prepare(self.symbols, target_count > fold_count)
        networks = self._assign(scalers).withColumn(
            "sequence_length", explode(lit(sorted(set(lengths))))
        )
        networks = networks.withColumn(
            "first_sample", max_length - col("sequence_length")
        )
        fit_results, metrics = self._score(
            plan_fits(networks, expanding_folds(target_count, fold_count)), features
        )

        loss_columns = {
            "losses": col("history.loss"),
            "val_losses": col("history.val_loss"),
        }
        mean_rmse = avg("rmse").over(Window.partitionBy("symbol", "sequence_length"))
        rank = dense_rank().over(
            Window.partitionBy("symbol").orderBy("mean_rmse", "sequence_length")
        )
        trials = metrics.join(
            fit_results.withColumns(loss_columns).select(*FIT_KEYS, *loss_columns),
            FIT_KEYS,
        )
        trials = trials.withColumn("mean_rmse", mean_rmse).withColumn(
            "is_chosen", rank == 1
        )
        best_lengths = trials.where("is_chosen AND fold = 1").select(
            "symbol", "sequence_length", "mean_rmse"
        )
        trials = trials.drop("preset", "mean_rmse")
        self._save(length_trials=trials, chosen_lengths=best_lengths)
        return trials

    def select_presets(self) -> DataFrame:
        """Cross-validate every preset for each symbol and select the one with the lowest mean RMSE.

        Writes `preset_metrics`, `chosen_presets` and the returned `preset_trials` (one row per symbol and preset).
        """
        features, scalers = self._prepare(self.symbols)
        _, metrics = self._score(
            plan_fits(cross_join_presets(scalers, self.presets), self._folds()),
            features,
        )
        mean_metrics = metrics.groupBy("symbol", col("preset").alias("candidate")).agg(
            F.sum("test_count").alias("tested_count"), avg("rmse").alias("mean_rmse")
        )
        rank = row_number().over(
            Window.partitionBy("symbol").orderBy("mean_rmse", "candidate")
        )
        trials = self._assign(mean_metrics).select(
            "symbol",
            col("candidate").alias("preset"),
            "tested_count",
            (col("candidate") == col("preset")).alias("is_current"),
            "mean_rmse",
            (rank == 1).alias("is_chosen"),
        )
        best_presets = trials.where("is_chosen").select("symbol", "preset", "mean_rmse")
        self._save(
            preset_metrics=metrics, chosen_presets=best_presets, preset_trials=trials
        )
        return trials

    def retrain(self, models: DataFrame) -> DataFrame:
        """Warm-start training from each symbol's best model and replace those whose holdout RMSE improves.

        The registry is the `models` table, initialised from the argument if missing. Each model keeps its own
        scaler, preset and sequence length. Writes and returns `retraining_trials`, with one row per model.
        """
        registry = VersionedTable(self.quotes.sparkSession, f"{self.model_dir}/models")
        if not registry.exists():
            registry.replace(with_sequence_length(models))
        models_to_retrain = with_sequence_length(
            select_best_models(registry.read())
        ).join(self.symbols, "symbol", "left_semi")
        features, scalers = self._prepare(
            models_to_retrain.select("symbol", "sequence_length")
        )
        networks = (
            models_to_retrain.withColumnRenamed("layers", "start_layers")
            .join(scalers.select("symbol", "feature_count"), "symbol")
            .join(self.presets.select("preset", "learning_rate", "layers"), "preset")
        )
        fit_plan = materialize(plan_fits(networks, [_holdout()]))
        fit_results = run_fits(fit_plan, features, self.settings)

        def compute_holdout_rmse(
            fits: DataFrame, layers_col: str, output_col: str
        ) -> DataFrame:
            metrics = _compute_fit_metrics(
                predict_test_samples(fits, features, layers_col)
            )
            return metrics.select("symbol", col("rmse").alias(output_col))

        trials = materialize(
            fit_plan.select("symbol", "model_id", "test_count")
            .join(
                compute_holdout_rmse(fit_plan, "start_layers", "rmse_before"), "symbol"
            )
            .join(
                fit_results.select("symbol", size("history").alias("epochs_run")),
                "symbol",
            )
            .join(
                compute_holdout_rmse(fit_results, "best_layers", "rmse_after"), "symbol"
            )
            .withColumn("replaced", col("rmse_after") < col("rmse_before"))
        )
        improved_models = (
            select_best_models(saved_models(fit_results))
            .drop("model_id")
            .join(trials.where("replaced"), "symbol")
        )
        self._save(retraining_trials=trials)
        registry.upsert(improved_models.select(*registry.read().columns), ["model_id"])
        return trials

    def _prepare(
        self, symbols: DataFrame, has_enough_samples: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the features for `symbols`, plus the scalers and `sequence_length` of those with enough samples.

        If `symbols` has no `sequence_length` column, the length defaults to the one in the settings.
        """
        sequence_length = col("sequence_length")
        if has_enough_samples is None:
            has_enough_samples = is_trainable(sequence_length, self.settings.fold_count)
        features = materialize(
            build_feature_table(filter_by_symbols(self.quotes, symbols))
        )
        if "sequence_length" in symbols.columns:
            scalers = fit_scalers(features).join(symbols, "symbol")
        else:
            scalers = fit_scalers(features).withColumn(
                "sequence_length", lit(self.settings.sequence_length)
            )
        scalers = prepare_lookup_table(scalers.where(has_enough_samples))
        if self.settings.scale_on_training_rows:
            counts = scalers.drop("data_min", "data_max")
            training_rows = features.join(counts, "symbol").where(
                is_training_row(sequence_length)
            )
            scalers = counts.join(
                fit_scalers(training_rows).drop("feature_count"), "symbol"
            )
        report_skipped(symbols, scalers, self.model_dir)
        return features, scalers

    def _assign(self, symbols: DataFrame) -> DataFrame:
        return assign_presets(symbols, self.presets, self.choices)

    def _folds(self) -> list[Column]:
        return expanding_folds(
            train_count(col("sequence_length")), self.settings.fold_count
        )

    def _score(
        self, fit_plan: DataFrame, features: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Run `fit_plan` and return the fit results and their test metrics."""
        fit_results = run_fits(fit_plan, features, self.settings)
        return fit_results, materialize(
            _compute_fit_metrics(predict_test_samples(fit_results, features))
        )

    def _save(self, **tables: DataFrame) -> None:
        """Write `tables` concurrently. Only `models` avoids directory moves, as streams read it during the write."""
        write_tasks = [
            partial(
                save_per_symbol, df, f"{self.model_dir}/{name}", plain=name != "models"
            )
            for name, df in tables.items()
        ]
        run_concurrently(self.quotes.sparkSession, write_tasks)


def _holdout() -> Column:
    return holdout_fold(col("sequence_length"))


def _build_fold_tables(
    fit_results: DataFrame, metrics: DataFrame
) -> dict[str, DataFrame]:
    return {
        "fold_curves": learning_curves(fit_results),
        "fold_metrics": metrics,
        "mean_metrics": average_fold_metrics(metrics, ["symbol", "preset"]),
    }


def _build_model_tables(
    fit_results: DataFrame, scalers: DataFrame
) -> dict[str, DataFrame]:
    return {
        "models": saved_models(fit_results),
        "scalers": explode_scalers(scalers),
        "learning_curves": learning_curves(fit_results),
    }


def _compute_fit_metrics(predictions: DataFrame) -> DataFrame:
    metrics = predictions.groupBy(*FIT_KEYS, "train_count", "test_count").agg(
        *error_metrics()
    )
    fit_columns = [
        "symbol",
        "fold",
        "preset",
        "sequence_length",
        "train_count",
        "test_count",
    ]
    return metrics.select(*fit_columns, *METRICS, format_report_line())
