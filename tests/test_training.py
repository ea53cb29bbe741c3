"""Test that training jobs reduce loss, stop early, and save models that reproduce the reported metrics."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from quoteloom.forecasting import tasks
from quoteloom.forecasting.scoring import evaluate_models, forecast_ahead, score_history
from quoteloom.forecasting.training import TrainingSettings, repartition_by_fit
from quoteloom.jobs.training import TrainingRun
from quoteloom.plans import features, models
from quoteloom.sources.tables import read_path
from tests.brute_force import build_feature_rows, group_rows, predict_price
from tests.builders import (
    TINY_LAYERS,
    at_minute,
    make_quote,
    make_random_model,
    collect_rows,
    series,
    make_quotes_df,
    table,
    collect_column,
    make_wave_quotes,
)
from tests.comparison import assert_same_rows

PRESETS = [
    {
        "preset": "tiny",
        "symbol": "NONE",
        "is_default": True,
        "learning_rate": 0.02,
        "layers": TINY_LAYERS,
    },
    {
        "preset": "frozen",
        "symbol": "FLAT",
        "is_default": False,
        "learning_rate": 0.0,
        "layers": TINY_LAYERS[-2:],
    },
]

INVALID_QUOTES = [
    make_quote("WAVE", at_minute(50), None),
    make_quote("WAVE", None, 1.0),
    make_quote(None, at_minute(0), 1.0),
]
QUOTES = (
    make_wave_quotes("WAVE", 420)
    + series("FLAT", [5.0] * 34)
    + make_wave_quotes("SHORT", 33)
    + make_wave_quotes("UNLISTED", 40)
    + INVALID_QUOTES
)
FEATURES = build_feature_rows(QUOTES)


def make_training_run(
    spark,
    model_dir,
    symbols=("WAVE", "FLAT", "SHORT", "UNQUOTED"),
    quotes=QUOTES,
    **settings,
):
    symbols_df = spark.createDataFrame(
        [(symbol,) for symbol in symbols], "symbol string"
    )
    presets_df = table(spark, "model_presets", PRESETS)
    return TrainingRun(
        make_quotes_df(spark, quotes),
        symbols_df,
        presets_df,
        str(model_dir),
        TrainingSettings(**settings),
    )


def read_output_rows(run, output_name, *sort_columns):
    return collect_rows(
        read_path(run.quotes.sparkSession, f"{run.model_dir}/{output_name}"),
        *sort_columns,
    )


def compute_holdout_errors(model):
    vectors = [row["vector"] for row in FEATURES[model["symbol"]]]
    first_target = 20 + (len(vectors) - 20) * 4 // 5
    targets = range(first_target, len(vectors))
    return np.array(
        [
            predict_price(model, vectors[target - 20 : target]) - vectors[target][0]
            for target in targets
        ]
    )


def compute_holdout_loss(model):
    layers = zip(TINY_LAYERS, model["layers"], strict=True)
    l2_penalty = sum(
        spec["l2"] * np.sum(np.square(layer["kernel"]))
        for spec, layer in layers
        if spec["l2"]
    )
    return (
        np.mean(
            (
                compute_holdout_errors(model)
                / (model["data_max"][0] - model["data_min"][0])
            )
            ** 2
        )
        + l2_penalty
    )


def assert_early_stopping(curve, patience, max_epochs):
    best_epoch = 1 + int(np.argmin([epoch["val_loss"] for epoch in curve]))
    assert [epoch["epoch_no"] for epoch in curve] == list(
        range(1, min(best_epoch + patience, max_epochs) + 1)
    )
    assert [epoch["epoch_no"] for epoch in curve if epoch["is_best"]] == [best_epoch]


def assert_saved_models_match_loss_curve(run, symbol):
    curve = group_rows(read_output_rows(run, "learning_curves", "epoch_no"), "symbol")[
        symbol
    ]
    best_model, final_model = group_rows(
        read_output_rows(run, "models", "kind"), "symbol"
    )[symbol]
    assert compute_holdout_loss(best_model) == pytest.approx(
        min(epoch["val_loss"] for epoch in curve), rel=1e-6
    )
    assert compute_holdout_loss(final_model) == pytest.approx(
        curve[-1]["val_loss"], rel=1e-6
    )
    assert curve[-1]["loss"] < curve[0]["loss"] / 2


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    run = make_training_run(spark, tmp_path_factory.mktemp("models"))
    run.forecast()
    return run


class TestEndToEndTraining:
    def test_skips_and_reports_symbols_with_insufficient_history(self, finished):
        assert [
            row["symbol"]
            for row in read_output_rows(finished, "skipped_symbols", "symbol")
        ] == ["SHORT", "UNQUOTED"]
        assert {row["symbol"] for row in read_output_rows(finished, "scalers")} == {
            "WAVE",
            "FLAT",
        }

    def test_applies_early_stopping(self, finished):
        curves = group_rows(
            read_output_rows(finished, "learning_curves", "epoch_no"), "symbol"
        )
        assert len(curves["FLAT"]) == 11
        for curve in curves.values():
            assert_early_stopping(curve, patience=10, max_epochs=30)

    def test_saved_models_reproduce_their_losses(self, finished):
        assert_saved_models_match_loss_curve(finished, "WAVE")

    def test_forecasts_use_best_model_and_match_test_metrics(self, finished):
        forecasts = group_rows(
            read_output_rows(finished, "forecasts", "sample_no"), "symbol"
        )["WAVE"]
        errors = np.array([row["predicted"] - row["actual"] for row in forecasts])
        (best_model,) = group_rows(
            read_output_rows(finished, "models"), "symbol", "kind"
        )["WAVE", "best"]
        (metrics,) = group_rows(read_output_rows(finished, "test_metrics"), "symbol")[
            "WAVE"
        ]
        np.testing.assert_allclose(
            errors, compute_holdout_errors(best_model), atol=1e-9
        )
        assert (metrics["mae"], metrics["mse"]) == pytest.approx(
            (np.abs(errors).mean(), np.mean(errors**2))
        )

    def test_holdout_forecasts_outperform_mean_baseline(self, finished):
        forecasts = group_rows(read_output_rows(finished, "forecasts"), "symbol")[
            "WAVE"
        ]
        actual, predicted = (
            np.array([row[column] for row in forecasts])
            for column in ("actual", "predicted")
        )
        assert np.mean((actual - predicted) ** 2) < 0.05 * actual.var()

    def test_mean_metrics_are_unweighted_fold_averages(self, finished):
        folds = group_rows(read_output_rows(finished, "fold_metrics", "fold"), "symbol")
        assert [
            (fold["train_count"], fold["test_count"]) for fold in folds["FLAT"]
        ] == [(1, 1), (2, 1), (3, 1)]
        for means in read_output_rows(finished, "mean_metrics"):
            assert means["mean_rmse"] == pytest.approx(
                np.mean([fold["rmse"] for fold in folds[means["symbol"]]])
            )

    def test_saves_learning_curve_and_report_for_each_fold(self, finished):
        curves = group_rows(
            read_output_rows(finished, "fold_curves", "epoch_no"), "symbol", "fold"
        )
        for fold in read_output_rows(finished, "fold_metrics"):
            assert_early_stopping(
                curves.pop((fold["symbol"], fold["fold"])), patience=5, max_epochs=30
            )
            assert fold["report"].startswith(f"MAE: {fold['mae']:.4f}, MSE")
        assert not curves

    def test_saved_models_can_be_served(self, spark, finished):
        scored_df = score_history(
            finished.quotes, read_path(spark, f"{finished.model_dir}/models")
        )
        assert scored_df.count() == len(FEATURES["WAVE"]) + len(FEATURES["FLAT"]) - 40


def test_training_is_deterministic_per_seed_and_rerun_overwrites_output(spark, work):
    run = make_training_run(spark, work, max_epochs=2)
    original_df = run.train()
    assert_same_rows(
        replace(run, quotes=run.quotes.repartition(5)).train(), original_df, tolerance=0
    )
    reseeded_df = make_training_run(spark, work, ["WAVE"], max_epochs=2, seed=1).train()
    assert not set(collect_column(reseeded_df, "loss")) & set(
        collect_column(original_df, "loss")
    )
    assert [row["symbol"] for row in read_output_rows(run, "models", "symbol")] == [
        "FLAT",
        "FLAT",
        "WAVE",
        "WAVE",
    ]


def test_shard_size_does_not_affect_learning_curves_or_weights(
    spark, work, monkeypatch
):
    monkeypatch.setattr("quoteloom.forecasting.training.CHUNK_ROWS", 50)
    quotes = [row for row in QUOTES if row["symbol"] != "FLAT"] + series(
        "FLAT", [5.0] * 220
    )
    settings = {
        "symbols": ["WAVE", "FLAT", "UNLISTED"],
        "quotes": quotes,
        "max_epochs": 3,
        "final_patience": 1,
    }
    unsharded_run, sharded_run = (
        make_training_run(spark, f"{work}/{size}", piece_samples=size, **settings)
        for size in (32_768, 170)
    )
    assert_same_rows(sharded_run.train(), unsharded_run.train(), tolerance=1e-12)
    assert read_output_rows(
        sharded_run, "models", "symbol", "kind"
    ) == read_output_rows(unsharded_run, "models", "symbol", "kind")
    curves = group_rows(
        read_output_rows(sharded_run, "learning_curves", "epoch_no"), "symbol"
    )
    assert (len(curves["FLAT"]), len(curves["WAVE"])) == (2, 3)


def test_symbol_spanning_multiple_shards_trains_on_all_samples(spark, work):
    """FLAT's preset has a zero learning rate, so the loss must equal the saved model's scaled MSE on all training samples."""
    quotes = series("FLAT", (100 + step / 1000 + step % 7 for step in range(42_000)))
    run = make_training_run(spark, work, ["FLAT"], quotes, max_epochs=1, batch_size=512)
    (epoch,) = collect_rows(run.train())
    best_model, _ = read_output_rows(run, "models", "kind")
    scored = (
        score_history(run.quotes, read_path(spark, f"{work}/models"))
        .toArrow()
        .sort_by("feature_no")
    )
    errors = (scored["predicted"].to_numpy() - scored["actual"].to_numpy())[
        : len(scored) * 4 // 5
    ]
    assert len(errors) > run.settings.piece_samples
    close_range = best_model["data_max"][0] - best_model["data_min"][0]
    assert epoch["loss"] == pytest.approx(
        np.mean((errors / close_range) ** 2), rel=1e-6
    )


@pytest.mark.parametrize("count", [1, 2, 17, 1000])
def test_each_epoch_reshuffles_and_uses_every_training_sample_once(count):
    fit = {
        "seed": 1,
        "training_end": count,
        "first_sample": 0,
        "sequence_length": 1,
        "data_min": 0,
        "data_max": 1,
    }
    chunk = {"start": 0, "size": None, "values": np.zeros(6 * (count + 3))}
    first_order, second_order = (
        tasks.turns_in_chunk(fit, epoch_no, chunk) for epoch_no in (1, 2)
    )
    assert sorted(first_order) == sorted(second_order) == [-1, -1, *range(count)]
    if count == 1000:
        assert (
            np.abs(
                np.corrcoef([first_order[:count], second_order[:count], range(count)])
                - np.eye(3)
            ).max()
            < 0.1
        )


@pytest.mark.parametrize("is_crowded", [False, True])
def test_repartition_by_fit_distributes_evenly_and_caps_partition_size(
    spark, is_crowded
):
    fit_count = 320 * max(spark.sparkContext.defaultParallelism, 8) if is_crowded else 8
    partitioned_df = repartition_by_fit(
        spark.range(fit_count).toDF("fit_no"), fit_count
    )
    assert set(
        collect_column(partitioned_df.groupBy(spark_partition_id()).count(), "count")
    ) == {32 if is_crowded else 1}


def test_training_and_scoring_respect_sequence_length_and_fold_count(
    spark, work, monkeypatch
):
    monkeypatch.setattr("quoteloom.forecasting.scoring.CHUNK_ROWS", 25)
    run = make_training_run(
        spark, work, ["WAVE"], sequence_length=12, fold_count=2, max_epochs=1
    )
    vectors = [row["vector"] for row in FEATURES["WAVE"]]
    holdout_count = run.forecast().count()
    assert holdout_count == len(vectors) - 12 - (len(vectors) - 12) * 4 // 5
    assert [row["fold"] for row in read_output_rows(run, "fold_metrics", "fold")] == [
        1,
        2,
    ]

    best_model, _ = read_output_rows(run, "models", "kind")
    models_df = table(
        spark, "saved_models", [best_model, make_random_model(1, "UNLISTED")]
    )
    scored = group_rows(
        collect_rows(score_history(run.quotes, models_df), "feature_no"), "symbol"
    )
    assert [row["feature_no"] for row in scored["WAVE"]] == list(
        range(12, len(vectors))
    )
    assert scored["UNLISTED"][0]["feature_no"] == 20
    assert scored["WAVE"][30]["predicted"] == pytest.approx(
        predict_price(best_model, vectors[30:42])
    )
    assert collect_column(
        evaluate_models(run.quotes, models_df).where("symbol = 'WAVE'"), "test_count"
    ) == [holdout_count]
    forecasts = collect_column(
        forecast_ahead(run.quotes, models_df).where("symbol = 'WAVE'"),
        "predicted",
        "step",
    )
    assert forecasts[0] == pytest.approx(predict_price(best_model, vectors[-12:]))


def test_sequence_lengths_are_evaluated_on_same_targets(spark, work):
    run = make_training_run(
        spark, work, ["WAVE", "UNLISTED"], fold_count=2, max_epochs=2
    )
    trials = collect_rows(run.tune_sequence_length([5, 30]), "sequence_length", "fold")
    target_count = (len(FEATURES["WAVE"]) - 20) * 4 // 5 - 10
    fold_sizes = [
        (target_count - 2 * (target_count // 3), target_count // 3),
        (target_count - target_count // 3, target_count // 3),
    ]
    assert [(row["train_count"], row["test_count"]) for row in trials] == fold_sizes * 2
    closes = [row["vector"][0] for row in FEATURES["WAVE"]]
    for row in trials:
        assert 0 < min(row["val_losses"]) - row["mse"] / np.ptp(closes) ** 2 < 0.02
    best_length = min(
        (5, 30),
        key=lambda length: sum(
            row["rmse"] for row in trials if row["sequence_length"] == length
        ),
    )
    assert [row["sequence_length"] for row in trials if row["is_chosen"]] == [
        best_length
    ] * 2
    assert [
        row["sequence_length"] for row in read_output_rows(run, "chosen_lengths")
    ] == [best_length]
    assert [row["symbol"] for row in read_output_rows(run, "skipped_symbols")] == [
        "UNLISTED"
    ]


def test_validation_split_and_train_only_scaling_prevent_test_leakage(spark, work):
    def train_with_last_close(last_close):
        quotes = make_wave_quotes("WAVE", 100) + [
            make_quote("WAVE", at_minute(100), last_close)
        ]
        settings = {
            "validation_share": 0.2,
            "scale_on_training_rows": True,
            "max_epochs": 2,
        }
        return make_training_run(spark, work, ["WAVE"], quotes, **settings).train()

    assert_same_rows(
        train_with_last_close(100.0), train_with_last_close(900.0), tolerance=0
    )


def test_selects_trainable_preset_over_frozen_preset(spark, work):
    run = make_training_run(spark, work, ["WAVE"], max_epochs=8)
    frozen, tiny = collect_rows(run.select_presets(), "preset")
    assert (
        tiny["is_chosen"],
        tiny["is_current"],
        frozen["is_chosen"],
        frozen["is_current"],
    ) == (1, 1, 0, 0)
    assert (
        tiny["tested_count"]
        == frozen["tested_count"]
        == 3 * ((len(FEATURES["WAVE"]) - 20) // 5)
    )
    assert [row["preset"] for row in read_output_rows(run, "chosen_presets")] == [
        "tiny"
    ]
    assert len(read_output_rows(run, "preset_metrics")) == 6


def test_chosen_presets_override_assigned_presets(spark, work):
    choices_df = spark.createDataFrame(
        [("FLAT", "tiny"), ("WAVE", "frozen")], "symbol string, preset string"
    )
    run = replace(
        make_training_run(spark, work, ["FLAT", "UNLISTED", "WAVE"], max_epochs=1),
        choices=choices_df,
    )
    assert collect_column(run.train(), "preset", "symbol") == ["tiny", "tiny", "frozen"]


def test_retraining_replaces_only_improved_models(spark, finished, work):
    frozen_models = group_rows(read_output_rows(finished, "models"), "symbol", "kind")[
        "FLAT", "best"
    ]
    saved_models = [
        make_random_model(1, "WAVE"),
        make_random_model(2, "WAVE", "final"),
        make_random_model(3, "UNLISTED"),
        *frozen_models,
    ]
    original_df = table(spark, "saved_models", saved_models)
    run = make_training_run(spark, work, max_epochs=3)
    flat_trial, wave_trial = collect_rows(run.retrain(original_df), "symbol")

    registry_df = read_path(spark, f"{work}/models")
    assert read_output_rows(run, "retraining_trials", "symbol") == [
        flat_trial,
        wave_trial,
    ]
    assert (flat_trial["replaced"], wave_trial["replaced"]) == (False, True)
    assert wave_trial["rmse_before"] == pytest.approx(
        np.sqrt(np.mean(compute_holdout_errors(saved_models[0]) ** 2))
    )
    (replacement,) = collect_rows(registry_df.where("model_id = 1"))
    assert wave_trial["rmse_after"] == pytest.approx(
        np.sqrt(np.mean(compute_holdout_errors(replacement) ** 2))
    )
    actual_df, expected_df = (
        df.where("model_id <> 1").drop("sequence_length")
        for df in (registry_df, original_df)
    )
    assert collect_rows(actual_df, "model_id") == collect_rows(expected_df, "model_id")


@pytest.mark.parametrize(
    "settings",
    [
        {"max_epochs": 0},
        {"validation_share": 1.0},
        {"piece_samples": 8},
        {"fold_count": 0},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        TrainingSettings(**settings)


@pytest.fixture(scope="module")
def minimum_errors(spark, small_data_dir):
    """Return the close range and scaled baseline MSE per symbol and fold. The baseline always predicts the minimum close."""
    samples = group_rows(
        collect_rows(
            features.training_sequences(spark, small_data_dir).drop("x"), "sample_no"
        ),
        "symbol",
    )
    scalers = group_rows(
        collect_rows(
            features.fit_scalers(spark, small_data_dir).where("feature = 'close'")
        ),
        "symbol",
    )
    errors = {}
    for fold in collect_rows(features.cv_folds(spark, small_data_dir)):
        test_targets = [
            row["y"]
            for row in samples[fold["symbol"]][fold["train_count"] :][
                : fold["test_count"]
            ]
        ]
        errors[fold["symbol"], fold["fold"]] = 1 / scalers[fold["symbol"]][0][
            "scale"
        ], np.mean(np.square(test_targets))
    return errors


class TestOnRealisticTables:
    def test_forecasts_outperform_min_close_baseline(self, spark, small_data_dir):
        samples_df = features.training_sequences(spark, small_data_dir).where(
            "NOT is_train"
        )
        scalers_df = features.fit_scalers(spark, small_data_dir).where(
            "feature = 'close'"
        )
        forecasts_df = models.forecast_prices(spark, small_data_dir)
        rows = collect_rows(
            forecasts_df.join(samples_df, ["symbol", "sample_no", "event_time"]).join(
                scalers_df, "symbol"
            )
        )
        assert (
            len(rows)
            == forecasts_df.count()
            == samples_df.join(forecasts_df, "symbol", "left_semi").count()
            > 0
        )
        errors = [(row["predicted"] - row["actual"]) * row["scale"] for row in rows]
        assert np.mean(np.square(errors)) < 0.5 * np.mean(
            [row["y"] ** 2 for row in rows]
        )

    def test_training_reduces_loss_and_applies_early_stopping(
        self, spark, small_data_dir
    ):
        curves = group_rows(
            collect_rows(models.train_models(spark, small_data_dir), "epoch_no"),
            "symbol",
        ).values()
        assert np.mean([curve[-1]["loss"] < curve[0]["loss"] for curve in curves]) > 0.5
        for curve in curves:
            assert_early_stopping(curve, patience=10, max_epochs=30)

    def test_cross_validation_uses_expected_folds_and_outperforms_baseline(
        self, spark, small_data_dir, minimum_errors
    ):
        fold_columns = ["symbol", "fold", "train_count", "test_count"]
        metrics_df = models.cross_validate_models(spark, small_data_dir)
        folds_df = (
            features.cv_folds(spark, small_data_dir)
            .where("fold > 0")
            .join(metrics_df, "symbol", "left_semi")
        )
        assert_same_rows(metrics_df.select(fold_columns), folds_df.select(fold_columns))
        assert np.isfinite(collect_column(metrics_df, "rmse")).all()
        rows = collect_rows(metrics_df)
        close_ranges, baseline_mse = np.array(
            [minimum_errors[row["symbol"], row["fold"]] for row in rows]
        ).T
        assert (
            np.mean([row["mse"] for row in rows] / close_ranges**2)
            < 0.8 * baseline_mse.mean()
        )

    def test_chosen_preset_outperforms_baseline_for_most_symbols(
        self, spark, small_data_dir, minimum_errors
    ):
        def compute_baseline_rmse(symbol):
            return np.mean(
                [
                    close_range * mse**0.5
                    for close_range, mse in (
                        minimum_errors[symbol, fold] for fold in (1, 2, 3)
                    )
                ]
            )

        chosen_presets = collect_rows(
            models.select_presets(spark, small_data_dir).where("is_chosen")
        )
        assert (
            np.mean(
                [
                    row["mean_rmse"] < compute_baseline_rmse(row["symbol"])
                    for row in chosen_presets
                ]
            )
            > 0.5
        )

    def test_rmse_before_retraining_matches_served_model(self, spark, small_data_dir):
        scored = group_rows(
            collect_rows(
                models.score_saved_models(spark, small_data_dir), "feature_no"
            ),
            "symbol",
        )
        trials = collect_rows(models.retrain_saved_models(spark, small_data_dir))
        assert any(trial["replaced"] for trial in trials)
        for trial in trials:
            errors = [
                row["predicted"] - row["actual"]
                for row in scored[trial["symbol"]][-trial["test_count"] :]
            ]
            assert trial["rmse_before"] == pytest.approx(
                np.sqrt(np.mean(np.square(errors)))
            )
            assert 10 < trial["epochs_run"] <= 30
