"""Test metrics, early stopping and the best-run registry against hand-computed results."""

import math

import pytest

from quoteloom.jobs.reporting import promote_runs
from quoteloom.operators.metrics import find_early_stopping_epochs, patience_for_fold
from quoteloom.operators.runs import (
    compute_forecast_metrics,
    compute_forecast_skill,
    unscale_predictions,
)
from tests.builders import (
    at_minute,
    make_quote,
    collect_rows,
    make_quotes_df,
    table,
    collect_column,
)


def make_training_runs_df(spark, *trained_minutes):
    scaler = {"data_min": [0.0] * 6, "data_max": [1.0] * 6}
    rows = [
        {
            "run_id": run_id,
            "symbol": "X",
            "preset": "tiny",
            "trained_at": at_minute(minute),
            **scaler,
        }
        for run_id, minute in enumerate(trained_minutes)
    ]
    return table(spark, "training_runs", rows)


def make_predictions_df(spark, *predictions):
    rows = [
        {
            "run_id": run_id,
            "fold": 0,
            "event_time": at_minute(5),
            "y_true": y_true,
            "y_pred": y_pred,
        }
        for run_id, y_true, y_pred in predictions
    ]
    return table(spark, "scaled_predictions", rows)


def test_computes_metrics_and_formats_report(spark):
    predictions_df = make_predictions_df(
        spark,
        (0, 100, 110),
        (0, 200, 190),
        (0, 400, 360),
        (0, 0, math.nan),
        (1, 0, 1),
        (1, 2, 1),
    )
    nonzero_target_run, zero_target_run = collect_rows(
        compute_forecast_metrics(
            unscale_predictions(predictions_df, make_training_runs_df(spark, 0, 0))
        ),
        "run_id",
    )
    assert (
        nonzero_target_run["scored_count"],
        nonzero_target_run["skipped_count"],
    ) == (3, 1)
    assert (
        nonzero_target_run["report"]
        == "MAE: 20.0000, MSE: 600.0000, RMSE: 24.4949, MAPE: 8.33%"
    )
    assert (
        zero_target_run["mae"],
        zero_target_run["mape"],
        zero_target_run["report"],
    ) == (1, None, None)


def test_forecast_baseline_excludes_quote_at_target_timestamp(spark):
    quotes = [
        make_quote("X", at_minute(3), 9.0),
        make_quote("X", at_minute(3), 10.0),
        make_quote("X", at_minute(4), 0.0),
        make_quote("X", at_minute(5), 12.0),
    ]
    (skill,) = collect_rows(
        compute_forecast_skill(
            make_predictions_df(spark, (0, 12, 11.5)),
            make_training_runs_df(spark, 0),
            make_quotes_df(spark, quotes),
        )
    )
    assert (skill["model_mae"], skill["baseline_mae"], skill["hit_count"]) == (
        0.5,
        2,
        1,
    )


@pytest.mark.parametrize(
    ("losses", "expected"),
    [
        ([3, 2, 2, None, math.nan, 4, 2, 1], (7, True, 2, 2, 1)),
        ([3, 4, 4, 4, 4, 1], (6, False, 6, 1, 0)),
        ([None] * 5, (5, True, None, None, 0)),
    ],
)
def test_early_stopping(spark, losses, expected):
    loss_rows = [
        {"run_id": 0, "fold": 1, "epoch_no": epoch_no, "val_loss": loss}
        for epoch_no, loss in enumerate(losses, 1)
    ]
    (row,) = collect_rows(
        find_early_stopping_epochs(
            table(spark, "epoch_losses", loss_rows * 2),
            ["run_id", "fold"],
            patience_for_fold(),
        )
    )
    assert tuple(row.values())[2:] == expected


@pytest.mark.parametrize(
    "merges", [[[0, 1, 2, 3]], [[2], [3, 0], [1], [2]], [[0], [1], [3], [2]]]
)
def test_promotes_best_run_regardless_of_merge_order(spark, work, merges):
    runs_df = make_training_runs_df(spark, 9, 5, 5, 1)
    predictions_df = make_predictions_df(
        spark, (0, 1, 3), (1, 1, 2), (2, 1, 2), (3, 1, 2)
    )
    for run_ids in merges:
        registry_df = promote_runs(
            predictions_df, runs_df.where(runs_df.run_id.isin(run_ids)), work
        )
    assert collect_column(registry_df, "run_id") == [2]
