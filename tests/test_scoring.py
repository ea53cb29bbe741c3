"""Test saved-model predictions against a step-by-step reference implementation using the same weights."""

from zoneinfo import ZoneInfo

import numpy as np
import pytest

from quoteloom.forecasting import scoring
from quoteloom.operators.messages import decode_quotes
from quoteloom.plans import live, models
from quoteloom.sources.tables import read_table
from tests.brute_force import build_feature_rows, compute_latest_features, predict_price
from tests.builders import collect_rows


@pytest.fixture(params=["small_data_dir", "odd_data_dir"])
def folder(request, monkeypatch):
    """Return the data directory, forcing split series and small scoring chunks for the edge-case dataset."""
    if request.param == "odd_data_dir":
        request.getfixturevalue("split_series")
        monkeypatch.setattr(scoring, "CHUNK_ROWS", 25)
    return request.getfixturevalue(request.param)


def iter_served_series(spark, data_dir, quotes_df):
    features_by_symbol = build_feature_rows(collect_rows(quotes_df))
    for model in collect_rows(
        read_table(spark, data_dir, "saved_models").where("kind = 'best'")
    ):
        rows = features_by_symbol.get(model["symbol"], [])
        yield model, [row["event_time"] for row in rows], [
            row["vector"] for row in rows
        ]


def assert_prices(result_df, expected):
    rows = [tuple(row.values()) for row in collect_rows(result_df)]
    assert len(rows) == len(expected) > 0
    assert {row[:-1]: row[-1] for row in rows} == pytest.approx(expected, rel=1e-9)


def test_historical_predictions_use_preceding_rows(spark, folder):
    expected = {
        (model["symbol"], n, model["model_id"], times[n], vectors[n][0]): predict_price(
            model, vectors[n - 20 : n]
        )
        for model, times, vectors in iter_served_series(
            spark, folder, read_table(spark, folder, "stored_quotes")
        )
        for n in range(20, len(vectors))
    }
    assert_prices(models.score_saved_models(spark, folder), expected)


def test_streaming_forecasts_include_latest_row(spark, folder):
    quotes_df = decode_quotes(read_table(spark, folder, "quote_messages"))
    expected = {
        (model["symbol"], n, model["model_id"], times[n], vectors[n][0]): predict_price(
            model, vectors[n - 19 : n + 1]
        )
        for model, times, vectors in iter_served_series(spark, folder, quotes_df)
        for n in range(19, len(vectors))
    }
    assert_prices(live.stream_forecasts(spark, folder), expected)


def test_multi_step_forecasts_are_autoregressive(spark, folder):
    expected = {}
    for model, times, vectors in iter_served_series(
        spark, folder, read_table(spark, folder, "stored_quotes")
    ):
        last_index_by_day = {
            time.astimezone(ZoneInfo("America/New_York")).date(): n
            for n, time in enumerate(times)
        }
        for day, origin in last_index_by_day.items():
            history = vectors[origin - 19 : origin + 1]
            for step in range(1, 11) if origin >= 19 else ():
                price = expected[model["symbol"], day, step, times[origin]] = (
                    predict_price(model, history[-20:])
                )
                history.append(
                    compute_latest_features(
                        [vector[0] for vector in history] + [float(price)]
                    )
                )
    assert_prices(models.multi_step_forecast(spark, folder), expected)


def test_evaluates_best_and_final_models_on_holdout_set(spark, folder):
    features_by_symbol = build_feature_rows(
        collect_rows(read_table(spark, folder, "stored_quotes"))
    )
    metrics_by_model = {
        row["model_id"]: row
        for row in collect_rows(models.evaluate_saved_models(spark, folder))
    }
    assert {row["kind"] for row in metrics_by_model.values()} == {"best", "final"}
    for model in collect_rows(read_table(spark, folder, "saved_models")):
        vectors = [row["vector"] for row in features_by_symbol.get(model["symbol"], [])]
        holdout_indices = range(20 + max(len(vectors) - 20, 0) * 4 // 5, len(vectors))
        if holdout_indices:
            errors = np.array(
                [
                    predict_price(model, vectors[n - 20 : n]) - vectors[n][0]
                    for n in holdout_indices
                ]
            )
            row = metrics_by_model.pop(model["model_id"])
            expected = (len(errors), np.abs(errors).mean(), np.mean(errors**2))
            assert (row["test_count"], row["mae"], row["mse"]) == pytest.approx(
                expected
            )
    assert not metrics_by_model
