"""Tests that the nightly training backtest predicts each day with weights trained only on earlier days."""

import math
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from quoteloom.forecasting import nightly
from quoteloom.forecasting.training import TrainingSettings
from quoteloom.jobs.backtest import backtest_nightly_training
from quoteloom.operators.chunks import repartition_round_robin
from quoteloom.plans import models
from quoteloom.session import get_parallelism
from quoteloom.sources.scratch import materialize
from quoteloom.sources.tables import read_path, read_table
from tests.brute_force import build_feature_rows, group_rows, predict_price
from tests.builders import (
    TINY_LAYERS,
    at_minute,
    make_quote,
    make_random_model,
    collect_rows,
    session_settings,
    make_quotes_df,
    table,
    make_wave_quotes,
)

DAY_LENGTHS = [12, 60, 1, 75, 40]
MINUTES = [
    day * 1440 + minute
    for day, length in enumerate(DAY_LENGTHS)
    for minute in range(length)
]
HISTORY = [
    make_quote("WAVE", at_minute(minute), 100 + 10 * math.sin(step / 5))
    for step, minute in enumerate(MINUTES)
]
UNSCORABLE_QUOTES = [
    *make_wave_quotes("SHORT", 25),
    *make_wave_quotes("UNSERVED", 50),
    make_quote("WAVE", None, 1.0),
    make_quote(None, at_minute(0), 1.0),
]
MODELS = [
    make_random_model(1, "WAVE"),
    make_random_model(2, "WAVE", "final"),
    make_random_model(3, "SHORT"),
]


def run_backtest(spark, output_dir, history=HISTORY, **settings):
    preset = {
        "preset": MODELS[0]["preset"],
        "symbol": "WAVE",
        "is_default": True,
        "learning_rate": 0.02,
    }
    presets_df = table(spark, "model_presets", [{**preset, "layers": TINY_LAYERS}])
    quotes_df = make_quotes_df(spark, history + UNSCORABLE_QUOTES)
    models_df = table(spark, "saved_models", MODELS)
    metrics_df = backtest_nightly_training(
        quotes_df, models_df, presets_df, output_dir, TrainingSettings(**settings)
    )
    return collect_rows(metrics_df, "trade_date")


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("backtest"))
    return output_dir, run_backtest(spark, output_dir)


def test_saved_weights_reproduce_daily_predictions_and_rmse(spark, finished):
    output_dir, daily_metrics = finished
    rows = build_feature_rows(HISTORY)["WAVE"]
    vectors = [row["vector"] for row in rows]
    dates = [
        row["event_time"].astimezone(ZoneInfo("America/New_York")).date()
        for row in rows
    ]
    daily_models = collect_rows(
        read_path(spark, f"{output_dir}/daily_models"), "trade_date"
    )
    predictions_by_date = group_rows(
        collect_rows(read_path(spark, f"{output_dir}/predictions"), "feature_no"),
        "trade_date",
    )
    assert [(day["sample_count"], day["trained_count"]) for day in daily_metrics] == [
        (43, 0),
        (1, 43),
        (75, 44),
        (40, 119),
    ]
    for day, updated_model in zip(daily_metrics, daily_models, strict=True):
        target_indices = [
            i for i in range(20, len(rows)) if dates[i] == day["trade_date"]
        ]
        actual = np.array([vectors[i][0] for i in target_indices])
        assert [
            row["actual"] for row in predictions_by_date[day["trade_date"]]
        ] == actual.tolist()
        for name, model in (("frozen", MODELS[0]), ("updated", updated_model)):
            predicted = [
                predict_price(model, vectors[i - 20 : i]) for i in target_indices
            ]
            assert [
                row[name] for row in predictions_by_date[day["trade_date"]]
            ] == pytest.approx(predicted)
            assert day[f"{name}_rmse"] == pytest.approx(
                np.sqrt(np.mean((predicted - actual) ** 2))
            )
    assert [day["frozen_rmse"] == day["updated_rmse"] for day in daily_metrics] == [
        True,
        False,
        False,
        False,
    ]


def test_daily_rmse_is_independent_of_future_data_and_chunk_size(spark, finished, work):
    truncated_metrics = run_backtest(
        spark, work, HISTORY[: -DAY_LENGTHS[-1]], piece_samples=20
    )
    assert [day["updated_rmse"] for day in truncated_metrics] == pytest.approx(
        [day["updated_rmse"] for day in finished[1][:-1]]
    )


def test_skewed_day_uses_all_partitions_without_broadcast_join(spark):
    models_df = table(spark, "saved_models", MODELS[:1]).withColumns(
        {"fit_no": lit(0), "day_no": lit(1)}
    )
    models_df = materialize(models_df.withColumn("sequence_length", lit(20)))
    chunks_df = models_df.drop("layers").selectExpr(
        "*",
        "explode(sequence(0, 15)) AS chunk_no",
        "DATE '2025-01-02' AS trade_date",
        "16 AS sample_count",
    )
    chunk_expr = "named_struct('start', chunk_no, 'size', 1, 'values', array_repeat(1D, 21 * 6)) AS chunk"
    chunks_df = chunks_df.selectExpr("*", "0 AS trained_count", chunk_expr)
    networks_df = models_df.withColumnRenamed("layers", "start_layers")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        repartitioned_df = repartition_round_robin(
            chunks_df, "chunk_no", ["fit_no", "day_no"]
        )
        predictions_df = nightly.predict_days(
            networks_df,
            repartitioned_df,
            models_df.select("fit_no", "day_no", "layers"),
        )
        partition_ids = [
            row["task"]
            for row in collect_rows(
                predictions_df.withColumn("task", spark_partition_id())
            )
        ]
    assert (len(partition_ids), len(set(partition_ids))) == (
        16,
        min(16, get_parallelism(spark)),
    )


def test_returns_no_metrics_without_samples(spark, work):
    assert run_backtest(spark, work, []) == []


def test_query_covers_all_scored_samples_and_beats_scaler_min_baseline_on_most_days(
    spark, small_data_dir
):
    scored_rows = collect_rows(
        models.score_saved_models(spark, small_data_dir), "feature_no"
    )
    models_df = read_table(spark, small_data_dir, "saved_models").select(
        "model_id", "data_min"
    )
    scaler_mins = {
        model["model_id"]: model["data_min"][0] for model in collect_rows(models_df)
    }
    daily_metrics = collect_rows(
        models.backtest_nightly_training(spark, small_data_dir)
    )
    samples_by_model = group_rows(scored_rows, "model_id")
    assert sum(day["sample_count"] for day in daily_metrics) == len(scored_rows)

    def is_updated_and_beats_baseline(day):
        day_samples = samples_by_model[day["model_id"]][day["trained_count"] :][
            : day["sample_count"]
        ]
        baseline_rmse = np.sqrt(
            np.mean(
                [
                    (row["actual"] - scaler_mins[day["model_id"]]) ** 2
                    for row in day_samples
                ]
            )
        )
        return day["frozen_rmse"] != day["updated_rmse"] < baseline_rmse

    assert (
        np.mean(
            [
                is_updated_and_beats_baseline(day)
                for day in daily_metrics
                if day["trained_count"]
            ]
        )
        > 0.5
    )
