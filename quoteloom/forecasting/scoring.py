"""Batch inference with saved networks.

Feature rows are split into chunks and repartitioned before they are joined with their models. This spreads a
hot symbol's history across the cluster and avoids shuffling a copy of the weights with every chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    struct,
    year,
)

from quoteloom.forecasting import tasks
from quoteloom.functions.arrow import numpy_call
from quoteloom.functions.times import local_date
from quoteloom.operators.chunks import repartition_round_robin, pack_chunks
from quoteloom.operators.features import build_feature_table, build_feature_series
from quoteloom.operators.indicators import WARM_UP_ROWS
from quoteloom.operators.metrics import error_metrics, format_report_line
from quoteloom.operators.quotes import filter_by_symbols
from quoteloom.operators.samples import SEQUENCE_LENGTH, train_count
from quoteloom.operators.series import Series
from quoteloom.schemas import FEATURES
from quoteloom.sources.scratch import prepare_lookup_table

CHUNK_ROWS = 2048


def select_best_models(models: DataFrame) -> DataFrame:
    """Return the serving models: each symbol's weights with the lowest validation loss."""
    return models.where(col("kind") == "best")


def with_sequence_length(models: DataFrame) -> DataFrame:
    """Fill in the default `sequence_length` where it is missing or null."""
    existing = [col("sequence_length")] if "sequence_length" in models.columns else []
    return models.withColumn(
        "sequence_length", coalesce(*existing, lit(SEQUENCE_LENGTH))
    )


def get_max_sequence_length(models: DataFrame) -> int:
    """Return the maximum input sequence length across the models."""
    return (
        with_sequence_length(models).agg(F.max("sequence_length")).first()[0]
        or SEQUENCE_LENGTH
    )


def predict_closes(
    features: DataFrame, models: DataFrame, join_keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the `actual` and `predicted` close for every feature row preceded by a full sequence.

    Rows are scored by each model that matches on `join_keys`. All model columns except the weights and scaler
    are passed through.
    """
    scored = _score_chunks(features, models, join_keys, targets_last_row=False)
    return scored.withColumnsRenamed({"close": "actual", "price": "predicted"})


def forecast_next_closes(
    features: DataFrame, models: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Forecast `next_close` for every feature row that completes a sequence, passing through the `keep` columns."""
    scored = _score_chunks(
        features, models, ["symbol"], targets_last_row=True, keep=keep
    )
    return scored.withColumnRenamed("price", "next_close")


def score_history(quotes: DataFrame, models: DataFrame) -> DataFrame:
    """Predict each stored close one step ahead, for the symbols that have a best model."""
    best_models = select_best_models(models)
    predictions = predict_closes(
        build_feature_table(filter_by_symbols(quotes, best_models)), best_models
    )
    return predictions.select(
        "symbol", "feature_no", "model_id", "event_time", "actual", "predicted"
    )


def evaluate_models(quotes: DataFrame, models: DataFrame) -> DataFrame:
    """Compute error metrics, in price units, for every saved model on its symbol's current holdout set."""
    features = (
        build_feature_series(filter_by_symbols(quotes, models))
        .with_count("feature_count")
        .rows
    )
    models = with_sequence_length(models)
    sequence_lengths = prepare_lookup_table(
        models.select("symbol", "sequence_length").distinct()
    )
    holdout = features.join(sequence_lengths, "symbol").where(
        col("feature_no") >= train_count(col("sequence_length"))
    )
    predictions = predict_closes(holdout, models, sequence_lengths.columns)
    per_model = predictions.groupBy("model_id", "symbol", "kind", "preset")
    return per_model.agg(F.count("*").alias("test_count"), *error_metrics()).select(
        "*", format_report_line()
    )


def forecast_ahead(
    quotes: DataFrame, models: DataFrame, horizon: int = 10
) -> DataFrame:
    """Recursively forecast `horizon` closes from the last feature row of each New York day."""
    best_models = with_sequence_length(select_best_models(models))
    origins = _get_end_of_day_rows(
        build_feature_series(filter_by_symbols(quotes, best_models)),
        max(get_max_sequence_length(best_models), WARM_UP_ROWS),
    )
    input_size = greatest("sequence_length", lit(WARM_UP_ROWS)) * len(FEATURES)
    origins = origins.join(
        best_models.select("symbol", "sequence_length"), "symbol"
    ).where(F.size("recent") >= input_size)
    # Batch forecast origins by symbol and year (at most 366 each) so they share one copy of the model.
    origin = struct(
        "trade_date",
        "event_time",
        F.slice("recent", -input_size, input_size).alias("recent"),
    )
    batches = origins.groupBy("symbol", year("trade_date").alias("year")).agg(
        collect_list(origin).alias("origins")
    )
    values = flatten("origins.recent")
    prices = numpy_call(
        tasks.closes_ahead,
        "array<array<double>>",
        _model_struct(),
        values,
        lit(horizon),
    )
    forecasts = (
        repartition_round_robin(batches, "year", ["symbol"])
        .join(best_models, "symbol")
        .withColumn("prices", prices)
    )
    steps = forecasts.select("symbol", inline(arrays_zip("origins", "prices"))).select(
        "*", posexplode("prices")
    )
    return steps.select(
        "symbol",
        "origins.trade_date",
        (col("pos") + 1).alias("step"),
        col("origins.event_time").alias("origin_time"),
        col("col").alias("predicted"),
    )


def _get_end_of_day_rows(features: Series, steps: int) -> DataFrame:
    """Return each New York day's last feature row, with a trailing window of up to `steps` rows flattened into `recent`."""
    with_date = features.with_columns({"trade_date": local_date("event_time")})
    with_lead = with_date.with_neighbours(
        lambda window: {"later_date": lead("trade_date", steps).over(window)},
        after=steps,
    )
    # At most `steps` rows per day remain, so even the hottest symbol fits in a single window partition.
    tail_rows = with_lead.rows.where(~col("later_date").eqNullSafe(col("trade_date")))
    symbol_window = Window.partitionBy("symbol").orderBy("feature_no")
    recent = flatten(
        collect_list(array(*FEATURES)).over(symbol_window.rowsBetween(1 - steps, 0))
    )
    is_end_of_day = (
        ~lead("trade_date").over(symbol_window).eqNullSafe(col("trade_date"))
    )
    return tail_rows.withColumns({"recent": recent, "ends_day": is_end_of_day}).where(
        "ends_day"
    )


def _score_chunks(
    features: DataFrame,
    models: DataFrame,
    join_keys: Sequence[str],
    targets_last_row: bool,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Attach each sequence's predicted `price` to its last row if `targets_last_row`, otherwise to the next row."""
    models, max_length = with_sequence_length(models), get_max_sequence_length(models)
    size = max(CHUNK_ROWS, max_length + 1)
    rows_before = col("sequence_length") - int(targets_last_row)
    passthrough_columns = ["event_time", "close", *keep]
    columns = [*passthrough_columns, array(*FEATURES).alias("vector")]
    chunks = pack_chunks(
        features,
        join_keys,
        "feature_no",
        columns,
        size=size,
        overlap=max_length - int(targets_last_row),
    )
    # A sequence that starts in the overlap belongs to the next chunk.
    max_sequences = ((col("chunk_no") + 1) * size - col("items")[0]["feature_no"]).cast(
        "int"
    )
    count = greatest(least(F.size("items") - rows_before, max_sequences), lit(0))
    prices = numpy_call(
        tasks.next_closes, "array<double>", _model_struct(), flatten("items.vector")
    )
    joined = repartition_round_robin(chunks, "chunk_no", join_keys).join(
        models, list(join_keys)
    )
    scored = joined.withColumns(
        {
            "row": F.slice("items", rows_before + 1, count),
            "price": F.slice(prices, 1, count),
        }
    )
    model_columns = models.drop("layers", "data_min", "data_max").columns
    exploded = scored.select(*model_columns, inline(arrays_zip("row", "price")))
    return exploded.select(
        *model_columns,
        *(f"row.{name}" for name in ("feature_no", *passthrough_columns)),
        "price",
    )


def _model_struct() -> Column:
    return struct("layers", "data_min", "data_max", "sequence_length")
