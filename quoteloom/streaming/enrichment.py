"""Streaming enrichment of quotes with indicators and forecasts.

Each batch is unioned with its neighbouring historical quotes, which `QuoteHistory` stores with the checkpoint,
and runs through the same operators as stored history. Keyed state would instead send a hot symbol's entire
backlog through a single task.

No quote is buffered or dropped. An out-of-order quote gets its correct look-back window, and is included in
the look-back windows of quotes that arrive later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from quoteloom.forecasting.scoring import (
    select_best_models,
    forecast_next_closes,
    get_max_sequence_length,
)
from quoteloom.operators.features import prepare_feature_inputs, is_complete
from quoteloom.operators.indicators import WARM_UP_ROWS, with_indicators
from quoteloom.operators.messages import decode_closes, decode_quotes
from quoteloom.operators.quotes import (
    QUOTE_ORDER,
    filter_finite_quotes,
    filter_by_symbols,
)
from quoteloom.operators.series import Series
from quoteloom.operators.spans import DailySpans
from quoteloom.schemas import FEATURES, SAVED_MODELS
from quoteloom.sources.scratch import cached, prepare_lookup_table, materialize
from quoteloom.sources.tables import read_path
from quoteloom.streaming.batches import Batch, BatchStateStore
from quoteloom.streaming.history import QuoteHistory
from quoteloom.streaming.runner import StreamRunner

_FORECAST_COLUMNS = [
    "symbol",
    "feature_no",
    "model_id",
    "event_time",
    "close",
    "next_close",
    "message_id",
]


def start_indicators(
    messages: DataFrame, output: str, runner: StreamRunner, revise: bool = False
) -> StreamingQuery:
    """Append every quote with a finite close to the `output` directory, along with its five indicators.

    With `revise`, a quote is re-emitted whenever a late quote falls in its look-back window, so that its latest
    row is always correct. Each row then has a `reason`: 'in_order', 'late' or 'revised'.
    """
    history = QuoteHistory(runner.checkpoint, ["event_time", "message_id"])

    def enrich_batch(batch: Batch) -> None:
        quotes = _enrich_arrivals(
            batch, batch.rows, history, WARM_UP_ROWS, weight=lit(1)
        )
        updates = quotes.dropna(subset="reason").select(
            "message_id", "symbol", "event_time", *FEATURES, "reason"
        )
        batch.append(
            (
                updates
                if revise
                else updates.where(col("reason") != "revised").drop("reason")
            ),
            output,
        )

    return runner.start_batches(
        filter_finite_quotes(decode_closes(messages, keep=["message_id"])), enrich_batch
    )


def start_forecasts(
    messages: DataFrame, output: str, runner: StreamRunner, models: DataFrame | str
) -> StreamingQuery:
    """Forecast `next_close` for each feature row with the symbol's best model, and append it to `output` once.

    `models` may be a table path, in which case it is reloaded for every batch. `feature_no` increases in the order
    in which forecasts are written, so a late quote gets the next available number.
    """
    history = QuoteHistory(runner.checkpoint, [*QUOTE_ORDER, "message_id"])
    numbering_state = BatchStateStore(f"{runner.checkpoint}/next_feature_nos")

    def forecast_batch(batch: Batch) -> None:
        best_models = select_best_models(
            read_path(batch.spark, models, SAVED_MODELS)
            if isinstance(models, str)
            else models
        )
        lookback_rows = get_max_sequence_length(best_models) - 1
        # A late quote may invalidate the indicators of every quote whose look-back window includes it.
        weight = when(col("reason") == "late", -WARM_UP_ROWS).otherwise(
            is_complete().cast("int")
        )
        quotes = _enrich_arrivals(
            batch,
            filter_by_symbols(batch.rows, best_models),
            history,
            lookback_rows + WARM_UP_ROWS,
            weight,
        )
        features = _select_affected_features(quotes, history, lookback_rows)
        forecasts = forecast_next_closes(
            features, best_models, keep=["message_id", "is_new", "is_due"]
        ).where("is_due")
        forecasts = materialize(forecasts.select(*_FORECAST_COLUMNS, "is_new"))
        previous_state = numbering_state.receive(
            batch, _get_next_feature_numbers(forecasts)
        )
        if batch.number > 0:
            forecasts = materialize(
                _continue_feature_numbering(
                    _exclude_written_forecasts(batch, forecasts, output), previous_state
                )
            )
        batch.append(forecasts.select(*_FORECAST_COLUMNS), output)
        updated_state = (
            _get_next_feature_numbers(forecasts)
            .union(previous_state)
            .groupBy("symbol")
            .agg(F.max("next_no").alias("next_no"))
        )
        numbering_state.hand_on(batch, updated_state)

    passthrough_columns = ["message_id"]
    return runner.start_batches(
        prepare_feature_inputs(
            decode_quotes(messages, passthrough_columns), passthrough_columns
        ),
        forecast_batch,
    )


def _enrich_arrivals(
    batch: Batch,
    new_quotes: DataFrame,
    history: QuoteHistory,
    depth: int,
    weight: Column,
) -> DataFrame:
    """Return new and neighbouring quotes with indicators and `is_new`, and record the new ones with their `weight`.

    `reason` states why a quote's indicators are new or revised, and is null if they are unaffected.
    """

    def flag_follows_new(window: WindowSpec) -> dict[str, Column]:
        return {
            "follows_new": F.max("is_new").over(window.rowsBetween(-WARM_UP_ROWS, -1))
        }

    sort_key = struct(*history.order)
    arrival_status = when(sort_key < col("last_place"), "late").otherwise("in_order")
    reason = when(col("is_new"), arrival_status).when(col("follows_new"), "revised")
    with cached(new_quotes):
        historical_quotes = history.around(batch, new_quotes, depth).select(
            *new_quotes.columns, lit(False).alias("is_new")
        )
        max_sort_keys = prepare_lookup_table(
            historical_quotes.groupBy("symbol").agg(F.max(sort_key).alias("last_place"))
        )
        quotes = new_quotes.withColumn("is_new", lit(True)).union(historical_quotes)
        series = with_indicators(
            Series.of(quotes, "symbol", history.order).with_neighbours(
                flag_follows_new, WARM_UP_ROWS
            )
        )
        classified = series.rows.join(max_sort_keys, "symbol", "left").withColumn(
            "reason", reason
        )
        enriched = materialize(classified.drop("follows_new", "last_place"))
    history.record(
        batch,
        enriched.where("is_new").select(*new_quotes.columns, weight.alias("weight")),
        depth,
    )
    return enriched


def _select_affected_features(
    quotes: DataFrame, history: QuoteHistory, lookback_rows: int
) -> DataFrame:
    """Return the feature rows within `lookback_rows` of a changed row, numbered consecutively.

    `is_due` flags each changed row and the `lookback_rows` rows that follow it.
    """

    def flag_affected_rows(window: WindowSpec) -> dict[str, Column]:
        any_change = F.max(col("reason").isNotNull())
        return {
            "is_due": any_change.over(window.rowsBetween(-lookback_rows, 0)),
            "is_near": any_change.over(
                window.rowsBetween(-lookback_rows, lookback_rows)
            ),
        }

    features = Series.of(quotes.where(is_complete()), "symbol", history.order)
    return (
        features.with_neighbours(flag_affected_rows, lookback_rows, lookback_rows)
        .where(col("is_near"))
        .with_position("feature_no")
        .rows
    )


def _exclude_written_forecasts(
    batch: Batch, forecasts: DataFrame, output: str
) -> DataFrame:
    """Drop the forecasts for quotes that already have one in `output` from an earlier batch.

    Other historical quotes are kept, as they may only now have enough look-back rows for a forecast.
    """
    historical_forecasts = forecasts.where(~col("is_new"))
    spans = DailySpans.of(historical_forecasts)
    if not spans.dates:
        return forecasts
    written_forecasts = batch.spark.read.parquet(output).where(
        col("batch_no") < batch.number
    )
    return forecasts.join(
        spans.narrow(filter_by_symbols(written_forecasts, historical_forecasts)),
        "message_id",
        "left_anti",
    )


def _continue_feature_numbering(
    forecasts: DataFrame, next_numbers: DataFrame
) -> DataFrame:
    numbered = Series.of(forecasts, "symbol", ["feature_no"]).with_position("turn").rows
    feature_no = coalesce(col("next_no") + col("turn"), "feature_no")
    return numbered.join(next_numbers, "symbol", "left").withColumn(
        "feature_no", feature_no
    )


def _get_next_feature_numbers(forecasts: DataFrame) -> DataFrame:
    return forecasts.select("symbol", (col("feature_no") + 1).alias("next_no"))
