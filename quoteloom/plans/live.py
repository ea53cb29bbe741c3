"""Queries that run a streaming job over the topic's backlog and return its output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quoteloom import schemas
from quoteloom.sources.scratch import create_scratch_folder
from quoteloom.sources.tables import read_path, read_table, stream_table
from quoteloom.sources.topics import FolderTopic
from quoteloom.streaming import averages, boards, enrichment, flows, sessions
from quoteloom.streaming.runner import StreamRunner, await_queries


def live_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest emitted average close per symbol and five-minute tumbling window.

    This is the live job's main output. Each micro-batch emits the windows it updated, and the watermark delay
    is one minute.
    """
    return averages.get_latest_averages(
        _run_available_now(spark, data_dir, averages.start_live_average)
    ).drop("quote_count")


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest emitted average close per symbol and five-minute window, sliding every minute.

    Unlike the tumbling average, it does not jump every five minutes. Each quote with a finite close falls into
    five windows.
    """
    return averages.get_latest_averages(
        _run_available_now(spark, data_dir, averages.start_sliding_average)
    )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the averages of finalized five-minute windows.

    Each is appended exactly once, which suits consumers that cannot handle updates. Open windows are not
    emitted.
    """
    return _run_available_now(
        spark, data_dir, averages.start_closed_windows, schemas.WINDOW_AVERAGES
    )


def responses_to_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run vendor responses through the topic, archive, store and live average, and return the averages.

    This is the end-to-end streaming pipeline. Every published message is archived, stored and counted exactly once.
    """
    scratch_dir = create_scratch_folder(spark, "flow")
    flows.process_responses(
        stream_table(spark, data_dir, "vendor_responses"),
        FolderTopic(f"{scratch_dir}/topic"),
        archive=f"{scratch_dir}/archive",
        store=f"{scratch_dir}/store",
        feed=f"{scratch_dir}/feed",
        checkpoint=f"{scratch_dir}/checkpoint",
    )
    return averages.get_latest_averages(read_path(spark, f"{scratch_dir}/feed"))


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest quote with a valid price, across stored and streamed quotes.

    This table backs a ticker display. An older quote never overwrites a newer one, even if it arrives out of
    order.
    """
    stored_df = read_table(spark, data_dir, "stored_quotes")
    return boards.with_change_pct(
        _run_available_now(spark, data_dir, boards.start_board, stored=stored_df)
    )


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for the first price move exceeding 2% per symbol, day and direction.

    Moves are measured against the vendor's previous close, and days are in New York time. Later threshold
    breaches and redelivered messages do not trigger further alerts.
    """
    return _run_available_now(spark, data_dir, boards.start_move_alerts)


def stream_frequent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for roughly 0.5% or more of all messages, using bounded memory.

    These are the hot keys that downstream jobs must handle. Estimates never overcount, and undercount by at
    most 0.05% of all messages.
    """
    return boards.get_frequent_symbols(
        _run_available_now(spark, data_dir, boards.start_symbol_counters)
    )


def stream_polling_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's quotes, starting a new session after a gap of more than five minutes.

    Sessions show when a symbol was actually polled. Open sessions are included, and a late quote can merge two
    sessions.
    """
    return sessions.build_polling_sessions(
        _run_available_now(spark, data_dir, sessions.start_polling_spells)
    )


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five indicators for each streamed quote.

    This provides the forecasting models' inputs in real time. State starts empty, so each symbol's warm-up rows
    contain nulls.
    """
    return _run_available_now(spark, data_dir, enrichment.start_indicators).drop(
        "batch_no"
    )


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next close after each streamed feature row using the saved models for its symbol.

    Features are built exactly as in training. A forecast requires 20 feature rows and never uses future quotes.
    """
    models_df = read_table(spark, data_dir, "saved_models")
    return _run_available_now(
        spark, data_dir, enrichment.start_forecasts, models=models_df
    ).drop("batch_no", "message_id")


def _run_available_now(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    schema: str | None = None,
    **inputs: DataFrame,
) -> DataFrame:
    """Run `start(messages_df, output_path, runner, **inputs)` until the backlog is processed and read its output."""
    scratch_dir = create_scratch_folder(spark, "stream")
    messages_df = stream_table(spark, data_dir, "quote_messages")
    output_path = f"{scratch_dir}/output"
    await_queries(
        start(
            messages_df,
            output_path,
            StreamRunner(f"{scratch_dir}/checkpoint"),
            **inputs,
        )
    )
    return read_path(spark, output_path, schema)
