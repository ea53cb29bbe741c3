"""Job entry points for the CLI. Each command opens the given locations and delegates to the library."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quoteloom import schemas
from quoteloom.forecasting.presets import get_built_in_presets
from quoteloom.forecasting.scoring import evaluate_models, score_history
from quoteloom.forecasting.training import TrainingSettings
from quoteloom.functions.times import MARKET_ZONE, DateRange
from quoteloom.jobs import (
    maintenance,
    preparation,
    publishing,
    refresh,
    reporting,
    simple_models,
)
from quoteloom.jobs.backtest import backtest_nightly_training
from quoteloom.jobs.training import TrainingRun
from quoteloom.operators.averages import WATERMARK_DELAY, WINDOW_DURATION
from quoteloom.operators.messages import decode_closes, drop_future_quotes
from quoteloom.operators.quotes import get_distinct_symbols, get_retrain_symbols
from quoteloom.operators.reports import TOP_SYMBOLS
from quoteloom.plans.catalog import QUERIES
from quoteloom.sources.archives import read_numbered_lines
from quoteloom.sources.files import stream_parquet
from quoteloom.sources.tables import read_path, read_quotes
from quoteloom.sources.topics import Topic
from quoteloom.sources.versioned import VersionedTable, save
from quoteloom.streaming import averages, boards, enrichment, flows, sessions
from quoteloom.streaming.ingest import (
    start_archive,
    start_distinct_store,
    start_store,
    start_validation,
)
from quoteloom.streaming.runner import StreamRunner, await_queries

STREAMING_TABLES = {
    "averages": averages.start_live_average,
    "sliding-averages": averages.start_sliding_average,
    "closed-windows": averages.start_closed_windows,
    "distinct-quotes": start_distinct_store,
    "move-alerts": boards.start_move_alerts,
    "symbol-counters": boards.start_symbol_counters,
    "polling-spells": sessions.start_polling_spells,
}

TRAINING_TASKS = {
    "all": TrainingRun.forecast,
    "train": TrainingRun.train,
    "cross-validate": TrainingRun.cross_validate,
    "select-presets": TrainingRun.select_presets,
}

LIGHTWEIGHT_FIT_TASKS = {
    "scalers": preparation.refit_scalers,
    "folds": preparation.lay_out_folds,
    "linear": simple_models.fit_linear_models,
    "pooled": simple_models.fit_pooled_model,
    "clusters": simple_models.cluster_symbols,
}


def publish(
    spark: SparkSession,
    responses: str,
    topic: Topic,
    checkpoint: str | None = None,
    every: timedelta | None = None,
) -> None:
    """Publish landed vendor responses as quote messages, incrementally if a checkpoint is given."""
    if checkpoint:
        responses_df = stream_parquet(spark, responses, schemas.VENDOR_RESPONSES)
        await_queries(
            flows.start_publishing(responses_df, topic, StreamRunner(checkpoint, every))
        )
    elif every:
        raise ValueError("publishing at intervals needs a checkpoint")
    else:
        publishing.publish_responses(
            read_path(spark, responses, schemas.VENDOR_RESPONSES), topic
        )


def republish(
    spark: SparkSession, store: str, topic: Topic, symbols: Sequence[str] | None = None
) -> None:
    """Republish stored quotes to a topic."""
    publishing.republish_quotes(read_quotes(spark, store, symbols), topic)


def archive_topic(
    spark: SparkSession,
    topic: Topic,
    archive: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> None:
    """Append a topic's valid messages to a JSON-lines archive."""
    await_queries(
        start_archive(topic.subscribe(spark), archive, StreamRunner(checkpoint, every))
    )


def ingest(
    spark: SparkSession,
    topic: Topic,
    store: str,
    checkpoint: str,
    every: timedelta | None = None,
    legacy_zone: str | None = None,
    by_date: bool = False,
) -> None:
    """Append a topic's decoded messages to the quote store."""
    await_queries(
        start_store(
            topic.subscribe(spark),
            store,
            StreamRunner(checkpoint, every),
            legacy_zone,
            by_date,
        )
    )


def process(
    spark: SparkSession,
    topic: Topic,
    store: str,
    checkpoint: str,
    feed: str | None = None,
    archive: str | None = None,
    every: timedelta | None = None,
    window: timedelta = WINDOW_DURATION,
    lateness: timedelta = WATERMARK_DELAY,
    max_lead: timedelta | None = None,
    by_date: bool = False,
) -> None:
    """Store a topic's quotes and maintain live windowed averages."""
    runner = StreamRunner(checkpoint, every)
    flows.process_quotes(
        topic.subscribe(spark),
        store,
        feed,
        runner,
        archive,
        window,
        lateness,
        max_lead,
        by_date,
    )


def process_responses(
    spark: SparkSession,
    responses: str,
    topic: Topic,
    archive: str,
    store: str,
    checkpoint: str,
    feed: str | None = None,
) -> None:
    """Process vendor responses end to end, updating the archive, the quote store and the averages."""
    responses_df = stream_parquet(spark, responses, schemas.VENDOR_RESPONSES)
    flows.process_responses(responses_df, topic, archive, store, feed, checkpoint)


def validate(
    spark: SparkSession,
    topic: Topic,
    accepted: str,
    quarantine: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> None:
    """Validate a topic's messages, writing valid quotes and quarantining the rest."""
    await_queries(
        start_validation(
            topic.subscribe(spark),
            accepted,
            quarantine,
            StreamRunner(checkpoint, every),
        )
    )


def follow(
    spark: SparkSession,
    table: str,
    topic: Topic,
    output: str,
    checkpoint: str,
    every: timedelta | None = None,
    max_lead: timedelta | None = None,
) -> None:
    """Maintain a streaming table whose only source is a topic."""
    messages_df = drop_future_quotes(topic.subscribe(spark), max_lead)
    await_queries(
        STREAMING_TABLES[table](messages_df, output, StreamRunner(checkpoint, every))
    )


def board(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    store: str | None = None,
    every: timedelta | None = None,
    max_lead: timedelta | None = None,
) -> None:
    """Maintain a table of the latest quote per symbol, optionally initialised from the store."""
    messages_df = drop_future_quotes(topic.subscribe(spark), max_lead)
    stored_quotes_df = read_quotes(spark, store) if store else None
    await_queries(
        boards.start_board(
            messages_df, output, StreamRunner(checkpoint, every), stored_quotes_df
        )
    )


def enrich(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    every: timedelta | None = None,
    revise: bool = False,
    max_lead: timedelta | None = None,
) -> None:
    """Enrich a topic's quotes with indicators and append them to a folder."""
    messages_df = drop_future_quotes(topic.subscribe(spark), max_lead)
    await_queries(
        enrichment.start_indicators(
            messages_df, output, StreamRunner(checkpoint, every), revise
        )
    )


def serve(
    spark: SparkSession,
    topic: Topic,
    models: str,
    output: str,
    checkpoint: str,
    every: timedelta | None = None,
    max_lead: timedelta | None = None,
) -> None:
    """Forecast the next close for each quote in a topic using the saved networks."""
    messages_df = drop_future_quotes(topic.subscribe(spark), max_lead)
    await_queries(
        enrichment.start_forecasts(
            messages_df, output, StreamRunner(checkpoint, every), models
        )
    )


def migrate(
    spark: SparkSession,
    archive: str,
    output: str,
    quarantine: str,
    legacy_zone: str = MARKET_ZONE,
) -> None:
    """Migrate the archive to a typed quote table."""
    maintenance.migrate_archive(
        read_numbered_lines(spark, archive), output, quarantine, legacy_zone
    )


def backfill(
    spark: SparkSession,
    archive: str,
    store: str,
    output: str,
    legacy_zone: str = MARKET_ZONE,
) -> None:
    """Backfill missing quotes from the archive into a copy of the store."""
    maintenance.backfill_store(
        read_numbered_lines(spark, archive),
        read_quotes(spark, store),
        output,
        legacy_zone,
    )


def compact(
    spark: SparkSession,
    store: str,
    output: str,
    quarantine: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> None:
    """Compact the store into sorted daily partitions, optionally limited to a date range."""
    dates = DateRange(first_date, last_date)
    maintenance.compact_store(
        read_quotes(spark, store, dates=dates), output, quarantine, dates
    )


def coerce(spark: SparkSession, store: str, output: str) -> None:
    """Rewrite a store, converting its event times from strings to timestamps."""
    maintenance.coerce_store(read_path(spark, store), output)


def refresh_averages(
    spark: SparkSession,
    store: str,
    topic: Topic,
    output: str,
    checkpoint: str | None = None,
) -> None:
    """Refresh a table of five-minute averages from a topic, incrementally if a checkpoint is given."""
    _run_refresh_job(spark, refresh.refresh_averages, store, topic, output, checkpoint)


def refresh_indicators(
    spark: SparkSession,
    store: str,
    topic: Topic,
    output: str,
    checkpoint: str | None = None,
) -> None:
    """Refresh a table of indicators from a topic, incrementally if a checkpoint is given."""
    _run_refresh_job(
        spark, refresh.refresh_indicators, store, topic, output, checkpoint
    )


def report(
    spark: SparkSession,
    store: str,
    output: str,
    count: int = TOP_SYMBOLS,
    zone: str = MARKET_ZONE,
) -> None:
    """Write the price chart series for the most-quoted symbols."""
    reporting.write_price_report(read_quotes(spark, store), output, count, zone)


def forecast(
    spark: SparkSession,
    store: str,
    model_dir: str,
    settings: TrainingSettings,
    symbols: Sequence[str] | None = None,
    watchlist: str | None = None,
    presets: str | None = None,
    choices: str | None = None,
    task: str = "all",
) -> None:
    """Cross-validate, train, score and save a network for each selected symbol (all symbols by default)."""
    run = _create_training_run(
        spark, store, model_dir, symbols, watchlist, presets, settings
    )
    if choices:
        run = replace(run, choices=read_path(spark, choices))
    _preview(TRAINING_TASKS[task](run), model_dir)


def tune(
    spark: SparkSession,
    store: str,
    model_dir: str,
    lengths: Sequence[int],
    settings: TrainingSettings,
    symbols: Sequence[str] | None = None,
    watchlist: str | None = None,
    presets: str | None = None,
) -> None:
    """Tune the input sequence length of each symbol's network by cross-validation."""
    run = _create_training_run(
        spark, store, model_dir, symbols, watchlist, presets, settings
    )
    _preview(run.tune_sequence_length(lengths), model_dir)


def retrain(
    spark: SparkSession,
    store: str,
    models: str,
    model_dir: str,
    settings: TrainingSettings,
    symbols: Sequence[str] | None = None,
    watchlist: str | None = None,
    presets: str | None = None,
) -> None:
    """Warm-start training from saved networks, and update the model folder's registry with those that improve."""
    run = _create_training_run(
        spark, store, model_dir, symbols, watchlist, presets, settings
    )
    _preview(run.retrain(read_path(spark, models, schemas.SAVED_MODELS)), model_dir)


def backtest(
    spark: SparkSession,
    store: str,
    models: str,
    output: str,
    settings: TrainingSettings,
    presets: str | None = None,
) -> None:
    """Backtest nightly retraining of the saved networks, comparing daily errors against the unchanged networks."""
    quotes_df = read_quotes(spark, store)
    models_df = read_path(spark, models, schemas.SAVED_MODELS)
    _preview(
        backtest_nightly_training(
            quotes_df, models_df, _load_presets(spark, presets), output, settings
        ),
        output,
    )


def evaluate(spark: SparkSession, store: str, models: str, output: str) -> None:
    """Measure the holdout errors of the saved networks."""
    metrics_df = evaluate_models(
        read_quotes(spark, store), read_path(spark, models, schemas.SAVED_MODELS)
    )
    _preview(save(metrics_df, output).select("symbol", "kind", "report"), output)


def score(spark: SparkSession, store: str, models: str, output: str) -> None:
    """Predict historical closes for the symbols that have a saved network."""
    save(
        score_history(
            read_quotes(spark, store), read_path(spark, models, schemas.SAVED_MODELS)
        ),
        output,
    )


def fit(
    spark: SparkSession,
    what: str,
    store: str,
    model_dir: str,
    symbols: Sequence[str] | None = None,
) -> None:
    """Fit and save scalers, folds or one of the simple models."""
    _preview(
        LIGHTWEIGHT_FIT_TASKS[what](read_quotes(spark, store, symbols), model_dir),
        model_dir,
    )


def promote(spark: SparkSession, predictions: str, runs: str, output: str) -> None:
    """Merge finished runs into the registry of each symbol's best run."""
    predictions_df = read_path(spark, predictions, schemas.SCALED_PREDICTIONS)
    reporting.promote_runs(
        predictions_df, read_path(spark, runs, schemas.TRAINING_RUNS), output
    )


def obsolete(spark: SparkSession, path: str, keep_versions: int = 3) -> None:
    """Print the folders and files of a versioned table that a retention job may remove."""
    table = VersionedTable(spark, path)
    for obsolete_path in [
        *table.obsolete_folders(keep_versions),
        *table.obsolete_versions(keep_versions),
    ]:
        print(obsolete_path)


def describe(name: str) -> None:
    """Print a description of a named query's output and purpose."""
    print(inspect.getdoc(QUERIES[name]))


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a data folder, and write its result or print the first rows."""
    result_df = QUERIES[name](spark, data_dir)
    if output:
        save(result_df, output)
    else:
        result_df.show(truncate=False)


ALL_COMMANDS = (
    publish,
    republish,
    archive_topic,
    ingest,
    process,
    process_responses,
    validate,
    follow,
    board,
    enrich,
    serve,
    migrate,
    backfill,
    compact,
    coerce,
    refresh_averages,
    refresh_indicators,
    report,
    forecast,
    tune,
    retrain,
    backtest,
    evaluate,
    score,
    fit,
    promote,
    obsolete,
    describe,
    query,
)


def _preview(df: DataFrame, location: str) -> None:
    df.show(truncate=False)
    print(f"All rows are written to {location}.")


def _run_refresh_job(
    spark: SparkSession,
    job: Callable[[DataFrame, DataFrame, str], DataFrame],
    store: str,
    topic: Topic,
    output: str,
    checkpoint: str | None,
) -> None:
    def run_batch(messages_df: DataFrame) -> None:
        job(
            read_quotes(messages_df.sparkSession, store),
            decode_closes(messages_df, keep=["message_id"]),
            output,
        )

    if checkpoint:
        await_queries(
            StreamRunner(checkpoint).start_batches(
                topic.subscribe(spark), lambda batch: run_batch(batch.rows)
            )
        )
    else:
        run_batch(topic.read(spark))


def _create_training_run(
    spark: SparkSession,
    store: str,
    model_dir: str,
    symbols: Sequence[str] | None,
    watchlist: str | None,
    presets: str | None,
    settings: TrainingSettings,
) -> TrainingRun:
    quotes_df = read_quotes(spark, store)
    presets_df = _load_presets(spark, presets)
    return TrainingRun(
        quotes_df,
        _resolve_symbols(quotes_df, symbols, watchlist),
        presets_df,
        model_dir,
        settings,
    )


def _load_presets(spark: SparkSession, path: str | None) -> DataFrame:
    return (
        read_path(spark, path, schemas.MODEL_PRESETS)
        if path
        else get_built_in_presets(spark)
    )


def _resolve_symbols(
    quotes_df: DataFrame, symbols: Sequence[str] | None, watchlist: str | None
) -> DataFrame:
    """Return `symbols` if given, falling back to the watchlist's flagged symbols, then to all quoted symbols."""
    spark = quotes_df.sparkSession
    if symbols:
        return spark.createDataFrame(
            [(symbol,) for symbol in sorted(set(symbols))], "symbol string"
        )
    if watchlist:
        return get_retrain_symbols(read_path(spark, watchlist, schemas.WATCHLIST))
    return get_distinct_symbols(quotes_df)
