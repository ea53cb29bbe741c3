"""Test that every query expressible in SQL matches DuckDB's result on the same tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quoteloom.operators.series import SPLIT_ROWS_KEY
from quoteloom.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    live,
    live_sql,
    market,
    market_sql,
    models,
    models_sql,
    store,
    store_sql,
)
from quoteloom.plans.catalog import QUERIES
from quoteloom.schemas import TABLES
from quoteloom.sources.tables import table_path
from tests.builders import make_arrow_table, session_settings
from tests.comparison import assert_same_rows, run_sql

ORDERED_SERIES_STATEMENTS = {
    live.stream_indicators: live_sql.MESSAGE_INDICATORS,
    store.stale_price_runs: store_sql.STALE_PRICE_RUNS,
    store.price_spikes: store_sql.PRICE_SPIKES,
    market.price_report: market_sql.PRICE_SERIES,
    market.chart_envelope: market_sql.CHART_ENVELOPE,
    market.price_bars: market_sql.PRICE_BARS,
    market.minute_grid: market_sql.MINUTE_GRID,
    market.daily_summary: market_sql.DAILY_SUMMARY,
    features.quote_indicators: features_sql.QUOTE_INDICATORS,
    features.refresh_indicators: features_sql.REFRESHED_INDICATORS,
    features.complete_features: features_sql.COMPLETE_FEATURES,
    features.fit_scalers: features_sql.SCALERS,
    features.scaled_features: features_sql.SCALED_FEATURES,
    features.training_sequences: features_sql.TRAINING_SEQUENCES,
    features.cv_folds: features_sql.FOLDS,
    features.forecast_readiness: features_sql.READINESS,
    features.scaler_leakage: features_sql.SCALER_LEAKAGE,
    evaluation.forecast_series: evaluation_sql.FORECAST_SERIES,
    evaluation.forecast_skill: evaluation_sql.FORECAST_SKILL,
    evaluation.last_close_baseline: evaluation_sql.LAST_CLOSE_BASELINE,
}

STATEMENTS = {
    **ORDERED_SERIES_STATEMENTS,
    ingest.normalize_quotes: ingest_sql.VENDOR_QUOTES,
    ingest.publish_quotes: ingest_sql.VENDOR_QUOTES,
    ingest.poll_health: ingest_sql.POLL_HEALTH,
    ingest.decode_quotes: ingest_sql.QUOTES_OF_BOTH_FORMATS,
    ingest.ingest_quotes: ingest_sql.DECODED_QUOTES,
    ingest.validate_messages: ingest_sql.MESSAGE_VERDICTS,
    ingest.stream_dedup_quotes: ingest_sql.DISTINCT_QUOTES,
    ingest.late_message_audit: ingest_sql.LATE_MESSAGES,
    ingest.replay_average_updates: ingest_sql.REPLAYED_UPDATES,
    live.live_window_average: live_sql.LIVE_AVERAGES,
    live.stream_sliding_average: live_sql.SLIDING_AVERAGES,
    live.stream_closed_windows: live_sql.CLOSED_WINDOWS,
    live.responses_to_averages: live_sql.RESPONSE_AVERAGES,
    live.stream_latest_quotes: live_sql.LATEST_QUOTES,
    live.stream_move_alerts: live_sql.MOVE_ALERTS,
    live.stream_polling_sessions: live_sql.POLLING_SESSIONS,
    store.migrate_archive: store_sql.ARCHIVED_QUOTES,
    store.archive_schema_drift: store_sql.SCHEMA_DRIFT,
    store.backfill_from_archive: store_sql.BACKFILLED_QUOTES,
    store.reconcile_archive: store_sql.RECONCILIATION,
    store.compact_quotes: store_sql.COMPACTED_QUOTES,
    store.quote_quality: store_sql.QUOTE_QUALITY,
    store.watchlist_coverage: store_sql.WATCHLIST_COVERAGE,
    store.polling_gaps: store_sql.POLLING_GAPS,
    market.window_average: market_sql.WINDOW_AVERAGES,
    market.refresh_window_averages: market_sql.REFRESHED_AVERAGES,
    market.top_symbols: market_sql.TOP_SYMBOLS,
    market.symbol_ranking: market_sql.SYMBOL_RANKING,
    market.top_movers: market_sql.TOP_MOVERS,
    market.return_correlations: market_sql.RETURN_CORRELATIONS,
    features.load_training_quotes: features_sql.TRAINING_QUOTES,
    models.assign_presets: models_sql.ASSIGNED_PRESETS,
    evaluation.forecast_metrics: evaluation_sql.FORECAST_METRICS,
    evaluation.cv_summary: evaluation_sql.FOLD_MEANS,
    evaluation.best_epochs: evaluation_sql.BEST_EPOCHS,
    evaluation.promote_best_runs: evaluation_sql.BEST_RUNS,
    evaluation.scaler_drift: evaluation_sql.SCALER_DRIFT,
}


@pytest.fixture(scope="module")
def empty_data_dir(tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        pq.write_table(make_arrow_table(name, []), table_path(input_dir, name))
    return input_dir


@pytest.fixture(scope="class")
def results(request, spark):
    """Map each query in the test class to a future. Queries run concurrently because planning dominates their runtime."""
    input_dir = request.getfixturevalue(request.cls.FOLDER)
    queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    )
    with session_settings(
        spark, getattr(request.cls, "SETTINGS", {})
    ), ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(spark, input_dir).toArrow(), query
            )
            for query in queries
        }


class TestOnRealisticTables:
    FOLDER = "data_dir"

    @pytest.mark.parametrize("query", STATEMENTS)
    def test_matches_sql(self, results, data_dir, query):
        expected = run_sql(data_dir, STATEMENTS[query])
        assert expected.num_rows > 0
        assert_same_rows(results[query].result(), expected)


class TestOnOddTables:
    FOLDER = "odd_data_dir"

    @pytest.mark.parametrize("query", STATEMENTS)
    def test_matches_sql(self, results, odd_data_dir, query):
        expected = run_sql(odd_data_dir, STATEMENTS[query])
        assert expected.num_rows > 0
        assert_same_rows(results[query].result(), expected)


class TestWithHotSeriesSplit:
    FOLDER = "odd_data_dir"
    SETTINGS = {SPLIT_ROWS_KEY: "1"}

    @pytest.mark.parametrize("query", ORDERED_SERIES_STATEMENTS)
    def test_matches_sql(self, results, odd_data_dir, query):
        assert_same_rows(
            results[query].result(), run_sql(odd_data_dir, STATEMENTS[query])
        )


class TestOnEmptyTables:
    FOLDER = "empty_data_dir"

    @pytest.mark.parametrize("query", QUERIES.values())
    def test_returns_expected_row_count(self, results, query):
        expected_row_counts = {ingest.late_message_audit: 5}
        assert results[query].result().num_rows == expected_row_counts.get(query, 0)

    @pytest.mark.parametrize("query", QUERIES.values())
    def test_docs_match_docstring_and_output_columns(self, results, query):
        docs_text = " ".join(
            (Path(__file__).parents[1] / "docs" / "queries.md").read_text().split()
        )
        columns = ", ".join(
            f"`{name}`" for name in results[query].result().column_names
        )
        assert (
            " ".join(
                f"### {query.__name__} {inspect.getdoc(query)} Columns: {columns}.".split()
            )
            in docs_text
        )
