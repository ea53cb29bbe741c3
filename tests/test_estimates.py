"""Test that approximate queries stay within their documented error bounds."""

import pytest

from quoteloom.operators.messages import decode_quotes
from quoteloom.operators.runs import unscale_predictions
from quoteloom.plans import evaluation, ingest, market, store
from quoteloom.sources.tables import read_table
from tests.brute_force import (
    group_rows,
    is_near_percentile,
    get_priced_closes,
    compute_returns,
)
from tests.builders import collect_rows


@pytest.fixture(params=["data_dir", "odd_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_active_symbols(spark, folder):
    symbols_by_period = {}
    for row in collect_rows(
        read_table(spark, folder, "stored_quotes").dropna(
            subset=["symbol", "event_time"]
        )
    ):
        hour = row["event_time"].replace(minute=0, second=0, microsecond=0)
        for period in (("hour", hour), ("day", hour.replace(hour=0)), ("all", None)):
            symbols_by_period.setdefault(period, []).append(row["symbol"])
    estimates = collect_rows(store.approx_active_symbols(spark, folder))
    assert len(estimates) == len(symbols_by_period)
    for row in estimates:
        symbols = symbols_by_period[row["grain"], row["period_start"]]
        assert row["quote_count"] == len(symbols)
        assert row["symbol_estimate"] == pytest.approx(len(set(symbols)), rel=0.05)


def test_approx_delivery_lag(spark, folder):
    decoded_df = decode_quotes(
        read_table(spark, folder, "quote_messages"), ["broker_time"]
    ).dropna(subset="event_time")
    lags_by_hour = {}
    for row in collect_rows(decoded_df):
        lag = (row["broker_time"] - row["event_time"]).total_seconds()
        lags_by_hour.setdefault(
            row["broker_time"].replace(minute=0, second=0, microsecond=0), []
        ).append(lag)
    estimates = collect_rows(ingest.approx_delivery_lag(spark, folder))
    assert len(estimates) == len(lags_by_hour)
    for row in estimates:
        lags = lags_by_hour[row["hour_start"]]
        assert (row["message_count"], row["max_lag"]) == (len(lags), max(lags))
        assert all(
            is_near_percentile(row[f"p{percentile}"], lags, percentile, 0.5)
            for percentile in (50, 95, 99)
        )


def test_approx_return_quantiles(spark, folder):
    closes = get_priced_closes(collect_rows(read_table(spark, folder, "stored_quotes")))
    estimates = collect_rows(market.approx_return_quantiles(spark, folder))
    assert {row["symbol"] for row in estimates} == {
        symbol for symbol, values in closes.items() if len(values) > 1
    }
    for row in estimates:
        returns = compute_returns(closes[row["symbol"]])
        assert (row["return_count"], row["min_return"], row["max_return"]) == (
            len(returns),
            min(returns),
            max(returns),
        )
        assert all(
            is_near_percentile(row[f"p{percentile:02d}"], returns, percentile, 0.5)
            for percentile in (1, 50, 99)
        )


def test_approx_error_bands(spark, folder):
    predictions_df = read_table(spark, folder, "scaled_predictions")
    runs_df = read_table(spark, folder, "training_runs")
    valid_df = unscale_predictions(predictions_df, runs_df).where(
        "actual > 0 AND predicted IS NOT NULL"
    )
    groups = group_rows(collect_rows(valid_df), "preset", "fold")
    estimates = collect_rows(evaluation.approx_error_bands(spark, folder))
    assert len(estimates) == len(groups)
    for row in estimates:
        errors = [
            100 * (p["predicted"] - p["actual"]) / p["actual"]
            for p in groups[row["preset"], row["fold"]]
        ]
        assert row["row_count"] == len(errors)
        assert all(
            is_near_percentile(row[f"p{percentile:02d}"], errors, percentile, 1)
            for percentile in (5, 50, 95)
        )
