"""Test reports and audits on small synthetic datasets against hand-calculated results."""

import pyarrow.parquet as pq
import pytest
from pytest import approx

from quoteloom.plans import features, ingest, market, store
from quoteloom.sources.tables import table_path
from tests.builders import (
    make_arrow_table,
    at_minute,
    encode_message,
    make_quote,
    collect_rows,
    series,
    make_wave_quotes,
)

MINUTES_PER_DAY = 24 * 60
TODAY = at_minute(0).date()
TOMORROW = at_minute(MINUTES_PER_DAY).date()


@pytest.fixture
def run(spark, work):
    """Provide a helper that runs a query on the given tables and returns its rows as sorted tuples."""

    def run_query(query, stored_quotes=(), **other_tables):
        for table_name, rows in {
            "stored_quotes": stored_quotes,
            **other_tables,
        }.items():
            pq.write_table(
                make_arrow_table(table_name, rows), table_path(work, table_name)
            )
        result_df = query(spark, work)
        return [
            tuple(row.values()) for row in collect_rows(result_df, *result_df.columns)
        ]

    return run_query


def make_quotes_from_closes(symbol, closes_by_minute):
    return [
        make_quote(symbol, at_minute(minute), float(close))
        for minute, close in closes_by_minute.items()
    ]


def test_price_bars(run):
    assert run(
        market.price_bars,
        make_quotes_from_closes("X", {1: 10, 2: 40, 4: 20, 6: 30, 7: 0}),
    ) == [
        ("X", 5, at_minute(0), 10, 40, 10, 20, (10 + 2 * 40 + 20) / 4, 3),
        ("X", 5, at_minute(5), 30, 30, 30, 30, 30, 1),
        (
            "X",
            60,
            at_minute(0),
            10,
            40,
            10,
            30,
            approx((10 + 2 * 40 + 2 * 20 + 54 * 30) / 59),
            4,
        ),
    ]


def test_minute_grid(run):
    assert run(market.minute_grid, make_quotes_from_closes("X", {0.5: 10, 3: 20})) == [
        ("X", at_minute(1), 10, at_minute(0.5), False),
        ("X", at_minute(2), 10, at_minute(0.5), True),
        ("X", at_minute(3), 20, at_minute(3), False),
        *(("X", at_minute(minute), 20, at_minute(3), True) for minute in (4, 5, 6, 7)),
    ]


def test_daily_summary(run):
    assert run(
        market.daily_summary,
        make_quotes_from_closes("X", {0: 100, 1: 130, 2: 78, MINUTES_PER_DAY: 117}),
    ) == [
        ("X", TODAY, 3, 78, None, approx(0.5), approx(0.4)),
        ("X", TOMORROW, 1, 117, 0.5, 0, 0),
    ]


def test_top_movers(run):
    quotes = (
        series("A", [500.0, 125.0])
        + series("B", [150.0])
        + series("C", [100.0])
        + series("D", [75.0])
    )
    assert run(market.top_movers, quotes) == [
        (TODAY, "down", 1, "D", 75, -0.25),
        (TODAY, "up", 1, "B", 150, 0.5),
        (TODAY, "up", 2, "A", 125, 0.25),
    ]


def test_return_correlations(run):
    """A's returns alternate between 1 and -0.5, and B's between -0.2 and 0.25."""
    quotes = make_quotes_from_closes(
        "A", {5 * step: (100, 200)[step % 2] for step in range(11)}
    )
    quotes += make_quotes_from_closes(
        "B", {5 * step: (100, 80)[step % 2] for step in range(11)}
    )
    assert run(market.return_correlations, quotes) == [
        ("A", "B", 10, approx(-1), approx(-1.5 / 0.45)),
        ("B", "A", 10, approx(-1), approx(-0.45 / 1.5)),
    ]


def test_chart_envelope(run):
    points = run(
        market.chart_envelope, series("X", [1000.0 - step for step in range(750)])
    )
    assert len(points) == 500
    assert points[0] == ("X", 0, 2, at_minute(0), at_minute(1), 999, 999, 1000, 1000, 1)
    assert points[1] == ("X", 1, 1, at_minute(2), at_minute(2), 998, 998, 998, 1000, 1)


def test_price_spikes(run):
    quotes = series("SPIKE", [10.0] * 4 + [15.0] + [10.0] * 3 + [99.0]) + series(
        "STEP", [10.0] * 6 + [20.0] * 6
    )
    assert run(store.price_spikes, quotes) == [("SPIKE", at_minute(4), 15, 10, 0.5)]


def test_stale_price_runs(run):
    assert run(
        store.stale_price_runs, series("X", [7.0] * 6 + [8.0] + [7.0] * 5) * 2
    ) == [("X", at_minute(0), at_minute(5), 7, 6)]


def test_polling_gaps(run):
    quotes = make_quotes_from_closes("X", {0: 1, 5: 1, 12.5: 1, MINUTES_PER_DAY: 1})
    assert run(store.polling_gaps, quotes) == [
        ("X", at_minute(5), at_minute(12.5), TODAY, 450, 6)
    ]


def test_quote_quality(run):
    quotes = [make_quote("X", at_minute(0), 10.0)] * 3 + [
        make_quote("X", at_minute(0), 11.0),
        make_quote("X", None, float("nan")),
    ]
    quotes += [
        make_quote("X", at_minute(1), 0.0),
        make_quote("X", at_minute(2), 5.0, high=4.0, low=6.0),
    ]
    assert run(store.quote_quality, quotes) == [("X", 7, 2, 1, 1, 1, 1, 1, 2)]


def test_watchlist_coverage(run):
    quotes = (
        make_quotes_from_closes("A", {0: 1, MINUTES_PER_DAY + 1: 1})
        + series("B", [1.0])
        + make_quotes_from_closes("C", {1: 1})
        + series("a", [1.0])
    )
    assert run(
        store.watchlist_coverage,
        quotes,
        watchlist=[{"symbol": symbol} for symbol in "AABCD"],
    ) == [
        ("A", 2, 2, at_minute(MINUTES_PER_DAY + 1), "active"),
        ("B", 1, 1, at_minute(0), "silent"),
        ("C", 1, 1, at_minute(1), "active"),
        ("D", 0, 0, None, "never_quoted"),
        ("a", 1, 1, at_minute(0), "unlisted"),
    ]


def test_reconcile_archive(run):
    archived_quotes = make_quotes_from_closes("X", {0: 1, 1: 2, 2: 3, 3: 4}) * 2
    lines = [
        {"line_id": line_id, "line_text": encode_message(row).decode()}
        for line_id, row in enumerate(archived_quotes)
    ]
    stored_quotes = make_quotes_from_closes("X", {0: 1, 1: 9, 4: 5, 5: 6, 6: 7})
    assert run(store.reconcile_archive, stored_quotes, archive_lines=lines) == [
        ("X", TODAY, 1, 1, 2, 3)
    ]


def test_poll_health(run):
    status_body_pairs = [(200, '{"c": 1}')] * 3 + [
        (200, '{"c": 0}'),
        (200, "[]"),
        (429, "{}"),
        (500, '{"c": 1}'),
        (None, None),
    ]
    responses = [
        {
            "symbol": "AB"[index % 2],
            "fetched_at": at_minute(index),
            "status": status,
            "body": body,
        }
        for index, (status, body) in enumerate(status_body_pairs)
    ]
    outcomes = ("bad_body", "http_error", "no_price", "rate_limited", "timeout")
    failures = [(at_minute(0), outcome, 1, 1, 1 / 8) for outcome in outcomes]
    assert run(ingest.poll_health, vendor_responses=responses) == sorted(
        [*failures, (at_minute(0), "ok", 3, 2, 3 / 8)]
    )


def test_scaled_features_exclude_rows_with_volatility_overflow(run):
    quotes = make_wave_quotes("X", 40)
    quotes[20]["close"] = 1e160
    vectors = [row[-1] for row in run(features.scaled_features, quotes)]
    assert len(vectors) == 40 - 9 - 5 and all(
        0 <= value <= 1 for vector in vectors for value in vector
    )
