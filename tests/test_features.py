"""Test features, scalers, samples and folds on series whose results can be calculated by hand."""

import math

import pytest
from pyspark.sql.functions import col

from quoteloom.jobs.preparation import lay_out_folds, refit_scalers
from quoteloom.operators.features import build_feature_table, build_feature_series
from quoteloom.operators.metrics import evaluate_last_close_baseline
from quoteloom.operators.quotes import (
    filter_by_symbols,
    preview,
    sort_and_number_quotes,
)
from quoteloom.operators.samples import build_samples, compute_training_readiness
from quoteloom.schemas import FEATURES
from quoteloom.sources.tables import read_path, read_table
from tests import brute_force
from tests.builders import (
    at_minute,
    make_quote,
    collect_rows,
    series,
    make_quotes_df,
    collect_column,
)


def make_ramp_quotes(symbol="R", length=50, **row_20_overrides):
    quotes = series(symbol, (100.0 + step for step in range(length)))
    quotes[20].update(row_20_overrides)
    return quotes


def symbols(spark, *names):
    return spark.createDataFrame([(name,) for name in names], "symbol string")


def test_feature_table_drops_nine_warmup_rows(spark):
    rows = collect_rows(
        build_feature_table(make_quotes_df(spark, make_ramp_quotes())), "feature_no"
    )
    assert len(rows) == 41
    assert [rows[0][name] for name in FEATURES] == pytest.approx(
        [109, 1 / 108, 0.000140772, 107, 104.5, 1], abs=1e-9
    )


@pytest.mark.parametrize(
    ("flaw", "lost"),
    [
        ({"close": None}, range(20, 30)),
        ({"close": math.inf}, range(20, 30)),
        ({"previous_close": math.nan}, [20]),
        ({"close": 0.0}, range(21, 26)),
    ],
)
def test_feature_table_drops_rows_that_depend_on_invalid_value(spark, flaw, lost):
    event_times = collect_column(
        build_feature_table(make_quotes_df(spark, make_ramp_quotes(**flaw))),
        "event_time",
    )
    assert event_times == [at_minute(step) for step in range(9, 50) if step not in lost]


def test_features_match_brute_force(spark, odd_data_dir):
    quotes_df = read_table(spark, odd_data_dir, "stored_quotes")
    expected = brute_force.build_feature_rows(collect_rows(quotes_df))
    actual = brute_force.group_rows(
        collect_rows(build_feature_table(quotes_df), "feature_no"), "symbol"
    )
    assert actual.keys() == expected.keys()
    for symbol, rows in actual.items():
        for row, expected_row in zip(rows, expected[symbol], strict=True):
            assert [row[name] for name in FEATURES] == pytest.approx(
                expected_row["vector"], abs=1e-9
            )


def test_refit_overwrites_scalers_only_for_input_symbols(spark, work):
    refit_scalers(
        make_quotes_df(spark, make_ramp_quotes("A") + make_ramp_quotes("B")), work
    )
    scalers_df = refit_scalers(
        make_quotes_df(spark, make_ramp_quotes("B", length=30)), work
    )
    scalers = {
        (row["symbol"], row["feature"]): (row["data_max"], row["scale"])
        for row in collect_rows(scalers_df)
    }
    assert scalers_df.count() == 2 * len(FEATURES)
    assert scalers["A", "close"] == (149, 0.025)
    assert scalers["B", "close"] == (129, 0.05)
    assert scalers["A", "price_diff"] == (1, 1)


def test_samples_use_twenty_row_lookback(spark):
    samples = collect_rows(
        build_samples(build_feature_series(make_quotes_df(spark, make_ramp_quotes()))),
        "sample_no",
    )
    assert [sample["is_train"] for sample in samples] == [True] * 16 + [False] * 5
    assert [vector[0] for vector in samples[0]["x"]] == [
        step / 40 for step in range(20)
    ]
    assert {vector[-1] for vector in samples[0]["x"]} == {0}
    assert (samples[0]["y"], samples[0]["event_time"]) == (0.5, at_minute(29))


def test_folds_use_expanding_window_and_report_skipped_symbols(spark, work, caplog):
    folds = collect_rows(
        lay_out_folds(
            make_quotes_df(
                spark, make_ramp_quotes() + make_ramp_quotes("SHORT", length=33)
            ),
            work,
        ),
        "fold",
    )
    assert [(fold["train_count"], fold["test_count"]) for fold in folds] == [
        (16, 5),
        (4, 4),
        (8, 4),
        (12, 4),
    ]
    assert (folds[3]["train_end"], folds[3]["test_start"], folds[3]["test_end"]) == (
        at_minute(40),
        at_minute(41),
        at_minute(44),
    )
    assert collect_column(read_path(spark, f"{work}/skipped_symbols"), "symbol") == [
        "SHORT"
    ]
    assert "skipped 1 symbols" in caplog.text


def test_training_readiness_requires_at_least_34_quotes(spark):
    quotes = [
        row
        for length in (29, 30, 33, 34)
        for row in make_ramp_quotes(f"S{length}", length)
    ]
    rows = collect_rows(
        compute_training_readiness(
            make_quotes_df(spark, quotes), symbols(spark, "S34", "UNQUOTED")
        ),
        "symbol",
    )
    assert [row["sample_count"] for row in rows] == [0, 1, 4, 5, 0]
    assert [row["symbol"] for row in rows if row["ready"]] == ["S34"]
    assert [row["symbol"] for row in rows if row["requested"]] == ["S34", "UNQUOTED"]


def test_last_close_baseline_has_unit_error_on_linear_series(spark):
    (row,) = collect_rows(
        evaluate_last_close_baseline(
            build_feature_series(make_quotes_df(spark, make_ramp_quotes()))
        )
    )
    assert list(row.values())[1:] == pytest.approx([5, 1, 1, 1, 0.680335], abs=1e-6)


def test_empty_symbol_list_loads_all_quotes_with_nulls_last(spark):
    quotes = [
        make_quote(None, at_minute(0), 1.0),
        make_quote("B", None, 2.0),
        make_quote("B", at_minute(0), None),
        make_quote("B", at_minute(0), 3.0),
    ]
    sorted_df = sort_and_number_quotes(
        make_quotes_df(spark, quotes + make_ramp_quotes("A")), symbols(spark)
    )
    assert collect_column(sorted_df, "close", "seq")[-5:] == [
        149.0,
        3.0,
        None,
        2.0,
        1.0,
    ]
    assert collect_column(preview(sorted_df), "seq") == [1, 2, 3, 4, 5]


def test_large_symbol_list_join_does_not_duplicate_rows(spark):
    symbols_df = spark.range(4000).select(
        (col("id") % 2000).cast("string").alias("symbol")
    )
    quotes_df = make_quotes_df(
        spark,
        [
            make_quote(symbol, at_minute(0), 1.0)
            for symbol in ("0", "1999", "2000", None)
        ],
    )
    assert collect_column(filter_by_symbols(quotes_df, symbols_df), "symbol") == [
        "0",
        "1999",
    ]
