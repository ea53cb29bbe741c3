"""Test exponential moving averages against a sequential recurrence over each symbol's full history."""

import math
import tracemalloc
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import array_repeat, col

from quoteloom.functions.arrow import arrow_function
from quoteloom.operators.smoothing import (
    CHUNK_ROWS,
    EMA_WARM_UP_ROWS,
    _compute_trends,
    compute_smoothed_indicators,
)
from quoteloom.plans import market
from quoteloom.sources.tables import read_table
from tests.brute_force import group_rows, get_priced_closes
from tests.builders import collect_rows, series, make_quotes_df, collect_column


def exponential_average(values, span):
    return np.array(
        list(
            accumulate(values, lambda ema, value: ema + 2 / (span + 1) * (value - ema))
        )
    )


def assert_follows_recurrence(rows, closes):
    fast_ema = exponential_average(closes, 12)
    slow_ema = exponential_average(closes, 26)
    expected = {
        "ema_12": fast_ema,
        "ema_26": slow_ema,
        "macd": fast_ema - slow_ema,
        "macd_signal": exponential_average(fast_ema - slow_ema, 9),
    }
    assert [(row["seq"], row["close"]) for row in rows] == list(
        enumerate(closes, start=1)
    )
    for name, values in expected.items():
        np.testing.assert_allclose(
            [row[name] for row in rows], values, rtol=1e-10, atol=1e-10
        )


def test_indicators_match_recurrence_on_edge_case_quotes(spark, odd_data_dir):
    closes_by_symbol = get_priced_closes(
        collect_rows(read_table(spark, odd_data_dir, "stored_quotes"))
    )
    actual_by_symbol = group_rows(
        collect_rows(market.smoothed_indicators(spark, odd_data_dir), "seq"), "symbol"
    )
    assert actual_by_symbol.keys() == closes_by_symbol.keys()
    for symbol, rows in actual_by_symbol.items():
        assert_follows_recurrence(rows, closes_by_symbol[symbol])


def test_chunking_preserves_accuracy_after_extreme_spike(spark):
    chunk_rows = EMA_WARM_UP_ROWS + 1
    closes = [100 + math.sin(step / 50) for step in range(3 * chunk_rows + 5)]
    closes[chunk_rows - 1] = 1e300
    smoothed_df = compute_smoothed_indicators(
        make_quotes_df(spark, series("LONG", closes)), chunk_rows
    )
    assert_follows_recurrence(collect_rows(smoothed_df, "seq"), closes)


def test_chunks_per_arrow_batch_are_bounded(spark):
    chunks_df = spark.range(20, numPartitions=1).select(
        array_repeat(col("id") + 1.0, CHUNK_ROWS).alias("closes")
    )
    batch_size_udf = arrow_function(
        lambda closes: pa.array([len(closes)] * len(closes)), "long"
    )
    assert (
        max(
            collect_column(
                chunks_df.select(batch_size_udf("closes").alias("size")), "size"
            )
        )
        <= 6
    )


def test_large_batch_peak_memory_stays_close_to_output_size():
    rng = np.random.default_rng(0)
    close_arrays = [
        rng.uniform(1, 200, length)
        for length in [1, CHUNK_ROWS + EMA_WARM_UP_ROWS, 300, 2] * 15
    ]
    chunks = pa.array(close_arrays)[1:]
    tracemalloc.start()
    try:
        trends = _compute_trends(chunks)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * trends.nbytes
    assert trends.value_lengths().to_pylist() == [
        len(closes) for closes in close_arrays[1:]
    ]
    for index in (-1, -2, -3, -4):
        np.testing.assert_allclose(
            trends[index].values.field("ema_26"),
            exponential_average(close_arrays[index], 26),
            1e-12,
        )
